"""Chat template grammar with a renderer and a deterministic parser that round-trip exactly.

    conversation = { opening, role, separator, text, closing, ending }

Within a role or text, the escape character makes the next character literal. Escaping is applied only where needed:
a conversation is rendered and parsed back, and if the parsed turns differ from the input, the characters that the
parser read as markers or escapes are escaped. This repeats until the round trip succeeds.
"""

import re
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, pairwise, permutations
from typing import NamedTuple


class ChatSyntaxError(ValueError):
    """Raised when text does not conform to the chat template."""


class Turn(NamedTuple):
    """A single chat message and its speaker's role."""

    role: str
    text: str


class RenderedConversation(NamedTuple):
    """The rendered `text`, the `spans` of each turn's content within it, and the number of escaped characters."""

    text: str
    spans: list[tuple[int, int]]
    n_escapes: int


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn's role and text."""

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    ending: str = "\n"
    escape: str = "\\"

    def __post_init__(self) -> None:
        markers = (self.opening, self.separator, self.closing, self.escape)
        if len(self.escape) != 1 or any(
            a.startswith(b) for a, b in permutations(markers, 2)
        ):
            raise ValueError(
                "The escape must be one character, and neither it nor a mark may begin another mark."
            )

    def render(self, turns: Sequence[Turn]) -> RenderedConversation:
        """Render the turns, escaping as needed so that `parse` recovers them exactly."""
        fields = [field for turn in turns for field in turn]
        escape_positions = [[] for _ in fields]
        while True:
            text, spans = self._write(fields, escape_positions)
            if self._reads_as(text, turns):
                return RenderedConversation(
                    text, spans[1::2], sum(map(len, escape_positions))
                )
            updated_positions = [
                self._with_conflicts(text, *field)
                for field in zip(spans, escape_positions, cycle(self._lexers))
            ]
            if updated_positions == escape_positions:
                raise ChatSyntaxError("The template cannot render these turns.")
            escape_positions = updated_positions

    def parse(self, text: str) -> list[Turn]:
        """Parse rendered text into turns, from left to right without backtracking."""
        turns, pos, (role_lexer, text_lexer) = [], 0, self._lexers
        while pos < len(text):
            role, pos = self._read_field(
                text,
                _consume_marker(text, pos, self.opening),
                role_lexer,
                self.separator,
            )
            content, pos = self._read_field(text, pos, text_lexer, self.closing)
            turns.append(Turn(role, content))
            pos = _consume_marker(text, pos, self.ending)
        return turns

    def unescape(self, escaped_field: str) -> str:
        """Restore the original value of a rendered role or text."""
        return re.sub(f"(?s){re.escape(self.escape)}(.)", r"\1", escaped_field)

    @cached_property
    def _lexers(self) -> tuple[re.Pattern, ...]:
        """The role and text lexers, each matching an escape sequence or a marker reserved in that field."""
        text_markers = (self.opening, self.closing)
        alternations = (
            "|".join(map(re.escape, markers))
            for markers in ((*text_markers, self.separator), text_markers)
        )
        return tuple(
            re.compile(f"(?s){re.escape(self.escape)}.|{markers}")
            for markers in alternations
        )

    def _read_field(
        self, text: str, start: int, lexer: re.Pattern, terminator: str
    ) -> tuple[str, int]:
        marker = next(
            (
                token
                for token in lexer.finditer(text, start)
                if not token[0].startswith(self.escape)
            ),
            None,
        )
        if not marker or marker[0] != terminator:
            raise ChatSyntaxError(
                f"Expected {terminator!r} at {marker.start() if marker else len(text)}."
            )
        return self.unescape(text[start : marker.start()]), marker.end()

    def _reads_as(self, text: str, turns: Sequence[Turn]) -> bool:
        try:
            return self.parse(text) == list(turns)
        except ChatSyntaxError:
            return False

    def _write(
        self, fields: list[str], escape_positions: list[list[int]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Wrap alternating roles and texts in their markers, inserting an escape at each of `escape_positions`."""
        parts, spans, length = [], [], 0
        delimiters = cycle(
            [(self.opening, self.separator), ("", self.closing + self.ending)]
        )
        for field, positions, (prefix, suffix) in zip(
            fields, escape_positions, delimiters
        ):
            escaped_field = self.escape.join(
                field[start:end] for start, end in pairwise([0, *positions, len(field)])
            )
            parts += [prefix, escaped_field, suffix]
            spans.append(
                (length + len(prefix), length + len(prefix) + len(escaped_field))
            )
            length = spans[-1][1] + len(suffix)
        return "".join(parts), spans

    def _with_conflicts(
        self, text: str, span: tuple[int, int], positions: list[int], lexer: re.Pattern
    ) -> list[int]:
        """Return a field's escape positions, extended with the start of each token the lexer matches in it."""
        (start, end), updated_positions = span, set(positions)
        escape_offsets = [
            start + pos + n_preceding for n_preceding, pos in enumerate(positions)
        ]
        for token in lexer.finditer(text, start):
            if token.start() >= end:
                break
            updated_positions.add(
                token.start() - start - bisect_left(escape_offsets, token.start())
            )
        return sorted(updated_positions)


def _consume_marker(text: str, pos: int, marker: str) -> int:
    if not text.startswith(marker, pos):
        raise ChatSyntaxError(f"Expected {marker!r} at {pos}.")
    return pos + len(marker)
