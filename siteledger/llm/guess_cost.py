"""Estimate password strength in bits, as log2 of the number of guesses an informed attacker needs.

The value is split into segments: dictionary words, dates, repeats, keyboard walks and brute-force spans. Dynamic
programming finds the minimum-cost segmentation (based on Wheeler, "zxcvbn: low-budget password strength
estimation", 2016). Running time is near-linear in the length of the value.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain, groupby, pairwise
from math import inf, log2
from typing import NamedTuple

# Common passwords, followed by placeholder words used in examples, in approximate order of frequency.
COMMON_WORDS = """
    password admin welcome letmein iloveyou monkey dragon football baseball master shadow sunshine princess
    superman batman trustno login hello freedom whatever secret hunter summer winter spring autumn love michael
    charlie jordan jennifer computer internet starwars soccer flower root guest user pass test
    changeme change example sample dummy default placeholder redacted removed hidden required optional unknown
    undefined none null empty true false string value insert enter replace your here goes this the my me new old
    token key api access auth bearer client private public credential database server environment config
    incorrect invalid expired missing fake demo todo foo bar baz not real super very long strong secure random
""".split()

# Common leetspeak substitutions for letters.
LEET_SUBSTITUTIONS = {
    "@": "a",
    "4": "a",
    "3": "e",
    "1": "i",
    "!": "i",
    "0": "o",
    "$": "s",
    "5": "s",
    "7": "t",
}

# US keyboard rows, unshifted and shifted, padded so each key is adjacent to the same and previous column one row down.
KEYBOARD = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
SHIFTED_KEYBOARD = ("~!@#$%^&*()_+", " QWERTYUIOP{}|", ' ASDFGHJKL:"', " ZXCVBNM<>?")
ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

# Penalty for each segment after the first, to account for guessing its pattern type.
SEGMENT_PENALTY_BITS = log2(5)
YEAR_CARDINALITY = 200

_NORMALIZATION_TABLE = str.maketrans(
    {**dict(zip(string.ascii_uppercase, string.ascii_lowercase)), **LEET_SUBSTITUTIONS}
)
_KEY_POSITIONS = {
    key: (row, column)
    for layout in (KEYBOARD, SHIFTED_KEYBOARD)
    for row, keys in enumerate(layout)
    for column, key in enumerate(keys)
    if key != " "
}
_SHIFTED_KEYS = frozenset("".join(SHIFTED_KEYBOARD))
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation + " ",
)
_OTHER_ALPHABET_SIZE = 100

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_AND_MONTH = f"(?:{_DAY}[-/.]?{_MONTH}|{_MONTH}[-/.]?{_DAY})"
_DATE_PATTERNS = [
    (re.compile(f"(?=({pattern}))"), log2(cardinality))
    for pattern, cardinality in [
        (_YEAR, YEAR_CARDINALITY),
        (f"{_DAY_AND_MONTH}[-/.]?[0-9]{{2}}", 366 * 100),
        (
            f"{_DAY_AND_MONTH}[-/.]?{_YEAR}|{_YEAR}[-/.]?{_DAY_AND_MONTH}",
            366 * YEAR_CARDINALITY,
        ),
    ]
]


class Segment(NamedTuple):
    """A pattern match over `value[start:end]` and its guess cost in bits."""

    start: int
    end: int
    kind: str
    bits: float


class GuessCostEstimator:
    """Estimates guess cost for an attacker who tries the dictionary `words` in order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        normalized = dict.fromkeys(
            word.translate(_NORMALIZATION_TABLE) for word in words
        )
        self._ranks = {word: rank for rank, word in enumerate(normalized, start=1)}
        self._prefixes = {
            word[:length] for word in normalized for length in range(1, len(word) + 1)
        }
        self._unit_bits = lru_cache(maxsize=2**12)(self.bits)

    def bits(self, value: str) -> float:
        """Return the minimum segmentation cost in bits, or 0 for an empty value."""
        segments = self.cheapest_reading(value)
        return sum(segment.bits for segment in segments) + SEGMENT_PENALTY_BITS * max(
            len(segments) - 1, 0
        )

    def cheapest_reading(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the value, from left to right."""
        segments_by_end = defaultdict(list)
        for segment in self.patterns(value):
            segments_by_end[segment.end].append(segment)

        bits_per_char = brute_force_bits(value)
        costs = [-SEGMENT_PENALTY_BITS]
        last_segments = [None]
        brute_force_start = 0
        for end in range(1, len(value) + 1):
            # Brute force has a constant cost per character, so only the best start position needs tracking.
            if (
                costs[end - 1]
                < costs[brute_force_start]
                + (end - 1 - brute_force_start) * bits_per_char
            ):
                brute_force_start = end - 1
            brute_force = Segment(
                brute_force_start,
                end,
                "brute force",
                (end - brute_force_start) * bits_per_char,
            )
            best = min(
                [brute_force, *segments_by_end.pop(end, ())],
                key=lambda segment: costs[segment.start] + segment.bits,
            )
            costs.append(costs[best.start] + SEGMENT_PENALTY_BITS + best.bits)
            last_segments.append(best)

        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = segments[-1].start
        return segments[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Find all dictionary words, dates, repeats and keyboard walks in the value. Matches may overlap."""
        return chain(
            self._words(value),
            _find_dates(value),
            self._repeats(value),
            _find_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_NORMALIZATION_TABLE)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value) and (word := normalized[start:end]) in self._prefixes
            ):
                if word in self._ranks:
                    yield Segment(
                        start,
                        end,
                        "word",
                        log2(self._ranks[word])
                        + _substitution_bits(value[start:end], word),
                    )
                end += 1

    def _repeats(self, value: str) -> Iterator[Segment]:
        for start, end, period in find_maximal_repeats(value):
            n_repeats, remainder = divmod(end - start, period)
            for offset in sorted({start, start + remainder}):
                unit_bits = self._unit_bits(value[offset : offset + period])
                yield Segment(
                    offset,
                    offset + n_repeats * period,
                    "repeat",
                    unit_bits + log2(n_repeats),
                )


def find_maximal_repeats(value: str) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and shortest period of each maximal run of two or more consecutive copies of a substring.

    Every such run contains an index `i` that is a multiple of its period and has `value[i] == value[i + period]`. Only
    multiples of the period are checked, and each match is extended in both directions.
    """
    reversed_value = value[::-1]
    seen = set()
    longest = (0, 0, 1)
    for period in range(1, len(value) // 2 + 1):
        pos = 0
        while pos + period < len(value):
            start, end, longest_run_period = longest
            if period % longest_run_period or not start <= pos < end - period:
                start = end = pos
                if value[pos] == value[pos + period]:
                    start = pos - _match_length(
                        reversed_value, len(value) - pos - period, period
                    )
                    end = pos + period + _match_length(value, pos, period)
            if end - start >= 2 * period and (start, end) not in seen:
                seen.add((start, end))
                longest = max(
                    longest,
                    (start, end, period),
                    key=lambda repeat: repeat[1] - repeat[0],
                )
                yield start, end, period
            pos = max(pos + period, end // period * period)


def _match_length(value: str, start: int, shift: int) -> int:
    """Return the common prefix length of `value[start:]` and `value[start + shift:]`, using exponential search."""
    length, step = 0, 1
    while step:
        pos = start + length
        if pos + shift + step <= len(value) and value.startswith(
            value[pos : pos + step], pos + shift
        ):
            length, step = length + step, step * 2
        else:
            step //= 2
    return length


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the combined size of the alphabets the value uses."""
    chars = set(value)
    alphabet_size = sum(
        len(alphabet) for alphabet in _ALPHABETS if not chars.isdisjoint(alphabet)
    )
    return (
        log2(alphabet_size + _OTHER_ALPHABET_SIZE * bool(chars.difference(*_ALPHABETS)))
        if value
        else inf
    )


def _substitution_bits(original: str, word: str) -> int:
    """Return one bit per substituted character, or one bit in total for an all-uppercase word."""
    return (
        1 if original == word.upper() else sum(a != b for a, b in zip(original, word))
    )


def _find_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(*match.span(1), "date", bits)


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield each maximal walk over three or more adjacent keys, and each straight run within it."""
    steps = [_key_step(a, b) for a, b in pairwise(value)]
    for start, end in sorted(
        {
            *_find_run_spans(steps),
            *_find_run_spans([step is not None for step in steps]),
        }
    ):
        n_straight_runs = sum(1 for _ in groupby(steps[start:end]))
        n_shifted_runs = sum(
            is_shifted
            for is_shifted, _ in groupby(
                value[start : end + 1], _SHIFTED_KEYS.__contains__
            )
        )
        base_guesses = len(_KEY_POSITIONS) / 2 * (end - start)
        yield Segment(
            start,
            end + 1,
            "keyboard walk",
            log2(base_guesses)
            + n_straight_runs * log2(len(ADJACENT_KEY_OFFSETS))
            + n_shifted_runs,
        )


def _key_step(a: str, b: str) -> tuple[int, int] | None:
    if a not in _KEY_POSITIONS or b not in _KEY_POSITIONS:
        return None
    (row, column), (next_row, next_column) = _KEY_POSITIONS[a], _KEY_POSITIONS[b]
    step = (next_row - row, next_column - column)
    return step if step in ADJACENT_KEY_OFFSETS else None


def _find_run_spans(items: Sequence) -> Iterator[tuple[int, int]]:
    """Yield the span of each run of two or more equal items, skipping runs of None or False."""
    start = 0
    for item, run in groupby(items):
        end = start + sum(1 for _ in run)
        if item and end - start > 1:
            yield start, end
        start = end
