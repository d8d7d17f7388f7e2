"""Text quality heuristics. Each is a weak labelling function that votes `GOOD`, `BAD` or `ABSTAIN`."""

import re
import string
from collections import Counter
from collections.abc import Callable
from itertools import pairwise
from operator import eq

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for as with was on be by at this are from or an not
    der die das und den dem des von zu mit sich auf für ist im nicht ein eine als auch
    le la les de du et un une en que qui dans pour par sur est pas au ce il
    el los las y del se por con no una su para al lo es como
    """.encode().split())

_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_PLAIN_WORD = re.compile(rb"""["'(]?(Aa|A|a)([-'](Aa|a))*["')]?[.,;:!?]?""")
_SYMBOLS = re.compile(rb"[^Aa0]+|.*[^Aa0.\"')]{2}.*")
_SENTENCE_END = re.compile(rb""".*[Aa0]["')]?[.!?]["')]?""")


def word_shapes(text: bytes) -> bytes:
    """Collapse each run of uppercase letters to `A`, of other letters to `a` and of digits to `0`."""
    char_classes = np.frombuffer(text.translate(_CHAR_CLASS_TABLE), np.uint8)
    keep_mask = (
        (char_classes != ord("a"))
        & (char_classes != ord("A"))
        & (char_classes != ord("0"))
    )
    keep_mask[1:] |= char_classes[1:] != char_classes[:-1]
    keep_mask[:1] = True
    return char_classes[keep_mask].tobytes()


class Profile:
    """Input to the heuristics: the UTF-8 `text`, its lowercased `words` and the counts of their `shapes`."""

    def __init__(self, text: bytes) -> None:
        self.text = text
        self.words = text.lower().split()
        self.shapes = Counter(word_shapes(text).split())

    def share_shaped(self, pattern: re.Pattern) -> float:
        """Return the fraction of words whose shape matches `pattern`."""
        return sum(
            count for shape, count in self.shapes.items() if pattern.fullmatch(shape)
        ) / len(self.words)


Heuristic = Callable[[Profile], int]


def _vote(is_good: bool = False, is_bad: bool = False) -> int:
    return BAD if is_bad else GOOD if is_good else ABSTAIN


def plain_words(profile: Profile) -> int:
    """Vote on the ratio of alphabetic words with at most one trailing punctuation mark, which is high in prose."""
    ratio = profile.share_shaped(_PLAIN_WORD)
    return _vote(ratio >= 0.85, ratio < 0.6)


def symbols(profile: Profile) -> int:
    """Vote `BAD` on symbol-heavy text, such as markup, tables and spam."""
    return _vote(is_bad=profile.share_shaped(_SYMBOLS) > 0.25)


def shouting(profile: Profile) -> int:
    """Vote `BAD` on mostly uppercase text."""
    char_classes = profile.text.translate(_CHAR_CLASS_TABLE)
    return _vote(is_bad=char_classes.count(b"A") > max(char_classes.count(b"a"), 10))


def function_words(profile: Profile) -> int:
    """Vote on the stop word ratio to separate prose from keyword lists. Mostly non-ASCII text is not penalized."""
    ratio = sum(map(STOP_WORDS.__contains__, profile.words)) / len(profile.words)
    lacks_stop_words = ratio < 0.08 and len(profile.words) >= 20
    return _vote(
        ratio >= 0.15,
        lacks_stop_words and np.mean(np.frombuffer(profile.text, np.uint8) < 128) > 0.5,
    )


def variety(profile: Profile) -> int:
    """Vote on the ratio of distinct word bigrams, since prose rarely repeats them."""
    if len(profile.words) < 8:
        return ABSTAIN
    ratio = len(set(pairwise(profile.words))) / (len(profile.words) - 1)
    return _vote(ratio > 0.8, ratio < 0.3)


def stutter(profile: Profile) -> int:
    """Vote `BAD` on filler text that repeats a word in consecutive or alternating positions."""
    num_repeats = sum(map(eq, profile.words, profile.words[2:]))
    return _vote(is_bad=num_repeats > max(0.3 * len(profile.words), 1))


def sentences(profile: Profile) -> int:
    """Vote on the ratio of words that end a sentence."""
    ratio = profile.share_shaped(_SENTENCE_END)
    return _vote(ratio >= 1 / 30, ratio < 1 / 100 and len(profile.words) >= 40)


HEURISTICS = (
    plain_words,
    symbols,
    shouting,
    function_words,
    variety,
    stutter,
    sentences,
)
