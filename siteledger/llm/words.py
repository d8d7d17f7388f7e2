"""Hash words and word n-grams. Words are delimited by ASCII whitespace."""

from functools import partial

import numpy as np
import xxhash


def hash_words(text: bytes) -> np.ndarray:
    """Return a 64-bit hash for each word of a UTF-8 text."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def generate_hash_multipliers(count: int, salt: str) -> np.ndarray:
    """Generate deterministic, pseudorandom odd 64-bit integers. Different salts give independent sequences."""
    return np.fromiter(
        map(partial(xxhash.xxh64_intdigest, salt.encode()), range(count)), np.uint64
    ) | np.uint64(1)


def hash_ngrams(word_hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Hash each n-gram of `len(multipliers)` words, using multipliers from `generate_hash_multipliers`."""
    if len(word_hashes) < len(multipliers):
        return word_hashes[:0]
    return np.correlate(word_hashes, multipliers)
