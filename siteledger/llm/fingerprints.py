"""Quartile digests: short locality-sensitive fingerprints for fuzzy text matching.

Every byte forms six triplets with two of the four preceding bytes. The triplets are hashed into 128 buckets, and
the digest records the quartile of each bucket's count (Oliver, Cheng and Chen, "TLSH: a locality sensitive
hash", 2013). The hash function differs from the paper's, so these digests are not compatible with TLSH digests.

A digest is 70 hexadecimal digits: a checksum byte, a byte for the logarithm of the length, a digit each for the
ratios of the first and second quartile to the third, and two bits per bucket.
"""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    conv,
    least,
    lit,
    shiftright,
    substring,
    when,
    zip_with,
)

from siteledger.functions import ColumnOrName, as_column
from siteledger.llm.batches import as_bytes, make_batch_udf, sanitize_text
from siteledger.llm.words import generate_hash_multipliers

BUCKET_BITS = 7
BUCKETS = 2**BUCKET_BITS
LENGTH_STEPS_PER_DOUBLING = 4

# Cost per step of difference in the header fields, with caps on the length cost and the total distance.
LENGTH_STEP_COST = 8
MAX_LENGTH_COST = 96
RATIO_STEP_COST = 4
MAX_DISTANCE = 400

# Each mask selects the last byte of a five-byte sliding window and two of the other four.
_TRIPLET_MASKS = np.array(
    [[255 << 32 | 255 << 8 * a | 255 << 8 * b] for a, b in combinations(range(4), 2)],
    np.uint64,
)
_TRIPLET_SALTS = generate_hash_multipliers(len(_TRIPLET_MASKS), "byte triplets")[
    :, None
]
_WINDOW_BATCH_SIZE = 2**13

_HEADER_DIGITS = 6
_LOW_BITS_MASK = 0x55555555


def fingerprint(text: ColumnOrName) -> Column:
    """Compute a deterministic digest of the full text, regardless of length. Null is treated as empty text.

    Texts under about 50 bytes leave most buckets empty, so their digests carry little information.
    """
    return make_batch_udf(_compute_digests, "string")(sanitize_text(text))


def difference(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 (only if equal) to `MAX_DISTANCE`, or null if either is null.

    Each bucket adds the absolute difference of its quartiles, or 6 if they are the lowest and the highest.
    """
    a, b = as_column(a), as_column(b)

    def field_distance(position: int, n_digits: int) -> Column:
        return F.abs(
            _parse_hex_field(a, position, n_digits)
            - _parse_hex_field(b, position, n_digits)
        )

    header_cost = (
        least(field_distance(1, 2), lit(1))
        + least(field_distance(3, 2) * LENGTH_STEP_COST, lit(MAX_LENGTH_COST))
        + (field_distance(5, 1) + field_distance(6, 1)) * RATIO_STEP_COST
    )
    total = aggregate(
        zip_with(_parse_digest_body(a), _parse_digest_body(b), _bucket_costs),
        header_cost,
        lambda acc, cost: acc + cost,
    )
    return when(a.isNotNull() & b.isNotNull(), least(total, lit(MAX_DISTANCE))).cast(
        "int"
    )


def fingerprint_similarity(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return a similarity score from 0 to 1 (equal digests). Unrelated texts in the same language score about 0.6."""
    return 1 - difference(a, b) / MAX_DISTANCE


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array(map(_compute_digest, as_bytes(texts)), pa.string())


def _compute_digest(text: bytes) -> str:
    counts = _bucket_counts(text)
    quartiles = np.sort(counts)[BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
    body = np.searchsorted(quartiles, counts).reshape(-1, 4) @ [64, 16, 4, 1]
    q1, q2, q3 = quartiles.tolist()
    ratios = 15 * q1 // max(q3, 1) << 4 | 15 * q2 // max(q3, 1)
    log_length = int(LENGTH_STEPS_PER_DOUBLING * math.log2(len(text) + 1))
    return bytes([zlib.crc32(text) & 255, log_length, ratios, *body.tolist()]).hex()


def _bucket_counts(text: bytes) -> np.ndarray:
    windows = np.ndarray(len(text), "<u8", bytes(4) + text + bytes(4), strides=(1,))
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text), _WINDOW_BATCH_SIZE):
        triplets = windows[start : start + _WINDOW_BATCH_SIZE].copy() & _TRIPLET_MASKS
        triplets *= _TRIPLET_SALTS
        triplets >>= 64 - BUCKET_BITS
        counts += np.bincount(triplets.view(np.int64).ravel(), minlength=BUCKETS)
    return counts


def _parse_hex_field(digest: Column, position: int, n_digits: int) -> Column:
    return conv(substring(digest, position, n_digits), 16, 10).cast("long")


def _parse_digest_body(digest: Column) -> Column:
    return array(
        *(
            _parse_hex_field(digest, _HEADER_DIGITS + 1 + start, 8)
            for start in range(0, BUCKETS // 2, 8)
        )
    )


def _bucket_costs(a: Column, b: Column) -> Column:
    """Compute the total cost of 16 buckets from their packed two-bit quartiles."""

    def extract_bit_plane(quartiles: Column, plane: int) -> Column:
        return shiftright(quartiles, plane).bitwiseAND(_LOW_BITS_MASK)

    low_diff, high_diff = (
        extract_bit_plane(a.bitwiseXOR(b), plane) for plane in (0, 1)
    )
    differs_by_two = high_diff.bitwiseAND(bitwise_not(low_diff))
    is_outer_quartile = bitwise_not(
        extract_bit_plane(a, 0).bitwiseXOR(extract_bit_plane(a, 1))
    )
    differs_by_three = low_diff.bitwiseAND(high_diff).bitwiseAND(is_outer_quartile)
    return (
        bit_count(low_diff)
        + 2 * bit_count(differs_by_two)
        + 5 * bit_count(differs_by_three)
    )
