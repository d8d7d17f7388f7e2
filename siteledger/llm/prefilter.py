"""A Bloom filter implemented as a broadcast table, so that most rows skip the shuffle in a selective join."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

KEYS_PER_WORD = 4

# Caps the broadcast size. Excess keys raise the false positive rate but never cause false negatives.
MOST_WORDS = 2**21


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in the materialized `keys_df` and rows whose key definitely is not."""
    key_hash = xxhash64(key)
    word_index = pmod(
        shiftright(key_hash, 18),
        min(math.ceil((keys_df.count() + 1) / KEYS_PER_WORD), MOST_WORDS),
    )
    mask = reduce(
        Column.bitwiseOR,
        (_bit_mask(shiftright(key_hash, shift)) for shift in (0, 6, 12)),
    )

    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    joined_df = df.withColumn("_word", word_index).join(
        broadcast(bloom_df), "_word", "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(might_match).drop("_word", "_bits"), joined_df.filter(
        ~might_match
    ).drop("_word", "_bits")


def _bit_mask(number: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
