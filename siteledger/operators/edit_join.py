"""Edit-distance self-join: match strings within two edits per block, without an all-pairs comparison of large blocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    greatest,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from siteledger.functions.text import deletion_variants
from siteledger.operators.skew import lookup_join, tiled_join
from siteledger.session import materialize, get_shuffle_partitions

MAX_EDIT_DISTANCE = 2

# Up to this block size, comparing all pairs is cheaper: a string has fewer candidates than it would have signatures.
BRUTE_FORCE_THRESHOLD = 16

# A string of length n has about n^2 / 2 deletion variants, so longer strings use segment signatures instead.
MAX_VARIANT_TEXT_LENGTH = 40


def find_edit_distance_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str, id_col: str
) -> DataFrame:
    """Return ID pairs, lower ID first, that share `blocking_keys` and whose strings are within `MAX_EDIT_DISTANCE`.

    The result is exact: matching strings always share a signature, and every candidate pair is verified.
    """
    block_sizes = df.groupBy(*blocking_keys).count().filter(col("count") > 1)
    blocked_df = lookup_join(
        df.select(*blocking_keys, text_col, id_col),
        block_sizes,
        blocking_keys,
        "inner",
        spread_by=[id_col],
    )
    blocked_df = materialize(blocked_df.repartition(get_shuffle_partitions(df), id_col))
    length = F.length(text_col)
    large_block_signatures = concat(
        when(
            length <= MAX_VARIANT_TEXT_LENGTH + MAX_EDIT_DISTANCE,
            _deletion_variants(text_col),
        ).otherwise(array()),
        when(length > MAX_VARIANT_TEXT_LENGTH, _segment_signatures(text_col)).otherwise(
            array()
        ),
    )
    signatures = when(
        col("count") > BRUTE_FORCE_THRESHOLD, array_distinct(large_block_signatures)
    ).otherwise(lit([""]))
    left = blocked_df.withColumn("_signature", explode(signatures))
    left = left.select(
        xxhash64("_signature").alias("_signature"), *blocking_keys, text_col, id_col
    )
    right = left.withColumnsRenamed({text_col: "_other_text", id_col: "_other"})
    is_match = (col(id_col) < col("_other")) & (
        levenshtein(text_col, "_other_text", MAX_EDIT_DISTANCE) >= 0
    )
    return (
        tiled_join(left, right, ["_signature", *blocking_keys])
        .filter(is_match)
        .select(id_col, "_other")
        .distinct()
    )


def _deletion_variants(text_col: str) -> Column:
    """Return all variants with up to two characters deleted. Strings within two edits share at least one variant."""

    def delete_at_most_one_char(variant: Column) -> Column:
        return array_append(deletion_variants(variant, 1), variant)

    return flatten(
        transform(delete_at_most_one_char(col(text_col)), delete_at_most_one_char)
    )


def _segment_signatures(text_col: str) -> Column:
    """Return segment signatures. In a match, one of the shorter string's three segments occurs in both, possibly shifted."""
    length = F.length(text_col)
    num_segments = MAX_EDIT_DISTANCE + 1
    num_shifts = 2 * MAX_EDIT_DISTANCE + 1

    def signatures_for_length(shorter_length: Column) -> Column:
        segment_length = floor(shorter_length / num_segments)

        def build_signature(index: Column) -> Column:
            segment_idx = floor(index / num_shifts)
            shift = index % num_shifts - MAX_EDIT_DISTANCE
            start = greatest(segment_idx * segment_length + shift, lit(0)) + 1
            return concat_ws(
                ":",
                shorter_length,
                segment_idx,
                substr(text_col, start, segment_length),
            )

        return transform(
            sequence(lit(0), lit(num_segments * num_shifts - 1)), build_signature
        )

    return flatten(
        transform(sequence(length - MAX_EDIT_DISTANCE, length), signatures_for_length)
    )
