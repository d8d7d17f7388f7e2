"""Equi-joins that keep partitions balanced when join keys are skewed.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and it detects skew
from input bytes rather than output rows per key. These joins count the rows per key and salt the hot keys.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from siteledger.session import run_concurrently, get_shuffle_partitions

# Caps the list of hot keys, which is collected and broadcast. Any key beyond the cap is joined
# unsalted and accounts for less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

ROWS_PER_SLICE = 50_000
ROWS_PER_TILE_SIDE = 200

_FORCE_SPLIT_BYTES = 2**23

_SALT_COLUMNS = ("_left_slice", "_right_slice")


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate, based on the input files. It assumes that filters and aggregations drop no rows."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether the estimated size of `frame` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(frame)
        <= frame.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_small_input(
    df: DataFrame, partition_col: str, bytes_per_core: int = 2**19
) -> DataFrame:
    """Repartition an input too small for Spark to split but large enough to parallelize. Larger inputs are unchanged."""
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(
        size_bytes // bytes_per_core, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, partition_col)
        if num_partitions > 1 and size_bytes < _FORCE_SPLIT_BYTES
        else df
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` with one or a few rows per key. Use a broadcast join if it fits, else a salted join."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, how, spread_by)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` of any size, salting hot keys. `how` is inner, left, left_semi or left_anti.

    Each hot key's rows are hashed into salt buckets by `spread_by` (all columns by default), and its lookup rows are
    replicated to every bucket. Keys are counted first, so `rows` should be materialized or cheap to recompute.
    """
    salt_buckets = (
        {}
        if rows.isStreaming
        else _compute_hot_key_salt_buckets(rows, on, ROWS_PER_SLICE)
    )
    rows, lookup, join_keys = _add_salt_columns(
        rows, lookup, on, salt_buckets, {}, spread_by
    )
    return rows.join(lookup, join_keys, how).drop(*_SALT_COLUMNS)


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    on: Sequence[str],
    count: str,
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `rows` back to their materialized `aggregates`, where `count` names the column with each group's row count.

    Hot keys are detected from those counts, so `rows` is read only once.
    """
    if fits_broadcast(aggregates):
        return rows.join(broadcast(aggregates), list(on), how)
    salt_buckets = _salt_buckets_from_counts(
        aggregates.select(xxhash64(*on), col(count).alias("count")), ROWS_PER_SLICE
    )
    rows, aggregates, join_keys = _add_salt_columns(
        rows, aggregates, on, salt_buckets, {}, spread_by
    )
    return rows.join(aggregates, join_keys, how).drop(*_SALT_COLUMNS)


def split_into_tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_side: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Split keys that are skewed on either side into tiles of about `rows_per_side` rows from each side.

    Returns both sides and the tile key columns. Each left/right pair with the same key occurs in exactly one tile.
    Both inputs are read twice, so materialize them if they are expensive to compute.
    """
    return _add_salt_columns(
        left, right, on, *_compute_join_salt_buckets(left, right, on, rows_per_side)
    )


def find_skewed_rows(frame: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return the rows of keys whose row count exceeds the `tiled_join` tile size, or None if there are no such keys."""
    salt_buckets = _compute_hot_key_salt_buckets(frame, on, ROWS_PER_TILE_SIDE)
    return frame.filter(_is_hot_key(on, salt_buckets)) if salt_buckets else None


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that distributes its output evenly across tasks, regardless of key skew."""
    return _join_tiles(*split_into_tiles(left, right, on, ROWS_PER_TILE_SIDE)).drop(
        *_SALT_COLUMNS
    )


def join_non_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, list[str], tuple[DataFrame, DataFrame] | None]:
    """Perform a `tiled_join`, excluding keys that are skewed on both sides.

    Returns the joined rows, the tile key columns, and the excluded rows from each side, if any.
    """
    left_buckets, right_buckets = _compute_join_salt_buckets(
        left, right, on, ROWS_PER_TILE_SIDE
    )
    skewed_rows = None
    if left_buckets.keys() & right_buckets.keys():
        is_skewed = _is_hot_key(on, left_buckets) & _is_hot_key(on, right_buckets)
        skewed_rows = left.filter(is_skewed), right.filter(is_skewed)
        left = left.filter(~is_skewed)
        right = right.filter(~is_skewed)
    left, right, tile_keys = _add_salt_columns(
        left, right, on, left_buckets, right_buckets
    )
    return _join_tiles(left, right, tile_keys), tile_keys, skewed_rows


def _join_tiles(left: DataFrame, right: DataFrame, tile_keys: list[str]) -> DataFrame:
    num_partitions = get_shuffle_partitions(left)
    return left.repartition(num_partitions, *tile_keys).join(
        right.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
    )


def _compute_join_salt_buckets(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_slice: int
) -> list[dict[int, int]]:
    count_jobs = (
        partial(_compute_hot_key_salt_buckets, side, on, rows_per_slice)
        for side in (left, right)
    )
    return run_concurrently(left.sparkSession, *count_jobs)


def _compute_hot_key_salt_buckets(
    frame: DataFrame, on: Sequence[str], rows_per_slice: int
) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets. Keys with colliding hashes are salted identically."""
    return _salt_buckets_from_counts(
        frame.groupBy(xxhash64(*on)).count(), rows_per_slice
    )


def _salt_buckets_from_counts(counts: DataFrame, rows_per_slice: int) -> dict[int, int]:
    hot_key_counts = (
        counts.filter(col("count") > rows_per_slice)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {
        key_hash: math.ceil(row_count / rows_per_slice)
        for key_hash, row_count in hot_key_counts
    }


def _is_hot_key(on: Sequence[str], salt_buckets: dict[int, int]) -> Column:
    """Return a predicate matching hot keys. At `MAX_HOT_KEYS` the list may be truncated, so every key is treated as hot."""
    return (
        xxhash64(*on).isin(*salt_buckets)
        if len(salt_buckets) < MAX_HOT_KEYS
        else lit(True)
    )


def _add_salt_columns(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_buckets: dict[int, int],
    right_buckets: dict[int, int],
    spread_left_by: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    hot_keys = sorted(left_buckets | right_buckets)
    if not hot_keys:
        return left, right, list(on)
    bucket_counts = {
        "_hot_key": hot_keys,
        "_left_slices": [left_buckets.get(key, 1) for key in hot_keys],
        "_right_slices": [right_buckets.get(key, 1) for key in hot_keys],
    }
    hot_keys_df = broadcast(left.sparkSession.createDataFrame(pa.table(bucket_counts)))

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str, spread_by: Sequence[str]
    ) -> DataFrame:
        num_buckets, other_num_buckets = (
            coalesce(f"{name}s", lit(1)) for name in (salt_col, other_salt_col)
        )
        return (
            df.withColumn("_hot_key", xxhash64(*on))
            .join(hot_keys_df, "_hot_key", "left")
            .select(
                *df.columns,
                pmod(xxhash64(*spread_by), num_buckets).alias(salt_col),
                explode(sequence(lit(0), other_num_buckets - 1)).alias(other_salt_col),
            )
        )

    return (
        salt_and_replicate(left, *_SALT_COLUMNS, spread_left_by or left.columns),
        salt_and_replicate(right, *reversed(_SALT_COLUMNS), right.columns),
        [*on, *_SALT_COLUMNS],
    )
