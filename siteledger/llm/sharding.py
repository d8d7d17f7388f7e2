"""Minimax contiguous sharding: partition ordered groups of rows to minimize the size of the largest shard.

Spark sorts the rows and computes their cumulative size; each group's end offset is a candidate shard boundary. Binary
search finds the minimum feasible capacity, checking each capacity greedily by filling every shard with as many groups
as fit. A check only needs the offsets next to its boundaries, so it runs on a coarse histogram of the offsets, which
Spark refines around the boundaries until they are all actual group ends. Rows are only processed by DataFrame
functions.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    octet_length,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from siteledger.functions import ColumnOrName, as_column
from siteledger.llm.ranges import range_index
from siteledger.operators.ordering import with_running_totals
from siteledger.session import materialize_sized

# Intervals with up to this many offsets are collected in full; larger ones are split into at most 2 ** 8 + 1 parts.
ENDS_PER_FETCH = 1024
_SPLIT_BITS = 8


class _Interval(NamedTuple):
    """A histogram bin: all `ends` group end offsets, from `first` to `last`, that share the same `offset >> shift`."""

    first: int
    last: int
    ends: int
    shift: int


def text_size(text: ColumnOrName) -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 for null) plus one separator byte."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def text_group_key(text: ColumnOrName) -> Column:
    """Return a hash key that co-locates identical texts and orders others pseudo-randomly. Null is treated as empty."""
    return unhex(sha2(coalesce(as_column(text), lit("")), 256))


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: ColumnOrName,
    group: ColumnOrName,
    order_by: ColumnOrName = "doc_id",
) -> DataFrame:
    """Add `shard`, from 0 to `num_shards` - 1, and `slot`, the zero-based row number within the shard.

    Rows are sorted by `group` and then `order_by`, nulls first, and groups are never split. A group that exceeds the
    capacity gets its own shard, so that the other shards stay balanced. With fewer groups than shards, the trailing
    shards are empty. Sizes that are null or below 1 count as 1, and duplicate rows each get a slot. Existing `shard`
    and `slot` columns are replaced, and all others are preserved. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    sized_df = df.select(
        struct("*"), group, order_by, greatest(as_column(size).cast("long"), lit(1))
    )
    materialized_df = materialize_sized(sized_df.toDF("row", "group", "within", "size"))
    ordered_df = materialize_sized(
        with_running_totals(
            materialized_df, [], ["group", "within"], {"end": "size", "number": lit(1)}
        )
    )
    group_ends_df = materialize_sized(
        ordered_df.groupBy("group").agg(F.max("end").alias("end")).select("end")
    )

    sharded_df = ordered_df.withColumn(
        "shard", range_index("end", minimax_cuts(group_ends_df, num_shards))
    )
    shard_starts_df = sharded_df.groupBy("shard").agg(
        F.min("number").alias("first_number")
    )
    passthrough_cols = (
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    )
    slot = col("number") - col("first_number")
    return sharded_df.join(broadcast(shard_starts_df), "shard").select(
        *passthrough_cols, "shard", slot.alias("slot")
    )


def minimax_cuts(group_ends_df: DataFrame, num_shards: int) -> list[int]:
    """Return each shard's upper bound as a value of `end`, the cumulative size after each group."""
    first_end, total, num_ends = group_ends_df.agg(
        F.min("end"), F.max("end"), count("end")
    ).first()
    if not num_ends:
        return []
    histogram = [
        _Interval(0, 0, 1, 0),
        _Interval(first_end, total, num_ends, total.bit_length()),
    ]
    while True:
        capacity = bisect_left(
            range(total + 1),
            total,
            key=lambda size: _greedy_cuts(histogram, size, num_shards)[-1],
        )
        bounds = _greedy_cuts(histogram, capacity, num_shards)
        # The capacity is proven minimal once it is feasible and capacity - 1 is not, using only actual group ends.
        bounds_to_check = bounds + _greedy_cuts(
            histogram, max(capacity - 1, 0), num_shards
        )
        unresolved = {
            interval
            for bound in bounds_to_check
            if (interval := _find_interval(histogram, bound)).first
            < bound
            < interval.last
        }
        if not unresolved:
            return bounds
        histogram = sorted(
            set(histogram) - unresolved | _refine_intervals(group_ends_df, unresolved)
        )


def _find_interval(histogram: list[_Interval], position: int) -> _Interval:
    return histogram[bisect_left(histogram, position, key=attrgetter("last"))]


def _greedy_cuts(
    histogram: list[_Interval], capacity: int, num_shards: int
) -> list[int]:
    """Fill up to `num_shards` shards with at least one group each, assuming intervals can be split at any offset."""
    bounds, position = [], 0
    while len(bounds) < num_shards and position < histogram[-1].last:
        last_reachable = histogram[
            bisect_right(histogram, position + capacity, key=attrgetter("first")) - 1
        ]
        next_end = max(position + 1, _find_interval(histogram, position + 1).first)
        position = max(next_end, min(position + capacity, last_reachable.last))
        bounds.append(position)
    return bounds


def _refine_intervals(
    group_ends_df: DataFrame, intervals: set[_Interval]
) -> set[_Interval]:
    """Split the intervals into finer ones in a single pass over the group end offsets."""
    prefixes_by_shift = defaultdict(list)
    for first, last, num_ends, shift in intervals:
        split_bits = min(_SPLIT_BITS, (num_ends // ENDS_PER_FETCH).bit_length() + 1)
        new_shift = (
            max(0, (last - first).bit_length() - split_bits)
            if num_ends > ENDS_PER_FETCH
            else 0
        )
        prefixes_by_shift[shift, new_shift].append(first >> shift)
    shift_exprs = (
        when(shiftright("end", shift).isin(prefixes), new_shift)
        for (shift, new_shift), prefixes in prefixes_by_shift.items()
    )
    refined_df = (
        group_ends_df.withColumn("shift", coalesce(*shift_exprs))
        .filter(isnotnull("shift"))
        .groupBy("shift", call_function("shiftright", col("end"), col("shift")))
        .agg(
            F.min("end").alias("first"),
            F.max("end").alias("last"),
            count("end").alias("ends"),
        )
    )
    return {_Interval(*row) for row in refined_df.select(*_Interval._fields).collect()}
