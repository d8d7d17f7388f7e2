"""Ranks, running totals, nearest neighbours and medians for groups that are too large for one task.

A window function processes a whole group in one task. These operators range-partition the rows instead, compute
totals within each partition, then add the totals of the preceding partitions as an offset. Keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from siteledger.functions import ColumnOrName
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize, materialize_sized


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group. `order_by` must have no ties."""
    return with_running_total(df, keys, order_by, lit(1), output_col)


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amount: ColumnOrName,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the cumulative sum of `amount` within each group, including the current row."""
    return with_running_totals(df, keys, order_by, {output_col: amount})


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Add a running total for each entry in `amounts`, keyed by output column name, using a single sort.

    With empty `keys`, Spark warns about an unpartitioned window. That window holds only one row per partition.
    """
    # Range boundaries are sampled, so materialize to ensure both downstream branches see the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    offsets = (
        partitioned_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_slice",
            when(count("*").over(preceding_window) > 0, preceding_totals).alias(
                "_carried"
            )
        )
        .filter(isnotnull("_carried"))
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = (
        (
            coalesce(col("_carried")[name], lit(0)) + F.sum(amount).over(running_window)
        ).alias(name)
        for name, amount in amounts.items()
    )
    return partitioned_df.join(broadcast(offsets), [*keys, "_slice"], "left").select(
        *df.columns, *totals
    )


def join_nearest_neighbours(
    df: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    value_col: str,
    spread_by: Sequence[str],
    k: int = 1,
) -> DataFrame:
    """Join each row to the `k` nearest points in its group at or below its `value_col`, and the `k` nearest above.

    Point columns are returned in the `neighbour` struct. Rows and points are sorted together and joined on point rank,
    which avoids a cross join within each group. `spread_by` distinguishes rows that share a value.
    """
    combined_df = points.select(
        *keys, value_col, struct("*").alias("neighbour")
    ).unionByName(
        df.select(
            *keys,
            value_col,
            struct("*").alias("_row"),
            xxhash64(*spread_by).alias("_spread")
        ),
        allowMissingColumns=True,
    )
    is_point = isnotnull("neighbour")
    order_by = [value_col, "_spread", xxhash64("neighbour")]
    ranked_df = materialize_sized(
        with_running_total(combined_df, keys, order_by, is_point.cast("int"), "_rank")
    )
    neighbour_rank = explode(sequence(col("_rank") - k + 1, col("_rank") + k)).alias(
        "_rank"
    )
    queries = ranked_df.filter(~is_point).select("_row.*", neighbour_rank)
    ranked_points = ranked_df.filter(is_point)
    joined_df = lookup_join(
        queries,
        ranked_points.select(*keys, "_rank", "neighbour"),
        [*keys, "_rank"],
        "inner",
        spread_by,
    )
    return joined_df.drop("_rank")


def weighted_median(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Return the exact `median` and total weight of each group, using `weight_col` as a frequency weight.

    For an even number of values, the median is the mean of the middle two.
    """
    totals = df.groupBy(*keys).agg(F.sum(weight_col).alias("_total"))
    cumulative_df = lookup_join(
        with_running_total(df, keys, [value_col], weight_col, "_through"),
        totals,
        keys,
        "inner",
    )

    def value_at(position: Column) -> Column:
        covers_position = position.between(
            col("_through") - col(weight_col) + 1, col("_through")
        )
        return F.max(when(covers_position, col(value_col)))

    midpoint = (col("_total") + 1) / 2
    median = (value_at(floor(midpoint)) + value_at(ceil(midpoint))) / 2
    return cumulative_df.groupBy(*keys).agg(
        median.alias("median"), F.sum(weight_col).alias(weight_col)
    )
