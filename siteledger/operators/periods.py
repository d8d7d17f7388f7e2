"""Count and merge overlapping periods with a sweep line over their boundaries instead of a self-join.

Periods are half-open intervals [start, end), and a null end means open-ended. Boundaries are aggregated by day
first, so each key's window holds at most one row per calendar day, regardless of how many periods it has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lit,
    make_date,
    posexplode,
    when,
)

from siteledger.functions import ColumnOrName
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize


def count_period_boundaries(
    periods: DataFrame, keys: Sequence[str], start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Count the periods that start (`starts`) and end (`ends`) for each key and boundary `at`."""
    boundaries = periods.select(
        *keys, posexplode(array(start, end)).alias("_is_end", "at")
    )
    return (
        boundaries.dropna(subset=["at"])
        .groupBy(*keys, "at")
        .agg(
            count_if(col("_is_end") == 0).alias("starts"),
            F.sum("_is_end").alias("ends"),
        )
    )


def count_overlaps(
    periods: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Add `overlapping`, the number of other periods with the same key that overlap each one. Periods must be non-empty.

    The count is the number of periods that start before this one ends, minus those that have ended by its start.
    """
    periods = materialize(periods)
    # Replace null ends with a sentinel date that sorts after all other boundaries.
    max_date = make_date(lit(9999), lit(12), lit(31))
    bounded_df = periods.withColumns(
        {"_start": col(start), "_end": coalesce(end, max_date)}
    )
    running_window = Window.partitionBy(*keys).orderBy("at")
    timeline = materialize(
        count_period_boundaries(bounded_df, keys, "_start", "_end").select(
            *keys,
            "at",
            (F.sum("starts").over(running_window) - col("starts")).alias(
                "_started_before"
            ),
            F.sum("ends").over(running_window).alias("_ended_by"),
        )
    )
    for boundary_col, count_col in (
        ("_start", "_ended_by"),
        ("_end", "_started_before"),
    ):
        counts = timeline.select(*keys, col("at").alias(boundary_col), count_col)
        bounded_df = lookup_join(bounded_df, counts, [*keys, boundary_col], "inner")
    return bounded_df.select(
        *periods.columns,
        (col("_started_before") - col("_ended_by") - 1).alias("overlapping"),
    )


def merge_periods(
    periods: DataFrame, keys: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into continuous spells. Periods must be non-empty.

    Returns `spell_start`, `spell_end` (null if open-ended), the number of `periods`, the `peak` number of
    concurrent periods, and the `gap_days` since the key's previous spell.
    """
    running_window = Window.partitionBy(*keys).orderBy("at")
    net_change = col("starts") - col("ends")
    is_spell_start = col("_running") == net_change
    return (
        count_period_boundaries(periods, keys, start, end)
        .withColumns(
            {
                "_running": F.sum(net_change).over(running_window),
                "_previous": lag("at").over(running_window),
            }
        )
        .withColumn(
            "spell_start", F.max(when(is_spell_start, col("at"))).over(running_window)
        )
        .groupBy(*keys, "spell_start")
        .agg(
            F.max(when(col("_running") == 0, col("at"))).alias("spell_end"),
            F.sum("starts").alias("periods"),
            F.max("_running").alias("peak"),
            F.max(when(is_spell_start, datediff("at", "_previous"))).alias("gap_days"),
        )
    )
