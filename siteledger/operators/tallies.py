"""Frequency tables and crosstabs. Null values are excluded, and missing combinations count as 0."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc

from siteledger.functions import ColumnOrName, as_column
from siteledger.operators.ordering import with_row_number


def value_counts(
    df: DataFrame, fields: Mapping[str, ColumnOrName], group_by: Sequence[str] = ()
) -> DataFrame:
    """Count values of several fields in one pass, returning `group_by`, `field`, `value` (as a string) and `count`."""
    value_cols = [
        as_column(value).cast("string").alias(name) for name, value in fields.items()
    ]
    unpivoted = df.select(*group_by, *value_cols).unpivot(
        list(group_by), list(fields), "field", "value"
    )
    return (
        unpivoted.dropna(subset=["value"]).groupBy(*group_by, "field", "value").count()
    )


def rank_by_frequency(counts: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Add `frequency_rank` to the output of `value_counts`, ranking by descending count, then by value."""
    ranked = with_row_number(
        counts, [*group_by, "field"], [desc("count"), "value"], "frequency_rank"
    )
    return ranked.withColumn("frequency_rank", col("frequency_rank").cast("int"))


def crosstab(
    df: DataFrame,
    group_by: Sequence[str],
    pivot_col: str,
    aliases: Mapping[str, str],
    other: str | None = None,
) -> DataFrame:
    """Count `pivot_col` values per group. `aliases` maps values to output columns; column `other` counts the rest."""
    value = col(pivot_col)
    counts = [
        count_if(value == pivot_value).alias(name)
        for pivot_value, name in aliases.items()
    ]
    if other:
        counts.append(count_if(~value.isin(*aliases)).alias(other))
    return df.dropna(subset=[*group_by, pivot_col]).groupBy(*group_by).agg(*counts)
