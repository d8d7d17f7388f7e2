"""Helpers for derived columns that are expensive to compute."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, stack


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent predicate pushdown of later filters on them.

    Catalyst pushes a filter below a projection by inlining the projected expression once per reference. It does
    not do so for generator output, so the columns are passed through a single-row generator.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).select(
        *passthrough_cols, stack(lit(1), *columns).alias(*columns)
    )
