"""Select the top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, dense_rank, row_number

from siteledger.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, ranked from 1 in `rank_col`. `keep_ties` uses a dense rank.

    Spark plans this as a partial and a final window group limit. Each map task emits only its local top rows
    per key, so even a heavily skewed key shuffles no more data than any other. Unlike `min_by` over a
    struct, it also allows column pruning at the scan.
    """
    rank = (dense_rank() if keep_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key according to `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")
