"""Point-in-interval join: match each day to the top N covering periods of its group, even for skewed groups.

Large groups are joined through a segment tree over the days. Each period is split into dyadic intervals of 1, 2, 4, ...
days, with at most two per length. Only the top N periods of each tree node are kept, and each day looks up the
one node per level that contains it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    datediff,
    explode,
    flatten,
    floor,
    isnotnull,
    lit,
    shiftright,
    struct,
    transform,
    when,
)

from siteledger.functions import ColumnOrName
from siteledger.functions.dates import VALID_DATE_RANGE
from siteledger.operators.picks import top_n_per_key
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize_sized

# Groups with up to this many periods are joined directly, without the segment tree.
SMALL_GROUP_MAX_PERIODS = 32

_TREE_HEIGHT = (VALID_DATE_RANGE[1] - VALID_DATE_RANGE[0]).days.bit_length()


def join_covering_periods(
    df: DataFrame,
    periods: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
) -> DataFrame:
    """Join each row to a bounded number of periods in its group that cover its `day`, each as a `period` struct.

    The matches include the first `n` by `order_by`. A period spans `since` (inclusive) to `until` (exclusive), and a
    null bound is open-ended. All days must be within `VALID_DATE_RANGE`. Both inputs are read several times.
    """
    large_groups = materialize_sized(
        periods.groupBy(*keys).count().filter(col("count") > SMALL_GROUP_MAX_PERIODS)
    )
    is_large_group = isnotnull("count")
    root = array(lit(1))
    start = _leaf_index("since", otherwise=2**_TREE_HEIGHT)
    end = _leaf_index("until", otherwise=2 ** (_TREE_HEIGHT + 1))

    flagged = lookup_join(
        periods.withColumn("period", struct("*")), large_groups, keys
    ).filter(start < end)
    flagged = flagged.withColumns({"_start": start, "_end": end})
    exploded = flagged.filter(is_large_group).withColumn(
        "_run", explode(_dyadic_intervals(col("_start"), col("_end")))
    )
    top_periods = top_n_per_key(exploded, [*keys, "_run"], order_by, n, "_place").drop(
        "_place"
    )
    candidates = top_periods.unionByName(
        flagged.filter(~is_large_group).withColumn("_run", explode(root))
    )
    candidates = materialize_sized(
        candidates.select(*keys, "_run", "_start", "_end", "period")
    )

    leaf = _leaf_index("day", otherwise=0)
    nodes = when(
        is_large_group,
        array(*(shiftright(leaf, level) for level in range(_TREE_HEIGHT + 1))),
    ).otherwise(root)
    probes = lookup_join(df, large_groups, keys).withColumn("_run", explode(nodes))
    joined = lookup_join(probes, candidates, [*keys, "_run"], "inner")
    return joined.filter((col("_start") <= leaf) & (leaf < col("_end"))).select(
        *df.columns, "period"
    )


def _leaf_index(date_col: str, otherwise: int) -> Column:
    """Return a date's leaf index in the segment tree. The root is 1, and node n has children 2n and 2n + 1."""
    return coalesce(
        datediff(date_col, lit(VALID_DATE_RANGE[0])) + 2**_TREE_HEIGHT, lit(otherwise)
    )


def _dyadic_intervals(start: Column, end: Column) -> Column:
    """Return the minimal set of tree nodes that exactly covers the leaf range [`start`, `end`)."""

    def get_boundary_nodes(length: Column) -> Column:
        left = ceil(start / length).cast("int")
        right = floor(end / length).cast("int")
        is_nonempty = left < right
        return array(
            when(is_nonempty & (left % 2 == 1), left),
            when(is_nonempty & (right % 2 == 1), right - 1),
        )

    return array_compact(
        flatten(
            transform(
                lit([2**level for level in range(_TREE_HEIGHT + 1)]), get_boundary_nodes
            )
        )
    )
