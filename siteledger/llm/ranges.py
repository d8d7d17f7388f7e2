"""Range partitioning by id, with roughly equal row counts per range.

`repartitionByRange` recomputes full rows in order to sample them. These bounds are computed from the id column only,
so texts are read and tokenized just once.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    element_at,
    lit,
    percentile_approx,
    split,
    try_element_at,
    when,
)

from siteledger.functions import ColumnOrName, as_column


def range_bounds(df: DataFrame, column: ColumnOrName, num_ranges: int) -> list[int]:
    """Return up to `num_ranges` - 1 ascending ids that split the rows into roughly equal ranges.

    Each is an inclusive upper bound. A skewed id whose rows would fill several ranges appears once for each range.
    """
    if num_ranges < 2:
        return []
    quantiles = constant_array([i / num_ranges for i in range(1, num_ranges)], "double")
    bounds = df.select(percentile_approx(column, quantiles, 20 * num_ranges)).first()[0]
    return bounds or []


def range_index(value: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Count the ascending `bounds` that are less than `value`, using binary search. Null maps to range 0."""
    if not bounds:
        return lit(0)
    bounds_array = constant_array(bounds, "long")

    def advance_index(acc: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, acc + step) < as_column(value), acc + step
        ).otherwise(acc)

    return aggregate(
        lit([2**bit for bit in reversed(range(len(bounds).bit_length()))]),
        lit(0),
        advance_index,
    )


def count_equal_bounds(value: ColumnOrName, bounds: Sequence[int]) -> Column:
    """Count the ascending `bounds` that equal `value`. The count is 0 for null."""
    if not bounds:
        return lit(0)
    idx = range_index(value, bounds) + 1
    counts = Counter(bounds)
    is_bound = try_element_at(constant_array(bounds, "long"), idx) == as_column(value)
    return when(
        is_bound,
        element_at(constant_array([counts[bound] for bound in bounds], "int"), idx),
    ).otherwise(0)


def constant_array(values: Sequence[float], element_type: str) -> Column:
    """Build an array from a single literal, since `F.lit` would create one expression per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
