"""Cluster points into compact regions with k-means, fitting multiple groups in each pass over the data."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    inline,
    lit,
    max_by,
    struct,
    transform,
    when,
    width_bucket,
)

from siteledger.functions.geo import Bounds
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize

# Scale of the planar projection used for distances, in kilometres per degree at the country's latitude.
KM_PER_DEGREE = {"latitude": 111.2, "longitude": 68.4}

# Cells per side of the grid used to initialize the centres. Seeding from a grid saves most of the iterations.
SEED_GRID_SIZE = 24

# A group has converged once moving its centres to the centroids would reduce the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.002
MAX_ITERATIONS = 200

_COORDINATE_COLUMNS = list(KM_PER_DEGREE)

Centres = list[dict[str, float]]


def with_region(
    points: DataFrame,
    group_col: str,
    groups: Sequence[str],
    num_regions: int,
    bounds: Bounds,
) -> DataFrame:
    """Assign each point in `groups` to its nearest cluster centre, adding `region_no` and `centre`.

    Each group gets `num_regions` non-empty regions, or one per distinct point if it has fewer. MLlib's k-means
    guarantees neither and fits one group at a time. Here each iteration is a single aggregation, and only one row
    per grid cell or region is collected to the driver.
    """
    weighted_points = materialize(
        points.filter(col(group_col).isin(*groups))
        .groupBy(group_col, *_COORDINATE_COLUMNS)
        .count()
    )
    row = width_bucket("latitude", lit(bounds.south), lit(bounds.north), SEED_GRID_SIZE)
    column = width_bucket(
        "longitude", lit(bounds.west), lit(bounds.east), SEED_GRID_SIZE
    )
    grid = weighted_points.groupBy(group_col, row, column)
    cells = _collect_by_group(
        grid.agg(
            _weighted_centroid(),
            F.sum("count").alias("weight"),
            F.count("*").alias("points"),
        ),
        group_col,
    )
    target_counts = {
        name: min(num_regions, sum(cell.points for cell in group_cells))
        for name, group_cells in cells.items()
    }
    centres = {
        name: _initialize_centres(group_cells, num_regions)
        for name, group_cells in cells.items()
    }

    unconverged = dict(centres)
    for iteration in count():
        if not unconverged:
            break
        if iteration == MAX_ITERATIONS:
            raise RuntimeError(
                f"The regions of {', '.join(unconverged)} did not settle in {MAX_ITERATIONS} passes."
            )
        summaries = _collect_by_group(
            _summarize_regions(
                _assign_regions(weighted_points, group_col, unconverged), group_col
            ),
            group_col,
        )
        unconverged = {
            name: updated
            for name, regions in summaries.items()
            if (updated := _update_centres(regions, target_counts[name]))
        }
        centres |= unconverged
    return _assign_regions(points, group_col, centres).select(
        *points.columns, "region_no", "centre"
    )


def _collect_by_group(summaries: DataFrame, group_col: str) -> dict[str, list[Row]]:
    rows = sorted(summaries.collect())
    return {
        name: [row for row in rows if row[group_col] == name]
        for name in {row[group_col] for row in rows}
    }


def _initialize_centres(cells: list[Row], num_regions: int) -> Centres:
    """Seed centres with Ward's method, repeatedly merging the two cells that least increase the sum of squared distances."""
    means = np.array([cell.mean for cell in cells])
    weights = np.array([float(cell.weight) for cell in cells])
    scale = np.array(list(KM_PER_DEGREE.values()))

    def compute_merge_costs(cell_idx: int) -> np.ndarray:
        squared_dists = (((means - means[cell_idx]) * scale) ** 2).sum(axis=1)
        costs = (
            squared_dists * weights * weights[cell_idx] / (weights + weights[cell_idx])
        )
        return np.where(
            (weights == 0) | (np.arange(len(cells)) == cell_idx), np.inf, costs
        )

    costs = np.array([compute_merge_costs(cell_idx) for cell_idx in range(len(cells))])
    for _ in range(len(cells) - num_regions):
        target, source = pair = list(divmod(costs.argmin(), len(cells)))
        means[target] = np.average(means[pair], axis=0, weights=weights[pair])
        weights[pair] = weights[pair].sum(), 0
        costs[source] = costs[:, source] = np.inf
        costs[target] = costs[:, target] = compute_merge_costs(target)
    return [
        dict(zip(_COORDINATE_COLUMNS, mean)) for mean in means[weights > 0].tolist()
    ]


def _weighted_centroid() -> Column:
    weight = col("count")
    return struct(
        *(
            (F.sum(weight * col(axis)) / F.sum(weight)).alias(axis)
            for axis in _COORDINATE_COLUMNS
        )
    ).alias("mean")


def _squared_distance_km(a: Column, b: Column) -> Column:
    dy, dx = ((a[axis] - b[axis]) * scale for axis, scale in KM_PER_DEGREE.items())
    return dy * dy + dx * dx


def _assign_regions(
    points: DataFrame, group_col: str, centres: dict[str, Centres]
) -> DataFrame:
    """Add each point's nearest `centre`, its squared distance (`square_km`) and `region_no`, numbered north to south."""
    sorted_centres = [
        sorted(group_centres, key=lambda centre: -centre["latitude"])
        for group_centres in centres.values()
    ]
    point_type = pa.struct(dict.fromkeys(_COORDINATE_COLUMNS, pa.float64()))
    centres_table = pa.table(
        {
            group_col: pa.array(list(centres), pa.string()),
            "_centres": pa.array(sorted_centres, pa.list_(point_type)),
        }
    )

    def build_candidate(centre: Column, index: Column) -> Column:
        squared_dist = _squared_distance_km(struct(*_COORDINATE_COLUMNS), centre)
        return struct(
            squared_dist.alias("square_km"),
            (index + 1).alias("region_no"),
            centre.alias("centre"),
        )

    joined_df = lookup_join(
        points, points.sparkSession.createDataFrame(centres_table), [group_col], "inner"
    )
    return joined_df.select(
        *points.columns,
        inline(array(array_min(transform("_centres", build_candidate)))),
    )


def _summarize_regions(assignments: DataFrame, group_col: str) -> DataFrame:
    """Compute each region's centroid (`mean`), `cost`, cost reduction from recentring (`gain`) and `farthest` point."""
    regions = assignments.groupBy(group_col, "region_no", "centre").agg(
        _weighted_centroid(),
        F.sum("count").alias("weight"),
        F.sum(col("count") * col("square_km")).alias("cost"),
        when(F.count("*") > 1, max_by(struct(*_COORDINATE_COLUMNS), "square_km")).alias(
            "farthest"
        ),
    )
    return regions.withColumn(
        "gain", col("weight") * _squared_distance_km(col("mean"), col("centre"))
    )


def _update_centres(regions: list[Row], target_count: int) -> Centres | None:
    """Return a group's updated centres, or None if converged. Split the highest-cost regions if there are too few."""
    if len(regions) < target_count:
        splittable = sorted(
            (region for region in regions if region.farthest),
            key=lambda region: -region.cost,
        )
        new_centres = [
            region.farthest for region in splittable[: target_count - len(regions)]
        ]
        return [
            point.asDict()
            for point in [*(region.centre for region in regions), *new_centres]
        ]
    gain = sum(region.gain for region in regions)
    cost = sum(region.cost for region in regions)
    return (
        [region.mean.asDict() for region in regions]
        if gain > max(CONVERGENCE_TOLERANCE * cost, 1e-9)
        else None
    )
