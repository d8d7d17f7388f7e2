"""Exact nearest-neighbour search at any distance, without a cross join of points and sites.

The area is partitioned into a grid whose oversized cells are recursively subdivided. Each point is assigned to
its containing cell. Each site is replicated to every cell in range, unless the site closest to that cell's centre
is nearer throughout the cell. Each cell is then searched independently in a single task.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    cos,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    radians,
    sin,
    sqrt,
    struct,
)

from siteledger.functions import sphere
from siteledger.functions.geo import EARTH_RADIUS_M, Bounds
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize, materialize_sized, get_shuffle_partitions

ROWS_PER_CELL = 250_000

_SPLITS_PER_SIDE = 4
_MAX_GRID_LEVEL = 15
_PAIRS_PER_LEAF = 50_000
_CELL_KEY = ["_row", "_column"]


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    group: str,
    site_id: str,
    bounds: Bounds,
    max_distance_m: float = math.inf,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Find the nearest site within `max_distance_m` for each distinct point and each `group` of sites.

    Both inputs must have a `latitude` and `longitude` inside `bounds`. Returns the point's coordinates, `group`,
    `site_id` and `distance_m`. Ties are broken by the lowest `site_id`.
    """
    coord_cols = ["latitude", "longitude"]
    distinct_sites = (
        sites.groupBy(*coord_cols, group)
        .agg(F.min(site_id))
        .toDF(*coord_cols, "_group", "_site")
    )
    combined_df = materialize(
        distinct_sites.unionByName(
            points.select(*coord_cols).distinct(), allowMissingColumns=True
        )
    )
    cells = reduce(
        DataFrame.unionByName,
        _partition_into_cells(combined_df, bounds, max_distance_m, rows_per_cell),
    )

    def search(cell: pa.Table) -> pa.Table:
        return _search_cell(cell, max_distance_m)

    schema = combined_df.withColumn("distance_m", lit(None).cast("double")).schema
    partitioned_df = cells.repartition(
        get_shuffle_partitions(cells), "_level", *_CELL_KEY
    )
    nearest_sites = partitioned_df.groupBy("_level", *_CELL_KEY).applyInArrow(
        search, schema
    )
    return nearest_sites.toDF(*coord_cols, group, site_id, "distance_m")


def _partition_into_cells(
    df: DataFrame, bounds: Bounds, max_distance_m: float, rows_per_cell: int
) -> Iterator[DataFrame]:
    """Yield the points and candidate sites of the leaf cells at each grid level."""
    df = df.withColumns(dict.fromkeys(_CELL_KEY, lit(0).cast("long")))
    for level in range(1, _MAX_GRID_LEVEL + 1):
        df = materialize(
            _subdivide_cells(
                df, bounds, _SPLITS_PER_SIDE**level, max_distance_m
            ).withColumn("_level", lit(level))
        )
        cell_sizes = df.groupBy(*_CELL_KEY).agg(
            count("*").alias("rows"), count("_site").alias("sites")
        )
        oversized_cells = cell_sizes.filter(
            (col("rows") > rows_per_cell) & (col("rows") > col("sites"))
        ).select(*_CELL_KEY)
        if level == _MAX_GRID_LEVEL or oversized_cells.isEmpty():
            yield df
            return
        oversized_cells = materialize_sized(oversized_cells)
        yield lookup_join(df, oversized_cells, _CELL_KEY, "left_anti")
        df = lookup_join(df, oversized_cells, _CELL_KEY, "left_semi")


def _subdivide_cells(
    df: DataFrame, bounds: Bounds, cells_per_side: int, max_distance_m: float
) -> DataFrame:
    """Reassign points and sites to child cells at the next grid level."""
    height = (bounds.north - bounds.south) / cells_per_side
    width = (bounds.east - bounds.west) / cells_per_side
    max_idx = lit(cells_per_side - 1)
    points = df.filter(isnull("_site")).withColumns(
        {
            "_row": least(floor((col("latitude") - bounds.south) / height), max_idx),
            "_column": least(floor((col("longitude") - bounds.west) / width), max_idx),
        }
    )

    sites = df.filter(isnotnull("_site")).withColumn(
        "_at", _unit_vector(col("latitude"), col("longitude"))
    )
    centre = _unit_vector(
        (col("_row") + 0.5) * height + bounds.south,
        (col("_column") + 0.5) * width + bounds.west,
    )
    child_cells = materialize_sized(_build_child_cells(sites, centre))
    candidates = lookup_join(
        sites,
        child_cells,
        [*_CELL_KEY, "_group"],
        "inner",
        spread_by=["latitude", "longitude"],
    )
    candidates = candidates.drop(*_CELL_KEY).select("*", inline("_finer"))

    # Keep a site if the bisecting plane between it and the `_best` site intersects the cell's bounding sphere.
    radius = math.radians(math.hypot(height, width * bounds.longest_parallel)) / 2
    squared_dist = col("_square")
    squared_dist_diff = squared_dist - _squared_distance("_best", "_centre")
    may_be_nearest = (
        squared_dist_diff
        <= sqrt(_squared_distance("_at", "_best")) * (2 * radius) + 1e-15
    )
    is_in_range = (
        sqrt(squared_dist)
        <= radius + (max_distance_m + sphere.TOLERANCE_M) / EARTH_RADIUS_M
    )
    eligible_sites = candidates.withColumn(
        "_square", _squared_distance("_at", "_centre")
    ).filter(may_be_nearest & is_in_range)
    return eligible_sites.select(*points.columns).union(points)


def _build_child_cells(sites: DataFrame, centre: Column) -> DataFrame:
    """Return the child cells (`_finer`) per cell and group, each with its `_centre` and the site closest to it (`_best`)."""
    parent_keys = ["_outer_row", "_outer_column", "_group"]
    sites = sites.withColumns(dict(zip(parent_keys, map(col, _CELL_KEY))))
    for axis in _CELL_KEY:
        sites = sites.withColumn("_step", explode(lit(list(range(_SPLITS_PER_SIDE)))))
        sites = sites.withColumn(axis, col(axis) * _SPLITS_PER_SIDE + col("_step"))
    sites = sites.withColumn("_centre", centre).withColumn(
        "_square", _squared_distance("_at", "_centre")
    )
    # Numeric columns allow hash aggregation. A struct would force each task to sort all its replicated sites first.
    closest_vector = _unit_vector(
        min_by("latitude", "_square"), min_by("longitude", "_square")
    ).alias("_best")
    closest_sites = sites.groupBy(*parent_keys, *_CELL_KEY).agg(closest_vector)
    child_cells = collect_list(struct(*_CELL_KEY, centre.alias("_centre"), "_best"))
    return (
        closest_sites.groupBy(*parent_keys)
        .agg(child_cells)
        .toDF(*_CELL_KEY, "_group", "_finer")
    )


def _unit_vector(latitude: Column, longitude: Column) -> Column:
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    cos_lat = cos(lat_rad)
    return struct(
        (cos_lat * cos(lon_rad)).alias("x"),
        (cos_lat * sin(lon_rad)).alias("y"),
        sin(lat_rad).alias("z"),
    )


def _squared_distance(a: str, b: str) -> Column:
    dx, dy, dz = (col(f"{a}.{axis}") - col(f"{b}.{axis}") for axis in "xyz")
    return dx * dx + dy * dy + dz * dz


def _search_cell(cell: pa.Table, max_distance_m: float) -> pa.Table:
    is_site = cell["_site"].is_valid()
    points = cell.filter(pc.invert(is_site))
    sites = cell.filter(is_site).sort_by("_site")
    point_xyz = sphere.to_cartesian(points)
    site_xyz = sphere.to_cartesian(sites)
    group_ids = sites["_group"].combine_chunks().dictionary_encode().indices.to_numpy()

    candidate_pairs = [np.zeros((2, 0), dtype=np.int64)]
    for group in np.unique(group_ids) if len(points) else ():
        candidate_pairs += _find_nearest_candidates(
            point_xyz,
            site_xyz,
            np.flatnonzero(group_ids == group),
            sphere.chord_length(max_distance_m),
        )
    point_idx, site_idx = np.concatenate(candidate_pairs, axis=1)

    distances_m = sphere.haversine_distances(
        points.take(point_idx), sites.take(site_idx)
    )
    query_ids = group_ids[site_idx].astype(np.int64) * len(points) + point_idx
    sort_order = np.lexsort((site_idx, distances_m, query_ids))
    nearest_idx = sort_order[
        (np.diff(query_ids[sort_order], prepend=-1) != 0)
        & (distances_m[sort_order] <= max_distance_m)
    ]
    matched_points = points.take(point_idx[nearest_idx])
    matched_sites = sites.take(site_idx[nearest_idx])
    columns = [
        matched_points["latitude"],
        matched_points["longitude"],
        matched_sites["_group"],
        matched_sites["_site"],
        pa.array(distances_m[nearest_idx]),
    ]
    return pa.table(
        columns, names=["latitude", "longitude", "_group", "_site", "distance_m"]
    )


def _find_nearest_candidates(
    points: np.ndarray, sites: np.ndarray, candidates: np.ndarray, max_chord: float
) -> Iterator[np.ndarray]:
    """Yield (point, nearest site) indices within rounding tolerance, bisecting the points until few candidates remain."""
    stack = [(np.arange(points.shape[1]), candidates)]
    while stack:
        point_idx, candidates = stack.pop()
        node_points = points.take(point_idx, axis=1)
        radius, chords = sphere.radius_and_site_distances(
            node_points, sites.take(candidates, axis=1)
        )
        candidates = candidates[
            chords - radius
            <= min(chords.min() + radius, max_chord) + sphere.TOLERANCE_M
        ]
        if len(point_idx) > 1 and len(point_idx) * len(candidates) > _PAIRS_PER_LEAF:
            stack += [
                (half, candidates)
                for half in sphere.split_at_median(
                    point_idx, sphere.widest_axis_values(node_points)
                )
            ]
        elif len(candidates):
            squared_dists = sphere.squared_chords(
                node_points, sites.take(candidates, axis=1)
            )
            tolerance = sphere.TOLERANCE_M * (chords.min() + radius)
            is_nearest = (
                squared_dists
                <= squared_dists.min(axis=1, initial=max_chord**2, keepdims=True)
                + tolerance
            )
            rows, columns = np.divmod(np.flatnonzero(is_nearest), len(candidates))
            yield np.array([point_idx[rows], candidates[columns]])
