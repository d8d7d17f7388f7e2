"""Fixed-radius spatial operators: count open sites near each point and cluster points by distance."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    shiftleft,
    unix_date,
)

from siteledger.functions import sphere
from siteledger.functions.geo import Bounds
from siteledger.operators.components import with_connected_component
from siteledger.operators.nearest import find_nearest_sites
from siteledger.operators.skew import lookup_join, split_into_tiles
from siteledger.session import get_shuffle_partitions

ROWS_PER_TILE = 100_000

# Cell width in search radii. Wide cells limit how many sites must be replicated across cell boundaries.
_CELL_RADII = 32
_PAIRS_PER_LEAF = 50_000
_MAX_DAY = 2**31 - 1
_COORDINATE_COLUMNS = ["latitude", "longitude"]


def with_cluster(points: DataFrame, max_distance_m: float, bounds: Bounds) -> DataFrame:
    """Add `component`, a single-linkage cluster ID shared by points connected by hops of at most `max_distance_m`.

    Grid cells are small enough that all points in a cell are connected, with no pairwise comparison. Two cells
    are connected if a point in one has its nearest neighbour in the other within range. The grid is coloured
    so that no two cells of the same colour are within range of a point, so one nearest-site search per colour
    finds every edge. `points` is read more than once.
    """
    height, width = bounds.degrees_within(max_distance_m)
    lat_radius, lon_radius = bounds.degrees_covering(max_distance_m)
    row = floor((col("latitude") - bounds.south) / height)
    column = floor((col("longitude") - bounds.west) / width)
    cell_id = shiftleft(row, 32) + column
    row_stride = math.ceil(2 * lat_radius / height) + 1
    column_stride = math.ceil(2 * lon_radius / width) + 1
    colour = row % row_stride * column_stride + column % column_stride

    gridded_points = points.withColumn("_cell", cell_id)
    neighbours = find_nearest_sites(
        points,
        gridded_points.withColumn("_colour", colour),
        "_colour",
        "_cell",
        bounds,
        max_distance_m,
    )
    edges = neighbours.filter(cell_id != col("_cell")).select(cell_id, "_cell")
    return with_connected_component(gridded_points, "_cell", edges).drop("_cell")


def with_open_sites_nearby(
    points: DataFrame,
    date_col: str,
    sites: DataFrame,
    period_cols: tuple[str, str],
    keys: Sequence[str],
    max_distance_m: float,
    bounds: Bounds,
    rows_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Add the count of `sites` with matching `keys` that are in range and open on each point's date, and `nearest_m`.

    A site is open during [start, end) of `period_cols`, and a null end means open-ended. Duplicate points and
    sites are aggregated first, skewed cells are split into tiles, and sites guaranteed to be in range of a
    whole group of points are counted in bulk. Both inputs are read more than once.
    """
    start, end = period_cols
    dated_points = points.withColumn("_day", unix_date(date_col))
    queries = dated_points.select(*keys, *_COORDINATE_COLUMNS, "_day").distinct()
    weighted_sites = (
        sites.dropna(subset=[start])
        .withColumns(
            {
                "_from": unix_date(start),
                "_until": coalesce(unix_date(end), lit(_MAX_DAY)),
            }
        )
        .groupBy(*keys, *_COORDINATE_COLUMNS, "_from", "_until")
        .count()
    )
    for axis, radius_deg in zip(
        _COORDINATE_COLUMNS, bounds.degrees_covering(max_distance_m)
    ):
        position = col(axis) / (radius_deg * _CELL_RADII)
        cells_in_range = sequence(
            floor(position - 1 / _CELL_RADII), floor(position + 1 / _CELL_RADII)
        )
        queries = queries.withColumn(f"_{axis}_cell", floor(position))
        weighted_sites = weighted_sites.withColumn(
            f"_{axis}_cell", explode(cells_in_range)
        )

    cell_keys = [*keys, "_latitude_cell", "_longitude_cell"]
    queries, weighted_sites, tile_keys = split_into_tiles(
        queries, weighted_sites, cell_keys, rows_per_tile
    )
    query_keys = [*keys, *_COORDINATE_COLUMNS, "_day"]

    def count_sites(tile: pa.Table) -> pa.Table:
        is_query = tile["_day"].is_valid()
        return _count_sites_in_tile(
            tile.filter(is_query).select(query_keys),
            tile.filter(pc.invert(is_query)),
            max_distance_m,
        )

    tiles = queries.unionByName(weighted_sites, allowMissingColumns=True)
    schema = (
        tiles.select(*query_keys).schema.add("sites", "long").add("nearest_m", "double")
    )
    counts = (
        tiles.repartition(get_shuffle_partitions(tiles), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(count_sites, schema)
    )
    totals = counts.groupBy(*query_keys).agg(
        F.sum("sites").alias("sites"), F.min("nearest_m").alias("nearest_m")
    )
    return lookup_join(dated_points, totals, query_keys, "inner").select(
        *points.columns, "sites", "nearest_m"
    )


def _count_sites_in_tile(
    points: pa.Table, sites: pa.Table, max_distance_m: float
) -> pa.Table:
    """Append the count of open sites in range (`sites`) and the distance to the nearest one (`nearest_m`)."""
    site_counts, nearest_idx = _search_open_sites(
        points, sites, sphere.chord_length(max_distance_m)
    )
    distances_m = sphere.haversine_distances(
        points, sites.take(pa.array(nearest_idx, mask=site_counts == 0))
    )
    return points.append_column("sites", [site_counts]).append_column(
        "nearest_m", pa.array(distances_m, mask=site_counts == 0)
    )


def _search_open_sites(
    points: pa.Table, sites: pa.Table, max_chord: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's count of open sites in range and the nearest one's index, bisecting by location or date."""
    point_xyz = sphere.to_cartesian(points)
    site_xyz = sphere.to_cartesian(sites)
    days = points["_day"].to_numpy()
    start_days, end_days, weights = (
        sites[name].to_numpy() for name in ("_from", "_until", "count")
    )
    site_counts, nearest_idx = np.zeros((2, len(points)), dtype=np.int64)

    stack = [(np.arange(len(points)), np.arange(len(sites)))]
    while stack:
        point_idx, site_idx = stack.pop()
        if not (len(point_idx) and len(site_idx)):
            continue
        node_points = point_xyz.take(point_idx, axis=1)
        node_sites = site_xyz.take(site_idx, axis=1)
        node_days = days[point_idx, None]
        starts = start_days[site_idx]
        ends = end_days[site_idx]
        if len(point_idx) == 1 or len(point_idx) * len(site_idx) <= _PAIRS_PER_LEAF:
            squared_dists = sphere.squared_chords(node_points, node_sites)
            is_match = (
                (squared_dists <= max_chord**2)
                & (starts <= node_days)
                & (node_days < ends)
            )
            site_counts[point_idx] += is_match @ weights[site_idx]
            nearest_idx[point_idx] = site_idx[
                np.where(is_match, squared_dists, np.inf).argmin(axis=1)
            ]
            continue

        radius, chords = sphere.radius_and_site_distances(node_points, node_sites)
        is_candidate = (
            (chords - radius <= max_chord + sphere.TOLERANCE_M)
            & (starts <= node_days.max())
            & (node_days.min() < ends)
        )
        always_open = (starts <= node_days.min()) & (node_days.max() < ends)
        # Count a site in bulk and prune it if it matches every point in this node and cannot be the nearest to any.
        is_prunable = always_open & (chords + radius <= max_chord - sphere.TOLERANCE_M)
        if is_prunable.any():
            closest = np.flatnonzero(is_prunable)[chords[is_prunable].argmin()]
            is_prunable &= chords >= chords[closest] + 2 * radius
            is_prunable[closest] = False
            site_counts[point_idx] += weights[site_idx[is_prunable]].sum()
        needs_search = is_candidate & ~is_prunable
        split_by_day = (
            radius == 0
            or (needs_search & ~always_open).sum() > (needs_search & always_open).sum()
        )
        halves = sphere.split_at_median(
            point_idx,
            node_days[:, 0] if split_by_day else sphere.widest_axis_values(node_points),
        )
        stack += [(half, site_idx[needs_search]) for half in halves]
    return site_counts, nearest_idx
