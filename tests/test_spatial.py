"""Tests for spatial search and clustering against brute-force pairwise distances."""

import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from siteledger.functions.geo import COUNTRY_BOUNDS
from siteledger.operators import nearest as nearest_search
from siteledger.operators.nearest import find_nearest_sites
from siteledger.operators.proximity import with_cluster, with_open_sites_nearby
from siteledger.plans.spatial.areas import planning_regions, assign_planning_regions
from tests.brute_force import find_connected_components, haversine_metres
from tests.support import (
    assert_same_rows,
    to_dicts,
    duckdb_result,
    make_df,
    get_physical_plan,
    get_test_data_dir,
    tuples,
)


def generate_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate a skewed mix of duplicate, densely clustered, uniformly distributed and boundary points."""
    rng = random.Random(seed)

    def generate_point() -> tuple[float, float]:
        uniform_point = (rng.uniform(50.7, 53.6), rng.uniform(3.3, 7.3))
        hotspot_point = (rng.gauss(52.15, 0.002), rng.gauss(5.3, 0.003))
        town_point = (rng.gauss(52.15, 0.01), rng.gauss(5.3, 0.015))
        return rng.choice([uniform_point, hotspot_point, town_point, (52.15, 5.3)])

    return [(50.7, 3.3), (53.6, 7.3), *(generate_point() for _ in range(count - 2))]


def make_points_df(spark, points, **columns):
    latitudes, longitudes = zip(*points)
    return make_df(
        spark,
        source_row=range(len(points)),
        latitude=latitudes,
        longitude=longitudes,
        **columns,
    )


@pytest.mark.parametrize("rows_per_cell", [100_000, 250])
def test_nearest_sites(spark, as_on_a_cluster, rows_per_cell):
    points = generate_points(1200, seed=1)
    sites = generate_points(900, seed=2)
    kinds = [
        "lonely",
        *(random.Random(row_id).choice("ab") for row_id in range(len(sites) - 1)),
    ]
    expected = []
    for point in set(points):
        for kind in set(kinds):
            distance, row_id = min(
                (haversine_metres(point, site), row_id)
                for row_id, site in enumerate(sites)
                if kinds[row_id] == kind
            )
            expected.append((*point, kind, row_id, distance))
    result_df = find_nearest_sites(
        make_points_df(spark, points),
        make_points_df(spark, sites, kind=kinds),
        group="kind",
        site_id="source_row",
        bounds=COUNTRY_BOUNDS,
        rows_per_cell=rows_per_cell,
    )
    assert_same_rows(result_df, expected)


def test_nearest_site_ties_are_broken_by_lowest_id(spark):
    sites_df = make_points_df(
        spark,
        [(52.0, 5.25), (52.0, 4.75), (52.0, 4.75), (52.0, 5.25)],
        kind=list("aabb"),
    )
    result_df = find_nearest_sites(
        make_points_df(spark, [(52.0, 5.0)]),
        sites_df,
        "kind",
        "source_row",
        COUNTRY_BOUNDS,
    )
    assert tuples(result_df, "kind", "source_row") == [("a", 0), ("b", 2)]


def test_clusters_include_transitive_neighbours(spark):
    chain = [(53.5 + step * 0.00031, 7.0 - step * 0.00052) for step in range(60)]
    points = [*generate_points(900, seed=3), *chain]
    edges = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if haversine_metres(points[a], points[b]) <= 50
    ]
    clusters = defaultdict(list)
    for row_id, component in tuples(
        with_cluster(make_points_df(spark, points), 50, COUNTRY_BOUNDS),
        "source_row",
        "component",
    ):
        clusters[component].append(row_id)
    assert sorted(clusters.values()) == sorted(
        map(sorted, find_connected_components(range(len(points)), edges))
    )
    assert list(range(900, 960)) in clusters.values()


@pytest.mark.parametrize("rows_per_tile", [100_000, 150])
def test_open_sites_nearby(spark, rows_per_tile):
    rng = random.Random(4)
    points = generate_points(700, seed=5)
    sites = generate_points(1200, seed=6)

    def generate_dates(count: int) -> list[date]:
        return [
            date(rng.randrange(2000, 2020), rng.choice([1, 8]), 1) for _ in range(count)
        ]

    query_dates = generate_dates(len(points))
    start_dates, end_dates = (
        [rng.choice([day, day, None]) for day in generate_dates(len(sites))]
        for _ in range(2)
    )
    expected = []
    for row_id, (point, day) in enumerate(zip(points, query_dates)):
        open_flags = (
            start and start <= day < (end or date.max)
            for start, end in zip(start_dates, end_dates)
        )
        nearby_distances = [
            distance
            for site, is_open in zip(sites, open_flags)
            if is_open and (distance := haversine_metres(point, site)) <= 1000
        ]
        expected.append(
            (
                row_id,
                *point,
                day,
                len(nearby_distances),
                min(nearby_distances, default=None),
            )
        )
    points_df = make_points_df(spark, points, day=query_dates)
    sites_df = make_points_df(spark, sites, start=start_dates, end=end_dates)
    result_df = with_open_sites_nearby(
        points_df,
        "day",
        sites_df,
        ("start", "end"),
        [],
        1000,
        COUNTRY_BOUNDS,
        rows_per_tile,
    )
    assert_same_rows(result_df, expected)


def assert_regions_converged(
    rows: list[dict], points_by_id: dict[int, tuple[float, float]]
) -> None:
    assert sorted(row["source_row"] for row in rows) == sorted(points_by_id)
    for sector in {row["education_sector"] for row in rows}:
        sector_rows = [row for row in rows if row["education_sector"] == sector]
        points = np.array([points_by_id[row["source_row"]] for row in sector_rows]) * (
            111.2,
            68.4,
        )
        centres = np.array(
            [(row["centre_latitude"], row["centre_longitude"]) for row in sector_rows]
        ) * (111.2, 68.4)
        region_ids = np.array([row["region_no"] for row in sector_rows])
        expected_region_count = min(12, len(np.unique(points, axis=0)))
        assert set(region_ids) == set(range(1, expected_region_count + 1))
        assert len(np.unique(centres, axis=0)) == expected_region_count

        assigned_sq_distances = ((points - centres) ** 2).sum(axis=1)
        nearest_sq_distances = (
            ((points[:, None] - np.unique(centres, axis=0)) ** 2)
            .sum(axis=2)
            .min(axis=1)
        )
        assert np.allclose(
            assigned_sq_distances, nearest_sq_distances, rtol=0, atol=1e-6
        )
        inertia_at_means = sum(
            (
                (points[region_ids == n] - points[region_ids == n].mean(axis=0)) ** 2
            ).sum()
            for n in set(region_ids)
        )
        assert assigned_sq_distances.sum() - inertia_at_means <= max(
            0.01 * assigned_sq_distances.sum(), 1e-6
        )


def test_planning_regions_converge(spark):
    sites = [
        site
        for site in to_dicts(duckdb_result(get_test_data_dir("sf0.01"), "mapped_sites"))
        if site["is_active"]
    ]
    points_by_id = {
        site["source_row"]: (site["latitude"], site["longitude"]) for site in sites
    }
    assert_regions_converged(
        to_dicts(planning_regions(spark, get_test_data_dir("sf0.01"))), points_by_id
    )


def test_sparse_or_skewed_sectors_have_no_empty_regions(spark):
    points_by_sector = {
        "higher": [(52.0, 5.0)] * 5,
        "secondary": [(52.0 + step / 100, 5.0) for step in range(7)] * 2,
        "vocational": [(52.0, 5.0)] * 500
        + [(52.0 + step * 1e-7, 5.0) for step in range(1, 13)]
        + [(53.0, 7.0)],
    }
    sectors, points = zip(
        *(
            (sector, point)
            for sector, sector_points in points_by_sector.items()
            for point in sector_points
        )
    )
    assert_regions_converged(
        to_dicts(
            assign_planning_regions(
                make_points_df(spark, points, education_sector=sectors)
            )
        ),
        dict(enumerate(points)),
    )


def test_cell_splitting_does_not_sort_replicated_sites(spark, monkeypatch):
    plans = []
    original_materialize = nearest_search.materialize_sized
    monkeypatch.setattr(
        nearest_search,
        "materialize_sized",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    sites_df = make_points_df(spark, generate_points(50, seed=7), kind=["a"] * 50)
    assert set(
        tuples(
            find_nearest_sites(
                sites_df, sites_df, "kind", "source_row", COUNTRY_BOUNDS
            ),
            "distance_m",
        )
    ) == {(0.0,)}
    assert plans and not any("Sort" in plan for plan in plans)


def test_clustering_replicates_sites_only_to_cells_within_radius(spark, monkeypatch):
    rng = random.Random(8)
    materialized_dfs = []
    original_materialize = nearest_search.materialize
    points = [(rng.uniform(50.7, 53.6), rng.uniform(3.3, 7.3)) for _ in range(400)]
    monkeypatch.setattr(
        nearest_search,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    with_cluster(make_points_df(spark, points), 50, COUNTRY_BOUNDS)
    assert (
        len(points)
        <= materialized_dfs[-1].dropna(subset="_site").count()
        < 2 * len(points)
    )
