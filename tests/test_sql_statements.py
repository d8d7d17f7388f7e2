"""Verify that each query with a reference SQL statement matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from siteledger.operators import skew
from siteledger.plans.sql import has_sql
from siteledger.queries import QUERIES
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    to_dicts,
    duckdb_result,
    get_test_data_dir,
)

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]


@pytest.fixture(scope="module")
def folders(awkward):
    return {"awkward": awkward, "supplied": get_test_data_dir("sf0.001")}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected queries concurrently, since each spends most of its time in single-threaded planning.

    The edge-case dataset runs with broadcast joins disabled and hot keys salted to simulate large tables.
    """
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    sessions = {"supplied": spark, "awkward": spark.newSession()}
    for key, value in NO_BROADCAST_CONF.items():
        sessions["awkward"].conf.set(key, value)

    def run_query(name: str, data: str):
        return QUERIES[name](sessions[data], folders[data]).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(skew, "ROWS_PER_SLICE", 20)
        return {
            (case["name"], case["data"]): pool.submit(run_query, **case)
            for case in selected_cases
        }


@pytest.mark.parametrize("data", ["awkward", "supplied"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, folders, name, data):
    assert_same_rows(results[name, data].result(), duckdb_result(folders[data], name))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_reference_sql_returns_rows_for_edge_case_data(awkward, name):
    assert len(duckdb_result(awkward, name)) > 0


def test_approx_distinct_counts_are_within_five_percent(spark, awkward):
    def index_by_group(rows):
        return {
            (row["scope"], row["education_sector"], row["province"]): row
            for row in to_dicts(rows)
        }

    for data_dir in (awkward, get_test_data_dir("sf0.1")):
        approx_counts = index_by_group(
            QUERIES["approx_distinct_addresses"](spark, data_dir)
        )
        exact_counts = index_by_group(
            duckdb_result(data_dir, "exact_distinct_addresses")
        )
        assert approx_counts.keys() == exact_counts.keys()
        for group, row in exact_counts.items():
            assert approx_counts[group]["records"] == row["records"]
            for column in ("addresses", "institutions"):
                assert abs(approx_counts[group][column] - row[column]) <= max(
                    2, 0.05 * row[column]
                )
