"""Shared fixtures for the Spark session and test data directories."""

import pytest

from siteledger.operators import skew
from siteledger.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import NO_BROADCAST_CONF, settings, write_tables

TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.driver.memory": "3g",
    "spark.ui.showConsoleProgress": "false",
    # Disable the optimizing JIT compiler; its overhead outweighs the benefit on tiny inputs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Create a directory of edge-case tables with nulls, ties, duplicates, unusual characters and hot keys."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Exercise large-table code paths on small inputs by disabling broadcasts and lowering the skew thresholds."""
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)
    monkeypatch.setattr(skew, "ROWS_PER_TILE_SIDE", 10)
    with settings(
        spark,
        {**NO_BROADCAST_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield
