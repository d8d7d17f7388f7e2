"""Load geocoded locations for spatial queries."""

from pyspark.sql import DataFrame, SparkSession

from siteledger.functions.geo import COUNTRY_BOUNDS
from siteledger.plans.geocoding.gazetteer import load_geocoded
from siteledger.session import materialize
from siteledger.sources.outputs import SECTOR_COLUMN

COORDINATE_COLUMNS = ("latitude", "longitude")


def load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the geocoded locations that lie within the country bounds."""
    return load_geocoded(spark, data_dir).filter(COUNTRY_BOUNDS.contains())


def load_active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each active site's source row, sector and coordinates, materialized because searches reuse them."""
    return materialize(
        load_sites(spark, data_dir)
        .filter("is_active")
        .select("source_row", SECTOR_COLUMN, *COORDINATE_COLUMNS)
    )
