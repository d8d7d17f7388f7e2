"""Measure access to education: distance to the nearest school and nearby alternatives when a school closes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siteledger.defaults import PERIOD_END, PERIOD_START
from siteledger.functions.geo import COUNTRY_BOUNDS
from siteledger.operators.nearest import find_nearest_sites
from siteledger.operators.proximity import with_open_sites_nearby
from siteledger.operators.skew import lookup_join
from siteledger.plans.spatial.sites import (
    COORDINATE_COLUMNS,
    load_active_sites,
    load_sites,
)
from siteledger.session import materialize
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.sources.tables import read_table

WALKING_METRES = 1_000

_PERIOD_COLUMNS = ("dt_in_bedrijf", "dt_uit_bedrijf")


def find_nearest_per_sector(addresses: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the nearest site in each sector for every address point within the country's bounds."""
    points = addresses.filter(COUNTRY_BOUNDS.contains()).select(
        "address_id", *COORDINATE_COLUMNS
    )
    facilities = sites.withColumnRenamed("source_row", "facility_row")
    nearest = find_nearest_sites(
        points, facilities, SECTOR_COLUMN, "facility_row", COUNTRY_BOUNDS
    )
    matched = lookup_join(
        points, nearest, COORDINATE_COLUMNS, "inner", spread_by=["address_id"]
    )
    return matched.select("address_id", SECTOR_COLUMN, "facility_row", "distance_m")


def find_alternatives_at_closure(
    sites: DataFrame, first_day: date, last_day: date, within_m: float
) -> DataFrame:
    """For each site that closed in the date range, count nearby same-sector sites open on its closing date."""
    sites = materialize(
        sites.select("source_row", SECTOR_COLUMN, *COORDINATE_COLUMNS, *_PERIOD_COLUMNS)
    )
    closed = sites.withColumnRenamed("dt_uit_bedrijf", "closed_on")
    closed = closed.filter(col("closed_on").between(first_day, last_day))
    # A site is not open on its own closing date, so it never counts as its own alternative.
    counts = with_open_sites_nearby(
        closed,
        "closed_on",
        sites,
        _PERIOD_COLUMNS,
        [SECTOR_COLUMN],
        within_m,
        COUNTRY_BOUNDS,
    )
    return counts.select(
        "source_row",
        SECTOR_COLUMN,
        "closed_on",
        col("sites").alias("alternatives"),
        "nearest_m",
    )


def nearest_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from every address point to the nearest active location in each geocoded sector."""
    return find_nearest_per_sector(
        read_table(spark, data_dir, "gazetteer"), load_active_sites(spark, data_dir)
    )


def closure_impact(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
    within_m: float = WALKING_METRES,
) -> DataFrame:
    """For each closed location, count nearby same-sector locations that were open on its closing date."""
    return find_alternatives_at_closure(
        load_sites(spark, data_dir), first_day, last_day, within_m
    )
