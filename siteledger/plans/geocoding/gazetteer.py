"""Geocode locations against a gazetteer, a table of official address points."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, lit, when

from siteledger.functions.addresses import geocode_query, standardize_address
from siteledger.operators.columns import with_columns_no_pushdown
from siteledger.operators.picks import first_per_key
from siteledger.plans.locations.building import (
    load_locations,
    recency_order,
    store_locations,
)
from siteledger.plans.locations.stored import open_locations
from siteledger.plans.register.cleaning import PLACE_KEY, has_place, with_place
from siteledger.session import materialize, new_scratch_folder, scratch_scope
from siteledger.sources.outputs import (
    SECTOR_COLUMN,
    JobResult,
    SectorOutput,
    build_count_metrics,
)
from siteledger.sources.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from siteledger.sources.tables import read_table, read_table_at, table_path
from siteledger.taxonomy import GEOCODED_SECTORS

# `outcome` is 'succeeded' or the failure reason. The date columns are used to sort the rows.
GEOCODES_SCHEMA = build_schema(
    source_row=LONG,
    education_sector=TEXT,
    geocode_query=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    outcome=TEXT,
    dt_in_bedrijf=DATE,
    dt_uit_bedrijf=DATE,
)

FAILURE_REASONS = ("unusable_address", "not_found", "no_coordinates")

# Takes the output of `with_geocode_query` and adds `latitude`, `longitude` and `outcome` to each row.
Geocoder = Callable[[DataFrame], DataFrame]


def with_geocode_query(cleaned: DataFrame) -> DataFrame:
    """Add `geocode_query`, the complete address to look up."""
    query = geocode_query(
        "full_address", "postcode_vest", "naam_plaats_vest", "provincie_vest"
    )
    return cleaned.withColumn("geocode_query", query)


def deduplicate_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Deduplicate the gazetteer by postcode and standardized address, keeping the lowest `address_id`."""
    standardized = with_columns_no_pushdown(
        gazetteer, {"standard_address": standardize_address("address")}
    )
    return first_per_key(
        standardized.filter(has_place()),
        ["postcode", "standard_address"],
        ["address_id"],
    )


def with_gazetteer_coordinates(
    cleaned: DataFrame,
    points: DataFrame,
    join_fn: Callable[..., DataFrame] = DataFrame.join,
) -> DataFrame:
    """Add `latitude`, `longitude` and `outcome` by joining to the output of `deduplicate_gazetteer` on `PLACE_KEY`.

    Locations have no hot keys, so a plain join is enough. Other records need a `join_fn` such as `lookup_join`.
    """
    lookup = points.select(*PLACE_KEY, "address_id", "latitude", "longitude")
    outcome = (
        when(isnotnull("latitude"), "succeeded")
        .when(isnotnull("address_id"), "no_coordinates")
        .when(has_place(), "not_found")
        .otherwise("unusable_address")
    )
    joined = join_fn(with_place(cleaned), lookup, list(PLACE_KEY), "left")
    return joined.select(
        *cleaned.columns, "latitude", "longitude", outcome.alias("outcome")
    )


def make_gazetteer_geocoder(gazetteer: DataFrame) -> Geocoder:
    """Create a geocoder backed by a gazetteer."""
    return lambda df: with_gazetteer_coordinates(df, deduplicate_gazetteer(gazetteer))


def make_materialized_gazetteer_geocoder(gazetteer: DataFrame) -> Geocoder:
    """Like `make_gazetteer_geocoder`, but eagerly materialize the deduplicated gazetteer for reuse."""
    points = materialize(
        deduplicate_gazetteer(gazetteer).select(
            *PLACE_KEY, "address_id", "latitude", "longitude"
        )
    )
    return lambda df: with_gazetteer_coordinates(df, points)


def filter_geocoded_sectors(locations: DataFrame) -> DataFrame:
    """Keep only rows whose sector is in `GEOCODED_SECTORS`."""
    return locations.filter(col(SECTOR_COLUMN).isin(*GEOCODED_SECTORS))


def load_locations_to_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily load the locations in a data folder that need coordinates, without writing any output."""
    return filter_geocoded_sectors(load_locations(spark, data_dir))


def load_geocoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily load and geocode the locations in a data folder, without writing any output."""
    geocoder = make_gazetteer_geocoder(read_table(spark, data_dir, "gazetteer"))
    return geocoder(load_locations_to_geocode(spark, data_dir))


def get_geocode_output(spark: SparkSession, folder: str) -> SectorOutput:
    """Return the `SectorOutput` for a geocoding job's output folder."""
    return SectorOutput(spark, folder, GEOCODES_SCHEMA)


@scratch_scope()
def publish_geocodes(
    spark: SparkSession,
    locations: str,
    geocoder: Geocoder,
    output: str,
    sectors: Sequence[str],
) -> JobResult:
    """Geocode the stored locations of `sectors`, and write the results in the same order as the location files."""

    def format_for_csv(_: str, geocodes: DataFrame) -> DataFrame:
        ordered = geocodes.orderBy(*recency_order())
        return ordered.select(
            col("geocode_query").alias("full_address"), "latitude", "longitude"
        )

    source = open_locations(spark, locations)
    return get_geocode_output(spark, output).publish(
        source.available(sectors),
        build=lambda selected: geocoder(with_geocode_query(source.read(selected))),
        as_csv=format_for_csv,
        report=lambda geocodes: [
            build_count_metrics(geocodes, {"locations": lit(""), "outcome": "outcome"})
        ],
    )


def run_geocoding(
    spark: SparkSession,
    locations: str,
    gazetteer: str,
    output: str,
    sectors: Sequence[str] = GEOCODED_SECTORS,
) -> JobResult:
    """Geocode stored locations against a gazetteer. Unmatched locations are kept with null coordinates."""
    geocoder = make_gazetteer_geocoder(read_table_at(spark, gazetteer, "gazetteer"))
    return publish_geocodes(spark, locations, geocoder, output, sectors)


def geocode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geocoding query and gazetteer coordinates for every location outside the primary sector."""
    locations = store_locations(spark, data_dir, GEOCODED_SECTORS)
    result = run_geocoding(
        spark,
        locations,
        table_path(data_dir, "gazetteer"),
        new_scratch_folder(spark, "geocodes"),
    )
    return result.complete_rows().select(
        "source_row", SECTOR_COLUMN, "geocode_query", "latitude", "longitude"
    )


def geocode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count geocoding successes and failures per sector, with failures broken down by reason."""
    outcome = col("outcome")
    reason_counts = [
        count_if(outcome == reason).alias(reason) for reason in FAILURE_REASONS
    ]
    success_count = count_if(outcome == "succeeded")
    failure_count = count_if(outcome != "succeeded")
    by_sector = load_geocoded(spark, data_dir).groupBy(SECTOR_COLUMN)
    return by_sector.agg(
        success_count.alias("succeeded"), failure_count.alias("failed"), *reason_counts
    )
