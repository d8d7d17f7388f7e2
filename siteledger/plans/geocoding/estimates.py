"""Estimate coordinates where geocoding failed, by house number interpolation or from a postcode or town centroid."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    get,
    isnull,
    lit,
    min_by,
    nullif,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from siteledger.functions.addresses import (
    extract_house_number,
    standardize_address,
    extract_street,
)
from siteledger.functions.geo import COUNTRY_BOUNDS, Bounds
from siteledger.operators.ordering import join_nearest_neighbours
from siteledger.operators.skew import lookup_join
from siteledger.plans.geocoding.gazetteer import get_geocode_output, load_geocoded
from siteledger.plans.locations.stored import open_locations
from siteledger.session import materialize_sized, run_concurrently, new_scratch_folder
from siteledger.sources.outputs import (
    SECTOR_COLUMN,
    JobResult,
    SectorOutput,
    build_count_metrics,
)
from siteledger.sources.schemas import DOUBLE, LONG, TEXT, build_schema
from siteledger.sources.tables import read_table, read_table_at
from siteledger.taxonomy import GEOCODED_SECTORS

ESTIMATES_SCHEMA = build_schema(
    source_row=LONG,
    education_sector=TEXT,
    placed_by=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

# Join keys of the areas whose centroid is the fallback when street interpolation fails, from smallest to largest.
AREA_KEYS = {"postcode": ["postcode"], "town": ["town", "province"]}

_LOCATION_KEY = ["source_row", SECTOR_COLUMN]
_STREET_KEY = ["postcode", "street"]
_COORDINATE_COLUMNS = ("latitude", "longitude")


def estimated_points(
    geocoded: DataFrame, gazetteer: DataFrame, bounds: Bounds = COUNTRY_BOUNDS
) -> DataFrame:
    """Return `ESTIMATES_SCHEMA` rows for locations missing a coordinate, using gazetteer points within `bounds`.

    `placed_by` is the first applicable method. 'street' interpolates between the nearest house numbers on both sides
    of the location's, in the same postcode and street. Otherwise it is an area name from `AREA_KEYS`, or 'none'.
    """
    location_cols = _address_match_columns(
        "full_address", "postcode_vest", "naam_plaats_vest", "provincie_vest"
    )
    gazetteer_cols = _address_match_columns("address", "postcode", "city", "province")
    has_failed = isnull("latitude") | isnull("longitude")
    failed, points = run_concurrently(
        geocoded.sparkSession,
        lambda: materialize_sized(
            geocoded.filter(has_failed).select(*_LOCATION_KEY, *location_cols)
        ),
        lambda: materialize_sized(
            gazetteer.filter(bounds.contains()).select(
                *_COORDINATE_COLUMNS, *gazetteer_cols
            )
        ),
    )

    candidates = _interpolate_along_street(failed, points).withColumn("way", lit(0))
    for priority, area_keys in enumerate(AREA_KEYS.values(), start=1):
        area_matches = lookup_join(
            failed,
            _compute_area_centroids(points, area_keys),
            area_keys,
            "inner",
            spread_by=_LOCATION_KEY,
        )
        candidates = candidates.union(
            area_matches.select(*_LOCATION_KEY, *_COORDINATE_COLUMNS, lit(priority))
        )
    best = candidates.groupBy(*_LOCATION_KEY).agg(
        *(min_by(name, "way").alias(name) for name in ("way", *_COORDINATE_COLUMNS))
    )
    placed_by = coalesce(get(lit(["street", *AREA_KEYS]), "way"), lit("none"))
    return (
        failed.join(best, _LOCATION_KEY, "left")
        .withColumn("placed_by", placed_by)
        .select(*ESTIMATES_SCHEMA.names)
    )


def _address_match_columns(
    address: str, postcode: str, town: str, province: str
) -> list[Column]:
    """Return the address components used to match locations to gazetteer points. Empty strings become null."""
    standardized = standardize_address(address)
    components = {
        "street": extract_street(standardized),
        "postcode": col(postcode),
        "town": standardize_address(town),
        "province": standardize_address(province),
    }
    match_cols = (
        nullif(component, lit("")).alias(name) for name, component in components.items()
    )
    return [extract_house_number(standardized).alias("number"), *match_cols]


def _compute_area_centroids(points: DataFrame, area_keys: Sequence[str]) -> DataFrame:
    return (
        points.dropna(subset=area_keys)
        .groupBy(*area_keys)
        .agg(*(avg(name).alias(name) for name in _COORDINATE_COLUMNS))
    )


def _interpolate_along_street(failed: DataFrame, points: DataFrame) -> DataFrame:
    house_keys = [*_STREET_KEY, "number"]
    numbered = failed.dropna(subset=house_keys).select(*_LOCATION_KEY, *house_keys)
    pairs = join_nearest_neighbours(
        numbered,
        _compute_area_centroids(points, house_keys),
        _STREET_KEY,
        "number",
        spread_by=_LOCATION_KEY,
    )
    number = col("number")
    neighbour = struct(
        *(f"neighbour.{name}" for name in ("number", *_COORDINATE_COLUMNS))
    )
    endpoints = pairs.groupBy(*_LOCATION_KEY, number).agg(
        F.max(when(neighbour["number"] <= number, neighbour)).alias("below"),
        F.min(when(neighbour["number"] >= number, neighbour)).alias("above"),
    )
    below, above = col("below"), col("above")
    offsets = (
        (end - below["number"]).cast(DOUBLE) for end in (number, above["number"])
    )
    fraction = zeroifnull(try_divide(*offsets))
    interpolated = (
        (below[name] + fraction * (above[name] - below[name])).alias(name)
        for name in _COORDINATE_COLUMNS
    )
    return endpoints.dropna(subset=["below", "above"]).select(
        *_LOCATION_KEY, *interpolated
    )


def publish_estimates(
    geocoded: DataFrame, gazetteer: DataFrame, output: str, sectors: Sequence[str]
) -> JobResult:
    """Overwrite `sectors` in `output` with their `estimated_points`."""
    return SectorOutput(geocoded.sparkSession, output, ESTIMATES_SCHEMA).publish(
        sectors,
        build=lambda selected: estimated_points(
            geocoded.filter(col(SECTOR_COLUMN).isin(*selected)), gazetteer
        ),
        as_csv=lambda _, estimates: estimates.orderBy("source_row"),
        report=lambda estimates: [
            build_count_metrics(estimates, {"placed_by": "placed_by"})
        ],
    )


def run_coordinate_estimation(
    spark: SparkSession,
    locations: str,
    geocodes: str,
    gazetteer: str,
    output: str,
    sectors: Sequence[str] = GEOCODED_SECTORS,
) -> JobResult:
    """Estimate coordinates where a geocoding job on `locations` found none. Its output, `geocodes`, is not changed."""
    source = open_locations(spark, locations)
    sectors = source.available(sectors)
    points = (
        get_geocode_output(spark, geocodes)
        .read(sectors)
        .select(*_LOCATION_KEY, *_COORDINATE_COLUMNS)
    )
    geocoded = source.read(sectors).join(points, _LOCATION_KEY, "left")
    return publish_estimates(
        geocoded, read_table_at(spark, gazetteer, "gazetteer"), output, sectors
    )


def estimate_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimated coordinates and the estimation method for each location the gazetteer could not geocode."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    output = new_scratch_folder(spark, "estimates")
    return publish_estimates(
        load_geocoded(spark, data_dir), gazetteer, output, GEOCODED_SECTORS
    ).complete_rows()
