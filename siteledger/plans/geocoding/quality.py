"""Flag stored geocodes that would mislead a spatial analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from siteledger.functions.addresses import extract_postcode, standardize_address
from siteledger.functions.geo import COUNTRY_BOUNDS, Bounds, distance_m
from siteledger.operators.ordering import weighted_median
from siteledger.operators.skew import lookup_join
from siteledger.session import materialize, materialize_sized
from siteledger.sources.tables import read_table

# A point shared by at least this many postcodes is treated as the service's area-level fallback.
FALLBACK_MIN_POSTCODES = 3

# A point is an outlier beyond this distance from its postcode's median, if the postcode has the minimum row count.
OUTLIER_DISTANCE_METRES = 2_000
OUTLIER_MIN_ROWS = 3

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def flag_geocodes(geocodes: DataFrame, bounds: Bounds = COUNTRY_BOUNDS) -> DataFrame:
    """Return each row's `postcode` and `quality` flag: failed, swapped, outside, fallback, stray (outlier) or ok."""
    postcode = extract_postcode(standardize_address("full_address")).alias("postcode")
    parsed = materialize(geocodes.select("source_row", postcode, *_COORDINATE_COLUMNS))
    points = (
        parsed.filter(bounds.contains() & isnotnull("postcode"))
        .groupBy("postcode", *_COORDINATE_COLUMNS)
        .count()
    )
    postcodes_per_point = points.groupBy(*_COORDINATE_COLUMNS).agg(
        count("*").alias("postcodes")
    )
    fallbacks = materialize_sized(
        postcodes_per_point.filter(col("postcodes") >= FALLBACK_MIN_POSTCODES)
    )
    centres = _compute_postcode_centres(
        lookup_join(points, fallbacks, _COORDINATE_COLUMNS, "left_anti")
    )

    quality = (
        when(isnull("latitude") | isnull("longitude"), "failed")
        .when(~bounds.contains() & bounds.contains("longitude", "latitude"), "swapped")
        .when(~bounds.contains(), "outside")
        .when(isnotnull("postcodes"), "fallback")
        .when(
            distance_m(*_COORDINATE_COLUMNS, "median_latitude", "median_longitude")
            > OUTLIER_DISTANCE_METRES,
            "stray",
        )
        .otherwise("ok")
    )
    joined = lookup_join(
        parsed, fallbacks, _COORDINATE_COLUMNS, spread_by=["source_row"]
    )
    joined = lookup_join(joined, centres, ["postcode"], spread_by=["source_row"])
    return joined.select("source_row", "postcode", quality.alias("quality"))


def _compute_postcode_centres(points: DataFrame) -> DataFrame:
    """Compute the median latitude and longitude of each postcode with at least `OUTLIER_MIN_ROWS` rows."""
    coordinates = points.unpivot(
        ["postcode", "count"], _COORDINATE_COLUMNS, "axis", "degrees"
    )
    medians = weighted_median(coordinates, ["postcode", "axis"], "degrees", "count")
    median_cols = [
        F.max(when(col("axis") == axis, col("median"))).alias(f"median_{axis}")
        for axis in _COORDINATE_COLUMNS
    ]
    return (
        medians.filter(col("count") >= OUTLIER_MIN_ROWS)
        .groupBy("postcode")
        .agg(*median_cols)
    )


def geocode_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored geocodes, flagging failed, swapped, out-of-bounds, fallback and outlier coordinates."""
    return flag_geocodes(read_table(spark, data_dir, "stored_geocodes"))
