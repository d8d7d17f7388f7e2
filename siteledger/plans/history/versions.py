"""Address history, relocations, and validity gaps and overlaps derived from institution record versions.

Records are first deduplicated to one version per institution and day, so each window partition has at most one
row per calendar day, regardless of the number of duplicates.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    when,
)

from siteledger.functions.dates import parse_date
from siteledger.functions.geo import WORLD, distance_m
from siteledger.operators.skew import lookup_join
from siteledger.plans.geocoding.gazetteer import deduplicate_gazetteer
from siteledger.plans.register.cleaning import (
    PLACE_KEY,
    has_place,
    with_clean_fields,
    with_place,
)
from siteledger.plans.register.updates import deduplicate_versions
from siteledger.session import materialize
from siteledger.sources.tables import read_table


def build_address_periods(records: DataFrame) -> DataFrame:
    """Collapse an institution's consecutive versions at the same place into one row. Skip versions without a place."""
    versions = with_place(with_clean_fields(deduplicate_versions(records))).filter(
        has_place()
    )
    window = Window.partitionBy("nr_administratie").orderBy("record_begin")
    place = struct(*PLACE_KEY)
    has_moved = ~equal_null(place, lag(place).over(window))
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("nr_administratie").orderBy("stay_no")
    )
    return (
        versions.withColumn("moved", has_moved)
        .withColumn("stay_no", count_if("moved").over(window).cast("int"))
        .groupBy("nr_administratie", "stay_no", *PLACE_KEY)
        .agg(F.min("record_begin").alias("valid_from"), count("*").alias("versions"))
        .select(
            "nr_administratie",
            "stay_no",
            *PLACE_KEY,
            "valid_from",
            next_valid_from.alias("valid_to"),
            "versions"
        )
    )


def find_relocations(records: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return moves between consecutive addresses that are both in the gazetteer, with the distance moved."""
    point = struct("address_id", "province", "latitude", "longitude")
    points = deduplicate_gazetteer(gazetteer).select(*PLACE_KEY, point.alias("new"))
    geocoded = lookup_join(
        materialize(build_address_periods(records)),
        points,
        PLACE_KEY,
        spread_by=["nr_administratie"],
    )
    previous_point = lag("new").over(
        Window.partitionBy("nr_administratie").orderBy("stay_no")
    )
    old_coords = ("old.latitude", "old.longitude")
    new_coords = ("new.latitude", "new.longitude")
    return (
        geocoded.withColumn("old", previous_point)
        .filter(isnotnull("old") & isnotnull("new"))
        .select(
            "nr_administratie",
            col("valid_from").alias("moved_on"),
            col("old.address_id").alias("from_address_id"),
            col("new.address_id").alias("to_address_id"),
            col("old.province").alias("from_province"),
            col("new.province").alias("to_province"),
            when(
                WORLD.contains(*old_coords) & WORLD.contains(*new_coords),
                distance_m(*old_coords, *new_coords),
            ).alias("distance_m"),
        )
    )


def find_version_discontinuities(records: DataFrame) -> DataFrame:
    """Return versions that do not end on the day before the next version begins."""
    versions = deduplicate_versions(records).select(
        "nr_administratie",
        col("record_begin").alias("dt_begin_record"),
        "source_row",
        parse_date("dt_einde_record").alias("dt_einde_record"),
        lead("record_begin")
        .over(Window.partitionBy("nr_administratie").orderBy("record_begin"))
        .alias("next_begin"),
    )
    overlap_days = datediff("dt_einde_record", "next_begin") + 1
    problem = (
        when(overlap_days < 0, "gap")
        .when(overlap_days > 0, "overlap")
        .when(isnull("dt_einde_record"), "left_open")
    )
    flagged = versions.withColumns(
        {"problem": problem, "days_off": F.abs(overlap_days)}
    )
    return flagged.dropna(subset=["next_begin", "problem"])


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institution's successive addresses with their validity dates."""
    return build_address_periods(read_table(spark, data_dir, "register_records"))


def relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return institution relocations between known address points."""
    return find_relocations(
        read_table(spark, data_dir, "register_records"),
        read_table(spark, data_dir, "gazetteer"),
    )


def version_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gaps and overlaps between each institution's consecutive record versions."""
    return find_version_discontinuities(read_table(spark, data_dir, "register_records"))
