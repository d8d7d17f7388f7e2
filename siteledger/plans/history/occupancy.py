"""Address occupancy over time: overlapping use, continuous occupancy spells and vacancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from siteledger.operators.periods import count_overlaps, merge_periods
from siteledger.plans.register.cleaning import (
    PLACE_KEY,
    has_place,
    with_clean_fields,
    with_place,
)
from siteledger.sources.tables import read_table

_PERIOD_COLUMNS = ("dt_in_bedrijf", "dt_uit_bedrijf")


def build_occupancy_periods(records: DataFrame) -> DataFrame:
    """Return the operating period from the last source row per institution and place, if it spans at least a day."""
    records_with_place = with_place(
        with_clean_fields(records.dropna(subset=["nr_administratie"]))
    ).filter(has_place())
    period_aggs = [max_by(name, "source_row").alias(name) for name in _PERIOD_COLUMNS]
    latest_periods = records_with_place.groupBy(*PLACE_KEY, "nr_administratie").agg(
        *period_aggs
    )
    start, end = map(col, _PERIOD_COLUMNS)
    return latest_periods.filter(start.isNotNull() & (end.isNull() | (end > start)))


def address_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each institution at an address, count the others whose operating periods there overlap its own."""
    return count_overlaps(
        build_occupancy_periods(read_table(spark, data_dir, "register_records")),
        PLACE_KEY,
        *_PERIOD_COLUMNS
    )


def address_occupancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous periods of educational use per address, with peak occupancy and preceding vacant days."""
    spells = merge_periods(
        build_occupancy_periods(read_table(spark, data_dir, "register_records")),
        PLACE_KEY,
        *_PERIOD_COLUMNS
    )
    return spells.toDF(
        *PLACE_KEY,
        "spell_start",
        "spell_end",
        "tenancies",
        "peak_tenancies",
        "vacant_days_before"
    )
