"""Per-sector summaries of the locations and of the records that were merged into them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    equal_null,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    row_number,
    when,
    xxhash64,
)

from siteledger.defaults import AS_OF
from siteledger.functions.dates import decade_label
from siteledger.functions.lifecycle import location_status, duration_in_year_tenths
from siteledger.functions.numbers import mean_of_tenths
from siteledger.functions.text import is_blank, or_empty
from siteledger.operators.skew import lookup_join
from siteledger.operators.tallies import rank_by_frequency, value_counts
from siteledger.plans.locations.building import (
    LOCATION_KEY,
    latest_per_location,
    load_location_records,
    load_locations,
)
from siteledger.plans.register.lifecycles import with_facility_type
from siteledger.session import materialize
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.sources.tables import read_table

# 2^14 HyperLogLog registers: a standard error of 0.8%, in 16 kB per group.
SKETCH_BITS = 14


def duplicates_by_sector(records: DataFrame) -> DataFrame:
    """Count the location records that share an address and those removed as duplicates, per sector."""
    group_size = col("count")
    return (
        records.groupBy(*LOCATION_KEY)
        .count()
        .groupBy(SECTOR_COLUMN)
        .agg(
            F.sum(group_size).alias("records"),
            count("*").alias("locations"),
            F.sum(group_size - 1).alias("removed"),
            F.sum(when(group_size > 1, group_size).otherwise(0)).alias(
                "records_sharing"
            ),
            F.max(group_size).alias("largest_group"),
        )
    )


def find_masking_closed_locations(records: DataFrame) -> DataFrame:
    """Find closed locations where another institution has an active record at the same address."""
    required_columns = [
        "source_row",
        "nr_administratie",
        "dt_in_bedrijf",
        "dt_uit_bedrijf",
        "is_active",
    ]
    records = materialize(records.select(*LOCATION_KEY, *required_columns))
    closed = latest_per_location(records).filter(~col("is_active"))
    closed = closed.select(
        *LOCATION_KEY, "source_row", col("nr_administratie").alias("kept_number")
    )
    active = (
        records.filter(col("is_active") & isnotnull("nr_administratie"))
        .groupBy(*LOCATION_KEY, "nr_administratie")
        .agg(F.min("source_row").alias("first_row"))
    )
    return (
        lookup_join(
            active, closed, LOCATION_KEY, "inner", spread_by=["nr_administratie"]
        )
        .filter(~equal_null("nr_administratie", "kept_number"))
        .groupBy("source_row", *LOCATION_KEY)
        .agg(
            count("*").alias("hidden_institutions"),
            F.min("first_row").alias("first_hidden_row"),
        )
    )


def estimate_distinct_counts(records: DataFrame) -> DataFrame:
    """Estimate distinct addresses and institutions per province, per sector and overall.

    HyperLogLog sketches are built once per province. The higher rollup levels merge them, so a value that occurs
    in several provinces counts once.
    """
    institution_hash = when(isnotnull("nr_administratie"), xxhash64("nr_administratie"))
    sketches = records.groupBy(
        SECTOR_COLUMN, or_empty("provincie_vest").alias("province")
    ).agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64("full_address", "postcode_cleaned"), SKETCH_BITS).alias(
            "addresses"
        ),
        hll_sketch_agg(institution_hash, SKETCH_BITS).alias("institutions"),
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("addresses", "institutions")
    ]
    scope = get(lit(["province", "sector", "all"]), bit_count(grouping_id())).alias(
        "scope"
    )
    rollup = sketches.rollup(SECTOR_COLUMN, "province").agg(
        scope, F.sum("records").alias("records"), *estimates
    )
    return rollup.fillna("").select(
        "scope", SECTOR_COLUMN, "province", "records", "addresses", "institutions"
    )


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many records share an address and how many are removed as duplicates, per sector."""
    return duplicates_by_sector(load_location_records(spark, data_dir))


def location_distributions(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each sector's ranked frequency tables of location type, function, facility type and status."""
    locations = with_facility_type(
        load_locations(spark, data_dir, as_of),
        read_table(spark, data_dir, "type_codes"),
    )
    fields = {
        name: name
        for name in (
            "location_type",
            "function_type",
            "temporal_status",
            "facility_type",
        )
    }
    counts = value_counts(
        locations,
        {**fields, "location_status": location_status("dt_uit_bedrijf", as_of)},
        [SECTOR_COLUMN],
    )
    ranked = rank_by_frequency(counts, [SECTOR_COLUMN])
    return ranked.toDF(
        SECTOR_COLUMN, "field_name", "field_value", "locations", "frequency_rank"
    )


def address_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the locations with and without an address, and those without a postcode, per sector."""
    return (
        load_location_records(spark, data_dir)
        .select(*LOCATION_KEY)
        .distinct()
        .groupBy(SECTOR_COLUMN)
        .agg(
            count_if(~is_blank("full_address")).alias("complete"),
            count_if(is_blank("full_address")).alias("incomplete"),
            count_if(col("postcode_cleaned") == "").alias("without_postcode"),
        )
    )


def mean_operating_years(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each sector's mean years of operation over the locations that have a start date."""
    duration_tenths = duration_in_year_tenths("dt_in_bedrijf", "dt_uit_bedrijf", as_of)
    return (
        load_locations(spark, data_dir, as_of)
        .groupBy(SECTOR_COLUMN)
        .agg(
            count("*").alias("locations"),
            count(duration_tenths).alias("with_years"),
            mean_of_tenths(duration_tenths).alias("mean_years"),
        )
    )


def decade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sector's locations by opening decade, ranking the decades chronologically."""
    return (
        load_locations(spark, data_dir)
        .dropna(subset=["dt_in_bedrijf"])
        .groupBy(SECTOR_COLUMN, decade_label("dt_in_bedrijf").alias("decade_opened"))
        .agg(count("*").alias("locations"))
        .withColumn(
            "decade_rank",
            row_number().over(
                Window.partitionBy(SECTOR_COLUMN).orderBy("decade_opened")
            ),
        )
    )


def hidden_active_schools(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find locations that appear closed only because deduplication dropped another institution's active record."""
    return find_masking_closed_locations(load_location_records(spark, data_dir, as_of))


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses and institutions, to size a geocoding run before paying for it."""
    return estimate_distinct_counts(load_location_records(spark, data_dir))
