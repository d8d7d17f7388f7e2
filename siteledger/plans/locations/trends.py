"""Openings, closures and survival of locations over time.

Each report first aggregates the locations by year, decade or age. Window functions then run over those counts,
which the date range limits to at most 600 rows per group.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lead,
    least,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from siteledger.defaults import AS_OF, PERIOD_END, PERIOD_START
from siteledger.functions.dates import decade
from siteledger.functions.lifecycle import DAYS_PER_YEAR, has_valid_period
from siteledger.functions.text import or_empty
from siteledger.operators.periods import count_period_boundaries
from siteledger.plans.locations.building import load_locations
from siteledger.plans.programs.cleaning import load_cleaned_programs
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.taxonomy import SECTORS

YEARS = range(PERIOD_START.year, PERIOD_END.year + 1)

_START, _END = "dt_in_bedrijf", "dt_uit_bedrijf"


def _explode_years(years: range) -> Column:
    return explode(sequence(lit(years[0]), lit(years[-1]))).alias("calendar_year")


def _is_active_at_year_end(start: str, end: str) -> Column:
    year = col("calendar_year")
    return (F.year(start) <= year) & coalesce(F.year(end) > year, lit(True))


def stock_by_decade(locations: DataFrame) -> DataFrame:
    """Count openings, closures and remaining locations per type code and decade, including decades with no events."""
    valid = locations.filter(has_valid_period(_START, _END))
    events = count_period_boundaries(
        valid, ["code_soort"], decade(_START), decade(_END)
    )
    type_window = Window.partitionBy("code_soort").orderBy("at")
    intervals = events.withColumns(
        {
            "remaining": F.sum(col("starts") - col("ends")).over(type_window),
            "until": coalesce(lead("at").over(type_window) - 10, "at"),
        }
    )
    has_events = col("decade") == col("at")
    return intervals.withColumn(
        "decade", explode(sequence("at", "until", lit(10)))
    ).select(
        "code_soort",
        "decade",
        when(has_events, col("starts")).otherwise(0).alias("opened"),
        when(has_events, col("ends")).otherwise(0).alias("closed"),
        "remaining",
    )


def stock_by_year(locations: DataFrame, years: range = YEARS) -> DataFrame:
    """Count openings, closures and locations operating on 31 December, per sector, province and year."""
    valid = locations.filter(has_valid_period(_START, _END)).withColumn(
        "province", or_empty("provincie_vest")
    )
    events = count_period_boundaries(
        valid, [SECTOR_COLUMN, "province"], F.year(_START), F.year(_END)
    )
    event_year, year, starts, ends = map(col, ("at", "calendar_year", "starts", "ends"))
    return (
        events.select("*", _explode_years(years))
        .groupBy(SECTOR_COLUMN, "province", year)
        .agg(
            F.sum(when(event_year == year, starts).otherwise(0)).alias("opened"),
            F.sum(when(event_year == year, ends).otherwise(0)).alias("closed"),
            F.sum(when(event_year <= year, starts - ends).otherwise(0)).alias(
                "in_operation"
            ),
        )
    )


def survival_by_age(locations: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Estimate Kaplan-Meier survival per sector and whole year of age. Active locations are censored at `as_of`."""
    observed = locations.filter(has_valid_period(_START, _END) & (col(_START) <= as_of))
    age = floor(datediff(least(_END, lit(as_of)), _START) / DAYS_PER_YEAR).cast("int")
    age_counts = observed.groupBy(SECTOR_COLUMN, age.alias("age_years")).agg(
        count_if(~col("is_active")).alias("closed"),
        count_if("is_active").alias("censored"),
    )
    sector_window = Window.partitionBy(SECTOR_COLUMN)
    at_risk = F.sum(col("closed") + col("censored")).over(
        sector_window.orderBy(desc("age_years"))
    )
    survival = product(1 - col("closed") / col("at_risk")).over(
        sector_window.orderBy("age_years")
    )
    life_table = age_counts.select(
        SECTOR_COLUMN, "age_years", at_risk.alias("at_risk"), "closed", "censored"
    )
    return life_table.withColumn("survival", survival)


def program_counts_by_year(
    programs: DataFrame, locations: DataFrame, years: range = YEARS
) -> DataFrame:
    """Count distinct programme codes and locations active on 31 December, for every sector and year."""
    group_keys = [SECTOR_COLUMN, "calendar_year"]
    program_counts = (
        programs.dropna(subset=[SECTOR_COLUMN, "opleidingscode"])
        .select("*", _explode_years(years))
        .filter(_is_active_at_year_end("begindatum", "einddatum"))
        .groupBy(*group_keys)
        .agg(count_distinct("opleidingscode").alias("programs"))
    )
    location_counts = (
        locations.select("*", _explode_years(years))
        .filter(_is_active_at_year_end(_START, _END))
        .groupBy(*group_keys)
        .agg(count("*").alias("locations"))
    )
    sectors = locations.sparkSession.tvf.explode(lit(list(SECTORS))).toDF(SECTOR_COLUMN)
    zero_counts = sectors.select(
        SECTOR_COLUMN,
        _explode_years(years),
        lit(0).alias("programs"),
        lit(0).alias("locations"),
    )
    return (
        zero_counts.unionByName(program_counts, allowMissingColumns=True)
        .unionByName(location_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(F.sum("programs").alias("programs"), F.sum("locations").alias("locations"))
        .withColumn("programs_per_location", try_divide("programs", "locations"))
    )


def openings_closures_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many locations opened, closed and remained, per type code and decade."""
    return stock_by_decade(load_locations(spark, data_dir))


def facilities_by_year(
    spark: SparkSession, data_dir: str, years: range = YEARS
) -> DataFrame:
    """Report openings, closures and operating locations per sector, province and year."""
    return stock_by_year(load_locations(spark, data_dir), years)


def survival_curve(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the share of each sector's locations still operating at each age."""
    return survival_by_age(load_locations(spark, data_dir, as_of), as_of)


def programs_per_location(
    spark: SparkSession, data_dir: str, years: range = YEARS
) -> DataFrame:
    """Compare yearly counts of active programmes and locations. Sector is the only key the two sources share."""
    return program_counts_by_year(
        load_cleaned_programs(spark, data_dir), load_locations(spark, data_dir), years
    )
