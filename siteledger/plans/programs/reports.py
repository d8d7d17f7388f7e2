"""Crosstab reports on the classification of the programme catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, explode, lit, when

from siteledger.operators.tallies import crosstab
from siteledger.plans.programs.cleaning import load_cleaned_programs
from siteledger.taxonomy import SECTORS


def count_types_by_sector(cleaned: DataFrame) -> DataFrame:
    """Count programmes by sector and education type, filling missing combinations with zero."""
    group_keys = ["education_sector", "education_type"]
    classified = cleaned.dropna(subset=group_keys)
    counts = classified.groupBy(*group_keys).agg(
        count("*").alias("programs"), count_if("is_active").alias("active")
    )
    sector_matches = col("counted_in") == col("education_sector")
    zero_filled = (
        counts.withColumnRenamed("education_sector", "counted_in")
        .withColumn("education_sector", explode(lit(list(SECTORS))))
        .groupBy(*group_keys)
        .agg(
            F.sum(when(sector_matches, col("programs")).otherwise(0)).alias("programs"),
            F.sum(when(sector_matches, col("active")).otherwise(0)).alias(
                "active_programs"
            ),
        )
    )
    # Safe to broadcast: there are at most four sectors.
    return zero_filled.join(
        broadcast(counts.select("education_sector").distinct()),
        "education_sector",
        "left_semi",
    )


def program_sector_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the catalogue's source sector codes against the four sectors to verify the mapping."""
    pivot_columns = {sector: f"n_{sector}" for sector in SECTORS}
    return crosstab(
        load_cleaned_programs(spark, data_dir),
        ["onderwijssector"],
        "education_sector",
        pivot_columns,
    )


def program_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active programmes for every sector and education type in the catalogue."""
    return count_types_by_sector(load_cleaned_programs(spark, data_dir))
