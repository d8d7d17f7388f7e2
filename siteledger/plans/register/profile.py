"""Data-quality reports on the raw register and the raw catalogue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
    year,
)

from siteledger.defaults import AS_OF
from siteledger.functions.dates import VALID_DATE_RANGE, parse_unbounded_date
from siteledger.functions.text import strip
from siteledger.operators.tallies import crosstab, rank_by_frequency, value_counts
from siteledger.plans.programs.cleaning import load_cleaned_programs
from siteledger.plans.register.cleaning import (
    KEY_FIELDS,
    load_cleaned,
    with_clean_fields,
    with_type_codes,
)
from siteledger.sources.schemas import PROGRAM_DATE_FIELDS, REGISTER_DATE_FIELDS
from siteledger.sources.tables import read_table
from siteledger.taxonomy import FUNCTIONS


def activity_by_sector(cleaned: DataFrame) -> DataFrame:
    """Count all, active and historical rows per sector, plus a 'total' row that includes rows without a sector."""
    counts = cleaned.groupBy("education_sector").agg(count("*"), count_if("is_active"))
    # Ensure the total row exists even when the input is empty.
    zero_row = cleaned.sparkSession.sql("SELECT string(NULL), 0L, 0L")
    sector_and_total = explode(array("education_sector", lit("total"))).alias(
        "education_sector"
    )
    return (
        counts.union(zero_row)
        .toDF("education_sector", "records", "active")
        .select(sector_and_total, "records", "active")
        .dropna(subset=["education_sector"])
        .groupBy("education_sector")
        .agg(F.sum("records").alias("records"), F.sum("active").alias("active"))
        .withColumn("historical", col("records") - col("active"))
    )


def count_missing_values(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the null and blank values in each field."""
    field_stats = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("records"),
            count_if(isnull(name)).alias("null_count"),
            count_if(strip(name) == "").alias("blank_count"),
        )
        for name in fields
    ]
    return df.agg(array(*field_stats).alias("fields")).select(inline("fields"))


def count_date_parse_outcomes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing, parsed, out-of-range and invalid values in each date string column."""
    column_stats = []
    for name in columns:
        parsed_date = col(f"_{name}")
        in_range = parsed_date.between(*VALID_DATE_RANGE)
        is_valid_date = year(parsed_date) >= 1
        outcomes = struct(
            lit(name).alias("column_name"),
            count_if(isnull(name)).alias("missing"),
            count_if(in_range).alias("parsed"),
            count_if(is_valid_date & ~in_range).alias("out_of_range"),
            (count(name) - count_if(is_valid_date)).alias("invalid"),
            F.min(when(in_range, parsed_date)).alias("earliest"),
            F.max(when(in_range, parsed_date)).alias("latest"),
        )
        column_stats.append(outcomes)
    parsed = df.withColumns(
        {f"_{name}": parse_unbounded_date(name) for name in columns}
    )
    return parsed.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def code_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank register type codes and catalogue sector codes by frequency within each dataset."""
    register = value_counts(
        read_table(spark, data_dir, "register_records"), {"register": "code_soort"}
    )
    programs = value_counts(
        read_table(spark, data_dir, "program_records"), {"programs": "onderwijssector"}
    )
    return rank_by_frequency(register.union(programs)).toDF(
        "dataset", "code", "records", "frequency_rank"
    )


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type codes (including null) missing from the lookup table, with their count and first source row."""
    codes = (
        read_table(spark, data_dir, "register_records")
        .groupBy("code_soort")
        .agg(count("*").alias("records"), F.min("source_row").alias("first_source_row"))
    )
    return with_type_codes(
        codes, read_table(spark, data_dir, "type_codes"), how="left_anti"
    )


def sector_activity(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count all, active and historical records per sector in the cleaned register and catalogue."""
    register = activity_by_sector(load_cleaned(spark, data_dir, as_of))
    programs = activity_by_sector(load_cleaned_programs(spark, data_dir, as_of))
    return register.select(lit("register").alias("dataset"), "*").union(
        programs.select(lit("programs"), "*")
    )


def code_function_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate known type codes against function codes to detect codes used on the wrong record type."""
    records = read_table(spark, data_dir, "register_records")
    type_codes = read_table(spark, data_dir, "type_codes")
    pivot_columns = {code: f"n_{function}" for code, function in FUNCTIONS.items()}
    counts = crosstab(
        records, ["code_soort"], "code_functie", pivot_columns, other="n_other"
    )
    classified = with_type_codes(counts, type_codes, "register_sector", how="inner")
    return classified.select(
        col("register_sector").alias("education_sector"), *counts.columns
    )


def key_field_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank identifiers, type codes and postcodes. Cleaning converts null postcodes to blanks."""
    return count_missing_values(
        with_clean_fields(read_table(spark, data_dir, "register_records")), KEY_FIELDS
    )


def date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values in each date column silently parse to null, by reason."""
    register = count_date_parse_outcomes(
        read_table(spark, data_dir, "register_records"), REGISTER_DATE_FIELDS
    )
    return register.union(
        count_date_parse_outcomes(
            read_table(spark, data_dir, "program_records"), PROGRAM_DATE_FIELDS
        )
    )
