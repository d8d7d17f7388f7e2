"""Clean the raw catalogue of study programmes and map it to the four sectors."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    struct,
    try_element_at,
    when,
)

from siteledger.defaults import AS_OF
from siteledger.functions.dates import parse_date
from siteledger.functions.lifecycle import is_active
from siteledger.session import new_scratch_folder, scratch_scope
from siteledger.sources.outputs import JobResult, Output, build_count_metrics
from siteledger.sources.schemas import (
    BOOLEAN,
    DATE,
    LONG,
    PROGRAM_DATE_FIELDS,
    TEXT,
    build_schema,
)
from siteledger.sources.tables import read_programs, read_table, table_path
from siteledger.taxonomy import PROGRAM_SECTORS

CLEAN_PROGRAMS_SCHEMA = build_schema(
    source_row=LONG,
    onderwijssector=TEXT,
    education_sector=TEXT,
    education_type=TEXT,
    onderwijstype=TEXT,
    opleidingscode=TEXT,
    naam=TEXT,
    omschrijving=TEXT,
    begindatum=DATE,
    einddatum=DATE,
    is_active=BOOLEAN,
    niveau=TEXT,
    leerweg=TEXT,
)


def with_program_fields(programs: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Parse the dates and add the sector (null for an unmapped code), education type and active flag.

    Vocational programmes always take their type from `soort_opleiding_mbo`, even when it is null.
    """
    sector_map = create_map(
        *(lit(part) for entry in PROGRAM_SECTORS.items() for part in entry)
    )
    dates = {name: parse_date(name) for name in PROGRAM_DATE_FIELDS}
    vocational_type = when(
        col("education_sector") == "vocational", col("soort_opleiding_mbo")
    )
    mapped = programs.withColumns(
        {"education_sector": try_element_at(sector_map, "onderwijssector"), **dates}
    )
    return mapped.withColumns(
        {
            "education_type": vocational_type.otherwise(col("onderwijstype")),
            "is_active": is_active("einddatum", as_of),
        }
    )


def load_cleaned_programs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Lazily read and clean the catalogue in `data_dir` without writing any output."""
    return with_program_fields(read_table(spark, data_dir, "program_records"), as_of)


def get_latest_entries(cleaned: DataFrame) -> DataFrame:
    """Return the most recently modified entry and the entry count for each programme code."""
    detail_columns = [
        "education_sector",
        "education_type",
        "naam",
        "begindatum",
        "einddatum",
        "is_active",
    ]
    entry = struct(
        col("datum_laatste_wijziging").alias("last_changed"),
        "source_row",
        *detail_columns,
    )
    by_code = cleaned.dropna(subset=["opleidingscode"]).groupBy("opleidingscode")
    latest = by_code.agg(F.max(entry).alias("entry"), count("*").alias("entries"))
    fields = [
        f"entry.{name}" for name in ("source_row", "last_changed", *detail_columns)
    ]
    return latest.select("opleidingscode", *fields, "entries")


@scratch_scope()
def run_program_cleaning(
    spark: SparkSession, programs: str, output: str, as_of: date = AS_OF
) -> JobResult:
    """Clean a raw programme catalogue (Parquet or Windows-1252 CSV) and write it. CSV output is UTF-8."""
    cleaned = with_program_fields(read_programs(spark, programs), as_of)
    return Output(spark, output, CLEAN_PROGRAMS_SCHEMA).publish(cleaned, _build_report)


def _build_report(cleaned: DataFrame) -> DataFrame:
    metric_columns = ("is_active", "education_type", "onderwijssector")
    return build_count_metrics(
        cleaned, {"programs": lit(""), **{name: name for name in metric_columns}}
    )


def clean_programs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every catalogue entry with its sector, education type, parsed dates and active flag."""
    programs_path = table_path(data_dir, "program_records")
    return run_program_cleaning(
        spark, programs_path, new_scratch_folder(spark, "programs"), as_of
    ).rows


def latest_programs(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Deduplicate the catalogue by programme code, keeping the most recently modified entry."""
    return get_latest_entries(load_cleaned_programs(spark, data_dir, as_of))
