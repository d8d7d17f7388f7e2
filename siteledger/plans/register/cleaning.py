"""Clean and classify the raw register of institutions and branches without dropping any records."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, when

from siteledger.defaults import AS_OF
from siteledger.functions.addresses import (
    clean_postcode,
    compose_address,
    standardize_address,
)
from siteledger.functions.dates import parse_date
from siteledger.functions.lifecycle import is_active
from siteledger.functions.text import is_blank, or_empty
from siteledger.operators.columns import with_columns_no_pushdown
from siteledger.operators.skew import repartition_small_input
from siteledger.session import new_scratch_folder, scratch_scope
from siteledger.sources.csv_files import read_csv, write_csv
from siteledger.sources.extracts import is_csv, read_stage_file
from siteledger.sources.outputs import JobResult, Output, build_count_metrics
from siteledger.sources.schemas import (
    ADDRESS_FIELDS,
    BOOLEAN,
    DATE,
    LONG,
    TEXT,
    build_schema,
)
from siteledger.sources.tables import (
    read_register,
    read_table,
    read_type_codes,
    table_path,
)

log = logging.getLogger(__name__)

CLEAN_FIELDS = {
    "nr_administratie": TEXT,
    "code_functie": TEXT,
    "code_soort": TEXT,
    "education_sector": TEXT,
    "institution_type": TEXT,
    "naam_volledig": TEXT,
    "full_address": TEXT,
    "postcode_vest": TEXT,
    "naam_plaats_vest": TEXT,
    "provincie_vest": TEXT,
    "dt_in_bedrijf": DATE,
    "dt_uit_bedrijf": DATE,
    "is_active": BOOLEAN,
    "code_stand_record": TEXT,
}
CLEAN_REGISTER_SCHEMA = build_schema(source_row=LONG, **CLEAN_FIELDS)

# Fields displayed on a map. Required in externally produced cleaned or location files.
MAPPED_FIELDS = (
    *(
        "nr_administratie",
        "code_functie",
        "code_soort",
        "naam_volledig",
        "full_address",
        "postcode_vest",
    ),
    *("naam_plaats_vest", "provincie_vest", "dt_in_bedrijf", "dt_uit_bedrijf"),
)

KEY_FIELDS = ("nr_administratie", "code_soort", "postcode_vest")

# Identifies an address regardless of case, punctuation and abbreviations.
PLACE_KEY = ("standard_address", "postcode")


def with_type_codes(
    records: DataFrame, type_codes: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join `columns` from the type code lookup table on an exact code match. An inner join drops unknown codes."""
    return records.join(type_codes.select("code_soort", *columns), "code_soort", how)


def with_clean_fields(records: DataFrame) -> DataFrame:
    """Add `full_address` to raw records, clean the postcode and parse the opening and closing dates."""
    return records.withColumns(
        {
            "full_address": compose_address(*ADDRESS_FIELDS),
            "postcode_vest": clean_postcode("postcode_vest"),
            "dt_in_bedrijf": parse_date("dt_in_bedrijf"),
            "dt_uit_bedrijf": parse_date("dt_uit_bedrijf"),
        }
    )


def with_place(cleaned: DataFrame) -> DataFrame:
    """Add the `PLACE_KEY` columns to cleaned records."""
    key_columns = {
        "standard_address": standardize_address("full_address"),
        "postcode": col("postcode_vest"),
    }
    return with_columns_no_pushdown(cleaned, key_columns)


def has_place() -> Column:
    """Return whether both `PLACE_KEY` columns are non-empty."""
    return (col("standard_address") != "") & (col("postcode") != "")


def clean_records(
    records: DataFrame,
    type_codes: DataFrame,
    as_of: date | Column = AS_OF,
    id_cols: Sequence[str] = ("source_row",),
) -> DataFrame:
    """Clean a batch or streaming DataFrame of raw records, returning `id_cols` and `CLEAN_FIELDS`.

    Records with an unknown type code get empty strings for sector and institution type.
    """
    classified = with_type_codes(
        with_clean_fields(records), type_codes, "register_sector", "institution_type"
    )
    return classified.withColumns(
        {
            "education_sector": or_empty("register_sector"),
            "institution_type": or_empty("institution_type"),
            "is_active": is_active("dt_uit_bedrijf", as_of),
        }
    ).select(*id_cols, *CLEAN_FIELDS)


def load_cleaned(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Lazily read and clean the register in `data_dir` without writing any output."""
    records = read_table(spark, data_dir, "register_records")
    return clean_records(records, read_table(spark, data_dir, "type_codes"), as_of)


def read_and_clean(
    spark: SparkSession, register: str, as_of: date, type_codes: str | None
) -> DataFrame:
    """Read and clean the raw register at the given path, partitioning it for a full write."""
    records = repartition_small_input(read_register(spark, register), "source_row")
    return clean_records(records, read_type_codes(spark, type_codes), as_of)


def get_cleaned_output(spark: SparkSession, output_dir: str) -> Output:
    """Return the `Output` that `run_register_cleaning` writes to."""
    return Output(spark, output_dir, CLEAN_REGISTER_SCHEMA)


def read_cleaned(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `run_register_cleaning` or an externally cleaned CSV. Invalid CSV dates become null."""
    if is_csv(spark, path):
        required = (*MAPPED_FIELDS, "is_active")
        return read_stage_file(
            spark,
            path,
            CLEAN_FIELDS,
            required,
            lenient=("dt_in_bedrijf", "dt_uit_bedrijf"),
        )
    return get_cleaned_output(spark, path).read()


@scratch_scope()
def run_register_cleaning(
    spark: SparkSession,
    register: str,
    output: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
) -> JobResult:
    """Clean and classify a raw register (Parquet or UTF-8 CSV) and write it for downstream stages."""
    cleaned = read_and_clean(spark, register, as_of, type_codes)
    observation = Observation()
    cleaned = cleaned.observe(
        observation, count_if(col("education_sector") == "").alias("unclassified")
    )
    result = get_cleaned_output(spark, output).publish(cleaned, _build_report)
    if unclassified_count := observation.get["unclassified"]:
        log.warning(
            "%d records have an unknown type code; %s/report lists the codes",
            unclassified_count,
            output,
        )
    return result


def _build_report(cleaned: DataFrame) -> DataFrame:
    is_unclassified = col("education_sector") == ""
    metrics = {
        "records": lit(""),
        "is_active": "is_active",
        "unknown_code": when(is_unclassified, or_empty("code_soort")),
        "code_and_function": when(
            ~is_unclassified, concat("code_soort", lit(" "), "code_functie")
        ),
        **{f"missing_{name}": when(is_blank(name), "") for name in KEY_FIELDS},
    }
    return build_count_metrics(cleaned, metrics)


def clean_register(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return every register record with its full address, cleaned postcode, parsed dates and sector."""
    register = table_path(data_dir, "register_records")
    type_codes = table_path(data_dir, "type_codes")
    return run_register_cleaning(
        spark, register, new_scratch_folder(spark, "register"), as_of, type_codes
    ).rows


def reread_clean_register(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Round-trip the cleaned register through CSV. Empty strings become null; other values are unchanged."""
    csv_dir = new_scratch_folder(spark, "register-csv")
    register = table_path(data_dir, "register_records")
    type_codes = table_path(data_dir, "type_codes")
    write_csv(read_and_clean(spark, register, as_of, type_codes), csv_dir)
    return read_csv(spark, csv_dir, CLEAN_REGISTER_SCHEMA)
