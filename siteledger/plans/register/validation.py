"""Validate register records and quarantine invalid ones with their rule violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    concat_ws,
    explode,
    isnull,
    size,
    when,
)

from siteledger.functions.addresses import clean_postcode, is_valid_postcode
from siteledger.functions.dates import parse_date
from siteledger.functions.text import is_blank, or_empty
from siteledger.plans.register.cleaning import with_type_codes
from siteledger.session import new_scratch_folder
from siteledger.sources.schemas import ADDRESS_FIELDS
from siteledger.sources.tables import (
    read_register,
    read_type_codes,
    table_path,
    write_table,
)
from siteledger.taxonomy import FUNCTIONS

OPEN_END_DATE = "31-12-9999"


def with_rule_violations(records: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Add a `broken_rules` array listing the rules each raw record violates, leaving other columns unchanged."""
    enriched = with_type_codes(records, type_codes, "code_role").withColumns(
        {"_start": parse_date("dt_in_bedrijf"), "_end": parse_date("dt_uit_bedrijf")}
    )
    rules = {
        "missing_id": is_blank("nr_administratie"),
        "unknown_code": isnull("code_role"),
        "unknown_function": ~or_empty("code_functie").isin(*FUNCTIONS),
        "blank_address": is_blank(concat_ws("", *ADDRESS_FIELDS)),
        "bad_postcode": ~is_valid_postcode(clean_postcode("postcode_vest")),
        "no_start": isnull("_start"),
        "bad_end": (col("dt_uit_bedrijf") != OPEN_END_DATE) & isnull("_end"),
        "end_before_start": col("_end") < col("_start"),
    }
    violations = array_remove(
        array(*(when(failed, name).otherwise("") for name, failed in rules.items())), ""
    )
    return enriched.select(*records.columns, violations.alias("broken_rules"))


def run_validation(
    spark: SparkSession, register: str, output: str, type_codes: str | None = None
) -> DataFrame:
    """Split a raw register into `records/verdict=sound` and `records/verdict=quarantine` under `output`.

    One pass writes both, so each record lands in exactly one. Returns the quarantined records.
    """
    validated = with_rule_violations(
        read_register(spark, register), read_type_codes(spark, type_codes)
    )
    status = when(size("broken_rules") > 0, "quarantine").otherwise("sound")
    stored = write_table(
        validated.withColumn("verdict", status), f"{output}/records", "verdict"
    )
    return stored.filter(col("verdict") == "quarantine").drop("verdict")


def validate_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per register record and violated rule."""
    register = table_path(data_dir, "register_records")
    type_codes = table_path(data_dir, "type_codes")
    quarantined = run_validation(
        spark, register, new_scratch_folder(spark, "validation"), type_codes
    )
    return quarantined.select(
        "source_row", explode("broken_rules").alias("broken_rule"), "nr_administratie"
    )
