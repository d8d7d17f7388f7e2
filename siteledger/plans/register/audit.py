"""Audit the raw register for code usage and institutions without locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from siteledger.functions import ColumnOrName, as_column
from siteledger.functions.dates import decade, parse_mixed_date
from siteledger.functions.lifecycle import audit_status
from siteledger.operators.skew import lookup_join
from siteledger.operators.tallies import value_counts
from siteledger.plans.register.cleaning import with_type_codes
from siteledger.sources.tables import (
    read_register,
    read_table,
    read_type_codes,
    table_path,
)
from siteledger.taxonomy import SECTORS

AUDIT_KEY = ("report", "sector", "code_soort", "item")
AUDITED_FIELDS = (
    "nr_administratie",
    "code_functie",
    "code_soort",
    "dt_in_bedrijf",
    "dt_uit_bedrijf",
)
NO_DECADE = -1


def audit_records(records: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Return all audit reports in long format: the `AUDIT_KEY` columns (empty strings if unused) and a count `n`.

    * total, function, province, status: records per sector. A code that the register and the location stage
      classify differently counts in both sectors. The province report is omitted if that column is missing.
    * opened, closed: records per code (including unknown codes) and decade; -1 indicates a missing date.
    * institutions, locations: records by code role.
    * without_locations: institution numbers with no location record.
    """
    return _count_records(records, type_codes).unionByName(
        _count_institutions_without_locations(records, type_codes)
    )


def _build_audit_key(
    report: ColumnOrName, condition: Column, **key_fields: ColumnOrName
) -> Column:
    """Return the `AUDIT_KEY` struct for a report row, or null if `condition` is not met."""
    values = [
        as_column(key_fields.get(name, lit(""))).alias(name) for name in AUDIT_KEY[1:]
    ]
    return when(condition, struct(as_column(report).alias("report"), *values))


def _count_records(records: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Pre-aggregate records by code and field value, then sum the counts for each matching audit key."""
    fields = {
        "records": lit(""),
        "function": "code_functie",
        "status": audit_status("dt_uit_bedrijf"),
        "opened": coalesce(decade(parse_mixed_date("dt_in_bedrijf")), lit(NO_DECADE)),
        "closed": coalesce(decade(parse_mixed_date("dt_uit_bedrijf")), lit(NO_DECADE)),
    }
    if "provincie_vest" in map(str.lower, records.columns):
        fields["province"] = "provincie_vest"
    counts = value_counts(records.dropna(subset=["code_soort"]), fields, ["code_soort"])
    # Include zero totals for codes with no records.
    zeros = type_codes.select("code_soort", lit("records"), lit(""), lit(0))
    classified = with_type_codes(
        counts.union(zeros),
        type_codes,
        "register_sector",
        "location_sector",
        "code_role",
    )

    field, role = col("field"), col("code_role")
    is_total = field == "records"
    is_profile = field.isin("function", "province", "status")
    is_known = role.isNotNull()
    sectors_differ = col("location_sector") != col("register_sector")
    detail_fields = {"code_soort": "code_soort", "item": "value"}
    audit_keys = array(
        _build_audit_key(lit("total"), is_total & is_known, sector="register_sector"),
        _build_audit_key(
            lit("total"), is_total & sectors_differ, sector="location_sector"
        ),
        _build_audit_key(
            field, is_profile & is_known, sector="register_sector", **detail_fields
        ),
        _build_audit_key(
            field,
            is_profile & sectors_differ,
            sector="location_sector",
            **detail_fields
        ),
        _build_audit_key(field, field.isin("opened", "closed"), **detail_fields),
        _build_audit_key(
            lit("institutions"),
            is_total & (role == "institution"),
            sector="location_sector",
        ),
        _build_audit_key(
            lit("locations"), is_total & (role == "location"), code_soort="code_soort"
        ),
    )
    exploded = classified.select(inline(audit_keys), "count").dropna(subset=["report"])
    return exploded.groupBy(*AUDIT_KEY).agg(F.sum("count").alias("n"))


def _count_institutions_without_locations(
    records: DataFrame, type_codes: DataFrame
) -> DataFrame:
    classified = with_type_codes(
        records, type_codes, "location_sector", "code_role", how="inner"
    )
    sector_flags = [
        bool_or(col("location_sector") == sector).alias(sector) for sector in SECTORS
    ]
    has_location = bool_or(col("code_role") == "location").alias("has_location")
    unmatched = (
        classified.groupBy("nr_administratie")
        .agg(has_location, *sector_flags)
        .filter(~col("has_location"))
    )
    counts = (
        unmatched.unpivot([], list(SECTORS), "sector", "listed")
        .filter("listed")
        .groupBy("sector")
        .count()
    )
    audit_key = _build_audit_key(lit("without_locations"), lit(True), sector="sector")
    return counts.select(inline(array(audit_key)), col("count").alias("n"))


def compare_institution_and_location_counts(
    records: DataFrame, type_codes: DataFrame
) -> DataFrame:
    """Return each location code's record count and its sector's institution record count, including zeros."""
    per_code = lookup_join(
        type_codes, records.groupBy("code_soort").count(), ["code_soort"]
    ).fillna({"count": 0})
    per_code = per_code.withColumnRenamed("location_sector", "education_sector")
    is_location = col("code_role") == "location"
    institutions = (
        per_code.filter(~is_location)
        .groupBy("education_sector")
        .agg(F.sum("count").alias("institution_records"))
    )
    locations = per_code.filter(is_location).select(
        "education_sector",
        col("code_soort").alias("location_code"),
        col("count").alias("location_records"),
    )
    return locations.join(institutions, "education_sector")


def run_audit(
    spark: SparkSession, register: str, type_codes: str | None = None
) -> DataFrame:
    """Run a read-only audit of a raw register (Parquet or UTF-8 CSV)."""
    return audit_records(
        read_register(spark, register, AUDITED_FIELDS),
        read_type_codes(spark, type_codes),
    )


def audit_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw register counts by code, function, status, province and decade in long format."""
    return run_audit(
        spark,
        table_path(data_dir, "register_records"),
        table_path(data_dir, "type_codes"),
    )


def institution_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch type's record count with its sector's institution record count."""
    records = read_table(spark, data_dir, "register_records")
    return compare_institution_and_location_counts(
        records, read_table(spark, data_dir, "type_codes")
    )
