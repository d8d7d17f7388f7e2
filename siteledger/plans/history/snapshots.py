"""Point-in-time register snapshots and change detection between two dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from siteledger.defaults import PERIOD_END, PERIOD_START
from siteledger.functions.dates import parse_date
from siteledger.functions.lifecycle import in_operation
from siteledger.operators.columns import with_columns_no_pushdown
from siteledger.operators.picks import first_per_key
from siteledger.plans.register.cleaning import PLACE_KEY, with_clean_fields, with_place
from siteledger.sources.tables import read_table


def get_snapshot(records: DataFrame, day: date) -> DataFrame:
    """Return each institution's version as of `day`. If versions overlap, use the one with the latest start date."""
    parsed = with_columns_no_pushdown(
        records,
        {name: parse_date(name) for name in ("dt_begin_record", "dt_einde_record")},
    )
    is_effective = (col("dt_begin_record") <= day) & (
        coalesce("dt_einde_record", lit(day)) >= day
    )
    effective_versions = parsed.filter(isnotnull("nr_administratie") & is_effective)
    latest = first_per_key(
        effective_versions,
        ["nr_administratie"],
        [desc("dt_begin_record"), desc("source_row")],
    )
    return with_clean_fields(latest).select(
        "nr_administratie",
        "source_row",
        "dt_begin_record",
        "code_soort",
        "naam_volledig",
        "full_address",
        "postcode_vest",
        in_operation("dt_in_bedrijf", "dt_uit_bedrijf", day).alias("in_operation"),
    )


def compare_snapshots(records: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return institutions that operated on only one of the two dates, or whose address, name or type changed."""

    def get_operating_snapshot(day: date, alias: str) -> DataFrame:
        state = struct(
            "source_row",
            struct(*PLACE_KEY).alias("place"),
            "naam_volledig",
            "code_soort",
        )
        return with_place(get_snapshot(records, day).filter("in_operation")).select(
            "nr_administratie", state.alias(alias)
        )

    def has_changed(field: str) -> Column:
        return (
            isnotnull("before")
            & isnotnull("after")
            & ~equal_null(f"before.{field}", f"after.{field}")
        )

    flags = {
        "moved": has_changed("place"),
        "renamed": has_changed("naam_volledig"),
        "retyped": has_changed("code_soort"),
    }
    change_type = (
        when(isnull("before"), "appeared")
        .when(isnull("after"), "disappeared")
        .when(flags["moved"] | flags["renamed"] | flags["retyped"], "changed")
    )
    joined = get_operating_snapshot(first_day, "before").join(
        get_operating_snapshot(last_day, "after"), "nr_administratie", "full"
    )
    return joined.select(
        "nr_administratie",
        change_type.alias("difference"),
        *(flag.alias(name) for name, flag in flags.items()),
        col("before.source_row").alias("row_before"),
        col("after.source_row").alias("row_after"),
    ).dropna(subset=["difference"])


def register_as_of(
    spark: SparkSession, data_dir: str, day: date = PERIOD_END
) -> DataFrame:
    """Reconstruct the register as of `day` from its record versions."""
    return get_snapshot(read_table(spark, data_dir, "register_records"), day)


def register_changes(
    spark: SparkSession,
    data_dir: str,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
) -> DataFrame:
    """Return institutions that appeared, disappeared, moved, were renamed or changed type between two dates."""
    return compare_snapshots(
        read_table(spark, data_dir, "register_records"), first_day, last_day
    )
