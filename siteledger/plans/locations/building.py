"""Deduplicate the cleaned register into locations: the most recent record per sector and address.

The institution is not part of the key, so schools that share an address become one location.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    struct,
    unix_date,
)

from siteledger.defaults import AS_OF
from siteledger.functions.addresses import compose_raw_address, postcode_key
from siteledger.functions.dates import parse_mixed_date
from siteledger.functions.lifecycle import is_active, temporal_status
from siteledger.operators.ordering import with_row_number
from siteledger.operators.picks import first_per_key
from siteledger.plans.register.cleaning import (
    CLEAN_FIELDS,
    get_cleaned_output,
    load_cleaned,
    read_and_clean,
    read_cleaned,
    with_type_codes,
)
from siteledger.session import new_scratch_folder, scratch_scope
from siteledger.sources.outputs import (
    SECTOR_COLUMN,
    JobResult,
    SectorOutput,
    build_count_metrics,
    unpivot_metrics,
)
from siteledger.sources.schemas import ADDRESS_FIELDS, LONG, build_schema, string_fields
from siteledger.sources.tables import (
    read_table,
    read_type_codes,
    table_path,
    write_table,
)
from siteledger.taxonomy import SECTORS

LOCATION_KEY = (SECTOR_COLUMN, "full_address", "postcode_cleaned")
LOCATIONS_SCHEMA = build_schema(
    source_row=LONG,
    **CLEAN_FIELDS,
    **string_fields(
        ["postcode_cleaned", "location_type", "function_type", "temporal_status"]
    ),
)


def recency_order(tiebreakers: Sequence[str] = ("source_row",)) -> list[Column]:
    """Order by latest start, then earliest end. Nulls sort last, so a closed record ranks above an open one."""
    return [
        desc_nulls_last("dt_in_bedrijf"),
        *map(asc_nulls_last, ["dt_uit_bedrijf", *tiebreakers]),
    ]


def recency_key(tiebreaker: str = "source_row") -> Column:
    """Build a single sort key equivalent to `recency_order`, for use where a rank would need a global sort."""
    max_int = lit(2**31 - 1)
    start = coalesce(-unix_date("dt_in_bedrijf"), max_int)
    end = coalesce(unix_date("dt_uit_bedrijf"), max_int)
    return struct(start.alias("start"), end.alias("end"), tiebreaker)


def build_location_records(cleaned: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Keep cleaned records with a known type code, and add their location sector and location columns."""
    typed = with_type_codes(cleaned, type_codes, "location_sector", how="inner")
    return with_location_fields(typed, col("location_sector")).drop("location_sector")


def with_location_fields(cleaned: DataFrame, sector: Column) -> DataFrame:
    """Assign `sector` to cleaned records and add the remaining columns of `LOCATIONS_SCHEMA`."""
    return cleaned.withColumns(
        {
            SECTOR_COLUMN: sector,
            "postcode_cleaned": postcode_key("postcode_vest"),
            "location_type": col("code_soort"),
            "function_type": col("code_functie"),
            "temporal_status": temporal_status("is_active"),
        }
    )


def latest_per_location(
    records: DataFrame, tiebreakers: Sequence[str] = ("source_row",)
) -> DataFrame:
    """Deduplicate location records, keeping the first per location in `recency_order`."""
    # Spark sorts fastest when the leading key has high cardinality, so the postcode goes first.
    return first_per_key(records, LOCATION_KEY[::-1], recency_order(tiebreakers))


def build_locations_from_raw(
    records: DataFrame, type_codes: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Build locations from an uncleaned extract, where dates may be ISO and `full_address` may be missing."""
    if "full_address" not in records.columns:
        records = records.withColumn(
            "full_address", compose_raw_address(*ADDRESS_FIELDS)
        )
    parsed = records.withColumns(
        {name: parse_mixed_date(name) for name in ("dt_in_bedrijf", "dt_uit_bedrijf")}
    )
    flagged = parsed.withColumn("is_active", is_active("dt_uit_bedrijf", as_of))
    return latest_per_location(build_location_records(flagged, type_codes))


def load_location_records(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the location records from a data directory, before deduplication."""
    return build_location_records(
        load_cleaned(spark, data_dir, as_of), read_table(spark, data_dir, "type_codes")
    )


def load_locations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the deduplicated locations from a data directory without writing any output."""
    return latest_per_location(load_location_records(spark, data_dir, as_of))


def get_location_output(spark: SparkSession, output_dir: str) -> SectorOutput:
    """Return the `SectorOutput` for an output directory of `run_location_building`."""
    return SectorOutput(spark, output_dir, LOCATIONS_SCHEMA)


def store_locations(
    spark: SparkSession,
    data_dir: str,
    sectors: Sequence[str] = SECTORS,
    as_of: date = AS_OF,
) -> str:
    """Write the location table to a scratch directory for a downstream job, and return its path."""
    output_dir = new_scratch_folder(spark, "locations")
    get_location_output(spark, output_dir).store(
        load_locations(spark, data_dir, as_of), sectors
    )
    return output_dir


def publish_locations(
    records: DataFrame, output: str, sectors: Sequence[str] = SECTORS
) -> JobResult:
    """Overwrite `sectors` in a location output with the latest record per location, sorted newest first."""

    def build_metrics(locations: DataFrame) -> list[DataFrame]:
        location_counts = locations.groupBy(SECTOR_COLUMN).agg(
            count("*").alias("locations")
        )
        counts = location_counts.join(
            records.groupBy(SECTOR_COLUMN).agg(count("*").alias("records")),
            SECTOR_COLUMN,
        )
        counts = counts.withColumn(
            "duplicates_removed", col("records") - col("locations")
        )
        category_columns = ("location_type", "function_type", "temporal_status")
        return [
            unpivot_metrics(counts),
            build_count_metrics(locations, {name: name for name in category_columns}),
        ]

    return get_location_output(records.sparkSession, output).publish(
        sectors,
        build=lambda _: latest_per_location(records),
        as_csv=lambda _, locations: locations.orderBy(*recency_order()),
        report=build_metrics,
    )


@scratch_scope()
def run_location_building(
    spark: SparkSession,
    cleaned: str,
    output: str,
    sectors: Sequence[str] = SECTORS,
    type_codes: str | None = None,
) -> JobResult:
    """Deduplicate a cleaned register, stored by this library or as plain CSV, into one location table per sector."""
    records = build_location_records(
        read_cleaned(spark, cleaned), read_type_codes(spark, type_codes)
    )
    return publish_locations(records, output, sectors)


def build_locations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the most recent record per sector, address and postcode."""
    cleaned_dir = new_scratch_folder(spark, "register")
    output_dir = new_scratch_folder(spark, "locations")
    register_path = table_path(data_dir, "register_records")
    type_codes_path = table_path(data_dir, "type_codes")
    get_cleaned_output(spark, cleaned_dir).store(
        read_and_clean(spark, register_path, as_of, type_codes_path)
    )
    return run_location_building(
        spark, cleaned_dir, output_dir, type_codes=type_codes_path
    ).complete_rows()


def locations_from_raw(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build locations directly from the raw register, accepting both ISO and day-first dates."""
    records = read_table(spark, data_dir, "register_records")
    type_codes = read_table(spark, data_dir, "type_codes")
    detail_columns = [
        "nr_administratie",
        "code_soort",
        "dt_in_bedrijf",
        "dt_uit_bedrijf",
        "temporal_status",
    ]
    return build_locations_from_raw(records, type_codes, as_of).select(
        "source_row", *LOCATION_KEY, *detail_columns
    )


def write_sorted_by_recency(locations: DataFrame, output: str) -> DataFrame:
    """Rank each sector's locations from newest to oldest, and write them so that file order matches rank order."""
    date_columns = ["dt_in_bedrijf", "dt_uit_bedrijf"]
    ranked = with_row_number(
        locations.select("source_row", SECTOR_COLUMN, *date_columns),
        [SECTOR_COLUMN],
        recency_order(),
        "recency_rank",
    )
    stored = write_table(
        ranked.orderBy(SECTOR_COLUMN, "recency_rank"), f"{output}/table", SECTOR_COLUMN
    )
    return stored.select("source_row", SECTOR_COLUMN, "recency_rank", *date_columns)


def location_recency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's position in its sector's files, which are sorted newest first."""
    return write_sorted_by_recency(
        load_locations(spark, data_dir), new_scratch_folder(spark, "recency")
    )
