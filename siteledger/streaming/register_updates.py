"""Streaming jobs that clean register updates, maintain the latest locations, and geocode updates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from siteledger.defaults import AS_OF
from siteledger.operators.skew import lookup_join
from siteledger.plans.geocoding.gazetteer import (
    deduplicate_gazetteer,
    filter_geocoded_sectors,
    with_gazetteer_coordinates,
    with_geocode_query,
)
from siteledger.plans.locations.building import (
    LOCATION_KEY,
    build_location_records,
    recency_key,
)
from siteledger.plans.register.cleaning import CLEAN_FIELDS, clean_records
from siteledger.session import materialize, run_concurrently, new_scratch_folder
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.sources.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from siteledger.sources.tables import read_table_at, read_type_codes, table_path
from siteledger.streaming.runner import (
    AppendTable,
    TriggerConfig,
    read_stream,
    run_stream,
)

CLEAN_UPDATES_SCHEMA = build_schema(update_id=LONG, issued_at=TIMESTAMP, **CLEAN_FIELDS)
DELETIONS_SCHEMA = build_schema(
    update_id=LONG, issued_at=TIMESTAMP, nr_administratie=TEXT, dt_begin_record=TEXT
)
GEOCODED_UPDATES_SCHEMA = build_schema(
    update_id=LONG,
    education_sector=TEXT,
    geocode_query=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

_UPDATE_KEY_COLUMNS = ("update_id", "issued_at")


def _is_deletion() -> Column:
    return col("change_kind") == "delete"


def _extract_location_records(
    updates: DataFrame, type_codes: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    return build_location_records(
        clean_records(
            updates.filter(~_is_deletion()), type_codes, as_of, _UPDATE_KEY_COLUMNS
        ),
        type_codes,
    )


def run_update_cleaning_stream(
    spark: SparkSession,
    updates: str,
    output: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append deduplicated updates to `updates` (after cleaning) or `deletions` under `output`. Return the `updates` table.

    The state store retains every `update_id` seen, so duplicates are dropped no matter how late they arrive.
    """
    type_codes_df = read_type_codes(spark, type_codes)
    updates_table = AppendTable(spark, f"{output}/updates", CLEAN_UPDATES_SCHEMA)
    deletions_table = AppendTable(spark, f"{output}/deletions", DELETIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(batch_df)
        run_concurrently(
            spark,
            lambda: updates_table.append(
                clean_records(
                    changes.filter(~_is_deletion()),
                    type_codes_df,
                    as_of,
                    _UPDATE_KEY_COLUMNS,
                ),
                batch_id,
            ),
            lambda: deletions_table.append(changes.filter(_is_deletion()), batch_id),
        )

    run_stream(
        read_stream(spark, updates, "register_updates", pace).dropDuplicates(
            ["update_id"]
        ),
        process_batch,
        output,
        pace,
    )
    return updates_table.read()


def run_latest_location_stream(
    spark: SparkSession,
    updates: str,
    output: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest update per sector and address into `locations` under `output` and return that table.

    The state is one row per location. Duplicates do not affect min and max aggregates, so no deduplication state is needed.
    """
    records = _extract_location_records(
        read_stream(spark, updates, "register_updates", pace),
        read_type_codes(spark, type_codes),
        as_of,
    )
    update = struct(
        "update_id",
        "nr_administratie",
        "dt_in_bedrijf",
        "dt_uit_bedrijf",
        "temporal_status",
    )
    latest = (
        records.groupBy(*LOCATION_KEY)
        .agg(
            min_by(update, recency_key("update_id")).alias("update"),
            F.max("issued_at").alias("last_issued_at"),
        )
        .select(*LOCATION_KEY, "update.*", "last_issued_at")
    )
    table = KeyedTable(spark, f"{output}/locations", latest.schema, LOCATION_KEY)
    run_stream(
        latest, lambda batch_df, _: table.merge(batch_df), output, pace, mode="update"
    )
    return table.read()


def run_update_geocoding_stream(
    spark: SparkSession,
    updates: str,
    gazetteer: str,
    output: str,
    type_codes: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Geocode deduplicated updates, append them to `geocodes` under `output` partitioned by sector, and return that table."""
    gazetteer_df = materialize(
        deduplicate_gazetteer(read_table_at(spark, gazetteer, "gazetteer"))
    )
    records = _extract_location_records(
        read_stream(spark, updates, "register_updates", pace),
        read_type_codes(spark, type_codes),
    )
    queries = with_geocode_query(filter_geocoded_sectors(records))
    geocode_inputs = queries.select(
        "update_id", SECTOR_COLUMN, "geocode_query", "full_address", "postcode_vest"
    )
    deduplicated = geocode_inputs.dropDuplicates(["update_id"])
    table = AppendTable(spark, f"{output}/geocodes", GEOCODED_UPDATES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            with_gazetteer_coordinates(
                materialize(batch_df), gazetteer_df, lookup_join
            ),
            batch_id,
            SECTOR_COLUMN,
        )

    run_stream(deduplicated, process_batch, output, pace)
    return table.read()


def stream_clean_updates(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return deduplicated, cleaned and classified register updates, excluding deletions."""
    updates = table_path(data_dir, "register_updates")
    type_codes = table_path(data_dir, "type_codes")
    return run_update_cleaning_stream(
        spark, updates, new_scratch_folder(spark, "clean-updates"), as_of, type_codes
    )


def stream_latest_locations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the latest update per sector and address, maintained incrementally from the update stream."""
    updates = table_path(data_dir, "register_updates")
    type_codes = table_path(data_dir, "type_codes")
    return run_latest_location_stream(
        spark, updates, new_scratch_folder(spark, "latest-locations"), as_of, type_codes
    )


def stream_geocode_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates for new and changed records in the geocoded sectors."""
    updates = table_path(data_dir, "register_updates")
    gazetteer = table_path(data_dir, "gazetteer")
    output = new_scratch_folder(spark, "geocoded-updates")
    return run_update_geocoding_stream(
        spark, updates, gazetteer, output, table_path(data_dir, "type_codes")
    )
