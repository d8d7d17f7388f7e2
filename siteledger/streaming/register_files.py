"""Ingest and clean register files exactly once as they land in a directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from siteledger.defaults import AS_OF
from siteledger.plans.register.cleaning import CLEAN_FIELDS, clean_records
from siteledger.session import run_concurrently
from siteledger.sources.csv_records import lines_from_scan
from siteledger.sources.deliveries import (
    LAYOUTS,
    REJECTIONS_SCHEMA,
    resolve_file_names,
    parse_deliveries,
)
from siteledger.sources.extract_store import RECORD_KEY_SCHEMA
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import build_schema
from siteledger.sources.tables import read_type_codes
from siteledger.streaming.runner import (
    AppendTable,
    TriggerConfig,
    create_file_stream_reader,
    list_batch_files,
    run_stream,
)

DELIVERED_RECORDS_SCHEMA = StructType(
    [*RECORD_KEY_SCHEMA, *build_schema(**CLEAN_FIELDS)]
)


def get_quarantine_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table of rejected files and records with too many fields, written by `run_register_file_stream`."""
    return KeyedTable(
        spark, f"{output}/quarantine", REJECTIONS_SCHEMA, RECORD_KEY_SCHEMA.names
    )


def run_register_file_stream(
    spark: SparkSession,
    inbox: str,
    output: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Watch a directory of register deliveries and append their cleaned records to `records` under `output`.

    Each record includes the full name of its source file. Input that cannot be loaded goes to `quarantine` without
    failing the stream. Returns the stored records.
    """
    type_codes_df = read_type_codes(spark, type_codes)
    records = AppendTable(spark, f"{output}/records", DELIVERED_RECORDS_SCHEMA)
    quarantine = get_quarantine_table(spark, output)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        batch_files = resolve_file_names(
            list_batch_files(spark, output, batch_id), inbox
        ).withColumn("has_bytes", lit(False))
        parsed = parse_deliveries(batch_files, lines, LAYOUTS["register"])
        cleaned = clean_records(
            parsed.accepted_records(), type_codes_df, as_of, RECORD_KEY_SCHEMA.names
        )
        run_concurrently(
            spark,
            lambda: records.append(cleaned, batch_id),
            lambda: quarantine.merge(parsed.rejections()),
        )

    run_stream(
        lines_from_scan(
            create_file_stream_reader(spark, pace).text(inbox, lineSep="\n")
        ),
        process_batch,
        output,
        pace,
    )
    return records.read()
