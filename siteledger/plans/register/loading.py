"""Validate and load CSV deliveries of register or programme records."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    lit,
    sha2,
    sort_array,
    when,
    zeroifnull,
)

from siteledger.defaults import AS_OF
from siteledger.operators.skew import join_group_aggregates
from siteledger.plans.programs.cleaning import (
    CLEAN_PROGRAMS_SCHEMA,
    with_program_fields,
)
from siteledger.plans.register.cleaning import CLEAN_REGISTER_SCHEMA, clean_records
from siteledger.session import materialize_sized, run_concurrently, scratch_scope
from siteledger.sources.deliveries import (
    LAYOUTS,
    parse_archived_deliveries,
    read_deliveries,
)
from siteledger.sources.extract_store import RECORD_KEY_SCHEMA, ExtractStore
from siteledger.sources.outputs import SECTOR_COLUMN
from siteledger.sources.tables import read_table, read_type_codes, write_table

# Columns of each dataset's cleaned records that appear in the load overview.
OVERVIEW_COLUMNS = (
    "identifier",
    "full_name",
    SECTOR_COLUMN,
    "start_date",
    "end_date",
    "is_active",
)
_OVERVIEW_SOURCE_COLUMNS = {
    "register": (
        "nr_administratie",
        "naam_volledig",
        SECTOR_COLUMN,
        "dt_in_bedrijf",
        "dt_uit_bedrijf",
        "is_active",
    ),
    "programs": (
        "opleidingscode",
        "naam",
        SECTOR_COLUMN,
        "begindatum",
        "einddatum",
        "is_active",
    ),
}


@scratch_scope()
def run_delivery_load(
    spark: SparkSession, inbox: str, dataset: str, output: str
) -> DataFrame:
    """Load a directory of register or programs deliveries into `records`, writing rejects to `quarantine`.

    Columns are resolved from each file's header. Returns the stored records with their source file name and position.
    """
    parsed = read_deliveries(spark, inbox, LAYOUTS[dataset])
    records, _ = run_concurrently(
        spark,
        lambda: write_table(parsed.accepted_records(), f"{output}/records"),
        lambda: write_table(parsed.rejections(), f"{output}/quarantine"),
    )
    return records


def get_cleaned_extract_store(
    spark: SparkSession, output: str, dataset: str
) -> ExtractStore:
    """Return the `ExtractStore` that `run_extract_load` uses for `dataset`."""
    return ExtractStore(
        spark,
        output,
        (CLEAN_REGISTER_SCHEMA if dataset == "register" else CLEAN_PROGRAMS_SCHEMA)[1:],
    )


@scratch_scope()
def run_extract_load(
    spark: SparkSession,
    inbox: str,
    dataset: str,
    output: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
) -> DataFrame:
    """Load and clean the register or programs extracts in a directory, accepting or rejecting each file in full.

    A valid extract's cleaned records overwrite those stored in `output` under the same file name. A malformed extract
    changes no records and is logged in `faults` with the error reason and position. `ledger` holds the full delivery
    history. Returns an overview of this load, with one row per cleaned record and one per malformed extract.
    """

    def clean(records: DataFrame) -> DataFrame:
        if dataset == "register":
            return clean_records(
                records,
                read_type_codes(spark, type_codes),
                as_of,
                RECORD_KEY_SCHEMA.names,
            )
        return with_program_fields(records, as_of)

    parsed = read_deliveries(spark, inbox, LAYOUTS[dataset])
    loaded, errors = get_cleaned_extract_store(spark, output, dataset).load(
        parsed, clean
    )
    overview = loaded.select(
        *RECORD_KEY_SCHEMA.names, *_OVERVIEW_SOURCE_COLUMNS[dataset], lit("cleaned")
    ).toDF(*RECORD_KEY_SCHEMA.names, *OVERVIEW_COLUMNS, "reason")
    return overview.unionByName(errors, allowMissingColumns=True).select(
        *RECORD_KEY_SCHEMA.names,
        lit(dataset).alias("dataset"),
        col("reason").alias("outcome"),
        "byte_offset",
        *OVERVIEW_COLUMNS,
    )


def validate_deliveries(archive: DataFrame) -> DataFrame:
    """Return each delivery's status, malformed record counts and the earlier delivery it duplicates, if any."""
    dedup_key = ["dataset", "digest"]
    supported = archive.filter(col("dataset").isin(*LAYOUTS))
    hashes, *results = run_concurrently(
        archive.sparkSession,
        lambda: materialize_sized(
            supported.select(
                "file_id", "dataset", sha2("file_bytes", 256).alias("digest")
            )
        ),
        *(
            partial(_validate_dataset_deliveries, archive, dataset)
            for dataset in LAYOUTS
        ),
    )
    originals = hashes.groupBy(*dedup_key).agg(
        F.min("file_id").alias("copy_of"), count("*").alias("sent")
    )
    duplicates = join_group_aggregates(
        hashes, materialize_sized(originals), dedup_key, "sent"
    ).filter("copy_of != file_id")
    return reduce(DataFrame.union, results).join(
        duplicates.select("file_id", "copy_of"), "file_id", "left"
    )


def _validate_dataset_deliveries(archive: DataFrame, dataset: str) -> DataFrame:
    parsed = parse_archived_deliveries(archive, dataset)
    status = col("file_status")
    field_count_diff = col("surplus")
    counts = parsed.readable_records().groupBy("file")
    counts = counts.agg(
        count_if(field_count_diff < 0).alias("short_records"),
        count_if(field_count_diff > 0).alias("long_records"),
    )
    return parsed.files.join(counts, "file", "left").select(
        "file_id",
        lit(dataset).alias("dataset"),
        status,
        when(status == "missing_columns", array_join(sort_array("missing"), ",")).alias(
            "missing_columns"
        ),
        when(status == "ok", col("records")).otherwise(0).alias("records"),
        *(zeroifnull(name).alias(name) for name in ("short_records", "long_records")),
    )


def check_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check archived deliveries for encoding errors, missing columns, malformed records and duplicate files."""
    return validate_deliveries(read_table(spark, data_dir, "csv_files"))
