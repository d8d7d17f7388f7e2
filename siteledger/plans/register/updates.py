"""Merge corrections, new versions and deletions into the register.

Updates can arrive late or be duplicated. The most recently issued update takes precedence and deletions are kept as
tombstones, so the result is independent of arrival order and batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from siteledger.functions.dates import parse_date
from siteledger.operators.columns import with_columns_no_pushdown
from siteledger.operators.picks import first_per_key
from siteledger.operators.sieve import sift
from siteledger.session import (
    materialize_sized,
    run_concurrently,
    new_scratch_folder,
    scratch_scope,
)
from siteledger.sources.keyed_table import DELETED_COLUMN, KeyedTable
from siteledger.sources.schemas import (
    DATE,
    LONG,
    REGISTER_FIELDS,
    TEXT,
    TIMESTAMP,
    build_schema,
    string_fields,
)
from siteledger.sources.tables import (
    read_register,
    read_table_at,
    table_path,
    write_table,
)

# Identifies a single version of an institution or branch.
VERSION_KEY = ("nr_administratie", "record_begin")

# Original records have a `source_row`; updated records have `update_id` and `issued_at` instead.
STORED_REGISTER_SCHEMA = build_schema(
    nr_administratie=TEXT,
    record_begin=DATE,
    source_row=LONG,
    update_id=LONG,
    issued_at=TIMESTAMP,
    **string_fields(name for name in REGISTER_FIELDS if name not in VERSION_KEY),
)


def _with_version_key(df: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(df, {"record_begin": parse_date("dt_begin_record")})


def _filter_missing_version_key(df: DataFrame) -> DataFrame:
    return (
        _with_version_key(df)
        .filter(isnull("nr_administratie") | isnull("record_begin"))
        .drop("record_begin")
    )


def _latest_per_version(df: DataFrame, *order_by: str) -> DataFrame:
    return first_per_key(
        _with_version_key(df).dropna(subset=VERSION_KEY),
        VERSION_KEY,
        [desc(name) for name in order_by],
    )


def deduplicate_versions(records: DataFrame) -> DataFrame:
    """Keep the last source row per `VERSION_KEY`, dropping rows that lack an identifier or a parseable start date."""
    return _latest_per_version(records, "source_row")


def build_initial_versions(records: DataFrame) -> DataFrame:
    """Build the initial register snapshot, before any updates are applied."""
    return _with_default_update_metadata(deduplicate_versions(records))


def _with_default_update_metadata(versions: DataFrame) -> DataFrame:
    null_metadata = {
        "update_id": lit(None).cast(LONG),
        "issued_at": lit(None).cast(TIMESTAMP),
    }
    return versions.withColumns(null_metadata).select(*STORED_REGISTER_SCHEMA.names)


def _build_initial_versions_for_store(records: DataFrame) -> DataFrame:
    """Like `build_initial_versions`, but shuffle full rows only for duplicate keys. Scans `records` three times."""
    keyed = _with_version_key(records).dropna(subset=VERSION_KEY)
    duplicate_keys = materialize_sized(
        keyed.groupBy(*VERSION_KEY).count().filter("count > 1")
    )
    candidates, unique = sift(keyed, duplicate_keys, VERSION_KEY)
    return _with_default_update_metadata(
        unique.unionByName(first_per_key(candidates, VERSION_KEY, [desc("source_row")]))
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the most recently issued update per version, in the stored register schema plus a `deleted` flag."""
    latest = _latest_per_version(updates, "issued_at", "update_id").withColumn(
        "source_row", lit(None).cast(LONG)
    )
    return latest.select(
        *STORED_REGISTER_SCHEMA.names,
        (col("change_kind") == "delete").alias(DELETED_COLUMN),
    )


def apply_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from `get_latest_updates` to `versions`."""
    upserts = changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    return upserts.unionByName(versions.join(changes, list(VERSION_KEY), "left_anti"))


def get_pending_changes(register: KeyedTable, updates: DataFrame) -> DataFrame:
    """Return the latest update per version if it is newer than any already applied to the stored register."""
    sequence_key = struct("issued_at", "update_id")
    applied = (
        register.read_with_deleted()
        .dropna(subset=["update_id"])
        .select(*VERSION_KEY, sequence_key.alias("_seen"))
    )
    joined = get_latest_updates(updates).join(applied, list(VERSION_KEY), "left")
    return joined.filter(isnull("_seen") | (sequence_key > col("_seen"))).drop("_seen")


def split_by_arrival_time(updates: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split the updates into `num_batches` consecutive, equal-length intervals of `received_at`."""
    received = col("received_at")
    min_micros, max_micros = updates.agg(
        unix_micros(F.min(received)), unix_micros(F.max(received))
    ).first()
    if min_micros is None:
        return []
    interval = (max_micros - min_micros) // num_batches + 1
    bounds = [
        timestamp_micros(lit(bound))
        for bound in range(min_micros, max_micros + interval + 1, interval)
    ]
    return [
        updates.filter((received >= start) & (received < end))
        for start, end in zip(bounds, bounds[1:])
    ]


def get_register_table(spark: SparkSession, store: str) -> KeyedTable:
    """Return the table of register versions in `store`."""
    return KeyedTable(spark, f"{store}/register", STORED_REGISTER_SCHEMA, VERSION_KEY)


def open_register(records: DataFrame, store: str) -> KeyedTable:
    """Open the register in `store`. On first use, load `records` and quarantine those without a version key."""
    register = get_register_table(records.sparkSession, store)
    if not register.exists():
        write_table(_filter_missing_version_key(records), f"{store}/quarantine/records")
        with scratch_scope():
            register.replace(_build_initial_versions_for_store(records))
    return register


def quarantine_updates(updates: DataFrame, store: str) -> None:
    """Merge updates without a version key into the quarantine table."""
    quarantine = KeyedTable(
        updates.sparkSession,
        f"{store}/quarantine/updates",
        updates.schema,
        ["update_id"],
    )
    quarantine.merge(_filter_missing_version_key(updates).distinct())


def run_register_upsert(
    spark: SparkSession, register: str, updates: str, store: str, batches: int = 3
) -> DataFrame:
    """Merge updates into the register in `store`, batched by arrival time, and return the stored table.

    The raw `register` is only loaded when the store is new. Rerunning with the same updates is idempotent.
    """
    records = read_register(spark, register)
    incoming = read_table_at(spark, updates, "register_updates")
    table, _ = run_concurrently(
        spark,
        lambda: open_register(records, store),
        lambda: quarantine_updates(incoming, store),
    )
    for batch in split_by_arrival_time(incoming, batches):
        table.merge(get_pending_changes(table, batch))
    return table.read().drop("issued_at")


def upsert_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register versions after applying all corrections, new versions and deletions."""
    register = table_path(data_dir, "register_records")
    updates = table_path(data_dir, "register_updates")
    return run_register_upsert(
        spark, register, updates, new_scratch_folder(spark, "register-store")
    )
