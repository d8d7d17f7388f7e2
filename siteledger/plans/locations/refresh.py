"""Refresh stored locations after register updates, either incrementally by address or by rebuilding a sector."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from siteledger.defaults import AS_OF
from siteledger.operators.sieve import possibly_among, without_keys
from siteledger.operators.skew import lookup_join
from siteledger.plans.locations.building import (
    LOCATION_KEY,
    latest_per_location,
    load_location_records,
    get_location_output,
    build_location_records,
    publish_locations,
)
from siteledger.plans.locations.stored import current_locations
from siteledger.plans.register.cleaning import clean_records
from siteledger.plans.register.updates import (
    VERSION_KEY,
    apply_changes,
    get_latest_updates,
    open_register,
    get_pending_changes,
    quarantine_updates,
    build_initial_versions,
    get_register_table,
)
from siteledger.session import (
    materialize,
    materialize_sized,
    run_concurrently,
    new_scratch_folder,
    scratch_scope,
)
from siteledger.sources.keyed_table import DELETED_COLUMN, KeyedTable
from siteledger.sources.outputs import SECTOR_COLUMN, JobResult
from siteledger.sources.tables import (
    read_register,
    read_table_at,
    read_type_codes,
    table_path,
    write_table,
)
from siteledger.taxonomy import SECTORS

# Also the tiebreakers for equal dates: unchanged records sort before updated ones.
_LINEAGE_COLUMNS = ("source_row", "update_id")


def _to_location_records(
    versions: DataFrame, type_codes: DataFrame, as_of: date
) -> DataFrame:
    return build_location_records(
        clean_records(versions, type_codes, as_of, _LINEAGE_COLUMNS), type_codes
    )


def compute_location_changes(
    versions: DataFrame, changes: DataFrame, type_codes: DataFrame, as_of: date
) -> DataFrame:
    """Compute the new state of each location affected by `changes`, flagged `deleted` if no record remains.

    A change affects both the old and the new address of its record. Only the records at those addresses are
    re-ranked, so the next best replaces one that moved or was deleted. Most others are filtered out before the shuffle.
    """
    replaced = possibly_among(versions, changes, VERSION_KEY).join(
        changes, list(VERSION_KEY), "left_semi"
    )
    upserts = changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    changed_versions = replaced.unionByName(upserts)
    affected_keys = materialize_sized(
        _to_location_records(changed_versions, type_codes, as_of)
        .select(*LOCATION_KEY)
        .distinct()
    )
    current = upserts.unionByName(without_keys(versions, changes, VERSION_KEY))
    # Materialize because the join may count its keys first, which must not read and clean the whole register again.
    records = materialize_sized(
        possibly_among(
            _to_location_records(current, type_codes, as_of),
            affected_keys,
            LOCATION_KEY,
        )
    )
    latest = latest_per_location(
        lookup_join(
            records, affected_keys, LOCATION_KEY, "left_semi", _LINEAGE_COLUMNS
        ),
        _LINEAGE_COLUMNS,
    )
    return affected_keys.join(latest, list(LOCATION_KEY), "left").withColumn(
        DELETED_COLUMN, isnull("nr_administratie")
    )


def initialize_location_store(
    records: DataFrame, store: str, type_codes: DataFrame, as_of: date = AS_OF
) -> None:
    """Write the initial snapshot of the raw register's versions and locations, unless `store` already has them."""
    versions = open_register(records, store)
    locations = current_locations(records.sparkSession, store)
    if not locations.exists():
        snapshot = latest_per_location(
            _to_location_records(versions.read(), type_codes, as_of), _LINEAGE_COLUMNS
        )
        locations.replace(snapshot.withColumn("first_row", col("source_row")))


def merge_updates(
    updates: DataFrame, store: str, type_codes: DataFrame, as_of: date = AS_OF
) -> KeyedTable:
    """Merge updates into an initialized store, write removed locations to `removed`, and return the location table."""
    spark = updates.sparkSession
    versions = get_register_table(spark, store).checked()
    locations = current_locations(spark, store).checked()
    changes, _ = run_concurrently(
        spark,
        lambda: materialize_sized(get_pending_changes(versions, updates)),
        lambda: quarantine_updates(updates, store),
    )
    location_changes = compute_location_changes(
        versions.read(), changes, type_codes, as_of
    )
    first_rows = locations.read_with_deleted().select(*LOCATION_KEY, "first_row")
    locations.merge(location_changes.join(first_rows, list(LOCATION_KEY), "left"))
    # Merge the register last: until it has the changes, a rerun finds them pending and repeats the steps above.
    removed = get_removed_locations(locations)
    run_concurrently(
        spark,
        lambda: versions.merge(changes),
        lambda: write_table(removed, f"{store}/removed"),
    )
    return locations


def get_removed_locations(locations: KeyedTable) -> DataFrame:
    """Return the key and `first_row` of the stored locations whose `location_change` is 'removed'."""
    # Filtering on the plain column allows predicate pushdown, so Parquet skips row groups with no deleted rows.
    deleted = locations.read_with_deleted().filter(col(DELETED_COLUMN))
    return deleted.filter(location_change() == "removed").select(
        *LOCATION_KEY, "first_row"
    )


def location_change() -> Column:
    """Classify a location as kept, added, replaced or removed since the initial snapshot. Requires `deleted`."""
    is_new = isnull("first_row")
    is_unchanged = col("first_row") == col("source_row")
    change_type = when(is_new, "added").when(is_unchanged, "kept").otherwise("replaced")
    return when(~col(DELETED_COLUMN), change_type).when(~is_new, "removed")


@scratch_scope()
def run_location_refresh(
    spark: SparkSession,
    register: str,
    updates: str,
    store: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
) -> DataFrame:
    """Merge updates into the register and the locations in `store`, and return the stored locations.

    The raw `register` is only read when the store is new. `location_change` and the `removed` table are relative
    to that initial snapshot. If the job is interrupted, rerun it with the same updates.
    """
    codes = read_type_codes(spark, type_codes)
    if not current_locations(spark, store).exists():
        initialize_location_store(read_register(spark, register), store, codes, as_of)
    locations = merge_updates(
        read_table_at(spark, updates, "register_updates"), store, codes, as_of
    )
    detail_columns = [
        "nr_administratie",
        "code_soort",
        "naam_volledig",
        "dt_in_bedrijf",
        "dt_uit_bedrijf",
        "temporal_status",
    ]
    current = locations.read_with_deleted().filter(~col(DELETED_COLUMN))
    return current.select(
        *LOCATION_KEY,
        *_LINEAGE_COLUMNS,
        *detail_columns,
        location_change().alias("location_change"),
    )


def apply_raw_updates(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply updates to the raw register, numbering them as rows appended in `update_id` order."""
    max_source_row, min_update_id = run_concurrently(
        records.sparkSession,
        lambda: records.agg(F.max("source_row")).first()[0] or 0,
        lambda: updates.agg(F.min("update_id")).first()[0] or 0,
    )
    versions = apply_changes(
        build_initial_versions(records), get_latest_updates(updates)
    )
    appended_row = col("update_id") - min_update_id + 1 + max_source_row
    return versions.withColumn("source_row", coalesce("source_row", appended_row))


@scratch_scope()
def run_sector_rebuild(
    spark: SparkSession,
    register: str,
    updates: str,
    output: str,
    sector: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
) -> JobResult:
    """Rebuild one sector of a location output from the updated register, leaving other sectors' files unchanged."""
    codes = read_type_codes(spark, type_codes)
    records = apply_raw_updates(
        read_register(spark, register),
        read_table_at(spark, updates, "register_updates"),
    )
    sector_records = build_location_records(
        clean_records(records, codes, as_of), codes
    ).filter(col(SECTOR_COLUMN) == sector)
    return publish_locations(materialize(sector_records), output, [sector])


def refresh_locations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the locations after all register updates, each marked as added, replaced or kept."""
    register_path = table_path(data_dir, "register_records")
    updates_path = table_path(data_dir, "register_updates")
    store = new_scratch_folder(spark, "location-store")
    return run_location_refresh(
        spark,
        register_path,
        updates_path,
        store,
        as_of,
        table_path(data_dir, "type_codes"),
    )


def rebuild_one_sector(
    spark: SparkSession, data_dir: str, sector: str = "higher", as_of: date = AS_OF
) -> DataFrame:
    """Publish all sectors, rebuild only `sector` from the updated register, and return all published locations."""
    register_path = table_path(data_dir, "register_records")
    updates_path = table_path(data_dir, "register_updates")
    output_dir = new_scratch_folder(spark, "locations")
    type_codes_path = table_path(data_dir, "type_codes")
    publish_locations(
        load_location_records(spark, data_dir, as_of), output_dir
    ).complete_rows()
    run_sector_rebuild(
        spark, register_path, updates_path, output_dir, sector, as_of, type_codes_path
    ).complete_rows()
    detail_columns = [
        "nr_administratie",
        "code_soort",
        "dt_in_bedrijf",
        "dt_uit_bedrijf",
        "temporal_status",
    ]
    return (
        get_location_output(spark, output_dir)
        .read(SECTORS)
        .select(*LOCATION_KEY, *detail_columns)
    )
