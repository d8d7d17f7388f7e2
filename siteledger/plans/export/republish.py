"""Rebuild maps in place from the location files in the same folder, and report the changes."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    equal_null,
    isnotnull,
    lit,
    nullif,
    struct,
    when,
    xxhash64,
)

from siteledger.defaults import AS_OF, MATCH_THRESHOLD
from siteledger.functions.text import or_empty
from siteledger.operators.picks import first_per_key
from siteledger.plans.export.gis import (
    MAP_ROWS,
    as_map_file,
    export_output,
    map_builder,
)
from siteledger.plans.geocoding.stored import geocodes_in_files, open_geocodes
from siteledger.plans.locations.stored import locations_in_files
from siteledger.session import run_concurrently, new_scratch_folder, scratch_scope
from siteledger.sources import files
from siteledger.sources.csv_files import write_csv_file
from siteledger.sources.extracts import MalformedExtractError, read_stage_file
from siteledger.sources.outputs import (
    JOB_ERRORS,
    SECTOR_COLUMN,
    JobResult,
    SectorOutput,
    unpivot_metrics,
)
from siteledger.sources.schemas import UnknownLayoutError, build_schema, string_fields
from siteledger.sources.sector_files import (
    MAP,
    SectorFileError,
    SectorFiles,
    find_sector_files,
)
from siteledger.sources.tables import create_empty_df, read_type_codes
from siteledger.taxonomy import SECTORS

log = logging.getLogger(__name__)

# Default filename for a sector that has no map yet.
MAP_FILENAME_TEMPLATE = "cleaned_{sector}_for_qgis.csv"

MAP_KEY = (SECTOR_COLUMN, "full_address", "postcode_vest")
MAP_CHANGE_TYPES = ("added", "removed", "changed", "unchanged")

_MAP_FILE_FIELDS = {
    field.name: field.dataType
    for field in MAP_ROWS
    if field.name not in ("source_row", SECTOR_COLUMN)
}
_COMPARED_FIELDS = {
    name: data_type
    for name, data_type in _MAP_FILE_FIELDS.items()
    if name not in MAP_KEY
}

COMPARISON_SCHEMA = build_schema(
    **string_fields([*MAP_KEY, "map_change", "changed_columns"]), **_COMPARED_FIELDS
)


def read_map(spark: SparkSession, path: str, sector: str) -> DataFrame:
    """Read a map file as `MAP_ROWS`. Missing columns and values that cannot be cast become null."""
    df = read_stage_file(
        spark,
        files.escape_glob(path),
        _MAP_FILE_FIELDS,
        needed=(),
        lenient=_MAP_FILE_FIELDS,
    )
    return df.withColumns(
        {SECTOR_COLUMN: lit(sector), "postcode_vest": or_empty("postcode_vest")}
    )


def compare_maps(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two maps into `COMPARISON_SCHEMA`: each location's new values (old values if removed) and what changed.

    Comparisons are null-safe. Each map is deduplicated by location, keeping the first row.
    """

    # A struct key makes the join null-safe, and leading with its hash speeds up sorting. The other columns stay flat,
    # as the code that Spark generates for wide structs is too long for the JVM to compile.
    join_keys = {"key_hash": xxhash64(*MAP_KEY), "key": struct(*MAP_KEY)}

    def prepare_join_side(df: DataFrame, prefix: str) -> DataFrame:
        deduplicated = first_per_key(
            df.withColumns(join_keys), list(join_keys), ["source_row"]
        )
        value_cols = (col(name).alias(f"{prefix}_{name}") for name in _COMPARED_FIELDS)
        return deduplicated.select(*join_keys, lit(True).alias(prefix), *value_cols)

    in_old = isnotnull("before")
    in_new = isnotnull("after")
    changed_names = (
        when(~equal_null(f"before_{name}", f"after_{name}"), name)
        for name in sorted(_COMPARED_FIELDS)
    )
    changed_columns = when(
        in_old & in_new, nullif(concat_ws(",", *changed_names), lit(""))
    )
    change_type = (
        when(~in_old, "added")
        .when(~in_new, "removed")
        .when(isnotnull("changed_columns"), "changed")
        .otherwise("unchanged")
    )
    latest_values = {
        name: when(in_new, col(f"after_{name}")).otherwise(col(f"before_{name}"))
        for name in _COMPARED_FIELDS
    }
    return (
        prepare_join_side(old_df, "before")
        .join(prepare_join_side(new_df, "after"), list(join_keys), "full")
        .withColumns({"changed_columns": changed_columns, **latest_values})
        .select(
            "key.*", change_type.alias("map_change"), "changed_columns", *latest_values
        )
    )


@scratch_scope()
def run_map_republishing(
    spark: SparkSession,
    folder: str,
    geocodes: str | None = None,
    output: str | None = None,
    as_of: date = AS_OF,
    threshold: int = MATCH_THRESHOLD,
    type_codes: str | None = None,
    search: str = "postcode",
    sector_of: Mapping[str, str] | None = None,
) -> JobResult:
    """Rebuild each map in a folder from its location file there, overwrite it in place, and report the changes.

    Geocode files are read from the same folder, or from `geocodes`. File types are detected by header, and only maps
    are overwritten. A failed sector keeps its map and does not block the others. `output`, by default `map_changes`
    in the folder, receives the full comparison as a table, and the added, removed and changed locations as CSV.
    """
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"{folder} does not exist")
    sector_files = find_sector_files(spark, folder, sector_of)
    locations = locations_in_files(spark, sector_files)
    if not locations.sectors:
        raise UnknownLayoutError(f"{folder} holds no location file")
    geocode_source = (
        open_geocodes(spark, geocodes, sector_of)
        if geocodes
        else geocodes_in_files(spark, sector_files)
    )
    build_maps = map_builder(
        locations,
        geocode_source,
        read_type_codes(spark, type_codes),
        as_of,
        threshold,
        search,
    )
    staging = export_output(spark, new_scratch_folder(spark, "maps"))
    counts, failures = staging.store_what_builds(
        locations.available(SECTORS), build_maps
    )
    comparisons = {}

    def republish(sector: str) -> None:
        try:
            comparisons[sector] = _replace_map(
                staging.read([sector]),
                _resolve_map_path(spark, folder, sector_files, sector),
                sector,
            )
        except JOB_ERRORS as error:
            failures[sector] = str(error)

    run_concurrently(spark, *(partial(republish, sector) for sector in counts))
    for sector, error in failures.items():
        log.error("The map of %s was not republished: %s", sector, error)
    result = SectorOutput(
        spark, output or f"{folder}/map_changes", COMPARISON_SCHEMA
    ).publish(
        [sector for sector in SECTORS if sector in comparisons],
        build=lambda sectors: reduce(DataFrame.union, map(comparisons.get, sectors)),
        as_csv=lambda _, df: df.filter(col("map_change") != "unchanged").orderBy(
            "map_change", *MAP_KEY[::-1]
        ),
        report=_build_report,
    )
    return replace(result, failures={**failures, **result.failures})


def _resolve_map_path(
    spark: SparkSession, folder: str, sector_files: SectorFiles, sector: str
) -> str:
    """Return the sector's existing map path, preferring the default filename, or else the default path if unused."""
    default_path = f"{folder}/{MAP_FILENAME_TEMPLATE.format(sector=sector)}"
    map_paths = [file.path for file in sector_files.candidates(sector, MAP)]
    if map_paths:
        return (
            default_path
            if default_path in map_paths
            else sector_files.path(sector, MAP)
        )
    if files.exists(spark, default_path) and files.get_total_bytes(spark, default_path):
        raise SectorFileError(f"{default_path} is no map, so it is not replaced")
    return default_path


def _replace_map(df: DataFrame, path: str, sector: str) -> DataFrame:
    spark = df.sparkSession
    old_df = create_empty_df(spark, MAP_ROWS)
    if files.exists(spark, path):
        try:
            old_df = read_map(spark, path, sector)
        except MalformedExtractError as error:
            log.warning(
                "Every location of %s counts as added, because %s", sector, error
            )
    write_csv_file(as_map_file(sector, df), path)
    return compare_maps(old_df, read_map(spark, path, sector))


def _build_report(compared: DataFrame) -> Sequence[DataFrame]:
    counts = (
        count_if(col("map_change") == change_type).alias(change_type)
        for change_type in MAP_CHANGE_TYPES
    )
    return [unpivot_metrics(compared.groupBy(SECTOR_COLUMN).agg(*counts))]
