"""Propagate register updates to the published maps, geocoding only addresses without coordinates to limit cost."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from siteledger.defaults import AS_OF
from siteledger.plans.export.gis import EXPORTED, MAP_ROWS, map_rows, publish_maps
from siteledger.plans.geocoding.gazetteer import (
    Geocoder,
    filter_geocoded_sectors,
    make_materialized_gazetteer_geocoder,
    with_geocode_query,
)
from siteledger.plans.geocoding.top_up import (
    WANTED,
    geocode_store,
    open_geocode_store,
    top_up,
)
from siteledger.plans.locations.building import LOCATION_KEY
from siteledger.plans.locations.refresh import (
    location_change,
    merge_updates,
    initialize_location_store,
)
from siteledger.plans.locations.stored import with_updates_as_rows
from siteledger.session import (
    materialize_sized,
    run_concurrently,
    new_scratch_folder,
    scratch_scope,
)
from siteledger.sources.keyed_table import DELETED_COLUMN
from siteledger.sources.outputs import (
    SECTOR_COLUMN,
    JobResult,
    SectorOutput,
    build_count_metrics,
)
from siteledger.sources.schemas import TEXT, build_schema
from siteledger.sources.tables import (
    read_table,
    read_table_at,
    read_type_codes,
    table_path,
)
from siteledger.taxonomy import GEOCODED_SECTORS, SECTORS

CHANGES_SCHEMA = build_schema(location_change=TEXT, geocode_origin=TEXT)


@scratch_scope()
def run_map_refresh(
    spark: SparkSession,
    updates: str,
    locations: str,
    geocodes: str,
    geocoder: Geocoder,
    output: str,
    as_of: date = AS_OF,
    type_codes: str | None = None,
) -> JobResult:
    """Merge updates into stored locations, geocode new or previously failed addresses, and overwrite the map files.

    `locations` and `geocodes` are the stores of `run_location_refresh` and `run_geocode_top_up`. If either is
    incomplete or not such a store, nothing is modified. Coordinates are joined on each location's exact
    geocoding query. An interrupted job can be rerun: the geocodes of each completed sector are preserved.
    """
    codes = read_type_codes(spark, type_codes)
    geocode_table = geocode_store(spark, geocodes).checked()
    location_table = merge_updates(
        read_table_at(spark, updates, "register_updates"), locations, codes, as_of
    )
    changes = materialize_sized(
        location_table.read_with_deleted().withColumn(
            "location_change", location_change()
        )
    )
    current = with_updates_as_rows(
        changes.filter(~col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    )
    # Sectors have disjoint keys, so there is no need to re-read the store after each sector's merge.
    existing_geocodes = geocode_table.read()
    for sector in GEOCODED_SECTORS:
        top_up(
            geocode_table,
            current.filter(col(SECTOR_COLUMN) == sector),
            geocoder,
            existing_geocodes,
        )

    def build_maps(_: Sequence[str]) -> DataFrame:
        points = filter_geocoded_sectors(
            geocode_table.read().toDF(
                *WANTED, "latitude", "longitude", "geocode_origin"
            )
        )
        return map_rows(
            with_geocode_query(current).join(points, list(WANTED), "left"), codes, as_of
        )

    map_output = SectorOutput(spark, output, StructType([*EXPORTED, *CHANGES_SCHEMA]))
    return publish_maps(
        map_output,
        SECTORS,
        build_maps,
        build_count_metrics(changes, {"location_change": "location_change"}),
    )


def refresh_gis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the map-ready locations after all register updates, with their change type and geocode origin."""
    locations, geocodes, output = (
        new_scratch_folder(spark, name)
        for name in ("location-store", "geocode-store", "maps")
    )
    records = read_table(spark, data_dir, "register_records")
    codes = read_table(spark, data_dir, "type_codes")
    geocoder, *_ = run_concurrently(
        spark,
        lambda: make_materialized_gazetteer_geocoder(
            read_table(spark, data_dir, "gazetteer")
        ),
        lambda: initialize_location_store(records, locations, codes, as_of),
        lambda: open_geocode_store(
            read_table(spark, data_dir, "stored_geocodes"), geocodes
        ),
    )
    updates = table_path(data_dir, "register_updates")
    type_codes = table_path(data_dir, "type_codes")
    result = run_map_refresh(
        spark, updates, locations, geocodes, geocoder, output, as_of, type_codes
    )
    return result.complete_rows().select(
        *dict.fromkeys([*LOCATION_KEY, *MAP_ROWS.names[1:], *CHANGES_SCHEMA.names])
    )
