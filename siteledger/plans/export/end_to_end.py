"""Resumable end-to-end pipeline from the raw register to map-ready files."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siteledger.defaults import AS_OF, MATCH_THRESHOLD
from siteledger.plans.export.gis import MAP_ROWS, export_output, run_export
from siteledger.plans.geocoding.gazetteer import run_geocoding
from siteledger.plans.locations.building import run_location_building
from siteledger.plans.register.cleaning import run_register_cleaning
from siteledger.session import new_scratch_folder
from siteledger.sources import files
from siteledger.sources.outputs import (
    SECTOR_COLUMN,
    JobResult,
    read_report,
    write_report,
)
from siteledger.sources.tables import table_path
from siteledger.taxonomy import GEOCODED_SECTORS, SECTORS

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_FINISHED"


@dataclass(frozen=True)
class Stage:
    """A job, its output folder, and the input files and settings it depends on besides upstream stages."""

    folder: str
    run: Callable[[], JobResult]
    inputs: Sequence[str | None] = ()
    settings: Sequence[object] = ()


def run_pending_stages(spark: SparkSession, stages: Sequence[Stage]) -> None:
    """Run the stages in order, starting at the first one without a valid completion marker.

    A marker is cleared before its stage starts and written once all outputs are complete. It is valid only for
    the same inputs and settings, and for the same run of the previous stage.
    """
    previous_marker = ""
    for stage in stages:
        inputs = [
            (path, files.get_mtime_and_size(spark, path))
            for path in stage.inputs
            if path
        ]
        fingerprint = hashlib.sha256(
            json.dumps([previous_marker, inputs, stage.settings], default=str).encode()
        ).hexdigest()
        path = f"{stage.folder}/{COMPLETION_MARKER}"
        marker = files.read_text(spark, path) or ""
        if marker.endswith(fingerprint):
            log.info("%s is up to date", stage.folder)
        else:
            files.write_text(spark, path, "")
            stage.run().complete_rows()
            marker = f"{uuid.uuid4()} {fingerprint}"
            files.write_text(spark, path, marker)
        previous_marker = marker


def run_register_to_gis(
    spark: SparkSession,
    register: str,
    gazetteer: str,
    output: str,
    as_of: date = AS_OF,
    threshold: int = MATCH_THRESHOLD,
    type_codes: str | None = None,
    search: str = "postcode",
) -> JobResult:
    """Clean, build locations, geocode and export, resuming from the first incomplete stage.

    The stages write to `register`, `locations`, `geocodes` and `export` under `output`.
    """
    cleaned_dir = f"{output}/register"
    locations_dir = f"{output}/locations"
    geocodes_dir = f"{output}/geocodes"
    export_dir = f"{output}/export"
    stages = [
        Stage(
            cleaned_dir,
            lambda: run_register_cleaning(
                spark, register, cleaned_dir, as_of, type_codes
            ),
            inputs=[register, type_codes],
            settings=[as_of],
        ),
        Stage(
            locations_dir,
            lambda: run_location_building(
                spark, cleaned_dir, locations_dir, SECTORS, type_codes
            ),
        ),
        Stage(
            geocodes_dir,
            lambda: run_geocoding(spark, locations_dir, gazetteer, geocodes_dir),
            inputs=[gazetteer],
        ),
        Stage(
            export_dir,
            lambda: run_export(
                spark,
                locations_dir,
                export_dir,
                geocodes_dir,
                SECTORS,
                as_of,
                threshold,
                type_codes,
                search,
            ),
            settings=[threshold, search],
        ),
    ]
    run_pending_stages(spark, stages)
    return JobResult(
        export_output(spark, export_dir).read(SECTORS),
        write_report(output, *_build_row_count_report(spark, output)),
    )


def _build_row_count_report(spark: SparkSession, output: str) -> list[DataFrame]:
    """Return input and output row counts per stage and sector, taken from the stage reports."""

    def read_metric(
        stage: str, item: str, source_stage: str, measure: str
    ) -> DataFrame:
        metrics = read_report(spark, f"{output}/{source_stage}").filter(
            col("measure") == measure
        )
        return metrics.withColumns({"measure": lit(stage), "item": lit(item)})

    return [
        read_metric("register", "rows_in", "register", "records"),
        read_metric("register", "rows_out", "register", "records"),
        read_metric("locations", "rows_in", "locations", "records"),
        read_metric("locations", "rows_out", "locations", "locations"),
        read_metric("geocodes", "rows_in", "locations", "locations").filter(
            col(SECTOR_COLUMN).isin(*GEOCODED_SECTORS)
        ),
        read_metric("geocodes", "rows_out", "geocodes", "locations"),
        read_metric("export", "rows_in", "locations", "locations"),
        read_metric("export", "rows_out", "export", "locations"),
    ]


def register_to_gis(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    threshold: int = MATCH_THRESHOLD,
) -> DataFrame:
    """Run all four stages to build map-ready locations from only the raw register and the gazetteer."""
    register = table_path(data_dir, "register_records")
    gazetteer = table_path(data_dir, "gazetteer")
    output = new_scratch_folder(spark, "register-to-gis")
    type_codes = table_path(data_dir, "type_codes")
    result = run_register_to_gis(
        spark, register, gazetteer, output, as_of, threshold, type_codes
    )
    return result.rows.select(*MAP_ROWS.names)
