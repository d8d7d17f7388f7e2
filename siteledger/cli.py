"""Command-line interface. Each subcommand runs a job, with options generated from the job's parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from siteledger.plans.export.end_to_end import run_register_to_gis
from siteledger.plans.export.gis import SEARCHES, run_direct_export, run_export
from siteledger.plans.export.refresh import run_map_refresh
from siteledger.plans.export.republish import run_map_republishing
from siteledger.plans.export.stage_files import run_remaining_stages
from siteledger.plans.geocoding.estimates import run_coordinate_estimation
from siteledger.plans.geocoding.gazetteer import (
    Geocoder,
    run_geocoding,
    make_materialized_gazetteer_geocoder,
)
from siteledger.plans.geocoding.service import (
    make_hosted_service_geocoder,
    run_hosted_geocoding,
)
from siteledger.plans.geocoding.top_up import run_geocode_top_up
from siteledger.plans.history.extract_series import run_extract_series
from siteledger.plans.learning.address_match import run_address_match_training
from siteledger.plans.learning.closures import run_closure_training
from siteledger.plans.learning.sectors import (
    run_name_sector_training,
    run_program_sector_training,
)
from siteledger.plans.locations.building import run_location_building
from siteledger.plans.locations.refresh import run_location_refresh, run_sector_rebuild
from siteledger.plans.matching.true_best import run_true_best_matching
from siteledger.plans.programs.cleaning import run_program_cleaning
from siteledger.plans.register.audit import run_audit
from siteledger.plans.register.cleaning import run_register_cleaning
from siteledger.plans.register.loading import run_delivery_load, run_extract_load
from siteledger.plans.register.updates import run_register_upsert
from siteledger.plans.register.validation import run_validation
from siteledger.plans.spatial.areas import run_density_grid
from siteledger.queries import QUERIES
from siteledger.session import build_session, new_scratch_folder, scratch_scope
from siteledger.sources.csv_files import write_csv
from siteledger.sources.deliveries import LAYOUTS
from siteledger.sources.hosted_geocoder import MissingApiKeyError
from siteledger.sources.outputs import JobResult
from siteledger.sources.schemas import InputError
from siteledger.sources.tables import read_table_at, write_table
from siteledger.streaming.geocoder_calls import run_health_stream, run_outage_stream
from siteledger.streaming.register_files import run_register_file_stream
from siteledger.streaming.register_updates import (
    run_latest_location_stream,
    run_update_cleaning_stream,
    run_update_geocoding_stream,
)
from siteledger.streaming.runner import TriggerConfig
from siteledger.taxonomy import SECTORS

log = logging.getLogger(__name__)

MAX_REPORT_LINES = 5_000
DEFAULT_SHOW_ROWS = 20

_CHOICES = {
    "sector": SECTORS,
    "dataset": tuple(LAYOUTS),
    "name": tuple(QUERIES),
    "search": tuple(SEARCHES),
}
_CONVERTERS = {date: date.fromisoformat, int: int, float: float}


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    csv: bool = False,
) -> DataFrame:
    """Run a query on a data directory. If `output` is set, write the result to `table` and optionally `csv` under it."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        result_df = write_table(result_df, f"{output}/table")
        if csv:
            write_csv(result_df, f"{output}/csv")
    return result_df


JOBS: dict[str, Callable[..., JobResult | DataFrame]] = {
    "register-to-gis": run_register_to_gis,
    "continue-to-gis": run_remaining_stages,
    "refresh-gis": run_map_refresh,
    "republish-gis": run_map_republishing,
    "history-layers": run_extract_series,
    "clean-register": run_register_cleaning,
    "clean-programs": run_program_cleaning,
    "build-locations": run_location_building,
    "geocode": run_geocoding,
    "geocode-hosted": run_hosted_geocoding,
    "estimate-coordinates": run_coordinate_estimation,
    "match-true-best": run_true_best_matching,
    "export": run_export,
    "export-direct": run_direct_export,
    "audit": run_audit,
    "validate": run_validation,
    "load-deliveries": run_delivery_load,
    "load-extracts": run_extract_load,
    "upsert-register": run_register_upsert,
    "refresh-locations": run_location_refresh,
    "rebuild-sector": run_sector_rebuild,
    "top-up-geocodes": run_geocode_top_up,
    "density-grid": run_density_grid,
    "train-address-match": run_address_match_training,
    "train-name-sectors": run_name_sector_training,
    "train-program-sectors": run_program_sector_training,
    "train-closures": run_closure_training,
    "stream-register-files": run_register_file_stream,
    "stream-clean-updates": run_update_cleaning_stream,
    "stream-latest-locations": run_latest_location_stream,
    "stream-geocode-updates": run_update_geocoding_stream,
    "stream-geocoder-health": run_health_stream,
    "stream-quota-outages": run_outage_stream,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in `JOBS`."""
    parser = argparse.ArgumentParser(
        prog="siteledger", description="Jobs on a register of education facilities."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        is_report = (
            job is run_audit or inspect.signature(job).return_annotation is JobResult
        )
        default_rows = MAX_REPORT_LINES if is_report else DEFAULT_SHOW_ROWS
        subparser.add_argument(
            "--show",
            type=int,
            default=default_rows,
            help="rows to print; default: %(default)s",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its report or result. Return exit code 1 if any part of it failed."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("command")]
    max_rows = options.pop("show")
    if "every" in options:
        options["pace"] = TriggerConfig(
            options.pop("every"), options.pop("files_per_batch")
        )
    if "sector_of" in options:
        options["sector_of"] = dict(
            pair.rpartition("=")[::2] for pair in options["sector_of"]
        )
    logging.basicConfig(
        level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s"
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)

    spark = build_session()
    try:
        with scratch_scope():
            if "answers" in options:
                options["geocoder"] = _build_geocoder(
                    spark, *map(options.pop, ("gazetteer", "url", "answers"))
                )
            return _show_result(job(spark, **options), max_rows)
    except (InputError, MissingApiKeyError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1


def _show_result(result: JobResult | DataFrame, max_rows: int) -> int:
    if isinstance(result, DataFrame):
        result.orderBy(*result.columns).show(max_rows, truncate=60)
        return 0
    result.report.show(max_rows, truncate=False)
    return 1 if result.failures else 0


def _build_geocoder(
    spark: SparkSession,
    gazetteer_path: str | None,
    url: str | None,
    cache_dir: str | None,
) -> Geocoder:
    if gazetteer_path:
        return make_materialized_gazetteer_geocoder(
            read_table_at(spark, gazetteer_path, "gazetteer")
        )
    return make_hosted_service_geocoder(
        url, cache_dir or new_scratch_folder(spark, "answers")
    )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.annotation is TriggerConfig:
        parser.add_argument(
            "--every",
            help="keep running and look for new files this often, like '1 minute'",
        )
        parser.add_argument("--files-per-batch", type=int)
    elif parameter.annotation is Geocoder:
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--gazetteer")
        source_group.add_argument(
            "--url", help="of a hosted service, whose key is in GEOCODER_API_KEY"
        )
        parser.add_argument(
            "--answers",
            help="folder that keeps the hosted service's answers between runs",
        )
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation == Mapping[str, str] | None:
        parser.add_argument(flag, nargs="+", default=(), metavar="FILE=SECTOR")
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(
            flag,
            nargs="+",
            choices=parameter.default,
            default=parameter.default,
            help="default: all",
        )
    else:
        is_required = parameter.default is parameter.empty
        default = (
            None
            if is_required
            else date.today() if parameter.name == "as_of" else parameter.default
        )
        parser.add_argument(
            flag,
            required=is_required,
            default=default,
            type=_CONVERTERS.get(parameter.annotation, str),
            choices=_CHOICES.get(parameter.name),
            help=None if default is None else "default: %(default)s",
        )
