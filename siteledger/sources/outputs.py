"""Read and write a job's output directory.

    table/    Parquet for downstream jobs
    csv/      the same rows for end users and GIS tools
    report/   summary metrics of the latest run, as CSV

Outputs partitioned by sector use `table/sector=<name>/` and `csv/<name>/`, so each sector can be overwritten
independently. A sector is committed once its manifest, `table/_<name>`, lists its columns. An empty sector has no
partition directory and is flagged in its manifest, so a missing directory is never mistaken for an empty sector.
Each part is replaced only after its new version has been fully written.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.types import DecimalType, StructType

from siteledger.functions import ColumnOrName
from siteledger.operators.tallies import value_counts
from siteledger.session import run_concurrently
from siteledger.sources import files
from siteledger.sources.csv_files import read_csv, write_csv
from siteledger.sources.schemas import (
    TEXT,
    InputError,
    UnknownLayoutError,
    require_columns,
    build_schema,
)
from siteledger.sources.staging import staged
from siteledger.sources.tables import create_empty_df, write_table
from siteledger.taxonomy import SECTORS

log = logging.getLogger(__name__)

SECTOR_COLUMN = "education_sector"

_METRIC_TYPE = DecimalType(20, 1)
REPORT_SCHEMA = build_schema(
    education_sector=TEXT, measure=TEXT, item=TEXT, figure=_METRIC_TYPE
)

# Errors caught per sector, so that one failing sector does not stop the others.
JOB_ERRORS = (PySparkException, Py4JJavaError, InputError, OSError)

_NO_ROWS = "(no-rows)"


class SectorsFailedError(RuntimeError):
    """Raised when a job failed to write one or more sectors."""


@dataclass(frozen=True)
class JobResult:
    """A job's output rows, its report, and the error message for each failed sector."""

    rows: DataFrame
    report: DataFrame
    failures: Mapping[str, str] = field(default_factory=dict)

    def complete_rows(self) -> DataFrame:
        """Return the output rows, or raise `SectorsFailedError` if any sector failed."""
        if self.failures:
            raise SectorsFailedError(
                "; ".join(
                    f"{sector}: {error}" for sector, error in self.failures.items()
                )
            )
        return self.rows


def build_count_metrics(
    df: DataFrame, measures: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Build report rows with per-sector counts of each measure's non-null values."""
    return value_counts(df, measures, [SECTOR_COLUMN]).select(
        SECTOR_COLUMN,
        col("field").alias("measure"),
        col("value").alias("item"),
        col("count").cast(_METRIC_TYPE).alias("figure"),
    )


def unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot a DataFrame with one row per sector and one column per measure into report rows."""
    measures = [
        col(name).cast(_METRIC_TYPE).alias(name)
        for name in metrics_df.columns
        if name != SECTOR_COLUMN
    ]
    return metrics_df.select(SECTOR_COLUMN, lit("").alias("item"), *measures).unpivot(
        [SECTOR_COLUMN, "item"], None, "measure", "figure"
    )


def write_report(output_dir: str, *metric_dfs: DataFrame) -> DataFrame:
    """Write the metrics as a sorted CSV report and read it back. Reports are small, so a single file is used."""
    report_df = reduce(DataFrame.unionByName, metric_dfs).select(*REPORT_SCHEMA.names)
    write_csv(
        report_df.repartition(1).sortWithinPartitions(*REPORT_SCHEMA.names),
        f"{output_dir}/report",
    )
    return read_report(report_df.sparkSession, output_dir)


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the report from an output directory."""
    return read_csv(spark, f"{output_dir}/report", REPORT_SCHEMA)


@dataclass(frozen=True)
class Output:
    """An unpartitioned job output, always written and read in full."""

    spark: SparkSession
    folder: str
    schema: StructType

    def store(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and read it back."""
        return write_table(df.select(*self.schema.names), f"{self.folder}/table")

    def publish(
        self, df: DataFrame, report: Callable[[DataFrame], DataFrame]
    ) -> JobResult:
        """Overwrite the table, then generate the CSV export and the report from it."""
        stored_df = self.store(df)
        _, report_df = run_concurrently(
            self.spark,
            lambda: write_csv(stored_df, f"{self.folder}/csv"),
            lambda: write_report(self.folder, report(stored_df)),
        )
        return JobResult(stored_df, report_df)

    def read(self) -> DataFrame:
        """Read the committed table, falling back to the CSV export if there is no table directory."""
        committed_dirs = files.list_committed_dirs(self.spark, self.folder)
        if "table" in committed_dirs:
            df = self.spark.read.parquet(f"{self.folder}/table")
            require_columns(df, self.schema.names, self.folder)
            return df.select(*self.schema.names)
        if "csv" in committed_dirs and not files.exists(
            self.spark, f"{self.folder}/table"
        ):
            return read_csv(self.spark, f"{self.folder}/csv", self.schema)
        raise FileNotFoundError(f"{self.folder} holds no finished output")


@dataclass(frozen=True)
class SectorOutput:
    """A job output partitioned by sector."""

    spark: SparkSession
    folder: str
    schema: StructType

    def table_path(self, sector: str) -> str:
        """Return the path of a sector's Parquet partition."""
        return f"{self.folder}/table/sector={sector}"

    def csv_path(self, sector: str) -> str:
        """Return the path of a sector's CSV export."""
        return f"{self.folder}/csv/{sector}"

    def stored_sectors(self) -> list[str]:
        """List the sectors committed with the expected columns, or those with CSV files if there is no table."""
        if not files.exists(self.spark, f"{self.folder}/table"):
            return [
                sector
                for sector in SECTORS
                if files.glob_exists(self.spark, f"{self.csv_path(sector)}/*.csv")
            ]
        return list(filter(self._is_in_table, SECTORS))

    def read(self, sectors: Sequence[str]) -> DataFrame:
        """Read the requested `sectors` that are available, falling back to the CSV export if there is no table."""
        if not (available_sectors := self.stored_sectors()):
            raise UnknownLayoutError(
                f"{self.folder} holds no finished table of {', '.join(self.schema.names)}"
            )
        selected_sectors = [sector for sector in sectors if sector in available_sectors]
        if selected_sectors and not files.exists(self.spark, f"{self.folder}/table"):
            return read_csv(
                self.spark, list(map(self.csv_path, selected_sectors)), self.schema
            )
        return self._scan(selected_sectors)

    def store(self, df: DataFrame, sectors: Sequence[str]) -> dict[str, int]:
        """Overwrite the partitions for `sectors` in one pass, including empty ones. Return row counts per sector."""
        observation = Observation()
        with staged(
            self.spark,
            f"{self.folder}/table",
            [f"sector={sector}" for sector in sectors],
        ) as staging_path:
            (
                df.filter(col(SECTOR_COLUMN).isin(*sectors))
                .select(*self.schema.names, col(SECTOR_COLUMN).alias("sector"))
                .observe(
                    observation,
                    *(
                        count_if(col(SECTOR_COLUMN) == sector).alias(sector)
                        for sector in sectors
                    ),
                )
                .write.parquet(staging_path, partitionBy="sector")
            )
        row_counts = observation.get
        for sector, count in row_counts.items():
            manifest = self.schema.names if count else [*self.schema.names, _NO_ROWS]
            files.write_text(self.spark, self._receipt_path(sector), " ".join(manifest))
        return row_counts

    def publish(
        self,
        sectors: Sequence[str],
        build: Callable[[Sequence[str]], DataFrame],
        as_csv: Callable[[str, DataFrame], DataFrame],
        report: Callable[[DataFrame], Sequence[DataFrame]],
    ) -> JobResult:
        """Write `build(sectors)`, then generate each sector's CSV export and the report from the table.

        All sectors are built in a single query plan. If that fails they are retried individually, so a failing
        sector keeps its previous output and does not stop the others.
        """
        row_counts, failures = self.store_what_builds(sectors, build)
        for sector, count in row_counts.items():
            if not count:
                log.warning("Sector %s has no rows for %s", sector, self.folder)

        def write_sector_csv(sector: str) -> None:
            try:
                if row_counts[sector] or files.exists(
                    self.spark, self.csv_path(sector)
                ):
                    write_csv(
                        as_csv(sector, self._scan([sector])), self.csv_path(sector)
                    )
            except JOB_ERRORS as error:
                failures[sector] = str(error)

        stored_df = self._scan(list(row_counts))
        report_df, *_ = run_concurrently(
            self.spark,
            lambda: write_report(self.folder, *report(stored_df)),
            *(partial(write_sector_csv, sector) for sector in row_counts),
        )
        for sector, error in failures.items():
            log.error("Sector %s failed for %s: %s", sector, self.folder, error)
        return JobResult(stored_df, report_df, failures)

    def store_what_builds(
        self, sectors: Sequence[str], build: Callable[[Sequence[str]], DataFrame]
    ) -> tuple[dict[str, int], dict[str, str]]:
        """Write `build(sectors)`, retrying sectors individually on failure. Return row counts and errors by sector."""
        try:
            return self.store(build(sectors), sectors) if sectors else {}, {}
        except UnknownLayoutError:
            raise
        except JOB_ERRORS as error:
            if len(sectors) == 1:
                return {}, {sectors[0]: str(error)}
        row_counts, failures = {}, {}
        for sector in sectors:
            sector_counts, sector_failures = self.store_what_builds([sector], build)
            row_counts |= sector_counts
            failures |= sector_failures
        return row_counts, failures

    def _is_in_table(self, sector: str) -> bool:
        manifest = set(
            (files.read_text(self.spark, self._receipt_path(sector)) or "").split()
        )
        has_columns = manifest.issuperset(self.schema.names)
        return has_columns and (
            _NO_ROWS in manifest or files.exists(self.spark, self.table_path(sector))
        )

    def _scan(self, sectors: Sequence[str]) -> DataFrame:
        paths = [
            path
            for path in map(self.table_path, sectors)
            if files.exists(self.spark, path)
        ]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _receipt_path(self, sector: str) -> str:
        return f"{self.folder}/table/_{sector}"
