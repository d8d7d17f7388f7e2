"""Sources, sinks and trigger configuration shared by all streaming jobs.

On restart, Spark replays the last micro-batch with the same batch ID and rows. Every sink here is
idempotent: it either overwrites the batch's directory or upserts by key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from siteledger.session import STREAM_SETTINGS, scratch_scope, set_defaults
from siteledger.sources import files
from siteledger.sources.schemas import TABLE_SCHEMAS
from siteledger.sources.tables import create_empty_df, write_table

# Limit the batch size when processing a backlog. This also bounds the data that duplicates of one row send to a single task.
_BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": 2 * 2**30}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size. If `every` (e.g. '1 minute') is unset, the stream processes available data and stops."""

    every: str | None = None
    files_per_batch: int | None = None

    def source_options(self) -> dict[str, int]:
        """Return the file source options that limit the batch size."""
        return (
            {"maxFilesPerTrigger": self.files_per_batch}
            if self.files_per_batch
            else _BATCH_LIMIT_OPTIONS
        )


def read_stream(
    spark: SparkSession, path: str, table: str, trigger: TriggerConfig
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema of `table`."""
    if files.is_file(spark, path):
        parent_dir, file_name = path.rsplit("/", 1)
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        create_file_stream_reader(spark, trigger)
        .schema(TABLE_SCHEMAS[table])
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, trigger: TriggerConfig
) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default, Spark skips files over a week older than the newest."""
    return spark.readStream.options(maxFileAge="36500d", **trigger.source_options())


def run_stream(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    trigger: TriggerConfig,
    mode: str = "append",
) -> None:
    """Run `process_batch` on each micro-batch of `df`, storing progress and state in `checkpoint` under `output`.

    Scratch data is released at the end of each batch.
    """
    set_defaults(df.sparkSession, STREAM_SETTINGS)
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger.every)
        if trigger.every
        else writer.trigger(availableNow=True)
    )
    writer.foreachBatch(scratch_scope()(process_batch)).start().awaitTermination()


def list_batch_files(spark: SparkSession, output: str, batch_id: int) -> DataFrame:
    """Return the `path` of each file in a batch of a stateless file stream. Only the source's metadata log lists empty files."""
    log_glob = f"{output}/checkpoint/sources/0/{{{batch_id},{batch_id}.compact}}"
    return (
        spark.read.schema("path string, batchId long")
        .json(log_glob)
        .filter(col("batchId") == batch_id)
        .select("path")
    )


@dataclass(frozen=True)
class AppendTable:
    """A Parquet table with one directory per batch. A batch is visible to readers only after it is committed."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int, *partition_by: str) -> DataFrame:
        """Write a batch, overwriting any previous attempt, and return the stored rows."""
        return write_table(
            df.select(*self.schema.names),
            f"{self.path}/batch={batch_id}",
            *partition_by,
        )

    def read(self, partition_glob: str | None = None) -> DataFrame:
        """Read all committed batches, optionally limited to partitions matching `partition_glob`, e.g. 'day={3,4}'."""
        paths = [
            f"{self.path}/{name}"
            for name in files.list_committed_dirs(self.spark, self.path)
        ]
        if partition_glob:
            patterns = (f"{batch_dir}/{partition_glob}" for batch_dir in paths)
            paths = [
                pattern
                for pattern in patterns
                if files.glob_exists(self.spark, pattern)
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)
