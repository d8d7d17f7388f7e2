"""Read and write typed tables as CSV using Spark's built-in data source."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, size
from pyspark.sql.types import StructType

from siteledger.session import run_concurrently, new_scratch_folder, scratch_scope
from siteledger.sources import files
from siteledger.sources.staging import staged

# A multiline CSV file is not splittable and is read by a single task, so keep output files small.
ROWS_PER_FILE = 500_000

# Part files are merged through a single stream, so larger tables remain a directory of part files.
MOST_BYTES_IN_ONE_FILE = 2**31

# Maximum number of bytes to read when looking for a file's header.
HEADER_BYTES = 2**16

# By default NUL escapes the escape character, so a NUL before a quote would be lost.
_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_CSV_OPTIONS = {
    **_QUOTE_OPTIONS,
    "header": True,
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(frame: DataFrame, path: str) -> None:
    """Overwrite a directory with UTF-8 CSV files with headers, leaving it unchanged if the write fails.

    Whitespace is preserved; empty strings are written as null.
    """
    with staged(frame.sparkSession, path) as staging_path:
        _write_parts(frame, staging_path)


def write_csv_file(frame: DataFrame, path: str) -> None:
    """Like `write_csv`, for tools that need a single file. Part files are written in parallel and merged in order."""
    spark = frame.sparkSession
    with staged(spark, path) as staging_path:
        folder = f"{staging_path}-parts"
        _write_parts(frame, folder)
        _merge_part_files(spark, folder, staging_path)


def write_csv_files(
    frame: DataFrame, file_index_col: str, order: str, paths: Sequence[str]
) -> None:
    """Like `write_csv_file`, but write several files with overlapping rows in one shuffle, each sorted by `order`.

    The array column `file_index_col` holds the indices in `paths` of each row's target files. Neither it nor `order`
    is written. The paths must be on the same file system as the shared directory.
    """
    spark = frame.sparkSession
    partitioned = frame.filter(size(file_index_col) > 0).repartitionByRange(order)
    exploded = partitioned.withColumn(
        file_index_col, explode(file_index_col)
    ).sortWithinPartitions(file_index_col, order)
    with scratch_scope():
        folder = new_scratch_folder(spark, "parts")
        _write_parts(exploded.drop(order), folder, file_index_col)

        def commit_file(index: int, path: str) -> None:
            if not files.exists(
                spark, parts_dir := f"{folder}/{file_index_col}={index}"
            ):
                _write_parts(frame.drop(file_index_col, order).limit(0), parts_dir)
            with staged(spark, path) as staging_path:
                _merge_part_files(spark, parts_dir, staging_path)

        run_concurrently(
            spark,
            *(partial(commit_file, *indexed_path) for indexed_path in enumerate(paths)),
        )


def _write_parts(frame: DataFrame, folder: str, *partition_by: str) -> None:
    writer = frame.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        *partition_by
    )
    writer.csv(
        folder,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def _merge_part_files(spark: SparkSession, folder: str, path: str) -> None:
    if files.get_total_bytes(spark, folder) > MOST_BYTES_IN_ONE_FILE:
        files.move(spark, folder, path)
    else:
        first_part, *other_parts = (
            f"{folder}/{name}" for name in files.list_visible_names(spark, folder)
        )
        header_bytes = files.read_head(spark, first_part, HEADER_BYTES).index(b"\n") + 1
        files.concatenate_files(
            spark,
            [(first_part, 0), *((part, header_bytes) for part in other_parts)],
            path,
        )


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read files written by `write_csv`, failing if a header or value does not match the schema."""
    reader = spark.read.option("enableDateTimeParsingFallback", False)
    return reader.csv(
        path,
        schema,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        **_CSV_OPTIONS,
    )
