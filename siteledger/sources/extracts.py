"""Strict CSV readers for raw extracts and externally produced tables. Any malformed file fails the whole read."""

from collections.abc import Collection, Mapping, Sequence
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType

from siteledger.functions.dates import parse_iso_date
from siteledger.operators.ordering import with_running_total
from siteledger.session import materialize_sized
from siteledger.sources import files
from siteledger.sources.csv_records import UTF_8
from siteledger.sources.deliveries import NULL_TOKENS, Layout, read_deliveries
from siteledger.sources.schemas import DATE, TEXT, InputError, MissingColumnsError

MAX_ERRORS_SHOWN = 10
CSV_EXTENSIONS = (".csv", ".csv.gz")


class MalformedExtractError(InputError):
    """Raised when a CSV file cannot be parsed without dropping or corrupting records."""


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has a CSV extension or is a directory containing CSV files."""
    return path.lower().endswith(CSV_EXTENSIONS) or files.glob_exists(
        spark, f"{path}/*.{{csv,csv.gz}}"
    )


def read_extract(
    spark: SparkSession,
    path: str,
    encoding: str = UTF_8,
    needed: Sequence[str] = (),
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read a CSV extract as string columns named by its header, adding the row number as `source_row`.

    `path` may match multiple files, in which case rows are numbered in file name order. Each file is parsed using its
    own header, and columns found only in other files are filled with nulls. Raises an error with the location if a file
    is empty or undecodable, lacks a `needed` column, has an unclosed quote or has a record with too many fields.
    """
    parsed = read_deliveries(
        spark,
        path,
        Layout(encoding, needed, spaces_in_header=True, null_tokens=null_tokens),
    )
    header_stats = (
        parsed.files.groupBy("header")
        .agg(F.min("file"), count("*"), bool_and("is_sound"))
        .collect()
    )
    if not all(is_valid for *_, is_valid in header_stats):
        parse_errors = parsed.faults().orderBy("file").take(MAX_ERRORS_SHOWN)
        error_cls = (
            MissingColumnsError
            if parse_errors[0].reason == "missing_columns"
            else MalformedExtractError
        )
        raise error_cls(
            "; ".join(format_parse_error(error, encoding) for error in parse_errors)
        )
    column_names = dict.fromkeys(
        name
        for header, *_ in sorted(header_stats, key=itemgetter(1))
        for name in header
    )
    if not column_names:
        raise MalformedExtractError(f"{path} has no header")

    offsets_df = parsed.files.withColumn("_before", lit(0))
    if sum(file_count for _, _, file_count, _ in header_stats) > 1:
        cumulative_df = with_running_total(
            parsed.files, [], ["file"], "records", "_through"
        )
        offsets_df = materialize_sized(
            cumulative_df.withColumn("_before", col("_through") - col("records"))
        )
    columns = [
        name for name in column_names if name not in ("", "source_row", "record_no")
    ]
    df = parsed.only(offsets_df).accepted_records(columns, "_before")
    return df.select((col("_before") + col("record_no")).alias("source_row"), "*").drop(
        "_before", "record_no"
    )


def format_parse_error(error: Row, encoding: str) -> str:
    """Format a row of `Deliveries.faults` as an error message."""
    messages = {
        "empty": "is empty",
        "undecodable": f"is not {encoding} at byte {error.byte_offset}",
        "missing_columns": f"lacks the columns {', '.join(error.missing or ())}",
        "unclosed_quote": "ends inside a quoted field",
        "long_record": f"has more fields than its header in record {error.record_no}",
        "undated": "has no day in its name",
    }
    return f"{error.file} {messages[error.reason]}"


def read_stage_file(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, DataType],
    needed: Sequence[str],
    lenient: Collection[str] = (),
) -> DataFrame:
    """Read an external UTF-8 CSV table, returning `source_row` and `fields` matched by name and cast to their types.

    Only empty strings are parsed as null, and dates must be in ISO format. Missing fields that are not in `needed` are
    filled with nulls. A value that cannot be cast fails the read, except in `lenient` fields, where it becomes null.
    """
    raw_df = read_extract(spark, path, needed=needed, null_tokens=[""])

    def cast_column(name: str, dtype: DataType) -> Column:
        raw_value = col(name) if name in raw_df.columns else lit(None).cast(TEXT)
        value = (
            parse_iso_date(raw_value) if dtype == DATE else raw_value.try_cast(dtype)
        )
        if dtype == TEXT or name in lenient:
            return value
        message = concat(
            lit(f"{path} has an invalid {name} in record "),
            "source_row",
            lit(": "),
            raw_value,
        )
        return when(isnotnull(raw_value), coalesce(value, raise_error(message)))

    return raw_df.select(
        "source_row",
        *(cast_column(name, dtype).alias(name) for name, dtype in fields.items()),
    )
