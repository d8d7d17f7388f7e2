"""Parse and validate delivered CSV files. Each file gets its own status, and its columns are resolved by name.

A file is identified by its full `file_name`: its path relative to the directory it was delivered to.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    try_element_at,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from siteledger.operators.skew import join_group_aggregates
from siteledger.session import materialize_sized
from siteledger.sources.csv_records import (
    UTF_8,
    WINDOWS_1252,
    normalize_file_uri,
    lines_from_contents,
    lines_from_scan,
    split_records,
)
from siteledger.sources.files import get_base_dir, list_input_files
from siteledger.sources.schemas import (
    LONG,
    PROGRAM_FIELDS,
    REGISTER_FIELDS,
    TEXT,
    build_schema,
)

# Field values that are read as null in raw files.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

REJECTIONS_SCHEMA = build_schema(
    file_name=TEXT, record_no=LONG, reason=TEXT, fields=ArrayType(TEXT)
)


@dataclass(frozen=True)
class Layout:
    """The encoding and required columns of a dataset's files.

    Header matching is case-insensitive. With `spaces_in_header`, spaces are treated as underscores.
    """

    encoding: str
    columns: Sequence[str]
    spaces_in_header: bool = False
    null_tokens: Sequence[str] = NULL_TOKENS


LAYOUTS = {
    "register": Layout(UTF_8, REGISTER_FIELDS),
    "programs": Layout(WINDOWS_1252, PROGRAM_FIELDS, spaces_in_header=True),
}


@dataclass(frozen=True)
class Deliveries:
    """Parsed `files`, `records` and `hashes`, as described in `ParsedFiles`.

    `files` also holds `file_name`, the `missing` columns and `file_status`: the first match among empty, undecodable,
    missing_columns, unclosed_quote and ok. `is_sound` is true if the status is ok and no record has too many fields.
    """

    layout: Layout
    files: DataFrame
    records: DataFrame
    hashes: DataFrame

    def readable_records(self, *file_columns: str | Column) -> DataFrame:
        """Return the records of files with status ok, adding `file_columns` and the extra field count (`surplus`)."""
        readable = self.files.filter(col("file_status") == "ok")
        readable = readable.select(
            "file", "records", size("header").alias("_header_width"), *file_columns
        )
        joined = join_group_aggregates(
            self.records, readable, ["file"], "records", spread_by=["record_no"]
        )
        return joined.withColumn("surplus", col("width") - col("_header_width"))

    def accepted_records(
        self, columns: Sequence[str] | None = None, file_column: str = "file_name"
    ) -> DataFrame:
        """Return the records that have no extra fields: `file_column`, `record_no` and `columns` as strings.

        `columns` defaults to the layout's columns.
        """
        columns = self.layout.columns if columns is None else columns
        positions = transform(
            lit(list(columns)), lambda name: array_position("header", name).cast("int")
        )
        positions = transform(positions, lambda position: when(position > 0, position))
        accepted = self.readable_records(
            file_column, positions.alias("_places")
        ).filter("surplus <= 0")
        # Extract each field once: all columns share a generated method, which the JVM only JIT-compiles if it is short.
        # Catalyst would inline a plain `get` into every use of the field.
        fields = {
            f"_field_{i}": try_element_at("fields", get("_places", i))
            for i in range(len(columns))
        }

        def normalize_nulls(field: str, name: str) -> Column:
            return when(~col(field).isin(*self.layout.null_tokens), col(field)).alias(
                name
            )

        return accepted.withColumns(fields).select(
            file_column, "record_no", *map(normalize_nulls, fields, columns)
        )

    def rejections(self) -> DataFrame:
        """Return rejected files and records in `REJECTIONS_SCHEMA`.

        Unreadable files have `record_no` 0 and list any missing columns. Records with too many fields list all fields.
        """
        missing = when(col("file_status") == "missing_columns", sort_array("missing"))
        unreadable = self._unreadable().select(
            "file_name", lit(0).cast(LONG), "file_status", missing
        )
        too_long = self._too_long().select(
            "file_name", "record_no", lit("too_many_fields"), "fields"
        )
        return unreadable.union(too_long).toDF(*REJECTIONS_SCHEMA.names)

    def faults(self) -> DataFrame:
        """Return each malformed file's first error: `reason`, plus `record_no`, `byte_offset` or `missing` columns."""
        keys = ("file", "file_name")
        unreadable = self._unreadable().select(
            *keys, col("file_status").alias("reason"), "byte_offset", "missing"
        )
        too_long = (
            self._too_long().groupBy(*keys).agg(F.min("record_no").alias("record_no"))
        )
        errors = unreadable.unionByName(
            too_long.withColumn("reason", lit("long_record")), allowMissingColumns=True
        )
        return errors.fillna({"record_no": 0})

    def only(self, selected_files: DataFrame) -> "Deliveries":
        """Restrict the deliveries to a subset of `files`, which may have additional columns."""
        return Deliveries(self.layout, selected_files, self.records, self.hashes)

    def _unreadable(self) -> DataFrame:
        return self.files.filter(col("file_status") != "ok")

    def _too_long(self) -> DataFrame:
        return (
            self.only(self.files.filter(~col("is_sound")))
            .readable_records("file_name")
            .filter("surplus > 0")
        )


def read_deliveries(spark: SparkSession, path: str, layout: Layout) -> Deliveries:
    """Parse the CSV files at `path`, which may be a file, a directory or a glob pattern."""
    listing = spark.read.format("binaryFile").load(path)
    non_empty = listing.select(
        normalize_file_uri("_metadata.file_path").alias("file"),
        lit(True).alias("has_bytes"),
    )
    input_files = resolve_file_names(list_input_files(listing), path).join(
        non_empty, "file", "left"
    )
    return parse_deliveries(
        input_files, lines_from_scan(spark.read.text(path, lineSep="\n")), layout
    )


def parse_archived_deliveries(archive: DataFrame, dataset: str) -> Deliveries:
    """Parse one dataset's files from a `csv_files` table, preserving their `file_id`."""
    dataset_files = archive.filter(col("dataset") == dataset).withColumn(
        "file", col("file_id").cast(TEXT)
    )
    has_bytes = octet_length("file_bytes") > 0
    input_files = dataset_files.select(
        "file", "file_id", "file_name", has_bytes.alias("has_bytes")
    )
    lines = lines_from_contents(
        dataset_files.filter(has_bytes).withColumnRenamed("file_bytes", "content")
    )
    return parse_deliveries(input_files, lines, LAYOUTS[dataset])


def resolve_file_names(paths: DataFrame, inbox: str) -> DataFrame:
    """Return the `file` URI and relative `file_name` of each `path` found in `inbox` (a file, directory or glob)."""
    file = normalize_file_uri("path")
    base_dir = normalize_file_uri(lit(get_base_dir(paths.sparkSession, inbox)))
    rel_path = array_join(
        F.slice(split(file, "/"), size(split(base_dir, "/")) + 1, length(file)), "/"
    )
    return paths.select(
        file.alias("file"),
        url_decode(replace(rel_path, lit("+"), lit("%2B"))).alias("file_name"),
    )


def parse_deliveries(
    input_files: DataFrame, lines: DataFrame, layout: Layout
) -> Deliveries:
    """Parse and validate the `lines` of the files listed by `resolve_file_names`.

    A file without lines counts as empty unless its `has_bytes` flag is true.
    """

    def normalize_header(header: Column) -> Column:
        return (
            translate(lower(header), " ", "_")
            if layout.spaces_in_header
            else lower(header)
        )

    status = (
        when(isnull("records") & ~col("has_bytes").eqNullSafe(True), "empty")
        .when(isnotnull("byte_offset"), "undecodable")
        .when(size("missing") > 0, "missing_columns")
        .when(col("is_unclosed"), "unclosed_quote")
        .otherwise("ok")
    )
    parsed = split_records(lines, layout.encoding)
    validated = (
        input_files.join(parsed.files, "file", "left")
        .withColumn("header", coalesce(transform("header", normalize_header), array()))
        .withColumn(
            "missing",
            array_except(lit(list(layout.columns)).cast(ArrayType(TEXT)), "header"),
        )
        .withColumn("file_status", status)
        .withColumn(
            "is_sound",
            (col("file_status") == "ok") & (zeroifnull("widest") <= size("header")),
        )
        .fillna({"records": 0})
    )
    return Deliveries(
        layout, materialize_sized(validated), parsed.records, parsed.hashes
    )
