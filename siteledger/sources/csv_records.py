"""Parse CSV files of any size into numbered records, in one parallel scan with minimal shuffling.

Spark's CSV source reads a multiline file in a single task, applies one header to all files, replaces undecodable
bytes and drops extra fields. This module instead scans files as plain lines, which any number of tasks can do.

Whether a line feed ends a record depends on all preceding quotes. Each task therefore parses its file *split*
speculatively from both start states: outside quotes and inside quotes. Per-split summaries then resolve the actual
state. Only those summaries, the headers and multiline records are shuffled. The scanned lines are materialized, so a
job loads exactly the records it validated, even if a file is replaced in the meantime.

Only LF and CRLF end a record. A quote opens a field only as its first character; elsewhere it is a literal.
"""

import codecs
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    decode,
    encode,
    explode,
    format_string,
    greatest,
    is_valid_utf8,
    lag,
    last,
    left,
    length,
    lit,
    make_valid_utf8,
    max_by,
    nullifzero,
    octet_length,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from siteledger.functions import ColumnOrName, as_column
from siteledger.operators.skew import estimate_size_bytes
from siteledger.session import COMPACT_PARQUET_OPTIONS, materialize_sized
from siteledger.sources.quote_states import START_STATES, compute_line_state

UTF_8 = "utf-8"
WINDOWS_1252 = "cp1252"

# Split summaries are broadcast up to this size (a few million splits). Above it, the join shuffles the lines.
MAX_SUMMARY_BYTES = 2**26

_SPLIT_KEY = ["split", "file"]

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Latin-1 maps each byte to one character. Windows-1252 differs in these bytes and leaves five of them undefined.
_LATIN_1 = "ISO-8859-1"
_WINDOWS_BYTES = bytes(range(0x80, 0xA0))
_INVALID_WINDOWS_1252_PATTERN = r"[\x81\x8D\x8F\x90\x9D]"
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class ParsedFiles(NamedTuple):
    """Parse result: the `files` with at least one line, their `records` excluding the header, and content `hashes`.

    `files` holds the `header` fields, the `records` count, the maximum field count (`widest`), the `byte_offset` of
    the first undecodable byte, if any, and whether the last quote `is_unclosed`. `records` holds `file`, `record_no`,
    `fields` and the field count (`width`). A `content_hash` is independent of how Spark splits the `file`.
    """

    files: DataFrame
    records: DataFrame
    hashes: DataFrame


def lines_from_scan(scan: DataFrame) -> DataFrame:
    """Select lines and file metadata from a batch or streaming text source, which must split on LF only."""
    return scan.select(
        normalize_file_uri("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )


def lines_from_contents(files: DataFrame) -> DataFrame:
    """Split each file's `content` into the format of `lines_from_scan`, skipping a byte-order mark as a scan does."""
    text = regexp_replace(decode("content", _LATIN_1), r"\A\xEF\xBB\xBF|\n\z", "")
    lines = files.select(
        "file", octet_length("content").alias("file_size"), explode(split(text, "\n"))
    )
    return lines.withColumns(
        {"split": lit(0), "line": encode("col", _LATIN_1).cast("string")}
    ).drop("col")


def normalize_file_uri(uri: ColumnOrName) -> Column:
    """Normalize `scheme:///` to `scheme:/`, since Spark produces both forms."""
    return regexp_replace(uri, "^([^:]+):///", "$1:/")


def split_records(lines: DataFrame, encoding: str) -> ParsedFiles:
    """Decode and parse `lines_from_scan` output into records, skipping empty lines. Input must be in scan order."""
    lines = materialize_sized(
        parse_both_quote_states(lines, encoding), **COMPACT_PARQUET_OPTIONS
    )
    splits = materialize_sized(_resolve_quote_states(lines))
    states = splits.select(
        *_SPLIT_KEY, "begins_inside", "lines_before", "ended_before", "ended_in_file"
    )
    lines = lines.join(
        (
            broadcast(states)
            if estimate_size_bytes(states) <= MAX_SUMMARY_BYTES
            else states
        ),
        _SPLIT_KEY,
    )

    numbered = (
        lines.withColumn(
            "record_no", col("ended_before") + _resolved_state_field("ended_before")
        )
        .withColumn(
            "is_part",
            _resolved_state_field("begins_inside")
            | _resolved_state_field("ends_inside"),
        )
        .filter(
            (col("is_part") | _resolved_state_field("ends_record"))
            & (col("record_no") < col("ended_in_file"))
        )
    )
    needs_merge = col("is_part") | (col("record_no") == 0)
    parts = sort_array(collect_list(struct("split", "position", "text")))
    merged = (
        numbered.filter(needs_merge)
        .groupBy("file", "record_no")
        .agg(array_join(parts["text"], "\n").alias("text"))
    )
    merged = materialize_sized(merged.withColumn("width", _count_fields("text")))

    records = (
        numbered.filter(~needs_merge)
        .select(*merged.columns)
        .union(merged.filter("record_no > 0"))
    )
    line_hash = xxhash64("file_size", col("lines_before") + col("position"), "text")
    return ParsedFiles(
        _summarize_files(splits, merged, encoding),
        records.select("file", "record_no", "width", _fields("text").alias("fields")),
        lines.groupBy("file").agg(
            format_string("%016x", bit_xor(line_hash)).alias("content_hash")
        ),
    )


def parse_both_quote_states(lines: DataFrame, encoding: str) -> DataFrame:
    """Return each line's `text`, `width`, `bytes`, first `undecodable` offset and `compute_line_state` fields."""
    line, text = col("line"), col("text")
    if encoding == UTF_8:
        decoded = make_valid_utf8(line)
        marked = make_valid_utf8(replace(line, lit(_REPLACEMENT_CHAR), lit("???")))
        error_offset = when(
            ~is_valid_utf8(line),
            octet_length(substring_index(marked, _REPLACEMENT_CHAR, 1)),
        )
    elif encoding == WINDOWS_1252:
        latin1 = decode(line.cast("binary"), _LATIN_1)
        decoded = translate(
            latin1,
            _WINDOWS_BYTES.decode(_LATIN_1),
            _WINDOWS_BYTES.decode(WINDOWS_1252, "replace"),
        )
        error_offset = (
            nullifzero(regexp_instr(latin1, lit(_INVALID_WINDOWS_1252_PATTERN))) - 1
        )
    else:
        raise ValueError(f"The encoding must be {UTF_8} or {WINDOWS_1252}.")
    opens_quote = text.contains('"') & ~text.rlike(_COMPLETE_RECORD_PATTERN)
    stays_quoted = ~text.contains('"') | ~concat(lit('"'), text).rlike(
        _COMPLETE_RECORD_PATTERN
    )
    line_state = compute_line_state(
        xxhash64(*_SPLIT_KEY),
        opens_quote,
        stays_quoted,
        text.isin("", "\r"),
        col("bytes"),
    )
    return (
        lines.withColumns(
            {
                "text": decoded,
                "undecodable": error_offset,
                "bytes": octet_length(line) + 1,
            }
        )
        .withColumns({"width": _count_fields(text), "place": line_state})
        .select(
            *_SPLIT_KEY, "file_size", "text", "width", "bytes", "undecodable", "place.*"
        )
    )


def _resolved_state_field(name: str) -> Column:
    """Select a field from the parse that matches the split's actual start state."""
    return when(col("begins_inside"), col(f"inside.{name}")).otherwise(
        col(f"outside.{name}")
    )


def _resolve_quote_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's start and end quote states, and count the records that end before it and in its file."""

    def summarize_split(start_state: str) -> Column:
        line_state = col(start_state)
        return struct(
            max_by(line_state["ends_inside"], "position").alias("ends_inside"),
            count_if(line_state["ends_record"]).alias("ended"),
            F.max(
                when(
                    line_state["ends_record"] & ~line_state["begins_inside"],
                    col("width"),
                )
            ).alias("width"),
        ).alias(start_state)

    summaries = lines.groupBy(*_SPLIT_KEY, "file_size").agg(
        *map(summarize_split, START_STATES),
        count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.min(col("bytes_before") + col("undecodable")).alias("undecodable"),
    )
    ordered_window = Window.partitionBy("file").orderBy("split")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # If both parses of a split end in the same state, that state is known. Each later inverting split toggles it.
    opens_quote = col("outside.ends_inside")
    stays_quoted = col("inside.ends_inside")
    is_flipped = col("is_flipped")
    base_state = last(
        when(opens_quote == stays_quoted, opens_quote != is_flipped), ignorenulls=True
    ).over(running_window)
    return (
        summaries.withColumn(
            "is_flipped",
            count_if(opens_quote & ~stays_quoted).over(running_window) % 2 == 1,
        )
        .withColumn("ends_inside", coalesce(base_state, lit(False)) != is_flipped)
        .withColumn(
            "begins_inside", lag("ends_inside", default=False).over(ordered_window)
        )
        .select(
            *(*_SPLIT_KEY, "file_size", "bytes", "begins_inside", "ends_inside"),
            _resolved_state_field("width").alias("width"),
            _sum_before(col("lines"), running_window).alias("lines_before"),
            _sum_before(_resolved_state_field("ended"), running_window).alias(
                "ended_before"
            ),
            F.sum(_resolved_state_field("ended"))
            .over(file_window)
            .alias("ended_in_file"),
            (_sum_before(col("bytes"), running_window) + col("undecodable")).alias(
                "undecodable"
            ),
        )
    )


def _sum_before(value: Column, running_window: WindowSpec) -> Column:
    return F.sum(value).over(running_window) - value


def _summarize_files(
    splits: DataFrame, merged_records: DataFrame, encoding: str
) -> DataFrame:
    totals = (
        splits.unionByName(merged_records, allowMissingColumns=True)
        .groupBy("file")
        .agg(
            F.max(when(col("record_no") == 0, col("text"))).alias("text"),
            greatest(F.max("ended_in_file") - 1, lit(0)).alias("records"),
            zeroifnull(F.max("width")).alias("widest"),
            (F.max("file_size") - F.sum("bytes")).alias("skipped"),
            F.min("undecodable").alias("undecodable"),
            max_by("ends_inside", "split").alias("is_unclosed"),
        )
    )
    # A skipped byte-order mark leaves 3 bytes unaccounted for, or 2 if the last line has no trailing line feed.
    has_bom = col("skipped").isin(2, 3)
    text = col("text")
    if encoding != UTF_8:
        text = when(
            has_bom, concat(lit(codecs.BOM_UTF8.decode(encoding)), text)
        ).otherwise(text)
    byte_offset = (
        col("undecodable") + when(has_bom, len(codecs.BOM_UTF8)).otherwise(0)
    ).alias("byte_offset")
    return totals.select(
        "file",
        _fields(text).alias("header"),
        "records",
        "widest",
        byte_offset,
        "is_unclosed",
    )


def _count_fields(record: ColumnOrName) -> Column:
    """Count a record's fields without parsing their values."""
    text = as_column(record)
    comma_count = octet_length(text) - octet_length(replace(text, lit(",")))
    return when(text.contains('"'), size(_extract_raw_fields(text))).otherwise(
        comma_count + 1
    )


def _fields(record: ColumnOrName) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, rf"\A{_QUOTED_PATTERN}", "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    text = as_column(record)
    text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    return when(
        text.contains('"'), transform(_extract_raw_fields(text), unquote)
    ).otherwise(split(text, ","))


def _extract_raw_fields(text: Column) -> Column:
    return regexp_extract_all(concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
