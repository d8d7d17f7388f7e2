"""Shared test helpers for building small tables, running DuckDB reference queries, and comparing results."""

import csv
import io
import math
import os
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from siteledger.plans.sql import build_sql
from siteledger.sources.outputs import JobResult
from siteledger.sources.schemas import TABLE_SCHEMAS
from siteledger.taxonomy import TYPE_CODE_COLUMNS, TYPE_CODES
from tests.awkward_tables import START_TIMESTAMP

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def get_test_data_dir(scale_factor: str) -> str:
    """Return the data directory for a scale factor under TEST_DATA_DIR."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(base_dir, scale_factor)


def make_record(**fields) -> dict:
    """Build a valid register record for a fictional school, with `fields` overriding the defaults."""
    return {
        "nr_administratie": "A1",
        "code_functie": "U",
        "code_soort": "VOS",
        "naam_volledig": "Lyceum Velmen",
        "naam_straat_vest": "Kerkstraat",
        "nr_huis_vest": "1",
        "postcode_vest": "1000AB",
        "naam_plaats_vest": "Velmen",
        "provincie_vest": "Noord",
        "dt_in_bedrijf": "01-08-1995",
        "dt_begin_record": "01-08-1995",
        "code_stand_record": "A",
        **fields,
    }


def update(kind: str = "upsert", **fields) -> dict:
    """Build a change event with a payload from `make_record`."""
    return {
        "issued_at": START_TIMESTAMP,
        "received_at": START_TIMESTAMP,
        "change_kind": kind,
        **make_record(**fields),
    }


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an input table's file schema. Missing fields are null, and IDs default to 1, 2, ..."""
    schema = pa.schema(map(_strip_timezone, to_arrow_schema(TABLE_SCHEMAS[name])))
    rows_with_ids = [
        {schema.names[0]: row_id, **row} for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_ids, schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. `type_codes` defaults to the built-in codes; other omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    tables.setdefault(
        "type_codes", [dict(zip(TYPE_CODE_COLUMNS, code)) for code in TYPE_CODES]
    )
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from lists of column values."""
    return spark.createDataFrame(pa.table(columns))


def misspell(text: str, rng: random.Random, num_edits: int) -> str:
    """Apply random character insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        position, (num_removed, replacement) = rng.randint(0, len(text)), rng.choice(
            [(0, "x"), (1, ""), (1, "y")]
        )
        text = text[:position] + replacement + text[position + num_removed :]
    return text


def to_csv_text(
    columns: Sequence[str], rows: Iterable[Mapping], line_terminator: str = "\r\n"
) -> str:
    """Serialize the selected columns as CSV with a header row."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns, extrasaction="ignore", lineterminator=line_terminator
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of all CSV files in a directory, in filename order."""
    contents = (file.read_bytes().decode() for file in sorted(folder.glob("*.csv")))
    return [
        row
        for text in contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def read_parquet_rows(folder: Path) -> list[dict]:
    """Recursively read the rows of all Parquet files under a directory, in path order."""
    return [
        row
        for file in sorted(folder.rglob("*.parquet"))
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under a directory."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def collect_metrics(report: JobResult | DataFrame) -> dict[tuple, float | None]:
    """Collect a report's metrics, keyed by sector, measure and item."""
    rows = tuples(report.report if isinstance(report, JobResult) else report)
    return {tuple(key): None if value is None else float(value) for *key, value in rows}


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def run_queries_concurrently(
    spark: SparkSession, cases: Iterable[tuple[Callable, str]]
) -> Callable[[Callable, str], pa.Table]:
    """Run (query, data_dir) pairs concurrently and return a function that looks up each result."""

    def run_query(query: Callable, data_dir: str) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {case: pool.submit(run_query, *case) for case in cases}
    return lambda query, data_dir: futures[query, data_dir].result()


@cache
def duckdb_result(data_dir: str, name: str) -> pa.Table:
    """Run the named reference query against a data directory and cache the result."""
    return run_reference_sql(data_dir, build_sql(name))


def run_reference_sql(
    data_dir: str, sql: str, tables: Iterable[str] = TABLE_SCHEMAS
) -> pa.Table:
    """Run SQL in DuckDB against the given tables in a data directory."""
    with duckdb.connect() as conn:
        for table_name in tables:
            path = Path(data_dir, f"{table_name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return conn.sql(sql).to_arrow_table()


def to_arrow_table(rows: DataFrame | pa.Table) -> pa.Table:
    """Convert the rows to an Arrow table with timezone-naive UTC timestamps."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return table.cast(pa.schema(map(_strip_timezone, table.schema)))


def to_dicts(rows: DataFrame | pa.Table) -> list[dict]:
    """Collect the rows as dictionaries."""
    return to_arrow_table(rows).to_pylist()


def tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the selected columns (all by default) as tuples, sorted with nulls first."""
    values = [tuple(row[name] for name in columns or row) for row in to_dicts(rows)]
    return sort_rows(values)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, comparing floats to five decimal places."""

    def sort_key(value):
        return value is not None, round(value, 5) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, with a float tolerance of 1e-9. Also compare schemas if `expected` is a table."""
    actual_rows = to_arrow_table(actual)
    if isinstance(expected, pa.Table):
        expected = to_arrow_table(expected)
        assert [(f.name, f.type) for f in actual_rows.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        expected = tuples(expected)
    actual_rows, expected = tuples(actual_rows), sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _strip_timezone(field: pa.Field) -> pa.Field:
    return pa.field(
        field.name,
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
    )
