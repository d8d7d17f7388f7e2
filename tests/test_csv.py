"""Tests for reading and writing CSV. The files are synthetic, and several are deliberately corrupt."""

import gzip
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from siteledger.plans.register.loading import (
    check_csv_deliveries,
    get_cleaned_extract_store,
    run_delivery_load,
    run_extract_load,
)
from siteledger.sources.csv_files import read_csv, write_csv
from siteledger.sources.csv_records import (
    UTF_8,
    WINDOWS_1252,
    parse_both_quote_states,
    lines_from_scan,
)
from siteledger.sources.extracts import MalformedExtractError, read_extract
from siteledger.sources.schemas import (
    DATE,
    PROGRAM_FIELDS,
    REGISTER_FIELDS,
    build_schema,
)
from tests.support import (
    BYTE_ORDER_MARK,
    assert_same_rows,
    to_csv_text,
    make_df,
    get_physical_plan,
    make_record,
    settings,
    tuples,
    write_tables,
)

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "1",
}

HEADER = ",".join(REGISTER_FIELDS).upper()
EMPTY_TRAILING_FIELDS = "," * (len(REGISTER_FIELDS) - 4)

REGISTER_FILES = {
    1: (
        f"{HEADER}\n"
        f'007,U,BAS,"De ""Beuk"", a\\b\r\n学校"{EMPTY_TRAILING_FIELDS}\n\n'
        f' A ,NA,"null",N/a{EMPTY_TRAILING_FIELDS}\n'
        "B,D\n"
        f"C,U,BAS,x{EMPTY_TRAILING_FIELDS},extra\n"
        f"D,U,VOS,y{EMPTY_TRAILING_FIELDS}"
    ).encode(),
    2: to_csv_text(
        [*reversed(REGISTER_FIELDS), "Bron"], [{"nr_administratie": "E", "Bron": "x"}]
    ).encode("utf-8-sig"),
    3: b"",
    4: f"{HEADER}\n".encode(),
    5: f"{HEADER}\nF,U,BAS,Café{EMPTY_TRAILING_FIELDS}\n".encode(WINDOWS_1252),
    6: HEADER.replace("CODE_SOORT", "CODE SOORT")
    .replace("NR_ADMINISTRATIE", "X")
    .encode(),
    7: f"{HEADER}\n".encode(),
}

PROGRAM_HEADER = ",".join(
    name.replace("_", " ").capitalize() for name in PROGRAM_FIELDS
)
PROGRAM_FILES = {
    8: f'{PROGRAM_HEADER}\r\nHO,,,0042,’t Café €,"{"lang " * 40_000}",,,,,\r\n'.encode(
        WINDOWS_1252
    ),
    9: PROGRAM_HEADER.encode() + b"\nHO,\x81",
}


def delivery_filename(file_id: int) -> str:
    return f"sent 20250113_{file_id}.csv"


def write_landing_files(tmp_path, files: dict[int, bytes]) -> str:
    (tmp_path / "in box").mkdir()
    for file_id, content in files.items():
        (tmp_path / "in box" / delivery_filename(file_id)).write_bytes(content)
    return str(tmp_path / "in box")


@pytest.mark.parametrize("lines_per_batch", ["10000", "1"])
def test_register_deliveries_are_parsed_by_header_or_quarantined(
    spark, tmp_path, lines_per_batch
):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": lines_per_batch}
    ):
        records_df = run_delivery_load(
            spark,
            write_landing_files(tmp_path, REGISTER_FILES),
            "register",
            f"{tmp_path}/out",
        )
    assert records_df.columns == ["file_name", "record_no", *REGISTER_FIELDS]
    assert tuples(records_df, *records_df.columns[:6]) == [
        (delivery_filename(1), 1, "007", "U", "BAS", 'De "Beuk", a\\b\r\n学校'),
        (delivery_filename(1), 2, " A ", None, None, "N/a"),
        (delivery_filename(1), 3, "B", "D", None, None),
        (delivery_filename(1), 5, "D", "U", "VOS", "y"),
        (delivery_filename(2), 1, "E", None, None, None),
    ]
    assert tuples(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        "file_name",
        "record_no",
        "reason",
    ) == [
        (delivery_filename(1), 4, "too_many_fields"),
        (delivery_filename(3), 0, "empty"),
        (delivery_filename(5), 0, "undecodable"),
        (delivery_filename(6), 0, "missing_columns"),
    ]


def test_program_deliveries_preserve_special_characters_and_long_fields(
    spark, tmp_path
):
    records_df = run_delivery_load(
        spark,
        write_landing_files(tmp_path, PROGRAM_FILES),
        "programs",
        f"{tmp_path}/out",
    )
    expected = [(delivery_filename(8), "0042", "’t Café €", "lang " * 40_000)]
    assert (
        tuples(records_df, "file_name", "opleidingscode", "naam", "omschrijving")
        == expected
    )


def test_delivery_validation_reports_status_and_counts_per_file(spark, tmp_path):
    datasets = {
        "register": REGISTER_FILES,
        "programs": {**PROGRAM_FILES, 10: b""},
        "other": {11: b"x"},
    }
    file_rows = [
        {
            "file_id": file_id,
            "file_name": "same.csv",
            "dataset": dataset,
            "file_bytes": content,
        }
        for dataset, files in datasets.items()
        for file_id, content in files.items()
    ]
    assert tuples(
        check_csv_deliveries(spark, write_tables(tmp_path, csv_files=file_rows))
    ) == [
        (1, "register", "ok", None, 5, 1, 1, None),
        (2, "register", "ok", None, 1, 0, 0, None),
        (3, "register", "empty", None, 0, 0, 0, None),
        (4, "register", "ok", None, 0, 0, 0, None),
        (5, "register", "undecodable", None, 0, 0, 0, None),
        (
            6,
            "register",
            "missing_columns",
            "code_soort,nr_administratie",
            0,
            0,
            0,
            None,
        ),
        (7, "register", "ok", None, 0, 0, 0, 4),
        (8, "programs", "ok", None, 1, 0, 0, None),
        (9, "programs", "undecodable", None, 0, 0, 0, None),
        (10, "programs", "empty", None, 0, 0, 0, None),
    ]


def test_extract_preserves_string_values(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f'{BYTE_ORDER_MARK}"NR",Naam A.B\r\n007," x, ""y""\nz"\r\n\r\nNA,\\\r\n'.encode()
    )
    extract_df = read_extract(spark, str(tmp_path))
    assert extract_df.columns == ["source_row", "nr", "naam_a.b"]
    assert tuples(extract_df) == [(1, "007", ' x, "y"\nz'), (2, None, "\\")]


def test_strips_bom_from_extract_without_multiline_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('"NR"\r\n007\r\n'.encode("utf-8-sig"))
    assert tuples(read_extract(spark, str(tmp_path)), "nr") == [("007",)]


def test_reads_windows_1252_extract(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("Naam\n’t Café… €\n".encode(WINDOWS_1252))
    assert tuples(read_extract(spark, str(tmp_path), WINDOWS_1252)) == [
        (1, "’t Café… €")
    ]


def test_records_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for name, row_numbers in {
        "a": range(1, 50),
        "b": range(50, 3000),
        "c": range(3000, 3200),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(map(str, ["n", *row_numbers])))
    with settings(spark, SMALL_SPLITS_CONF):
        extract_df = read_extract(spark, str(tmp_path))
        assert "hashpartitioning" not in get_physical_plan(extract_df)
        actual = tuples(extract_df)
    assert actual == [(row_number, str(row_number)) for row_number in range(1, 3200)]


def test_no_rows_are_lost_when_split_size_changes_before_action(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\n".join(map(str, ["n", *range(1, 5_000)])))
    extract_df = read_extract(spark, str(tmp_path))
    with settings(spark, SMALL_SPLITS_CONF):
        assert tuples(extract_df) == [
            (row_number, str(row_number)) for row_number in range(1, 5_000)
        ]


def test_parallel_read_handles_multiline_fields_unescaped_quotes_and_bare_carriage_returns(
    spark, tmp_path, as_on_a_cluster
):
    rng = random.Random(1)

    def generate_field() -> tuple[str, str]:
        """Return a random field value and its CSV representation."""
        if rng.random() < 0.5:
            return (
                unquoted := "".join(["é", *rng.choices('a"\r', k=2), rng.choice('a"')])
            ), unquoted
        value = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "a", "\0"],
                k=rng.choice([1, 3, 3, 6] * 500 + [9_000]),
            )
        )
        return value, '"' + value.replace('"', '""') + '"'

    records = [[generate_field(), generate_field()] for _ in range(25_000)]
    lines = (
        ",".join(serialized for _, serialized in fields)
        + rng.choice(["\n", "\r\n", "\n\r\n"])
        for fields in records
    )
    (tmp_path / "a.csv").write_bytes("".join(['\n"a\n1",b\n', *lines]).encode())
    with settings(
        spark, {**SMALL_SPLITS_CONF, "spark.sql.files.maxPartitionBytes": "9000"}
    ):
        extract_df = read_extract(spark, str(tmp_path))
    assert not any(
        keyword in get_physical_plan(extract_df) for keyword in ("Python", "Arrow")
    )
    assert tuples(extract_df) == [
        (row_number, a, b)
        for row_number, ((a, _), (b, _)) in enumerate(records, start=1)
    ]


def test_plain_and_compressed_extract_files_are_parsed_by_their_own_headers(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(b"x,y\n1,2\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"z,Y,X\n0,4,3\n"))
    assert tuples(read_extract(spark, str(tmp_path))) == [
        (1, "1", "2", None),
        (2, "3", "4", "0"),
    ]


def test_scan_plan_has_no_shuffle_or_sort(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n\n1\n")
    plan = get_physical_plan(
        parse_both_quote_states(
            lines_from_scan(spark.read.text(str(tmp_path), lineSep="\n")), UTF_8
        )
    )
    assert (
        "Exchange" not in plan
        and "Sort" not in plan
        and plan.count("ArrowEvalPython") == 1
    )


@pytest.mark.parametrize("encoding", [UTF_8, WINDOWS_1252])
def test_malformed_extract_raises_with_each_error_location(spark, tmp_path, encoding):
    valid_csv = "a,b,c\n" + "1,Café \N{REPLACEMENT CHARACTER},x\r\n" * 400
    errors_by_content = {
        f"{valid_csv}1,School, de,X\n2,,,".encode(): "has more fields than its header in record 401",
        f'{valid_csv}1,"open\n'.encode(): "ends inside a quoted field",
        b"": "is empty",
        **{
            prefix + b"\x81,\n\x81": f"is not {encoding} at byte {len(prefix)}"
            for prefix in (valid_csv[:-2].encode(), valid_csv.encode("utf-8-sig"))
        },
    }
    with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        MalformedExtractError
    ) as exc_info:
        read_extract(
            spark,
            write_landing_files(tmp_path, dict(enumerate(errors_by_content))),
            encoding,
        )
    messages = [part.rpartition("_")[2] for part in str(exc_info.value).split("; ")]
    assert messages == [
        f"{file_id}.csv {error}"
        for file_id, error in enumerate(errors_by_content.values())
    ]


def test_extract_load_is_atomic_per_file(spark, tmp_path):
    def make_extract(*admin_numbers: str) -> bytes:
        return to_csv_text(
            REGISTER_FIELDS,
            [
                make_record(nr_administratie=admin_number)
                for admin_number in admin_numbers
            ],
        ).encode()

    def load_files(batch_name: str, files: dict[int, bytes]):
        (tmp_path / batch_name).mkdir()
        return run_extract_load(
            spark,
            write_landing_files(tmp_path / batch_name, files),
            "register",
            f"{tmp_path}/out",
        )

    load_files("first", {1: make_extract("A", "B"), 2: make_extract("C")})
    summary_df = load_files(
        "second",
        {
            1: make_extract("D"),
            2: make_extract("E") + b"," * 20,
            3: b"ab\xc3",
            4: b"\xef\xbb\xbf",
        },
    )
    assert tuples(summary_df.drop("dataset", "full_name", "end_date", "is_active")) == [
        (delivery_filename(1), 1, "cleaned", None, "D", "secondary", date(1995, 8, 1)),
        (delivery_filename(2), 2, "long_record", None, None, None, None),
        (delivery_filename(3), 0, "undecodable", 2, None, None, None),
        (delivery_filename(4), 0, "missing_columns", None, None, None, None),
    ]
    stored_df = get_cleaned_extract_store(spark, f"{tmp_path}/out", "register").read()
    assert tuples(stored_df, "file_name", "record_no", "nr_administratie") == [
        (delivery_filename(1), 1, "D"),
        (delivery_filename(2), 1, "C"),
    ]


def test_csv_round_trip_preserves_text_and_second_write_overwrites(spark, tmp_path):
    values = [
        "  ",
        " a ",
        "a\r\nb",
        "\r",
        '"',
        '""',
        '\\"',
        "a\\",
        "NA",
        "#x",
        "007",
        "🏫",
        BYTE_ORDER_MARK,
        None,
    ]
    values += ['a\0"b', '"\0', "\0", "\0\0,"]
    df = make_df(
        spark, first=values, day=[date(1677, 9, 22)] * len(values), last=values
    )
    for _ in range(2):
        write_csv(df, str(tmp_path / "out"))
    assert_same_rows(read_csv(spark, str(tmp_path / "out"), df.schema), df.toArrow())


@pytest.mark.parametrize(
    "text", ["day\n01-08-1995", "day\n1995-02-30", "day\n1995-8-1", "dag\n1995-08-01"]
)
def test_read_fails_on_invalid_date_or_header_mismatch(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_csv(spark, str(tmp_path), build_schema(day=DATE)).collect()
