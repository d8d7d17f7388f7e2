"""Tests for storing extracts by full file name and building history layers from them. All files are synthetic."""

import re
from datetime import date
from pathlib import Path

import pytest

from siteledger import cli
from siteledger.plans.history.extract_series import (
    HISTORY_LAYERS_SCHEMA,
    build_history_layers,
    load_series,
    run_extract_series,
    get_series_store,
)
from siteledger.plans.register.loading import (
    get_cleaned_extract_store,
    run_extract_load,
)
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import REGISTER_FIELDS
from siteledger.sources.tables import read_table, read_type_codes, table_path
from tests.support import (
    read_csv_rows,
    to_csv_text,
    collect_metrics,
    read_parquet_rows,
    get_physical_plan,
    make_record,
    settings,
    tuples,
    write_tables,
)

JANUARY = "register_2025-01-01.csv"
FEBRUARY = "register_2025-02-01.csv"


def write_extracts(folder: Path, extracts: dict[str, list[dict] | bytes]) -> str:
    for name, content in extracts.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        encoded = (
            content
            if isinstance(content, bytes)
            else to_csv_text(REGISTER_FIELDS, content).encode()
        )
        (folder / name).write_bytes(encoded)
    return str(folder)


def make_school_records(school_ids: str) -> list[dict]:
    return [make_record(nr_administratie=school_id) for school_id in school_ids]


def test_extracts_with_similar_file_names_do_not_overwrite_each_other(spark, tmp_path):
    def load(input_path: str) -> list[tuple]:
        run_extract_load(spark, input_path, "register", f"{tmp_path}/out")
        return tuples(
            get_cleaned_extract_store(spark, f"{tmp_path}/out", "register").read(),
            "file_name",
            "nr_administratie",
        )

    initial_dir = write_extracts(
        tmp_path / "first",
        {JANUARY: make_school_records("AB"), FEBRUARY: make_school_records("CD")},
    )
    assert load(initial_dir) == [
        (JANUARY, "A"),
        (JANUARY, "B"),
        (FEBRUARY, "C"),
        (FEBRUARY, "D"),
    ]
    reload_dir = write_extracts(
        tmp_path / "second", {FEBRUARY: make_school_records("E")}
    )
    assert load(f"{reload_dir}/{FEBRUARY}") == [
        (JANUARY, "A"),
        (JANUARY, "B"),
        (FEBRUARY, "E"),
    ]
    regional_dir = write_extracts(
        tmp_path / "third",
        {
            "north/all.csv": make_school_records("N"),
            "south/all.csv": make_school_records("S"),
        },
    )
    assert {("north/all.csv", "N"), ("south/all.csv", "S"), (FEBRUARY, "E")} < set(
        load(f"{regional_dir}/*/all.csv")
    )


def test_ledger_tracks_each_file_version_and_uncommitted_loads_are_ignored(
    spark, tmp_path, monkeypatch
):
    store = get_series_store(spark, f"{tmp_path}/store")
    input_dir = tmp_path / "inbox"

    def load(content: list[dict] | bytes) -> None:
        load_series(spark, write_extracts(input_dir, {JANUARY: content}), store.folder)

    load(make_school_records("ABCDEFGH"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        load(make_school_records("ABCDEFGH"))
    assert len(read_parquet_rows(tmp_path / "store/loads")) == 8

    load(make_school_records("HGFEDCBA"))
    # Deliberately corrupt.
    load(b"\xff")
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(KeyedTable, "merge", lambda *_: 1 / 0)
        load(make_school_records("X"))
    expected_entries = [(1, "stored", 8), (3, "stored", 8), (4, "undecodable", 0)]
    assert tuples(store.ledger(), "load", "outcome", "records") == expected_entries
    assert tuples(store.read(), "record_no", "nr_administratie") == list(
        enumerate("HGFEDCBA", start=1)
    )


def test_history_layers_have_one_row_per_validity_interval_regardless_of_load_order(
    spark, tmp_path
):
    def extract_name(year: int) -> str:
        return f"register_{year}-12-31.csv"

    def year_end(year: int | None) -> date | None:
        return year and date(year, 12, 31)

    closing_record = make_record(
        nr_administratie="C",
        code_soort="BAS",
        dt_uit_bedrijf="31-07-2014",
        naam_volledig=None,
    )
    blank_address_record = make_record(
        nr_administratie="U",
        code_soort="UNIV",
        naam_straat_vest="",
        nr_huis_vest="",
        postcode_vest="NA",
    )
    renamed_record = make_record(naam_volledig="Nieuw\nLyceum")
    initial_extracts = {
        extract_name(2014): [renamed_record, closing_record],
        extract_name(2015): [],
        extract_name(2016): [renamed_record, blank_address_record],
        extract_name(2013): make_school_records("Z"),
    }
    backfill_extracts = {
        extract_name(2012): [make_record(), *make_school_records("T"), closing_record],
        extract_name(2013): [closing_record, make_record()],
    }
    # The first extract is deliberately corrupt, and the second has no date in its file name.
    rejected_extracts = {
        extract_name(2016): b"\xff",
        "register_latest.csv": make_school_records("L"),
    }
    gazetteer_entry = {
        "address": "Kerkstr. 1",
        "postcode": "1000AB",
        "latitude": 52.0,
        "longitude": 5.0,
    }
    gazetteer_path = table_path(
        write_tables(tmp_path, gazetteer=[gazetteer_entry]), "gazetteer"
    )
    store_path = f"{tmp_path}/store"

    options = {
        "extracts": write_extracts(tmp_path / "a", initial_extracts),
        "store": store_path,
        "gazetteer": gazetteer_path,
        "output": tmp_path,
    }
    assert (
        cli.main(
            [
                "history-layers",
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        == 0
    )
    result = run_extract_series(
        spark,
        write_extracts(tmp_path / "b", backfill_extracts | rejected_extracts),
        store_path,
        gazetteer_path,
        str(tmp_path),
    )

    intervals = [
        ("A1", 2012, 2014, "Active", 52.0),
        ("A1", 2014, 2015, "Active", 52.0),
        ("A1", 2016, None, "Active", 52.0),
        ("C", 2012, 2014, "Active", None),
        ("C", 2014, 2015, "Historical", None),
        ("U", 2016, None, "Active", None),
    ]
    columns = (
        "nr_administratie",
        "first_extract",
        "valid_from",
        "valid_to",
        "temporal_status",
        "latitude",
    )
    expected = [
        (
            school_id,
            extract_name(from_year),
            year_end(from_year),
            year_end(to_year),
            *rest,
        )
        for school_id, from_year, to_year, *rest in intervals
    ]
    assert tuples(result.complete_rows(), *columns) == expected
    assert ("  ", "") in tuples(result.rows, "full_address", "postcode_cleaned")
    assert (
        list(read_csv_rows(tmp_path / "csv/primary")[0]) == HISTORY_LAYERS_SCHEMA.names
    )
    assert [
        collect_metrics(result)[None, "rejected_extracts", reason]
        for reason in ("undated", "undecodable")
    ] == [1, 1]
    listed_extracts = [
        (row["file_name"], row["day"], int(row["records"]))
        for row in read_csv_rows(tmp_path / "store/extracts")
    ]
    assert listed_extracts == [
        (extract_name(year), str(year_end(year)), record_count)
        for year, record_count in zip(range(2012, 2017), (3, 2, 2, 0, 2))
    ]


def test_validity_intervals_use_a_single_sort_of_narrow_rows(spark, tmp_path):
    def extract_name(month: int, region: str = "north") -> str:
        return f"{region}_2025-0{month}-01.csv"

    unnamed_record = make_record(nr_administratie=None, naam_volledig=None)
    extracts = {
        extract_name(month): [unnamed_record, unnamed_record] for month in (1, 2, 3, 5)
    }
    # Ties between extracts with the same date go to the first file name, regardless of record position.
    extracts |= {
        extract_name(4): [make_record(code_soort="?"), *make_school_records("N")],
        extract_name(4, "south"): make_school_records("S"),
    }
    load_series(
        spark, write_extracts(tmp_path / "inbox", extracts), f"{tmp_path}/store"
    )
    gazetteer_df = read_table(spark, write_tables(tmp_path / "tables"), "gazetteer")
    layers_df = build_history_layers(
        get_series_store(spark, f"{tmp_path}/store"),
        read_type_codes(spark),
        gazetteer_df,
    )

    assert tuples(layers_df, "first_extract", "valid_to", "nr_administratie") == [
        (extract_name(1), date(2025, 4, 1), None),
        (extract_name(4), date(2025, 5, 1), "N"),
        (extract_name(5), None, None),
    ]
    plan = get_physical_plan(layers_df.select("*"), "formatted")
    sort_inputs = re.findall(r"\) Sort\nInput .*?: (.*)\nArguments: .*\bday#", plan)
    # Two sorts deduplicate each day's locations, before and after the shuffle. The third finds the validity intervals.
    assert len(sort_inputs) == 3 and not any(
        re.search(r"file_name|_w\d", columns) for columns in sort_inputs
    )
