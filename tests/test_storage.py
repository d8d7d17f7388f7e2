"""Verify that failed writes preserve existing output and scratch data is cleaned up after each job or batch."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from siteledger.plans.register.cleaning import run_register_cleaning
from siteledger.session import (
    materialize,
    materialize_sized,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)
from siteledger.sources import csv_files, files
from siteledger.sources.csv_files import write_csv, write_csv_file, write_csv_files
from siteledger.sources.outputs import SectorOutput
from siteledger.sources.schemas import LONG, REGISTER_FIELDS, TEXT, build_schema
from siteledger.sources.staging import REPLACED
from siteledger.sources.tables import write_table
from siteledger.streaming.runner import (
    TriggerConfig,
    create_file_stream_reader,
    run_stream,
)
from siteledger.taxonomy import SECTORS
from tests.support import (
    read_csv_rows,
    to_csv_text,
    get_file_mtimes,
    make_df,
    read_parquet_rows,
    make_record,
    tuples,
)

SINKS = [write_csv, write_csv_file, write_table]


def list_scratch_tables(spark) -> set[Path]:
    """Return the paths of all materialized tables in the shared folder, both scoped and unscoped."""
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    return {*shared_dir.glob("lookup-*"), *shared_dir.glob("scope-*/*")}


def make_sector_df(spark, **versions: int):
    return make_df(
        spark, education_sector=list(versions), version=list(versions.values())
    )


@pytest.fixture
def three_sectors(spark, tmp_path) -> SectorOutput:
    """Return a SectorOutput with one row at version 1 for every sector except vocational."""
    output = SectorOutput(
        spark, str(tmp_path), build_schema(education_sector=TEXT, version=LONG)
    )
    output.store(make_sector_df(spark, primary=1, secondary=1, higher=1), SECTORS)
    return output


@pytest.mark.parametrize("write", SINKS)
def test_failed_write_preserves_existing_output_and_leaves_no_partial_files(
    spark, tmp_path, write
):
    write(spark.range(3), f"{tmp_path}/out")
    original_mtimes = get_file_mtimes(tmp_path)
    failing_df = spark.range(0, 100, 1, 4).select(
        when(col("id") < 90, col("id")).otherwise(raise_error("full"))
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(failing_df.toDF("id"), f"{tmp_path}/out")
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_failed_move_restores_previous_version(spark, tmp_path, monkeypatch):
    write_csv_file(spark.range(1), f"{tmp_path}/map.csv")
    original_move = files.move

    def fail_on_staged_path(spark, path, to):
        if "_draft" in path:
            raise OSError
        original_move(spark, path, to)

    monkeypatch.setattr(files, "move", fail_on_staged_path)
    with pytest.raises(OSError):
        write_csv_file(spark.range(2), f"{tmp_path}/map.csv")
    assert (tmp_path / "map.csv").read_text() == "id\n0\n"


def test_store_overwrites_or_clears_only_selected_sectors_and_archives_old_rows(
    spark, tmp_path, three_sectors
):
    primary_mtimes = get_file_mtimes(tmp_path / "table/sector=primary")
    assert three_sectors.store(
        make_sector_df(spark, higher=2), ["secondary", "higher"]
    ) == {"secondary": 0, "higher": 1}
    assert tuples(three_sectors.read(SECTORS)) == [("higher", 2), ("primary", 1)]
    assert (
        three_sectors.stored_sectors() == list(SECTORS)
        and get_file_mtimes(tmp_path / "table/sector=primary") == primary_mtimes
    )
    assert [
        row["education_sector"] for row in read_parquet_rows(tmp_path / REPLACED)
    ] == ["higher", "secondary"]


def test_failed_overwrite_rolls_back_all_sectors(
    spark, tmp_path, three_sectors, monkeypatch
):
    original_mtimes = get_file_mtimes(tmp_path)
    original_move = files.move

    def fail_on_last_sector(spark, path, to):
        if "_draft" in path and path.endswith("higher"):
            raise OSError
        original_move(spark, path, to)

    monkeypatch.setattr(files, "move", fail_on_last_sector)
    with pytest.raises(OSError):
        three_sectors.store(
            make_sector_df(spark, primary=2, vocational=2, higher=2), SECTORS
        )
    assert get_file_mtimes(tmp_path) == original_mtimes


def test_sector_with_interrupted_overwrite_is_treated_as_missing_not_empty(
    tmp_path, three_sectors
):
    (tmp_path / "table/sector=higher").rename(tmp_path / REPLACED)
    assert three_sectors.stored_sectors() == ["primary", "secondary", "vocational"]


def test_csv_write_merges_parts_in_order_with_one_header_and_archives_old_file(
    spark, tmp_path
):
    write_csv_file(spark.range(0), f"{tmp_path}/map.csv")
    write_csv_file(spark.range(0, 50, 1, 12), f"{tmp_path}/map.csv")
    assert (tmp_path / "map.csv").read_text().split() == ["id", *map(str, range(50))]
    assert [
        file.read_text() for file in (tmp_path / REPLACED / "map.csv").iterdir()
    ] == ["id\n"]
    assert sorted(path.name for path in tmp_path.iterdir()) == [REPLACED, "map.csv"]


def test_csv_write_keeps_part_files_above_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MOST_BYTES_IN_ONE_FILE", 10)
    write_csv_file(spark.range(0, 50, 1, 3), f"{tmp_path}/map.csv")
    assert [int(row["id"]) for row in read_csv_rows(tmp_path / "map.csv")] == list(
        range(50)
    )


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads_and_on_error(spark):
    initial_tables = list_scratch_tables(spark)
    with scratch_scope():
        outer_df = materialize(spark.range(3))
        with pytest.raises(InterruptedError), scratch_scope():
            run_concurrently(
                spark,
                lambda: materialize(outer_df),
                lambda: materialize_sized(outer_df),
            )
            assert len(list_scratch_tables(spark) - initial_tables) == 3
            raise InterruptedError
        assert (
            len(list_scratch_tables(spark) - initial_tables) == 1
            and outer_df.count() == 3
        )
    assert list_scratch_tables(spark) == initial_tables


def test_job_cleans_up_scratch_tables(spark, tmp_path):
    (tmp_path / "register.csv").write_text(
        to_csv_text(REGISTER_FIELDS, [make_record()])
    )
    initial_tables = list_scratch_tables(spark)
    result = run_register_cleaning(spark, f"{tmp_path}/register.csv", f"{tmp_path}/out")
    assert list_scratch_tables(spark) == initial_tables and tuples(
        result.rows, "nr_administratie"
    ) == [("A1",)]


def test_scratch_tables_do_not_accumulate_across_batches(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for index in range(20):
        (tmp_path / f"inbox/{index}.txt").write_text("line")
    initial_tables = list_scratch_tables(spark)
    table_counts = []
    trigger = TriggerConfig(files_per_batch=1)

    def process_batch(batch_df, batch_id):
        materialize(batch_df)
        table_counts.append(len(list_scratch_tables(spark) - initial_tables))

    run_stream(
        create_file_stream_reader(spark, trigger).text(f"{tmp_path}/inbox"),
        process_batch,
        f"{tmp_path}/out",
        trigger,
    )
    assert table_counts == [1] * 20 and list_scratch_tables(spark) == initial_tables


def test_csv_files_with_shared_rows_are_written_in_order_in_one_pass(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 2)
    df = make_df(
        spark, line=[4, 2, 1, 3], name=list("dbac"), file=[[0, 2], [0], [2, 0], []]
    )
    paths = [tmp_path / f"{index}.csv" for index in range(3)]
    write_csv_files(df, "file", "line", list(map(str, paths)))
    assert [path.read_text() for path in paths] == [
        "name\na\nb\nd\n",
        "name\n",
        "name\na\nd\n",
    ]
