"""Verify that incremental table updates are idempotent and independent of batching and arrival order."""

import pyarrow.parquet as pq
import pytest

from siteledger.defaults import AS_OF
from siteledger.plans.locations import refresh
from siteledger.plans.locations.refresh import run_location_refresh
from siteledger.plans.register.updates import (
    get_latest_updates,
    run_register_upsert,
    build_initial_versions,
)
from siteledger.sources import keyed_table
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import LONG, TEXT, build_schema
from siteledger.sources.tables import read_table, table_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    to_dicts,
    duckdb_result,
    make_df,
    read_parquet_rows,
    get_physical_plan,
    make_record,
    read_input_rows,
    tuples,
    update,
    write_tables,
)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), build_schema(key=LONG, value=TEXT), ["key"])


@pytest.fixture
def halves(awkward, tmp_path) -> list[str]:
    """Split the updates into two Parquet files, ignoring issue time, and return their paths."""
    updates = read_input_rows(awkward, "register_updates")
    paths = [f"{tmp_path}/{name}.parquet" for name in ("even", "odd")]
    for start, path in enumerate(paths):
        pq.write_table(make_arrow_table("register_updates", updates[start::2]), path)
    return paths


def test_merge_upserts_and_deletes_across_snapshots(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "MERGES_PER_REVIEW", 2)
    assert not table.exists() and tuples(table.read()) == []
    table.merge(make_df(spark, key=[1, 2, 3], value=list("abc")))
    initial_df = table.read()
    table.merge(
        make_df(spark, key=[2, 3, 4], value=list("xyz"), deleted=[False, True, False])
    )
    table.merge(make_df(spark, key=[2], value=["again"]))
    table.merge(make_df(spark, key=[5], value=["new"]))
    assert tuples(table.read()) == [(1, "a"), (2, "again"), (4, "z"), (5, "new")]
    assert (3, "y", True) in tuples(table.read_with_deleted())
    assert tuples(initial_df) == [(1, "a"), (2, "b"), (3, "c")]
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_small_merges_do_not_rewrite_large_table(spark, table, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGES_PER_REVIEW", 2)
    table.replace(
        make_df(spark, key=range(20_000), value=list(map(str, range(20_000))))
    )
    for key in range(4):
        table.merge(make_df(spark, key=[key], value=["changed"]))
    assert len(list(tmp_path.glob("*-snapshot"))) == 1


def test_uncommitted_merge_is_ignored(spark, table, tmp_path):
    table.replace(make_df(spark, key=[1], value=["a"]))
    (tmp_path / "0000000002-changes").mkdir()
    uncommitted_changes = make_df(
        spark, key=[1], value=["half"], deleted=[False]
    ).toArrow()
    pq.write_table(uncommitted_changes, tmp_path / "0000000002-changes/part-0.parquet")
    assert tuples(table.read()) == [(1, "a")]
    table.merge(make_df(spark, key=[2], value=["b"]))
    assert tuples(table.read()) == [(1, "a"), (2, "b")]


def test_upsert_handles_out_of_order_and_replayed_updates(
    spark, awkward, halves, tmp_path
):
    for updates_path in (*reversed(halves), halves[1]):
        register_path = table_path(awkward, "register_records")
        result_df = run_register_upsert(
            spark, register_path, updates_path, f"{tmp_path}/store", batches=1
        )
    assert_same_rows(result_df, duckdb_result(awkward, "upsert_register"))

    parsed_rows = to_dicts(duckdb_result(awkward, "parsed_lines"))
    invalid_rows = [
        row
        for row in parsed_rows
        if None in (row["nr_administratie"], row["record_begin"])
    ]
    for name, id_column in (("records", "source_row"), ("updates", "update_id")):
        quarantined_ids = {
            row[id_column]
            for row in read_parquet_rows(tmp_path / "store/quarantine" / name)
        }
        assert quarantined_ids == {row[id_column] for row in invalid_rows} - {None}


def test_incremental_refresh_with_restart_matches_full_rebuild(
    spark, awkward, halves, tmp_path, monkeypatch
):
    def run_refresh(updates_path):
        return run_location_refresh(
            spark,
            table_path(awkward, "register_records"),
            updates_path,
            f"{tmp_path}/store",
        )

    def fail_on_register_merge(self, changes, original_merge=KeyedTable.merge):
        if self.path.endswith("/register"):
            raise InterruptedError
        original_merge(self, changes)

    run_refresh(halves[0])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "merge", fail_on_register_merge)
        run_refresh(halves[1])
    run_refresh(halves[1])
    assert_same_rows(
        run_refresh(halves[0]), duckdb_result(awkward, "refresh_locations")
    )


def test_refresh_promotes_next_ranked_record_and_reports_removed_addresses(
    spark, tmp_path
):
    newer_fields = {"nr_administratie": "A2", "dt_in_bedrijf": "01-08-2005"}
    data_dir = write_tables(
        tmp_path,
        register_records=[
            make_record(),
            make_record(**newer_fields),
            *(make_record(nr_administratie=n, nr_huis_vest=n) for n in "34"),
        ],
        register_updates=[
            update(**newer_fields, nr_huis_vest="2"),
            update("delete", nr_administratie="3", naam_straat_vest=None),
        ],
    )
    paths = [
        table_path(data_dir, name) for name in ("register_records", "register_updates")
    ]
    locations_df = run_location_refresh(spark, *paths, f"{tmp_path}/store")
    assert tuples(
        locations_df, "full_address", "nr_administratie", "location_change"
    ) == [
        ("Kerkstraat 1 ", "A1", "replaced"),
        ("Kerkstraat 2 ", "A2", "added"),
        ("Kerkstraat 4 ", "4", "kept"),
    ]
    assert [
        row["full_address"] for row in read_parquet_rows(tmp_path / "store/removed")
    ] == ["Kerkstraat 3 "]


def test_unaffected_addresses_are_filtered_out_before_join(
    spark, tmp_path, monkeypatch
):
    records = [
        make_record(nr_administratie=f"A{house_no}", nr_huis_vest=str(house_no))
        for house_no in range(1, 200)
    ]
    data_dir = write_tables(
        tmp_path, register_records=records, register_updates=[update(nr_huis_vest="2")]
    )
    table_names = ("register_records", "register_updates", "type_codes")
    join_row_counts = []
    original_join = refresh.lookup_join
    records_df, updates_df, type_codes_df = (
        read_table(spark, data_dir, name) for name in table_names
    )
    monkeypatch.setattr(
        refresh,
        "lookup_join",
        lambda df, *args: join_row_counts.append(df.count())
        or original_join(df, *args),
    )
    changes_df = refresh.compute_location_changes(
        build_initial_versions(records_df),
        get_latest_updates(updates_df),
        type_codes_df,
        AS_OF,
    )
    assert tuples(changes_df, "full_address", "nr_administratie") == [
        ("Kerkstraat 1 ", None),
        ("Kerkstraat 2 ", "A2"),
    ]
    assert join_row_counts == [2]


def test_merge_does_not_rescan_register_or_active_locations(
    spark, tmp_path, monkeypatch
):
    no_address_record = make_record(
        nr_administratie="B",
        naam_straat_vest=None,
        nr_huis_vest=None,
        postcode_vest=None,
    )
    records = [
        make_record(),
        make_record(),
        no_address_record,
        make_record(nr_administratie=None, nr_huis_vest="9"),
    ]
    address_update = update(nr_huis_vest="2")
    updates = [
        address_update,
        address_update,
        update("delete", nr_administratie="B"),
        update(nr_administratie=None),
    ]
    data_dir = write_tables(
        tmp_path, register_records=records, register_updates=updates
    )
    store_dir = f"{tmp_path}/store"
    table_names = ("register_records", "register_updates", "type_codes")
    join_inputs = []
    original_join = refresh.lookup_join
    records_df, updates_df, type_codes_df = (
        read_table(spark, data_dir, name) for name in table_names
    )
    monkeypatch.setattr(
        refresh,
        "lookup_join",
        lambda df, *args: join_inputs.append(df) or original_join(df, *args),
    )
    refresh.initialize_location_store(records_df, store_dir, type_codes_df)
    locations_table = refresh.merge_updates(updates_df, store_dir, type_codes_df)

    assert tuples(locations_table.read(), "full_address", "nr_administratie") == [
        ("Kerkstraat 2 ", "A1")
    ]
    assert not any(
        f"{store_dir}/register" in file for file in join_inputs[0].inputFiles()
    )
    removed_df = refresh.get_removed_locations(locations_table)
    assert "EqualTo(deleted,true)" in get_physical_plan(removed_df, "formatted")
    assert tuples(removed_df, "full_address", "postcode_cleaned") == [
        ("  ", ""),
        ("Kerkstraat 1 ", "1000ab"),
    ]
