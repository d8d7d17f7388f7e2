"""Tests that queries handle empty tables and produce execution plans suitable for a cluster."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader

from siteledger.queries import QUERIES
from siteledger.session import CHECKPOINT_SETTING, get_shared_folder
from tests.support import (
    get_physical_plan,
    read_input_rows,
    get_test_data_dir,
    write_tables,
)

# Expected row counts for reports that return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "audit_register": 4 + 4 + 6,
    "institution_location_counts": 6,
    "sector_activity": 2,
    "key_field_gaps": 3,
    "date_parse_report": 7,
    "match_threshold_curve": 101,
    "programs_per_location": 44,
}


def test_all_queries_handle_empty_tables(spark, tmp_path):
    folder = write_tables(tmp_path)
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            name: pool.submit(lambda query: query(spark, folder).count(), QUERIES[name])
            for name in QUERIES
        }
    results = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {
        name: result for name, result in results.items() if result
    } == EMPTY_INPUT_ROW_COUNTS


def test_location_report_prunes_columns_and_shuffles_records_once(spark):
    plan = get_physical_plan(
        QUERIES["decade_distribution"](spark, get_test_data_dir("sf0.001")), "formatted"
    )
    assert "naam_volledig" not in plan and "dt_begin_record" not in plan
    assert plan.count("hashpartitioning(postcode_cleaned") == 1


@pytest.mark.parametrize(
    "name", ["geocode_outcomes", "facility_density_grid", "fill_missing_places"]
)
def test_register_is_scanned_once_without_broadcasts(
    spark, awkward, as_on_a_cluster, monkeypatch, name
):
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = DataFrameReader.parquet

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def counting_read(reader, *paths):
        df = original_read(reader, *paths)
        return (
            df.mapInArrow(count_rows, df.schema)
            if "register_records" in paths[0]
            else df
        )

    monkeypatch.setattr(DataFrameReader, "parquet", counting_read)
    QUERIES[name](spark, awkward).collect()
    assert rows_scanned.value == len(read_input_rows(awkward, "register_records"))


def fake_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    scheme = "" if ":" in (checkpoint_dir or "") else "file:"
    context.setCheckpointDir = lambda folder: setattr(
        context, "folder", f"{scheme}{folder}/application"
    )
    return SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: checkpoint_dir}
    )


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_shared_folder(fake_session("yarn", "hdfs:///scratch"))
        == "hdfs:///scratch/application"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
            get_shared_folder(fake_session(master, None))


def test_local_temp_checkpoint_dir_is_only_allowed_on_a_single_machine():
    assert get_shared_folder(
        fake_session("local-cluster[2,1,1024]", "file:///tmp/scratch")
    )
    assert get_shared_folder(fake_session("yarn", "file:///mnt/shared"))
    for checkpoint_dir in ("file:/tmp/scratch", "/tmp/scratch"):
        with pytest.raises(RuntimeError, match="each machine"):
            get_shared_folder(fake_session("yarn", checkpoint_dir))
