"""Verify that streaming results match batch results regardless of micro-batch boundaries or restarts."""

import random
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from siteledger.session import STREAM_SETTINGS
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.schemas import REGISTER_FIELDS
from siteledger.sources.tables import table_path
from siteledger.streaming import geocoder_calls, register_updates
from siteledger.streaming.register_files import (
    get_quarantine_table,
    run_register_file_stream,
)
from siteledger.streaming.runner import AppendTable, TriggerConfig
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    to_csv_text,
    duckdb_result,
    make_record,
    read_input_rows,
    settings,
    tuples,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAMS = {
    "stream_clean_updates": (
        "register_updates",
        register_updates.run_update_cleaning_stream,
    ),
    "stream_latest_locations": (
        "register_updates",
        register_updates.run_latest_location_stream,
    ),
    "stream_geocode_updates": (
        "register_updates",
        register_updates.run_update_geocoding_stream,
    ),
    "stream_geocoder_health": ("geocoder_calls", geocoder_calls.run_health_stream),
    "stream_quota_outages": ("geocoder_calls", geocoder_calls.run_outage_stream),
}


@contextmanager
def stopped_after_a_write(monkeypatch):
    """Fail the stream after a sink writes the batch but before Spark commits it to the checkpoint."""

    def fail_after(write):
        def wrapper(*args):
            write(*args)
            raise InterruptedError

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(AppendTable, "append", fail_after(AppendTable.append))
        patch.setattr(KeyedTable, "merge", fail_after(KeyedTable.merge))
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_out_of_order_input_and_restart(
    spark, awkward, tmp_path, monkeypatch, name
):
    table_name, job = STREAMS[name]
    rows = read_input_rows(awkward, table_name)
    random.Random(5).shuffle(rows)
    (tmp_path / "inbox").mkdir()
    static_paths = (
        [table_path(awkward, "gazetteer")] if name == "stream_geocode_updates" else []
    )

    def write_input_and_run(part: int):
        pq.write_table(
            make_arrow_table(table_name, rows[part::3]),
            tmp_path / f"inbox/{part}.parquet",
        )
        return job(
            spark,
            f"{tmp_path}/inbox",
            *static_paths,
            f"{tmp_path}/out",
            pace=ONE_FILE_PER_BATCH,
        )

    write_input_and_run(0)
    with stopped_after_a_write(monkeypatch):
        write_input_and_run(1)
    assert_same_rows(write_input_and_run(2), duckdb_result(awkward, name))


def test_outage_stream_reads_only_affected_day_partitions(spark, tmp_path):
    (tmp_path / "inbox").mkdir()

    def write_input_and_run(
        first_id: int, *timestamps: datetime, outcome: str = "quota"
    ):
        calls = [
            {"call_id": call_id, "called_at": ts, "outcome": outcome}
            for call_id, ts in enumerate(timestamps, first_id)
        ]
        pq.write_table(
            make_arrow_table("geocoder_calls", calls),
            tmp_path / f"inbox/{first_id}.parquet",
        )
        return geocoder_calls.run_outage_stream(
            spark, f"{tmp_path}/inbox", f"{tmp_path}/out"
        )

    old_ts = datetime(2024, 1, 1)
    before_midnight = datetime(2025, 1, 1, 23, 58)
    after_midnight = datetime(2025, 1, 2)
    write_input_and_run(10, old_ts, before_midnight)
    # Corrupt the earliest day partition so that any attempt to read it fails.
    for file in min(tmp_path.glob("out/refusals/*/day=*")).glob("*.parquet"):
        file.write_bytes(b"corrupt")
    write_input_and_run(20, after_midnight)
    outages_df = write_input_and_run(30, old_ts, outcome="ok")
    assert tuples(outages_df) == [
        (old_ts, old_ts, 1, 0),
        (before_midnight, after_midnight, 2, 0),
    ]


def test_hourly_windows_use_utc_and_state_is_stored_on_disk(spark, awkward):
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        hourly_health = geocoder_calls.stream_geocoder_health(spark, awkward).toArrow()
    assert all(spark.conf.get(key) == value for key, value in STREAM_SETTINGS.items())
    assert_same_rows(hourly_health, duckdb_result(awkward, "stream_geocoder_health"))


def monthly_filename(month: int) -> str:
    return f"register_2025-{month:02d}-01.csv"


def test_each_register_file_is_loaded_exactly_once(spark, tmp_path, monkeypatch):
    (tmp_path / "inbox").mkdir()
    valid_csv = to_csv_text(
        REGISTER_FIELDS, [make_record(), make_record(code_soort="ILOC")]
    ).encode()

    def write_input_and_run(content_by_month: dict[int, bytes]):
        for month, content in content_by_month.items():
            (tmp_path / "inbox" / monthly_filename(month)).write_bytes(content)
        return run_register_file_stream(spark, f"{tmp_path}/inbox", f"{tmp_path}/out")

    # Files 2, 3 and 5 are deliberately corrupt.
    write_input_and_run({1: valid_csv, 2: b"\xff"})
    with stopped_after_a_write(monkeypatch):
        write_input_and_run({3: valid_csv + b"," * 20})
    records_df = write_input_and_run({4: valid_csv, 5: b""})

    expected = [
        (monthly_filename(month), *row)
        for month in (1, 3, 4)
        for row in ((1, "secondary"), (2, "higher"))
    ]
    assert tuples(records_df, "file_name", "record_no", "education_sector") == expected
    assert tuples(
        get_quarantine_table(spark, f"{tmp_path}/out").read(),
        "file_name",
        "record_no",
        "reason",
    ) == [
        (monthly_filename(2), 0, "undecodable"),
        (monthly_filename(3), 3, "too_many_fields"),
        (monthly_filename(5), 0, "empty"),
    ]
