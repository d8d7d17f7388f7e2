"""Tests for geocoding through an external service. The API key, endpoint and all responses are fake."""

import io
import json
import os
from urllib.error import HTTPError, URLError

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from siteledger.operators.retries import (
    ResolverResponse,
    RetryPolicy,
    resolve_addresses,
)
from siteledger.plans.geocoding.service import (
    resolve_into_store,
    run_hosted_geocoding,
    make_service_geocoder,
)
from siteledger.plans.locations.building import store_locations
from siteledger.sources import hosted_geocoder
from siteledger.sources.hosted_geocoder import API_KEY_ENV_VAR, HostedGeocoder
from siteledger.sources.journal import Journal
from tests.support import read_csv_rows, make_df, make_record, tuples, write_tables

NO_WAIT_RETRY_POLICY = RetryPolicy(wait=lambda seconds: None)


def make_call_recorder(path):
    """Return two functions: one logs calls to a file from Python workers, the other reads and clears the log."""
    path.touch()

    def record_call(value):
        with open(path, "a") as log_file:
            log_file.write(f"{value}\n")

    def drain_calls() -> list[str]:
        lines = sorted(path.read_text().splitlines())
        path.write_text("")
        return lines

    return record_call, drain_calls


def make_scripted_resolver(record_call=lambda address: None):
    """Return a stub resolver that uses the nth word of the address as the outcome of the nth attempt."""

    def resolver(request, attempt):
        record_call(request["full_address"])
        outcome = request["full_address"].split()[attempt - 1]
        if outcome in ("raises", "hangs"):
            raise KeyError if outcome == "raises" else TimeoutError
        return ResolverResponse(outcome, 52.0, 5.0)

    return resolver


def test_retry_attempts_and_backoff_delays(spark, tmp_path):
    expected = [
        ("denied ok", 1, "denied", 0, None, None),
        ("empty empty empty ok", 3, "empty", 0, None, None),
        ("empty raises ok", 2, "error", 0, None, None),
        ("hangs quota ok", 3, "ok", 61, 52.0, 5.0),
        ("ok", 1, "ok", 0, 52.0, 5.0),
        ("quota quota quota", 3, "quota", 180, None, None),
        ("timeout timeout timeout", 3, "timeout", 2, None, None),
    ]
    record_wait, drain_waits = make_call_recorder(tmp_path / "waits")
    requests_df = make_df(spark, full_address=[row[0] for row in expected])
    resolved_df = resolve_addresses(
        requests_df,
        make_scripted_resolver(),
        RetryPolicy(wait=record_wait),
        max_in_flight=2,
    )
    assert tuples(resolved_df) == expected
    assert drain_waits() == ["1"] * 3 + ["60"] * 4
    assert resolved_df.rdd.getNumPartitions() == 2


def test_restart_skips_committed_addresses(spark, tmp_path):
    record_call, drain_calls = make_call_recorder(tmp_path / "calls")
    addresses = [f"timeout ok {number}" for number in range(20)]
    requests_df = make_df(spark, full_address=addresses)
    store_path = f"{tmp_path}/store"

    def fail_after_first_commit(seconds):
        if list(tmp_path.glob("store/*/_SUCCESS")):
            raise InterruptedError

    with pytest.raises((PySparkException, Py4JJavaError)):
        failing_policy = RetryPolicy(wait=fail_after_first_commit)
        resolve_into_store(
            requests_df,
            store_path,
            make_scripted_resolver(),
            failing_policy,
            max_in_flight=1,
            addresses_per_commit=10,
        )
    committed_addresses = {
        address
        for (address,) in tuples(
            spark.read.parquet(f"{store_path}/*-snapshot"), "full_address"
        )
    }
    assert 0 < len(committed_addresses) < len(addresses)

    assert resolve_into_store(
        requests_df,
        store_path,
        make_scripted_resolver(record_call),
        NO_WAIT_RETRY_POLICY,
    ).count() == len(addresses)
    assert set(drain_calls()) == set(addresses) - committed_addresses


def test_queries_are_deduplicated_and_only_errors_are_retried_on_rerun(spark, tmp_path):
    record_call, drain_calls = make_call_recorder(tmp_path / "calls")
    queries_df = make_df(
        spark, geocode_query=["ok", "ok", "empty empty empty", "error"]
    )
    geocoder = make_service_geocoder(
        f"{tmp_path}/store",
        make_scripted_resolver(record_call),
        NO_WAIT_RETRY_POLICY,
        max_in_flight=2,
    )
    expected = [
        ("empty", None),
        ("error", None),
        ("succeeded", 52.0),
        ("succeeded", 52.0),
    ]
    assert tuples(geocoder(queries_df), "outcome", "latitude") == expected
    assert drain_calls() == ["empty empty empty"] * 3 + ["error", "ok"]
    geocoder(queries_df)
    assert drain_calls() == ["error"]


@pytest.mark.parametrize(
    "answer, expected",
    [
        (
            {
                "status": "OK",
                "results": [{"geometry": {"location": {"lat": 52, "lng": 5.5}}}],
            },
            ResolverResponse("ok", 52.0, 5.5),
        ),
        ({"status": "OK", "results": []}, ResolverResponse("empty")),
        ({"status": "ZERO_RESULTS"}, ResolverResponse("empty")),
        ({"status": "OVER_QUERY_LIMIT"}, ResolverResponse("quota")),
        ({"status": "REQUEST_DENIED"}, ResolverResponse("error")),
        (HTTPError("", 429, "", None, None), ResolverResponse("quota")),
        (HTTPError("", 500, "", None, None), ResolverResponse("error")),
        (URLError(TimeoutError()), ResolverResponse("timeout")),
        (URLError("no such host"), ResolverResponse("error")),
    ],
)
def test_hosted_geocoder_maps_responses_to_outcomes(monkeypatch, answer, expected):
    def urlopen(url, timeout):
        assert (
            url
            == "https://geocoder.invalid/json?address=Caf%C3%A9weg+1+%26+2&key=made-up-key"
        )
        if isinstance(answer, Exception):
            raise answer
        return io.BytesIO(json.dumps(answer).encode())

    monkeypatch.setattr(hosted_geocoder, "urlopen", urlopen)
    geocoder = HostedGeocoder("https://geocoder.invalid/json", "made-up-key")
    assert geocoder({"full_address": "Caféweg 1 & 2"}, 1) == expected
    assert "made-up-key" not in repr(geocoder)


def test_hosted_geocoder_rate_limits_requests(monkeypatch):
    monkeypatch.setattr(
        hosted_geocoder, "urlopen", lambda url, timeout: io.BytesIO(b"{}")
    )
    waits = []
    geocoder = HostedGeocoder(
        "https://geocoder.invalid",
        "made-up-key",
        seconds_between_calls=100,
        wait=waits.append,
    )
    for _ in range(3):
        geocoder({"full_address": "Markt 1"}, 1)
    assert waits == pytest.approx([100, 100], abs=5)


def test_hosted_geocoding_writes_all_sectors_except_primary(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    response_file = tmp_path / "answer.json"
    response_file.write_text(
        json.dumps(
            {
                "status": "OK",
                "results": [{"geometry": {"location": {"lat": 52, "lng": 5}}}],
            }
        )
    )
    folder = write_tables(
        tmp_path,
        register_records=[
            make_record(code_soort=code) for code in ("BAS", "VOS", "UNIV")
        ],
    )

    # Stub the service with a file URI. The trailing '#' turns the query string into an ignored fragment.
    result = run_hosted_geocoding(
        spark,
        store_locations(spark, folder),
        f"{response_file.as_uri()}#",
        f"{tmp_path}/out",
    )
    assert tuples(result.complete_rows(), "education_sector", "latitude") == [
        ("higher", 52.0),
        ("secondary", 52.0),
    ]
    assert [row["longitude"] for row in read_csv_rows(tmp_path / "out/csv/higher")] == [
        "5.0"
    ]


def test_hosted_geocoding_requires_api_key(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=API_KEY_ENV_VAR):
        run_hosted_geocoding(
            spark, str(tmp_path), "https://geocoder.invalid/json", str(tmp_path)
        )


@pytest.mark.parametrize("is_killed", [False, True])
def test_restart_after_mid_batch_failure_skips_journalled_requests(
    spark, tmp_path, is_killed
):
    record_call, drain_calls = make_call_recorder(tmp_path / "asked")
    addresses = [f"ok {number}" for number in range(20)]
    call_log = tmp_path / "asked"

    def quota_limited_resolver(request, attempt):
        return (
            ResolverResponse("quota")
            if len(call_log.read_text().splitlines()) == 12
            else make_scripted_resolver(record_call)(request, attempt)
        )

    def abort_task(seconds):
        if is_killed:
            os._exit(1)
        raise InterruptedError

    def run(resolver):
        requests_df = make_df(spark, full_address=addresses)
        journal_seconds = 0 if is_killed else 3_600
        policy = RetryPolicy(wait=abort_task)
        return resolve_into_store(
            requests_df,
            f"{tmp_path}/store",
            resolver,
            policy,
            1,
            journal_seconds=journal_seconds,
        )

    with pytest.raises((PySparkException, Py4JJavaError)):
        run(quota_limited_resolver)
    first_run_calls = drain_calls()
    assert tuples(
        run(make_scripted_resolver(record_call)), "full_address", "latitude"
    ) == [(address, 52.0) for address in sorted(addresses)]
    assert len(first_run_calls) == 12 and sorted(
        first_run_calls + drain_calls()
    ) == sorted(addresses)


def test_recomputed_task_replays_responses_from_journal(spark, tmp_path):
    record_call, drain_calls = make_call_recorder(tmp_path / "asked")
    requests_df = make_df(spark, full_address=["ok 1", "ok 2", "denied"])
    journal = Journal((tmp_path / "j").as_uri(), 5)
    resolved_df = resolve_addresses(
        requests_df,
        make_scripted_resolver(record_call),
        NO_WAIT_RETRY_POLICY,
        2,
        journal,
    )
    assert tuples(resolved_df) == tuples(resolved_df) and drain_calls() == [
        "denied",
        "ok 1",
        "ok 2",
    ]
    assert (
        journal.is_reachable()
        and not Journal("unheard-of://host/folder", 5).is_reachable()
    )
