"""Geocode through a pay-per-call service, requesting each address once and caching every response."""

import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from siteledger.operators.picks import first_per_key, top_n_per_key
from siteledger.operators.retries import (
    RESOLVED_SCHEMA,
    ResolverResponse,
    Resolver,
    RetryPolicy,
    resolve_addresses,
)
from siteledger.plans.geocoding.gazetteer import Geocoder, publish_geocodes
from siteledger.session import materialize, new_scratch_folder, scratch_scope
from siteledger.sources import files
from siteledger.sources.hosted_geocoder import HostedGeocoder, get_api_key_from_env
from siteledger.sources.journal import Journal, read_journal
from siteledger.sources.keyed_table import KeyedTable
from siteledger.sources.outputs import JobResult
from siteledger.sources.tables import read_table
from siteledger.taxonomy import GEOCODED_SECTORS

log = logging.getLogger(__name__)

MAX_IN_FLIGHT = 8
CALLS_PER_SECOND = 40.0

# Responses are committed in batches of this size, and journalled at this interval between commits.
ADDRESSES_PER_COMMIT = 100_000
JOURNAL_INTERVAL_SECONDS = 10.0

_JOURNAL_DIR = "journals"


@scratch_scope()
def resolve_into_store(
    requests: DataFrame,
    store: str,
    resolver: Resolver,
    policy: RetryPolicy = RetryPolicy(),
    max_in_flight: int = MAX_IN_FLIGHT,
    addresses_per_commit: int = ADDRESSES_PER_COMMIT,
    ask_again: Sequence[str] = (),
    journal_seconds: float = JOURNAL_INTERVAL_SECONDS,
) -> DataFrame:
    """Resolve the `requests` (one per `full_address`) that are not cached in `store`, and return the store's contents.

    Cached responses whose last outcome is in `ask_again` are treated as misses. Tasks also journal their responses, so
    a lost executor or an interrupted job repeats only the calls from its last `journal_seconds`.
    """
    spark = requests.sparkSession
    cache = KeyedTable(spark, store, RESOLVED_SCHEMA, ["full_address"])
    _replay_journals(cache)
    resolved = cache.read().filter(~col("last_outcome").isin(*ask_again))
    pending = materialize(requests.join(resolved, "full_address", "left_anti"))
    for batch in _split_into_batches(pending, addresses_per_commit):
        journal_dir = f"{store}/{_JOURNAL_DIR}/{uuid.uuid4().hex}"
        journal = Journal(files.get_qualified_uri(spark, journal_dir), journal_seconds)
        if not journal.is_reachable():
            log.warning(
                "Tasks cannot keep a journal in %s, so a stop repeats the calls of a whole portion",
                store,
            )
            journal = None
        cache.merge(resolve_addresses(batch, resolver, policy, max_in_flight, journal))
        files.remove_temp_dir(spark, journal_dir)
    return cache.read()


def _replay_journals(cache: KeyedTable) -> None:
    """Upsert an interrupted run's journalled responses. A marker stops a later replay from overwriting newer ones."""
    spark = cache.spark
    journal_root = f"{cache.path}/{_JOURNAL_DIR}"
    for name in (
        files.list_visible_names(spark, journal_root)
        if files.exists(spark, journal_root)
        else ()
    ):
        if not files.exists(spark, marker_path := f"{journal_root}/{name}/_TAKEN_IN"):
            if (
                responses := read_journal(
                    spark, f"{journal_root}/{name}", RESOLVED_SCHEMA
                )
            ) is not None:
                cache.merge(
                    first_per_key(
                        responses,
                        ["full_address"],
                        [col("last_outcome") != "ok", *RESOLVED_SCHEMA.names],
                    )
                )
            files.write_text(spark, marker_path, "")


def _split_into_batches(pending: DataFrame, size: int) -> Iterator[DataFrame]:
    """Hash-partition materialized requests into batches of about `size`, so each batch reads only its own partition."""
    spark = pending.sparkSession
    num_batches = math.ceil(pending.count() / size)
    if num_batches < 2:
        yield from [pending] * num_batches
        return
    folder = new_scratch_folder(spark, "requests")
    batched = pending.withColumn("portion", pmod(xxhash64("full_address"), num_batches))
    batched.repartition("portion").write.parquet(folder, partitionBy="portion")
    for path in (f"{folder}/portion={batch_id}" for batch_id in range(num_batches)):
        if files.exists(spark, path):
            yield spark.read.schema(pending.schema).parquet(path)


def with_cached_geocodes(df: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `latitude`, `longitude` and `outcome` from the cached response for each row's `geocode_query`."""
    outcome = when(isnotnull("latitude"), "succeeded").otherwise(col("last_outcome"))
    query = col("full_address").alias("geocode_query")
    points = responses.select(query, "latitude", "longitude", outcome.alias("outcome"))
    return df.join(points, "geocode_query", "left")


def make_service_geocoder(
    store: str,
    resolver: Resolver,
    policy: RetryPolicy = RetryPolicy(),
    max_in_flight: int = MAX_IN_FLIGHT,
) -> Geocoder:
    """Create a service-backed geocoder that retries addresses whose last outcome was 'timeout', 'quota' or 'error'."""

    def geocode(df: DataFrame) -> DataFrame:
        requests = df.select(col("geocode_query").alias("full_address")).distinct()
        retryable_outcomes = ("timeout", "quota", "error")
        responses = resolve_into_store(
            requests,
            store,
            resolver,
            policy,
            max_in_flight,
            ask_again=retryable_outcomes,
        )
        return with_cached_geocodes(df, responses)

    return geocode


def make_hosted_service_geocoder(
    url: str,
    store: str,
    calls_per_second: float = CALLS_PER_SECOND,
    max_in_flight: int = MAX_IN_FLIGHT,
) -> Geocoder:
    """Wrap a hosted service with `make_service_geocoder`, using GEOCODER_API_KEY. Tasks share the rate limit."""
    resolver = HostedGeocoder(
        url,
        get_api_key_from_env(),
        seconds_between_calls=max_in_flight / calls_per_second,
    )
    return make_service_geocoder(store, resolver, max_in_flight=max_in_flight)


def run_hosted_geocoding(
    spark: SparkSession,
    locations: str,
    url: str,
    output: str,
    sectors: Sequence[str] = GEOCODED_SECTORS,
    calls_per_second: float = CALLS_PER_SECOND,
    max_in_flight: int = MAX_IN_FLIGHT,
) -> JobResult:
    """Geocode stored locations through a hosted service, using the API key in GEOCODER_API_KEY.

    Tasks share the `calls_per_second` rate limit. Responses are cached in `answers` under `output`, so a rerun
    pays only for new addresses and retryable failures.
    """
    geocoder = make_hosted_service_geocoder(
        url, f"{output}/answers", calls_per_second, max_in_flight
    )
    return publish_geocodes(spark, locations, geocoder, output, sectors)


def build_requests_from_log(calls: DataFrame, max_attempts: int) -> DataFrame:
    """Build one request per address in a call log, with its first `max_attempts` logged responses in `replies`."""
    response_cols = ["outcome", "latitude", "longitude"]
    deduplicated = (
        calls.dropna(subset=["full_address"])
        .select("full_address", "called_at", "call_id", *response_cols)
        .distinct()
    )
    attempts = top_n_per_key(
        deduplicated,
        ["full_address"],
        ["called_at", "call_id"],
        max_attempts,
        "attempt",
    )
    return attempts.groupBy("full_address").agg(
        sort_array(collect_list(struct("attempt", *response_cols))).alias("replies")
    )


def replay(request: Mapping[str, Any], attempt: int) -> ResolverResponse:
    """Resolve a request by replaying its responses from `build_requests_from_log`, returning 'empty' once exhausted."""
    if attempt > len(request["replies"]):
        return ResolverResponse("empty")
    response = request["replies"][attempt - 1]
    return ResolverResponse(
        response["outcome"], response["latitude"], response["longitude"]
    )


def geocode_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the retry policy on logged responses, returning attempts, wait times and coordinates per address.

    Responses are replayed from the log, so the service is never called and waits are counted without sleeping.
    """
    policy = RetryPolicy(wait=lambda seconds: None)
    requests = build_requests_from_log(
        read_table(spark, data_dir, "geocoder_calls"), policy.attempts
    )
    return resolve_into_store(
        requests, new_scratch_folder(spark, "answers"), replay, policy
    )
