"""Geocode addresses through an unreliable service, with bounded retries and bounded concurrency."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from siteledger.sources.journal import Journal
from siteledger.sources.schemas import DOUBLE, INT, TEXT, build_schema

log = logging.getLogger(__name__)

RESOLVED_SCHEMA = build_schema(
    full_address=TEXT,
    attempts=INT,
    last_outcome=TEXT,
    waited_seconds=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)


class ResolverResponse(NamedTuple):
    """A geocoding response. `outcome` is ok, empty, timeout or quota; anything else is a non-retryable error."""

    outcome: str
    latitude: float | None = None
    longitude: float | None = None


# Called on executors with the request row and the 1-based attempt number.
Resolver = Callable[[Mapping[str, Any], int], ResolverResponse]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings: maximum attempts, backoff in seconds per outcome, and the sleep function."""

    attempts: int = 3
    timeout_wait: int = 1
    quota_wait: int = 60
    wait: Callable[[float], None] = time.sleep

    def pause_after(self, outcome: str, attempt: int) -> int:
        """Return the backoff in seconds. Quota errors also affect the next address, so even the last attempt backs off."""
        if outcome == "quota":
            return self.quota_wait
        return (
            self.timeout_wait if outcome == "timeout" and attempt < self.attempts else 0
        )


def resolve_addresses(
    requests: DataFrame,
    resolver: Resolver,
    policy: RetryPolicy,
    max_in_flight: int,
    journal: Journal | None = None,
) -> DataFrame:
    """Return one `RESOLVED_SCHEMA` row per request. Requests need `full_address` and any columns the resolver uses.

    Each task makes one call at a time, so at most `max_in_flight` calls run concurrently. A rerun task reuses
    results recorded in the `journal`. Without a journal, the calls are repeated whenever the result is computed.
    """
    schema = to_arrow_schema(RESOLVED_SCHEMA)

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cached_results = (
            {row["full_address"]: row for row in journal.rows_of_task()}
            if journal
            else {}
        )
        with (
            journal.writer() if journal else nullcontext(lambda row: None)
        ) as write_to_journal:
            for batch in batches:
                results = []
                for request in batch.to_pylist():
                    if not (result := cached_results.get(request["full_address"])):
                        write_to_journal(
                            result := _resolve_with_retries(request, resolver, policy)
                        )
                    results.append(result)
                yield pa.RecordBatch.from_pylist(results, schema)

    return requests.repartition(max_in_flight, "full_address").mapInArrow(
        resolve_partition, RESOLVED_SCHEMA
    )


def _resolve_with_retries(
    request: Mapping[str, Any], resolver: Resolver, policy: RetryPolicy
) -> dict[str, Any]:
    waited_seconds = 0
    for attempt in range(1, policy.attempts + 1):
        response = _call_resolver(resolver, request, attempt)
        if backoff_seconds := policy.pause_after(response.outcome, attempt):
            policy.wait(backoff_seconds)
            waited_seconds += backoff_seconds
        if response.outcome not in ("empty", "timeout", "quota"):
            break
    coordinates = (
        {"latitude": response.latitude, "longitude": response.longitude}
        if response.outcome == "ok"
        else {}
    )
    return {
        "full_address": request["full_address"],
        "attempts": attempt,
        "last_outcome": response.outcome,
        "waited_seconds": waited_seconds,
        **coordinates,
    }


def _call_resolver(
    resolver: Resolver, request: Mapping[str, Any], attempt: int
) -> ResolverResponse:
    """Call the resolver, mapping exceptions to outcomes so one address cannot fail the task and repeat its paid calls."""
    try:
        return resolver(request, attempt)
    except TimeoutError:
        return ResolverResponse("timeout")
    except Exception as error:
        # Don't log the exception message: it may contain the request, including the API key.
        log.warning(
            "Geocoding %r raised %s", request["full_address"], type(error).__name__
        )
        return ResolverResponse("error")
