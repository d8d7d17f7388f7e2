"""A resolver for hosted geocoding APIs that accept `?address=...&key=...` and return JSON such as

{"status": "OK", "results": [{"geometry": {"location": {"lat": 52.1, "lng": 5.1}}}]}
"""

import json
import os
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any
from urllib.error import HTTPError, URLError
from urllib.parse import urlencode
from urllib.request import urlopen

from siteledger.operators.retries import ResolverResponse

API_KEY_ENV_VAR = "GEOCODER_API_KEY"

# Map response statuses to the outcomes used by the retry logic. Any other status is a non-retryable error.
OUTCOME_BY_API_STATUS = {
    "OK": "ok",
    "ZERO_RESULTS": "empty",
    "OVER_QUERY_LIMIT": "quota",
    "OVER_DAILY_LIMIT": "quota",
}
OUTCOME_BY_HTTP_STATUS = {
    HTTPStatus.PAYMENT_REQUIRED: "quota",
    HTTPStatus.REQUEST_TIMEOUT: "timeout",
    HTTPStatus.TOO_MANY_REQUESTS: "quota",
    HTTPStatus.SERVICE_UNAVAILABLE: "timeout",
    HTTPStatus.GATEWAY_TIMEOUT: "timeout",
}


class MissingApiKeyError(ValueError):
    """Raised when the API key environment variable is unset or empty."""


def get_api_key_from_env() -> str:
    """Read the API key from the environment, which keeps it off the command line."""
    if api_key := os.environ.get(API_KEY_ENV_VAR):
        return api_key
    raise MissingApiKeyError(
        f"Set {API_KEY_ENV_VAR} to your key for the geocoding service."
    )


@dataclass
class HostedGeocoder:
    """Geocoding API client, rate limited to one request every `seconds_between_calls` per task."""

    url: str
    key: str = field(repr=False)
    seconds_between_calls: float = 0.0
    timeout_seconds: float = 10.0
    wait: Callable[[float], None] = time.sleep
    _last_call: float | None = field(default=None, init=False, repr=False)

    def __call__(self, request: Mapping[str, Any], attempt: int) -> ResolverResponse:
        self._keep_pace()
        try:
            payload = json.loads(self.fetch(request))
        except HTTPError as error:
            return ResolverResponse(OUTCOME_BY_HTTP_STATUS.get(error.code, "error"))
        except URLError as error:
            return ResolverResponse(
                "timeout" if isinstance(error.reason, TimeoutError) else "error"
            )
        outcome = OUTCOME_BY_API_STATUS.get(payload.get("status"), "error")
        if outcome != "ok":
            return ResolverResponse(outcome)
        if not payload.get("results"):
            return ResolverResponse("empty")
        location = payload["results"][0]["geometry"]["location"]
        return ResolverResponse("ok", float(location["lat"]), float(location["lng"]))

    def fetch(self, request: Mapping[str, Any]) -> bytes:
        """Send a geocoding request and return the response body."""
        query = urlencode({"address": request["full_address"], "key": self.key})
        with urlopen(f"{self.url}?{query}", timeout=self.timeout_seconds) as response:
            return response.read()

    def _keep_pace(self) -> None:
        if self._last_call is not None:
            self.wait(
                max(
                    0.0, self._last_call + self.seconds_between_calls - time.monotonic()
                )
            )
        self._last_call = time.monotonic()
