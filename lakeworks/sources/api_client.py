"""Clients and per-page retry logic for paginated JSON APIs."""

from __future__ import annotations

import json
import random
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from typing import Literal, NamedTuple, Protocol
from urllib.parse import quote

OK = 200
TOO_MANY_REQUESTS = 429
MAX_SLOWDOWN = 32


@dataclass(frozen=True)
class ApiSettings:
    """Settings for page requests. The token is excluded from ``repr`` and ``str``.

    ``requests_per_s`` is a job-wide rate limit, independent of cluster size.
    """

    token: str = field(repr=False)
    page_size: int = 100
    timeout_s: float = 30
    attempts: int = 3
    backoff_s: float = 1
    requests_per_s: float = 20


@dataclass(frozen=True)
class PageRequest:
    """A single attempt to fetch a page. Page and attempt numbers are 1-based."""

    feed: str
    page_no: int
    attempt: int
    page_size: int
    timeout_s: float
    headers: Mapping[str, str] = field(repr=False)
    cursor: str | None = None


class ApiResponse(NamedTuple):
    """The response to a request. ``http_status`` is ``None`` on a timeout or connection error."""

    http_status: int | None
    payload: str | None = None
    retry_after_s: float | None = None

    @property
    def is_transient(self) -> bool:
        """Whether the request failed with a retryable error."""
        return (
            self.http_status in (None, TOO_MANY_REQUESTS)
            or 500 <= self.http_status <= 599
        )


class PageError(Exception):
    """Raised when a page cannot be fetched. ``attempts`` is the cumulative attempt count."""

    def __init__(self, message: str, attempts: int):
        super().__init__(message)
        self.attempts = attempts


class ApiClient(Protocol):
    """Interface for sending requests. Clients are pickled, so each task gets its own copy."""

    def send(self, request: PageRequest) -> ApiResponse:
        """Send a single request without retrying."""

    def wait(self, seconds: float) -> None:
        """Pause before the next attempt."""


def fetch_page(
    client: ApiClient,
    settings: ApiSettings,
    feed: str,
    page_no: int,
    cursor: str | None = None,
    previous_attempts: int = 0,
) -> tuple[str, dict]:
    """Fetch a page and return its raw payload and parsed JSON object.

    Transient failures are retried after the server's ``Retry-After`` delay, or else with
    exponential backoff and jitter so that tasks do not retry simultaneously. Raises
    :class:`PageError` on a non-retryable failure or when retries are exhausted.
    """
    headers = {"Authorization": f"Bearer {settings.token}"}
    for retries in range(settings.attempts):
        attempt = previous_attempts + retries + 1
        response = client.send(
            PageRequest(
                feed,
                page_no,
                attempt,
                settings.page_size,
                settings.timeout_s,
                headers,
                cursor,
            )
        )
        if not response.is_transient or retries + 1 == settings.attempts:
            break
        backoff = settings.backoff_s * 2**retries * random.uniform(1, 1.5)
        client.wait(
            backoff if response.retry_after_s is None else response.retry_after_s
        )
    if response.http_status != OK:
        reason = (
            "no answer"
            if response.http_status is None
            else f"status {response.http_status}"
        )
        raise PageError(f"{reason} at attempt {attempt}", attempt)
    if not isinstance(document := _parse_json(response.payload), dict):
        raise PageError("the body is not a JSON object", attempt)
    return response.payload, document


def _parse_json(text: str | None) -> object:
    def reject_constant(constant: str):
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None


class RateLimitedClient:
    """Spaces requests at least ``interval_s`` apart, backing off temporarily after each 429."""

    def __init__(self, client: ApiClient, interval_s: float):
        self._client = client
        self._least_interval_s = interval_s
        self._interval_s, self._next_at = interval_s, None

    def send(self, request: PageRequest) -> ApiResponse:
        if self._next_at is not None:
            self._client.wait(max(0.0, self._next_at - time.monotonic()))
        sent_at = time.monotonic()
        response = self._client.send(request)
        factor = 2 if response.http_status == TOO_MANY_REQUESTS else 0.9
        max_interval_s = self._least_interval_s * MAX_SLOWDOWN
        self._interval_s = min(
            max(self._interval_s * factor, self._least_interval_s), max_interval_s
        )
        self._next_at = sent_at + self._interval_s
        return response

    def wait(self, seconds: float) -> None:
        self._client.wait(seconds)


class HttpClient:
    """Fetches ``<base_url>/<feed>`` over a keep-alive connection. Requires ``requests``."""

    def __init__(
        self, base_url: str, style: Literal["page", "offset", "cursor"] = "page"
    ):
        self.base_url = base_url.rstrip("/")
        self.style = style
        self._session = None

    def query(self, request: PageRequest) -> dict[str, object]:
        """Build the pagination query parameters. Override to use other parameter names."""
        page_size = request.page_size
        return {
            "page": {"page": request.page_no, "per_page": page_size},
            "offset": {"offset": (request.page_no - 1) * page_size, "limit": page_size},
            "cursor": {"cursor": request.cursor, "limit": page_size},
        }[self.style]

    def send(self, request: PageRequest) -> ApiResponse:
        import requests

        self._session = self._session or requests.Session()
        try:
            response = self._session.get(
                f"{self.base_url}/{quote(request.feed, safe='')}",
                params=self.query(request),
                headers=request.headers,
                timeout=request.timeout_s,
            )
        except requests.RequestException:
            return ApiResponse(None)
        delay = retry_after_seconds(response.headers.get("Retry-After"))
        return ApiResponse(
            response.status_code, response.content.decode(errors="replace"), delay
        )

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)


def retry_after_seconds(header: str | None) -> float | None:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds."""
    if header is None:
        return None
    try:
        if header.strip().isdigit():
            return float(header)
        return max(
            0.0, (parsedate_to_datetime(header) - datetime.now(UTC)).total_seconds()
        )
    except (TypeError, ValueError):
        return None


class ReplayClient:
    """Replays recorded responses without network access or delays."""

    def __init__(self, recorded_responses: list[dict] | None):
        self._answers = {
            (row["page_no"], row["attempt"]): ApiResponse(
                *(row[name] for name in ApiResponse._fields)
            )
            for row in recorded_responses or []
        }

    def send(self, request: PageRequest) -> ApiResponse:
        response = self._answers.get((request.page_no, request.attempt))
        if response is None:
            raise PageError(
                f"nothing is recorded for attempt {request.attempt}", request.attempt
            )
        return response

    def wait(self, seconds: float) -> None:
        pass
