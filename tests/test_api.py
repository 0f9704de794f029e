"""API ingestion tests. No test opens a network connection, and the token is a dummy value."""

import json
from datetime import UTC, datetime, timedelta
from email.utils import format_datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
import requests

from lakeworks.plans import api
from lakeworks.sources.api_client import (
    ApiResponse,
    ApiSettings,
    HttpClient,
    PageError,
    fetch_page,
    retry_after_seconds,
)
from lakeworks.sources.api_cursor_pulls import pull_cursor_feeds
from lakeworks.sources.api_pages import pull_feeds, split_rate_limit
from lakeworks.sources.tables import SCHEMAS
from tests.support import assert_rows, rows, table

SETTINGS = ApiSettings(token="made-up-token")
RUN_TIME = datetime(2026, 1, 15)
OK_RESPONSE = ApiResponse(200, "{}")


class ScriptedClient:
    def __init__(self, *answers):
        self.answers = answers
        self.requests = []
        self.waits = []

    def send(self, request):
        self.requests.append(request)
        return self.answers[request.attempt - 1]

    def wait(self, seconds):
        self.waits.append(seconds)


def make_stub_client(send):
    return SimpleNamespace(send=send, wait=lambda seconds: None)


def test_token_is_sent_in_header_but_hidden_from_repr():
    client = ScriptedClient(OK_RESPONSE)
    fetch_page(client, SETTINGS, "feed", 1)
    (request,) = client.requests
    assert request.headers == {"Authorization": "Bearer made-up-token"}
    assert (request.page_size, request.timeout_s) == (100, 30)
    assert "made-up-token" not in f"{request} {SETTINGS}"


def test_retries_use_retry_after_or_exponential_backoff():
    client = ScriptedClient(
        ApiResponse(429, retry_after_s=0), ApiResponse(None), OK_RESPONSE
    )
    fetch_page(client, SETTINGS, "feed", 1)
    assert client.waits[0] == 0 and 2 <= client.waits[1] <= 3


@pytest.mark.parametrize(
    ("answers", "attempts"),
    [
        ([ApiResponse(429), ApiResponse(429), ApiResponse(429), OK_RESPONSE], 3),
        ([ApiResponse(403), OK_RESPONSE], 1),
        ([ApiResponse(200, '{"results":['), OK_RESPONSE], 1),
        ([ApiResponse(200, '{"a":NaN}'), OK_RESPONSE], 1),
    ],
    ids=["rate limit", "forbidden", "cut off", "not JSON"],
)
def test_failed_fetch_raises_page_error(answers, attempts):
    client = ScriptedClient(*answers)
    with pytest.raises(PageError):
        fetch_page(client, SETTINGS, "feed", 1)
    assert (len(client.requests), len(client.waits)) == (attempts, attempts - 1)


def test_retry_after_parses_seconds_and_http_dates():
    retry_date = format_datetime(datetime.now(UTC) + timedelta(seconds=100))
    assert 90 < retry_after_seconds(retry_date) <= 100
    assert [retry_after_seconds(header) for header in ("7", "soon", None)] == [
        7,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("style", "query"),
    [
        ("page", {"page": 3, "per_page": 100}),
        ("offset", {"offset": 200, "limit": 100}),
        ("cursor", {"cursor": "c", "limit": 100}),
    ],
)
def test_http_client_builds_requests_and_retries_on_timeout(monkeypatch, style, query):
    calls = []

    def fake_get(session, url, **kwargs):
        calls.append((url, kwargs["params"], kwargs["timeout"]))
        if len(calls) == 1:
            raise requests.Timeout
        return SimpleNamespace(status_code=200, content=b'{"results":[]}', headers={})

    monkeypatch.setattr(requests.Session, "get", fake_get)
    client = HttpClient("https://api.example/v1/", style)
    _, document = fetch_page(
        client, ApiSettings("made-up-token", backoff_s=0), "a/b", 3, "c"
    )
    assert document == {"results": []}
    assert calls == [("https://api.example/v1/a%2Fb", query, 30)] * 2


@pytest.fixture
def feeds(spark):
    return table(spark, "feed string", [("long",), ("fails",), ("empty",)])


def make_page_number_client():
    def send(request):
        if (request.feed, request.page_no) in [("fails", 6), ("long", 15)]:
            return ApiResponse(500)
        is_end = request.page_no == {"long": 11, "fails": 9, "empty": 1}[request.feed]
        return ApiResponse(
            200, json.dumps({"results": [] if is_end else [{"id": request.page_no}]})
        )

    return make_stub_client(send)


def test_feed_ends_at_first_empty_or_failed_page(feeds, folder):
    pull = pull_feeds(
        feeds,
        make_page_number_client(),
        SETTINGS,
        folder,
        connections=3,
        pages_per_range=2,
    )
    assert_rows(
        pull.pages.select("feed", "page_no"), [("long", n) for n in range(1, 11)]
    )
    assert rows(pull.errors) == [("fails", 6, "status 500 at attempt 3")]


def test_rerun_is_idempotent_and_sends_no_requests(feeds, folder):
    expected = [("long", n, None, None, RUN_TIME) for n in range(1, 11)]
    assert_rows(
        api.ingest_feeds(feeds, make_page_number_client(), SETTINGS, folder, RUN_TIME),
        expected,
    )
    failing_client = make_stub_client(lambda request: 1 / 0)
    assert_rows(
        api.ingest_feeds(feeds, failing_client, SETTINGS, folder, RUN_TIME), expected
    )
    assert list(Path(folder).glob("records/dt=2026-01-15/*/*.json"))
    stored_bytes = b"".join(
        path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    )
    assert b"made-up-token" not in stored_bytes


def make_cursor_client(cursor_chains):
    def send(request):
        if request.cursor not in cursor_chains[request.feed]:
            return ApiResponse(404)
        records = [{"id": 1}, {"id": len(request.cursor or "")}]
        next_cursor = cursor_chains[request.feed][request.cursor]
        return ApiResponse(
            200, json.dumps({"results": records, "next_cursor": next_cursor})
        )

    return make_stub_client(send)


def test_cursor_feeds_resume_without_refetching_stored_pages(spark, folder):
    def run_ingestion(cursor_chains):
        ingested_df = api.ingest_feeds_by_cursor(
            feeds_df, make_cursor_client(cursor_chains), SETTINGS, folder, RUN_TIME
        )
        errors_df = api.read_errors(spark, folder, RUN_TIME).select("feed", "page_no")
        return set(rows(ingested_df.select("feed", "id", "run_no"))), set(
            rows(errors_df)
        )

    initial_chains = {
        "ends": {None: "a", "a": None},
        "loops": {None: "a", "a": "a"},
        "breaks": {None: "bb"},
    }
    feeds_df = table(spark, "feed string", [(name,) for name in initial_chains])
    completed_rows = {("ends", 0, 1), ("ends", 1, 1)}
    assert run_ingestion(initial_chains) == (
        completed_rows,
        {("loops", 3), ("breaks", 2)},
    )
    resumed_rows = {("breaks", 0, 1), ("breaks", 1, 1), ("breaks", 2, 2)}
    assert run_ingestion({"breaks": {"bb": None}}) == (
        completed_rows | resumed_rows,
        {("loops", 3)},
    )
    assert spark.read.json(f"{folder}/records").count() == 5


def test_replay_attempt_count_persists_across_runs(spark, folder):
    responses = [("f", 1, attempt, None, 500) for attempt in (1, 2, 3)]
    responses += [
        ("f", 7, 4, None, 200, None, '{"next_cursor":"c"}'),
        ("f", 8, 4, None, 403),
    ]
    responses += [("f", 2, 1, "c", 200, None, "{}")]
    responses_df = table(spark, SCHEMAS["api_responses"], responses)
    for run_no, expected_pages in ((1, []), (2, [(1, 2), (2, 2)]), (1, [])):
        pull = pull_cursor_feeds(responses_df, responses_df, SETTINGS, folder, run_no)
        assert_rows(pull.pages.select("page_no", "run_no"), expected_pages)


@pytest.mark.parametrize("connections", [2, 500])
def test_rate_limit_is_split_across_tasks(spark, connections):
    throttled_client = ScriptedClient(ApiResponse(429, retry_after_s=0), OK_RESPONSE)
    settings = ApiSettings("made-up-token", requests_per_s=0.1)
    for base_client, slowdown in (
        (ScriptedClient(OK_RESPONSE), 1),
        (throttled_client, 2),
    ):
        client, num_tasks = split_rate_limit(spark, base_client, settings, connections)
        while len(base_client.requests) < 2:
            fetch_page(client, settings, "feed", 1)
        assert num_tasks / sum(base_client.waits) == pytest.approx(
            0.1 / slowdown, rel=0.05
        )
