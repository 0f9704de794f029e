"""Ingest records from paginated API feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error

from lakeworks.functions.numbers import spelled_number
from lakeworks.functions.text import empty_to_null, normalize_email, strip_white_space
from lakeworks.functions.times import timestamp_ntz_literal
from lakeworks.operators.columns import cast_columns
from lakeworks.operators.dedupe import dedupe_by_key
from lakeworks.operators.nested import explode_array, with_json_object
from lakeworks.plans import EXTRACT_TIME, format_run_name
from lakeworks.quality.monitoring import record_alerts
from lakeworks.sinks.tables import land_json_lines
from lakeworks.sources.api_client import ApiClient, ApiSettings
from lakeworks.sources.api_cursor_pulls import pull_cursor_feeds
from lakeworks.sources.api_cursors import COMPLETE, follow_cursors
from lakeworks.sources.api_pages import PullResult, pull_feeds
from lakeworks.sources.tables import read_table
from lakeworks.workspace import new_temp_path

PAGE_FIELDS = "results: array<struct<id: string, email: string, amount: string>>"


def extract_page_records(pages_df: DataFrame) -> DataFrame:
    """Explode each page into raw records, keeping the page metadata and adding a ``position``."""
    # These pages were already accepted, so skipping one would silently truncate its feed.
    parse_error = raise_error(
        format_string("cannot parse page %d of %s", "page_no", "feed")
    )
    results = coalesce("document", parse_error)["results"]
    records_df = explode_array(
        with_json_object(pages_df, PAGE_FIELDS), results, "position", "record"
    )
    flattened_df = records_df.select(
        *pages_df.drop("payload").columns, "position", "record.*"
    )
    return cast_columns(flattened_df, {"id": "bigint"})


def clean_records(
    records_df: DataFrame, ingested_at: datetime, *passthrough_cols: str
) -> DataFrame:
    """Keep the first record per feed and non-null ID, normalize its email and parse its amount."""
    valid_df = records_df.dropna(subset=["id"])
    return dedupe_by_key(
        valid_df, ["feed", "id"], ["page_no", "position"], keep="first"
    ).select(
        "feed",
        "id",
        empty_to_null(normalize_email(col("email"), strip="white_space")).alias(
            "email"
        ),
        spelled_number(strip_white_space(col("amount"))).alias("amount"),
        timestamp_ntz_literal(ingested_at).alias("ingested_at"),
        *passthrough_cols,
    )


def ingest_feeds(
    feeds: DataFrame,
    api: ApiClient | DataFrame,
    settings: ApiSettings,
    root: str,
    run_time: datetime,
    connections: int | None = None,
) -> DataFrame:
    """Fetch feeds by page number and write the cleaned records as JSON Lines under ``records``.

    A failed feed produces an entry under ``errors`` and no records, never a partial result.
    ``run_time`` identifies the run: calling again with the same time resumes it without duplicates.
    """
    pull_result = pull_feeds(
        feeds,
        api,
        settings,
        f"{root}/pages/run={format_run_name(run_time)}",
        connections,
    )
    return _land_records(pull_result, root, run_time)


def ingest_feeds_by_cursor(
    feeds: DataFrame,
    api: ApiClient | DataFrame,
    settings: ApiSettings,
    root: str,
    run_time: datetime,
    connections: int | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Ingest feeds like :func:`ingest_feeds`, using cursor-based pagination.

    Each call with the same ``run_time`` starts another run that resumes the incomplete feeds.
    The ``run_no`` column identifies the run that fetched each record.
    """
    pages_path = f"{root}/pages/run={format_run_name(run_time)}"
    pull_result = pull_cursor_feeds(
        feeds, api, settings, pages_path, run_no, connections
    )
    return _land_records(pull_result, root, run_time, "run_no")


def _land_records(
    pull_result: PullResult, root: str, run_time: datetime, *passthrough_cols: str
) -> DataFrame:
    run_name = format_run_name(run_time)
    message = format_string("feed %s failed at page %d: %s", "feed", "page_no", "error")
    record_alerts(pull_result.errors, message, f"{root}/errors/run={run_name}")
    records_df = clean_records(
        extract_page_records(pull_result.pages), run_time, *passthrough_cols
    )
    return land_json_lines(records_df, f"{root}/records", run_time.date(), run_name)


def read_errors(spark: SparkSession, root: str, run_time: datetime) -> DataFrame:
    """Read the failed feeds of a run, each with an error ``message``."""
    return spark.read.parquet(f"{root}/errors/run={format_run_name(run_time)}")


def ingest_api_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Replay the recorded API responses by page number and write the cleaned records."""
    responses_df = read_table(spark, data_dir, "api_responses")
    output = output or new_temp_path(spark, "api_landing")
    feeds_df = responses_df.select("feed")
    return ingest_feeds(
        feeds_df, responses_df, ApiSettings(token="replay"), output, run_time
    )


_RESPONSES_SQL = """
SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN
    CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body
FROM api_responses
"""

_CLEAN_RECORDS_SQL = r"""
SELECT *, (item->>'id')::BIGINT AS id,
    nullif(lower(regexp_replace(item->>'email', padding, '', 'g')), '') AS email,
    try_cast(regexp_extract(regexp_replace(item->>'amount', padding, '', 'g'),
        '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS amount
FROM (
    SELECT * EXCLUDE (records), generate_subscripts(records, 1) AS place, unnest(records) AS item,
        '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$' AS padding
    FROM pages
) WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY feed, id ORDER BY page_no, place) = 1
"""

INGEST_API_RECORDS_SQL = f"""
WITH settled AS (
    SELECT feed, page_no, json_extract(body, '$.results[*]') AS records FROM ({_RESPONSES_SQL})
    WHERE page_no >= 1 AND attempt BETWEEN 1 AND 3
    QUALIFY body IS NOT NULL AND attempt - 1 = count(*)
        FILTER (http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599)
        OVER (PARTITION BY feed, page_no ORDER BY attempt)
), unbroken AS (
    SELECT * FROM settled QUALIFY page_no = row_number() OVER (PARTITION BY feed ORDER BY page_no)
), pages AS (
    SELECT * FROM unbroken
    QUALIFY page_no < min(page_no) FILTER (len(records) = 0) OVER (PARTITION BY feed)
)
SELECT feed, id, email, amount, TIMESTAMP '2026-01-15' AS ingested_at FROM ({_CLEAN_RECORDS_SQL})
"""


def ingest_cursor_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = EXTRACT_TIME,
    num_runs: int = 2,
) -> DataFrame:
    """Replay the recorded feeds by cursor, resume incomplete feeds and write their records."""
    responses_df = read_table(spark, data_dir, "api_responses")
    output = output or new_temp_path(spark, "api_landing")
    args = (
        responses_df.select("feed"),
        responses_df,
        ApiSettings(token="replay"),
        output,
        run_time,
    )
    run_results = [ingest_feeds_by_cursor(*args, run_no=i + 1) for i in range(num_runs)]
    return run_results[-1].drop("ingested_at")


INGEST_CURSOR_FEEDS_SQL = f"""
WITH RECURSIVE answers AS (
    SELECT *, http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599 AS retry
    FROM ({_RESPONSES_SQL})
    QUALIFY row_number() OVER (PARTITION BY feed, page_cursor, attempt ORDER BY page_no) = 1
), requests AS (
    SELECT DISTINCT feed, [NULL::VARCHAR] AS chain, 1 AS attempt, 1 AS try_no, 1 AS run_no
    FROM api_responses
    UNION ALL
    SELECT r.feed, if(body IS NULL, chain, list_append(chain, body->>'next_cursor')),
        if(body IS NULL, r.attempt + 1, 1), if(retry AND try_no < 3, try_no + 1, 1),
        if(body IS NOT NULL OR retry AND try_no < 3, run_no, run_no + 1) AS next_run
    FROM requests r LEFT JOIN answers a ON a.feed = r.feed AND a.attempt = r.attempt
        AND page_cursor IS NOT DISTINCT FROM chain[-1]
    WHERE next_run <= 2 AND (body IS NULL OR NOT list_contains(chain, body->>'next_cursor'))
), pages AS (
    SELECT r.feed, len(chain) AS page_no, json_extract(body, '$.results[*]') AS records, run_no
    FROM requests r JOIN answers a ON a.feed = r.feed AND a.attempt = r.attempt
        AND page_cursor IS NOT DISTINCT FROM chain[-1] AND body IS NOT NULL
    QUALIFY bool_or((body->>'next_cursor') IS NULL) OVER (PARTITION BY r.feed)
)
SELECT feed, id, email, amount, run_no FROM ({_CLEAN_RECORDS_SQL})
"""


def land_cursor_feeds(
    responses_df: DataFrame, root: str, run_time: datetime
) -> DataFrame:
    """Write the records of feeds with a complete cursor chain and return each feed's end state.

    Feeds with a cyclic or broken chain produce an entry under ``errors`` and no records.
    """
    run_name = format_run_name(run_time)
    chains = follow_cursors(responses_df)
    failed_df = chains.feeds.filter(col("end_state") != COMPLETE)
    message = format_string(
        "feed %s: %s after %d pages", "feed", "end_state", "page_count"
    )
    record_alerts(failed_df, message, f"{root}/errors/run={run_name}")
    land_json_lines(
        extract_page_records(chains.pages), f"{root}/records", run_time.date(), run_name
    )
    return chains.feeds


def follow_api_cursors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Follow the recorded cursor chains, write complete feeds and return each feed's end state."""
    responses_df = read_table(spark, data_dir, "api_responses")
    return land_cursor_feeds(
        responses_df, output or new_temp_path(spark, "api_landing"), run_time
    )


FOLLOW_API_CURSORS_SQL = f"""
WITH RECURSIVE pages AS (
    SELECT feed, page_cursor, body->>'next_cursor' AS following,
        coalesce(json_array_length(body, '$.results'), 0) AS records
    FROM ({_RESPONSES_SQL}) WHERE body IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, page_cursor ORDER BY page_no, attempt) = 1
), chain AS (
    SELECT * FROM pages WHERE page_cursor IS NULL
    UNION SELECT pages.* FROM chain JOIN pages
        ON pages.feed = chain.feed AND pages.page_cursor = chain.following
)
SELECT feed,
    CASE WHEN count(following) < count(records) THEN 'complete'
        WHEN count(DISTINCT following) < count(records) THEN 'loop' ELSE 'broken' END AS end_state,
    count(records) AS page_count, coalesce(sum(records), 0)::BIGINT AS record_count
FROM (SELECT DISTINCT feed FROM api_responses) LEFT JOIN chain USING (feed) GROUP BY feed
"""
