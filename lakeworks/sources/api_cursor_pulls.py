"""Resumable ingestion of cursor-paginated API feeds.

Each cursor comes from the previous response, so a feed is read sequentially by one task and
parallelism is only across feeds. Pages are streamed; a task holds only one feed's cursors in memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeworks.operators.columns import union_batches, create_empty_dataframe
from lakeworks.operators.joins import lookup_join
from lakeworks.sinks.tables import write_table
from lakeworks.sources.api_client import (
    ApiResponse,
    ApiClient,
    ApiSettings,
    PageError,
    PageRequest,
    fetch_page,
)
from lakeworks.sources.api_pages import PullResult, split_rate_limit
from lakeworks.sources.paths import is_complete

# An error row records where its feed failed and the attempt count for that cursor.
_FETCHED_PAGE_SCHEMA = "feed string, page_no bigint, page_cursor string, payload string, error string, attempts int"
_PAGES_PER_BATCH = 64

# Kinds of task input rows, in their sort order within a feed.
_START, _ALREADY_READ, _RECORDED_REQUEST, _RECORDED_ANSWER = range(4)


def pull_cursor_feeds(
    feeds_df: DataFrame,
    api: ApiClient | DataFrame,
    settings: ApiSettings,
    output_dir: str,
    run_no: int | None = None,
    connections: int | None = None,
) -> PullResult:
    """Paginate each incomplete ``feed`` until there is no next cursor or a page fails.

    ``api`` is a client or a DataFrame of recorded responses to replay. ``run_no`` is 1-based and
    defaults to the next run. Completed runs are skipped, and stored pages are never refetched.
    The result includes the pages of all completed feeds, each with its ``run_no``.
    """
    spark = feeds_df.sparkSession
    schema = StructType.fromDDL(_FETCHED_PAGE_SCHEMA)

    def get_run_path(run: int) -> str:
        return f"{output_dir}/run_no={run}"

    def read_runs(last_run: int) -> DataFrame:
        if not last_run:
            return create_empty_dataframe(spark, schema).withColumn("run_no", lit(0))
        reader = spark.read.schema(schema).option("basePath", output_dir)
        return reader.parquet(*map(get_run_path, range(1, last_run + 1)))

    def read_errors(run: int) -> DataFrame:
        return read_runs(run).where((col("run_no") == run) & isnotnull("error"))

    run_no = run_no or next(
        n for n in itertools.count(1) if not is_complete(spark, get_run_path(n))
    )
    if not is_complete(spark, get_run_path(run_no)):
        client, num_tasks = split_rate_limit(spark, api, settings, connections)
        task_input_df = _plan_feed_tasks(
            feeds_df,
            read_runs(run_no - 1),
            read_errors(run_no - 1),
            None if client else api,
        )
        sorted_df = task_input_df.repartition(num_tasks, "feed").sortWithinPartitions(
            "feed", "kind", "page_no"
        )
        fetched_df = sorted_df.mapInArrow(
            _make_feed_reader(client, settings, schema), schema
        )
        write_table(fetched_df, get_run_path(run_no))

    errors_df = read_errors(run_no).select("feed", "page_no", "error")
    pages_df = read_runs(run_no).where(isnull("error"))
    completed_df = lookup_join(
        pages_df, errors_df.select("feed"), ["feed"], "left_anti"
    )
    return PullResult(
        completed_df.select("feed", "page_no", "payload", "run_no"), errors_df
    )


def _plan_feed_tasks(
    feeds_df: DataFrame,
    previous_runs_df: DataFrame,
    errors_df: DataFrame,
    responses_df: DataFrame | None,
) -> DataFrame:
    """Build task input for new or failed feeds: start position, visited cursors and replay data."""
    new_feeds_df = feeds_df.select("feed").subtract(
        previous_runs_df.select("feed").distinct()
    )
    new_starts_df = new_feeds_df.withColumns({"page_no": lit(1), "attempts": lit(0)})
    starts_df = union_batches(
        [errors_df.select("feed", "page_no", "page_cursor", "attempts"), new_starts_df]
    )

    def filter_pending_feeds(df: DataFrame) -> DataFrame:
        return lookup_join(df, starts_df.select("feed"), ["feed"], "left_semi")

    visited_df = previous_runs_df.where(isnull("error")).select("feed", "page_cursor")
    dfs_by_kind = {_START: starts_df, _ALREADY_READ: filter_pending_feeds(visited_df)}
    if responses_df is not None:
        dfs_by_kind[_RECORDED_ANSWER] = filter_pending_feeds(responses_df)
        dfs_by_kind[_RECORDED_REQUEST] = dfs_by_kind[_RECORDED_ANSWER].select(
            "feed", "page_cursor", "attempt"
        )
    return union_batches(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )


class _CursorReplayClient:
    """Replays a feed's recorded responses, consuming the iterator lazily."""

    def __init__(self, request_keys: set[tuple], responses: Iterator[dict]):
        self._requests = request_keys
        self._responses = responses
        self._waiting = {}

    def send(self, request: PageRequest) -> ApiResponse:
        request_key = (request.cursor, request.attempt)
        if request_key not in self._requests:
            raise PageError(
                f"nothing is recorded for attempt {request.attempt}", request.attempt
            )
        while request_key not in self._waiting:
            row = next(self._responses)
            response = ApiResponse(*(row[name] for name in ApiResponse._fields))
            self._waiting.setdefault((row["page_cursor"], row["attempt"]), response)
        return self._waiting.pop(request_key)

    def wait(self, seconds: float) -> None:
        """Do nothing, since replays need no delay."""


def _make_feed_reader(
    client: ApiClient | None, settings: ApiSettings, schema: StructType
):
    arrow_schema = to_arrow_schema(schema)

    def read_feed(rows: Iterator[dict]) -> Iterator[dict]:
        start = next(rows)
        visited_cursors = set()
        request_keys = set()
        responses = iter(())
        for row in rows:
            if row["kind"] == _ALREADY_READ:
                visited_cursors.add(row["page_cursor"])
            elif row["kind"] == _RECORDED_REQUEST:
                request_keys.add((row["page_cursor"], row["attempt"]))
            else:
                responses = itertools.chain([row], rows)
                break
        return _paginate_feed(
            client or _CursorReplayClient(request_keys, responses),
            settings,
            start,
            visited_cursors,
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(batch.to_pylist() for batch in batches)
        feed_groups = itertools.groupby(rows, itemgetter("feed"))
        pages = itertools.chain.from_iterable(
            read_feed(feed_rows) for _, feed_rows in feed_groups
        )
        while page_batch := list(itertools.islice(pages, _PAGES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

    return read_partition


def _paginate_feed(
    client: ApiClient, settings: ApiSettings, start: dict, visited_cursors: set
) -> Iterator[dict]:
    feed = start["feed"]
    cursor = start["page_cursor"]
    attempts = start["attempts"]
    for page_no in itertools.count(start["page_no"]):
        page = {"feed": feed, "page_no": page_no, "page_cursor": cursor}
        try:
            if cursor in visited_cursors:
                raise PageError("the cursor leads back to an earlier page", attempts)
            payload, document = fetch_page(
                client, settings, feed, page_no, cursor, attempts
            )
        except PageError as error:
            yield page | {"error": str(error), "attempts": error.attempts}
            return
        yield page | {"payload": payload}
        if document.get("next_cursor") is None:
            return
        visited_cursors.add(cursor)
        cursor, attempts = str(document["next_cursor"]), 0
