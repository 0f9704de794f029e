"""Distributed ingestion of API feeds that are paginated by page number.

The unit of work is a page range within one feed. The first wave fetches each feed's first range,
and each later wave fetches several times as many ranges of the incomplete feeds. This lets many
tasks read a long feed in parallel, at the cost of one wasted request per range past its end.
Each wave is checkpointed, so completed waves are not repeated after executor loss or a job restart.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    isnotnull,
    isnull,
    lit,
    sequence,
    some,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lakeworks.operators.joins import lookup_join
from lakeworks.sinks.tables import write_table
from lakeworks.sources.api_client import (
    ApiClient,
    ApiSettings,
    RateLimitedClient,
    PageError,
    ReplayClient,
    fetch_page,
)
from lakeworks.sources.files import read_table_or_empty
from lakeworks.sources.paths import is_complete

CONNECTIONS = 4
PAGES_PER_RANGE = 32
WAVE_GROWTH_FACTOR = 8

# A null payload marks where a range stopped, either at the end of the feed or on an error.
_FETCHED_PAGE_SCHEMA = pa.schema(
    {
        "feed": pa.string(),
        "page_no": pa.int64(),
        "payload": pa.string(),
        "error": pa.string(),
    }
)


class PullResult(NamedTuple):
    """The pages of all completed feeds, and one error row per failed feed."""

    pages: DataFrame
    errors: DataFrame


def pull_feeds(
    feeds_df: DataFrame,
    api: ApiClient | DataFrame,
    settings: ApiSettings,
    output_dir: str,
    connections: int | None = None,
    pages_per_range: int = PAGES_PER_RANGE,
) -> PullResult:
    """Fetch each ``feed`` from page 1 up to its first empty page.

    ``api`` is a client or a DataFrame of recorded responses to replay. ``connections`` limits the
    number of concurrent requests. Calling again with the same ``output_dir`` resumes the pull.
    """
    spark = feeds_df.sparkSession
    schema = from_arrow_schema(_FETCHED_PAGE_SCHEMA)
    client, num_tasks = split_rate_limit(spark, api, settings, connections)
    read_partition = _make_range_reader(client, settings, pages_per_range)
    pending_feeds_df = feeds_df.select("feed").distinct()
    range_numbers = range(1)
    for wave in itertools.count():
        wave_path = f"{output_dir}/wave={wave}"
        if not is_complete(spark, wave_path):
            ranges_df = _build_page_ranges(pending_feeds_df, range_numbers)
            if isinstance(api, DataFrame):
                responses_df = _group_responses_by_range(
                    api, settings, range_numbers, pages_per_range
                )
                ranges_df = ranges_df.join(responses_df, ["feed", "range_no"], "left")
            write_table(
                ranges_df.repartition(num_tasks, "feed", "range_no").mapInArrow(
                    read_partition, schema
                ),
                wave_path,
            )
        has_stopped = some(isnull("payload")).alias("stopped")
        progress_df = (
            read_table_or_empty(spark, wave_path, schema)
            .groupBy("feed")
            .agg(has_stopped)
        )
        pending_feeds_df = progress_df.where(~col("stopped")).select("feed")
        if pending_feeds_df.isEmpty():
            return _build_pull_result(read_table_or_empty(spark, output_dir, schema))
        range_numbers = range(
            range_numbers.stop, range_numbers.stop * WAVE_GROWTH_FACTOR
        )


def split_rate_limit(
    spark: SparkSession,
    api: ApiClient | DataFrame,
    settings: ApiSettings,
    connections: int | None,
) -> tuple[ApiClient | None, int]:
    """Return a client throttled to one task's share of the rate limit, and the task count.

    For a replay, the client is ``None`` and the task count defaults to Spark's default parallelism.
    """
    if isinstance(api, DataFrame):
        return None, connections or spark.sparkContext.defaultParallelism
    num_tasks = connections or CONNECTIONS
    return RateLimitedClient(api, num_tasks / settings.requests_per_s), num_tasks


def _build_page_ranges(feeds_df: DataFrame, range_numbers: range) -> DataFrame:
    range_array = sequence(lit(range_numbers.start), lit(range_numbers.stop - 1))
    return feeds_df.withColumn("range_no", explode(range_array))


def _group_responses_by_range(
    responses_df: DataFrame,
    settings: ApiSettings,
    range_numbers: range,
    pages_per_range: int,
) -> DataFrame:
    """Group recorded responses by feed and range. Group size is at most pages times attempts."""
    is_in_wave = col("page_no").between(
        range_numbers.start * pages_per_range + 1, range_numbers.stop * pages_per_range
    )
    response = struct("page_no", "attempt", "http_status", "retry_after_s", "payload")
    return (
        responses_df.where(is_in_wave & col("attempt").between(1, settings.attempts))
        .groupBy(
            "feed",
            floor((col("page_no") - 1) / pages_per_range).cast("int").alias("range_no"),
        )
        .agg(collect_list(response).alias("recorded"))
    )


def _make_range_reader(
    live_client: ApiClient | None, settings: ApiSettings, pages_per_range: int
):
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_range in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            client = live_client or ReplayClient(page_range["recorded"])
            first_page = page_range["range_no"] * pages_per_range + 1
            rows = _read_pages(
                client,
                settings,
                page_range["feed"],
                range(first_page, first_page + pages_per_range),
            )
            yield pa.RecordBatch.from_pylist(list(rows), _FETCHED_PAGE_SCHEMA)

    return read_partition


def _read_pages(
    client: ApiClient, settings: ApiSettings, feed: str, page_numbers: range
) -> Iterator[dict]:
    for page_no in page_numbers:
        row = {"feed": feed, "page_no": page_no}
        try:
            payload, document = fetch_page(client, settings, feed, page_no)
            if document.get("results"):
                row["payload"] = payload
        except PageError as error:
            row["error"] = str(error)
        yield row
        if "payload" not in row:
            return


def _build_pull_result(fetched_df: DataFrame) -> PullResult:
    """Determine each feed's outcome from its first empty or failed page, ignoring later pages."""
    terminal_pages_df = (
        fetched_df.where(isnull("payload"))
        .groupBy("feed")
        .agg(F.min(struct("page_no", "error")).alias("stop"))
        .select("feed", "stop.*")
    )
    end_pages_df = terminal_pages_df.where(isnull("error")).select(
        "feed", col("page_no").alias("end_page")
    )
    pages_df = lookup_join(fetched_df, end_pages_df, ["feed"], "inner").where(
        "page_no < end_page"
    )
    return PullResult(
        pages_df.select("feed", "page_no", "payload"),
        terminal_pages_df.where(isnotnull("error")),
    )
