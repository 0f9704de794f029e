"""Reconstruction of cursor-paginated feeds from stored API responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    every,
    lit,
    some,
    when,
)

from lakeworks.functions.numbers import array_length
from lakeworks.operators.dedupe import dedupe_by_key
from lakeworks.operators.graphs import follow_links
from lakeworks.operators.joins import lookup_join
from lakeworks.operators.nested import parse_valid_json_objects
from lakeworks.sources.api_client import OK
from lakeworks.workspace import materialize

COMPLETE = "complete"
_FIRST_PAGE = "first"


class CursorChains(NamedTuple):
    """The end state of each feed's cursor chain, and the pages of the complete feeds."""

    feeds: DataFrame
    pages: DataFrame


def follow_cursors(responses_df: DataFrame) -> CursorChains:
    """Traverse each feed's cursor chain, starting from the response with a null cursor.

    ``end_state`` is ``complete`` if the last page has no next cursor, ``loop`` if it points to an
    already visited page, and ``broken`` if it points to a missing page.
    """
    links_df = materialize(_extract_page_links(responses_df), "page_links")
    reachable_df = follow_links(
        links_df.select("feed", "node", "next"), "feed", _FIRST_PAGE
    )
    visits_df = materialize(
        reachable_df.join(links_df, ["feed", "node"], "left"), "page_visits"
    )
    page_exists = col("page_no").isNotNull()
    feed_stats_df = visits_df.groupBy("feed").agg(
        every(page_exists).alias("unbroken"),
        some(col("next").isNull()).alias("ends"),
        count_if(page_exists).alias("page_count"),
        F.sum("records").alias("record_count"),
    )
    end_state = when(col("unbroken"), when(col("ends"), COMPLETE).otherwise("loop"))
    feeds_df = (
        responses_df.select("feed")
        .distinct()
        .join(feed_stats_df, "feed", "left")
        .select(
            "feed",
            end_state.otherwise("broken").alias("end_state"),
            "page_count",
            "record_count",
        )
        .fillna(0)
    )
    complete_feeds_df = feed_stats_df.filter(col("unbroken") & col("ends")).select(
        "feed"
    )
    complete_visits_df = lookup_join(
        visits_df, complete_feeds_df, ["feed"], "left_semi"
    )
    pages_df = responses_df.join(
        complete_visits_df, ["feed", "page_no", "attempt"], "left_semi"
    )
    return CursorChains(feeds_df, pages_df.select("feed", "page_no", "payload"))


def _extract_page_links(responses_df: DataFrame) -> DataFrame:
    """Extract the next-page link from the earliest valid response for each feed and cursor."""

    def to_node_id(cursor: Column) -> Column:
        return concat(lit("at "), cursor)

    successful_df = responses_df.filter(col("http_status") == OK)
    links_df = parse_valid_json_objects(
        successful_df, "next_cursor: string, results: array<struct<>>"
    ).select(
        "feed",
        coalesce(to_node_id(col("page_cursor")), lit(_FIRST_PAGE)).alias("node"),
        to_node_id(col("document.next_cursor")).alias("next"),
        array_length(col("document.results")).alias("records"),
        "page_no",
        "attempt",
    )
    return dedupe_by_key(
        links_df, ["feed", "node"], ["page_no", "attempt"], keep="first"
    )
