"""Gap detection and sessionization over event timestamps.

A time bucket of width ``max_gap`` cannot contain a longer gap. Events are therefore pre-aggregated
to the first and last timestamp of each bucket before the shuffle. Downstream windows see at most
one row per bucket, so their size depends on the time range rather than the event rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    struct,
    when,
)

from lakeworks.functions.times import elapsed_hours, interval_literal, time_bucket_index
from lakeworks.operators.windows import with_adjacent_rows

SLOTS_PER_BLOCK = 8


def compute_active_spans(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Group events into disjoint spans with no gap longer than ``max_gap``.

    Returns ``span_start``, ``span_end`` and ``event_count``. Null timestamps are ignored. Each
    aggregated row holds a block of adjacent slots (time buckets) whose spans are then merged, so a
    continuous series yields one span per block. Spans from different blocks may still need
    merging; see :func:`merge_spans`.
    """
    slot_cols = [f"_slot_{i}" for i in range(SLOTS_PER_BLOCK)]
    slot_times = [
        when(col("_place") == i, col(time_col)) for i in range(SLOTS_PER_BLOCK)
    ]
    blocks = (
        df.filter(col(time_col).isNotNull())
        .withColumn("_slot", time_bucket_index(col(time_col), max_gap))
        .withColumn("_place", col("_slot") % SLOTS_PER_BLOCK)
        .groupBy(*keys, col("_slot") - col("_place"))
        .agg(
            *[
                _span_struct(F.min(t), F.max(t), F.count(t)).alias(name)
                for name, t in zip(slot_cols, slot_times)
            ]
        )
    )
    # Merge each slot's span into the next unless the gap exceeds max_gap. Using plain columns
    # instead of a fold over an array keeps this in whole-stage codegen.
    for slot_col, next_slot_col in pairwise(slot_cols):
        span = col(slot_col)
        next_span = col(next_slot_col)
        has_gap = next_span.span_start - span.span_end > interval_literal(max_gap)
        merged_span = _span_struct(
            coalesce(span.span_start, next_span.span_start),
            coalesce(next_span.span_end, span.span_end),
            span.event_count + next_span.event_count,
        )
        blocks = blocks.withColumns(
            {
                slot_col: when(has_gap, span),
                next_slot_col: when(has_gap, next_span).otherwise(merged_span),
            }
        )
    return blocks.select(*keys, inline(array(*slot_cols))).filter(
        col("span_start").isNotNull()
    )


def _span_struct(start: Column, end: Column, count: Column) -> Column:
    return struct(
        start.alias("span_start"), end.alias("span_end"), count.alias("event_count")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], max_gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``max_gap`` apart. ``span_no`` starts at 1."""
    key_window = Window.partitionBy(*keys).orderBy("span_start", "span_end")
    max_previous_end = F.max("span_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_breaks", col("span_start") - max_previous_end > interval_literal(max_gap)
        )
        .withColumn("span_no", count_if("_breaks").over(key_window) + 1)
        .groupBy(*keys, "span_no")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            F.sum("event_count").alias("event_count"),
        )
    )


def find_gaps_between_spans(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between disjoint spans.

    Returns ``gap_start``, ``gap_end`` and ``gap_hours`` for each gap.
    """
    previous_end = lag("span_end").over(Window.partitionBy(*keys).orderBy("span_start"))
    start, end = col("gap_start"), col("gap_end")
    return (
        spans.select(
            *keys, previous_end.alias("gap_start"), col("span_start").alias("gap_end")
        )
        .filter(end - start > interval_literal(max_gap))
        .withColumn("gap_hours", elapsed_hours(start, end))
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Return one row per gap strictly longer than ``max_gap`` between a key's adjacent events."""
    return find_gaps_between_spans(
        compute_active_spans(df, keys, time_col, max_gap), keys, max_gap
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: timedelta
) -> DataFrame:
    """Return one row per key and session. A gap longer than ``max_gap`` starts a new session."""
    sessions = merge_spans(
        compute_active_spans(df, keys, time_col, max_gap), keys, max_gap
    )
    return sessions.withColumnsRenamed(
        {
            "span_no": "session_no",
            "span_start": "session_start",
            "span_end": "session_end",
        }
    )


def flag_session_starts(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    max_gap: timedelta,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``new_session_flag``: 1 after a gap over ``max_gap``. A key's first event gets 0."""
    adjacent_df = with_adjacent_rows(
        df, keys, [time_col, tiebreak_col], [time_col], sample_from
    )
    has_gap = col(time_col) - col("previous")[time_col] > interval_literal(max_gap)
    return adjacent_df.select(
        *df.columns, when(has_gap, 1).otherwise(0).alias("new_session_flag")
    )
