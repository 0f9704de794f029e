"""Watermark-based streaming operators for sources with bounded lateness.

The watermark delay bounds the state size, and rows that arrive later may be dropped. For sources
with unbounded lateness, use the table-backed streaming jobs instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeworks.functions.times import from_utc_ntz, to_utc_ntz
from lakeworks.streaming.files import format_interval


def _with_watermark(stream: DataFrame, time_column: str, delay: timedelta) -> DataFrame:
    """Add a watermark, treating TIMESTAMP_NTZ as UTC because watermarks require TIMESTAMP."""
    timestamped_df = stream.withColumn("_instant", from_utc_ntz(col(time_column)))
    return timestamped_df.withWatermark("_instant", format_interval(delay))


def aggregate_windows(
    stream: DataFrame,
    keys: Sequence[str],
    time_column: str,
    width: timedelta,
    delay: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by key and ``window_start``. Append mode emits only finalized windows."""
    window = F.window("_instant", format_interval(width))
    aggregated_df = (
        _with_watermark(stream, time_column, delay)
        .groupBy(*keys, window)
        .agg(*aggregates)
    )
    result_df = aggregated_df.withColumn("window", to_utc_ntz(col("window.start")))
    return result_df.withColumnRenamed("window", "window_start")


def dedupe_within_watermark(
    stream: DataFrame, keys: Sequence[str], time_column: str, delay: timedelta
) -> DataFrame:
    """Drop duplicates of a key that fall within ``delay`` of its first occurrence."""
    watermarked_df = _with_watermark(stream, time_column, delay)
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_instant")
