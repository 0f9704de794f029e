"""Streaming tables built from power readings.

Meter readings can arrive days late. Only the closed windows use a watermark; the other tables
process every row regardless of lateness.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.operators.sizes import fits_in_broadcast
from lakeworks.plans.features import ASSET_FEATURES
from lakeworks.plans.messages import DELIVERED_SCHEMA
from lakeworks.plans.telemetry import REPORTING_INTERVAL
from lakeworks.streaming.aggregates import WindowAggregates
from lakeworks.streaming.closed_windows import ClosedWindows
from lakeworks.streaming.features import LatestFeatures
from lakeworks.streaming.gaps import GapAlerts

ALLOWED_DELAY = timedelta(hours=6)

_POWER_COLUMN_RENAMES = {
    "row_count": "reading_count",
    "mean": "avg_power_kw",
    "peak": "max_power_kw",
}


def facility_power(spark: SparkSession, root: str) -> WindowAggregates:
    """Return three-hour power aggregates per facility, to be updated from readings and assets."""
    return WindowAggregates(
        spark,
        root,
        sender="asset_id",
        group="facility",
        time="reading_ts",
        value="power_kw",
        width=REPORTING_INTERVAL,
    )


def read_facility_power(spark: SparkSession, root: str) -> DataFrame:
    """Read the current :func:`facility_power` aggregates."""
    return facility_power(spark, root).read().withColumnsRenamed(_POWER_COLUMN_RENAMES)


def _closed_power_windows(
    spark: SparkSession, root: str, watermark_delay: timedelta
) -> ClosedWindows:
    schema = f"{DELIVERED_SCHEMA}, facility string"
    columns = ("facility", "reading_ts", "power_kw")
    return ClosedWindows(
        spark, root, schema, *columns, REPORTING_INTERVAL, watermark_delay
    )


def close_power_windows(
    readings: DataFrame,
    assets: DataFrame,
    root: str,
    watermark_delay: timedelta = ALLOWED_DELAY,
) -> DataStreamWriter:
    """Build a stream writer that emits each facility's three-hour aggregates once per window."""
    facility_lookup = assets.select("asset_id", "facility").dropna()
    enriched_df = readings.join(
        (
            broadcast(facility_lookup)
            if fits_in_broadcast(facility_lookup)
            else facility_lookup
        ),
        "asset_id",
    )
    return _closed_power_windows(readings.sparkSession, root, watermark_delay).maintain(
        enriched_df
    )


def read_closed_power(spark: SparkSession, root: str) -> DataFrame:
    """Read the output of :func:`close_power_windows` with counts of the late rows it excluded."""
    windows = _closed_power_windows(spark, root, ALLOWED_DELAY)
    join_keys = ["facility", "window_start"]
    late_counts = (
        windows.late_rows().groupBy(join_keys).agg(count("*").alias("late_count"))
    )
    aggregates = windows.closed().withColumnsRenamed(_POWER_COLUMN_RENAMES)
    return aggregates.join(late_counts, join_keys, "full").fillna(
        0, ["reading_count", "late_count"]
    )


def gap_alerts(spark: SparkSession, root: str) -> GapAlerts:
    """Return the alert table for gaps in a meter's readings that exceed the reporting interval."""
    return GapAlerts(spark, root, "asset_id", "reading_ts", REPORTING_INTERVAL)


def serving_features(spark: SparkSession, root: str) -> LatestFeatures:
    """Return the table of latest features per asset, using the same definition as training."""
    return LatestFeatures(spark, root, ASSET_FEATURES)
