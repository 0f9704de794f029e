"""Row-level tables derived from the power readings."""

from __future__ import annotations

from typing import Literal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from lakeworks.functions.times import elapsed_hours
from lakeworks.operators.columns import replace_nans_with_nulls
from lakeworks.operators.dedupe import dedupe_by_sequence
from lakeworks.operators.joins import lookup_join
from lakeworks.operators.transforms import Lookback, transform_groups, transform_records
from lakeworks.operators.windows import moving_average, with_adjacent_rows
from lakeworks.plans.telemetry import READINGS_SQL, asset_power_totals, clean_readings
from lakeworks.sources.tables import read_table
from lakeworks.workspace import materialize

READING_ORDER = ("reading_ts", "reading_id")


def melt_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot to one row per reading and measure, keeping null values."""
    unpivoted = read_table(spark, data_dir, "power_readings").unpivot(
        ["reading_id", "asset_id", "reading_ts"],
        ["power_kw", "temp_c"],
        "measure",
        "measure_value",
    )
    return unpivoted.select(
        "reading_id", "measure", "asset_id", "reading_ts", "measure_value"
    )


MELT_READINGS_SQL = """
SELECT reading_id, unnest(['power_kw', 'temp_c']) AS measure, asset_id, reading_ts,
    unnest([power_kw, temp_c]) AS measure_value
FROM power_readings
"""


def dedupe_readings(
    spark: SparkSession, data_dir: str, keep: Literal["first", "last"] = "last"
) -> DataFrame:
    """Deduplicate readings by asset and timestamp, keeping the first or last to arrive.

    The default keeps the last, so corrections replace earlier values.
    """
    readings = read_table(spark, data_dir, "power_readings").select(
        "asset_id", "reading_ts", "reading_id", "power_kw", "temp_c"
    )
    keys = ["asset_id", "reading_ts"]
    return dedupe_by_sequence(
        readings, keys, "reading_id", keep, count_as="copy_count", rare_copies=True
    )


DEDUPE_READINGS_SQL = """
SELECT asset_id, reading_ts, reading_id, power_kw, temp_c, count(*) OVER copies AS copy_count
FROM power_readings WINDOW copies AS (PARTITION BY asset_id, reading_ts)
QUALIFY reading_id = max(reading_id) OVER copies
"""


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its asset's facility, type, rated power and load fraction."""
    asset_columns = ["facility", "asset_type", "rated_power_kw"]
    assets = replace_nans_with_nulls(read_table(spark, data_dir, "assets")).select(
        "asset_id", *asset_columns
    )
    readings = clean_readings(spark, data_dir).select(
        "reading_id", "asset_id", "power_kw"
    )
    enriched = lookup_join(readings, assets, ["asset_id"])
    return enriched.withColumn(
        "load_fraction", try_divide("power_kw", "rated_power_kw")
    )


ENRICH_READINGS_SQL = f"""
SELECT reading_id, asset_id, power_kw, facility, asset_type,
    nullif(assets.rated_power_kw, 'NaN') AS rated_power_kw,
    power_kw / nullif(nullif(assets.rated_power_kw, 'NaN'), 0) AS load_fraction
FROM ({READINGS_SQL}) LEFT JOIN assets USING (asset_id)
"""


def reading_share_of_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add per-asset reading count, total and mean power, and each reading's share of the total.

    A join avoids skew: a window would send all readings of the busiest meter to a single task.
    """
    totals = asset_power_totals(spark, data_dir).select(
        "asset_id",
        col("reading_count").alias("asset_readings"),
        col("total_power_kw").alias("asset_total_kw"),
        col("avg_power_kw").alias("asset_avg_kw"),
    )
    readings = clean_readings(spark, data_dir).select(
        "reading_id", "asset_id", "power_kw"
    )
    enriched = lookup_join(
        readings, materialize(totals, "asset_totals"), ["asset_id"], null_safe=True
    )
    return enriched.withColumn("power_share", try_divide("power_kw", "asset_total_kw"))


READING_SHARE_OF_ASSET_SQL = f"""
SELECT reading_id, asset_id, power_kw, count(*) OVER asset AS asset_readings,
    (sum(power_kw::DECIMAL(24, 6)) OVER asset)::DOUBLE AS asset_total_kw,
    avg(power_kw) OVER asset AS asset_avg_kw, power_kw / nullif(asset_total_kw, 0) AS power_share
FROM ({READINGS_SQL}) WINDOW asset AS (PARTITION BY asset_id)
"""


def _read_power_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        clean_readings(spark, data_dir)
        .dropna(subset=["asset_id", "reading_ts"])
        .drop("temp_c")
    )


def reading_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each timestamped reading with the previous and next readings for its asset."""
    readings = _read_power_series(spark, data_dir)
    return with_adjacent_rows(
        readings, ["asset_id"], READING_ORDER, ["reading_ts", "power_kw"]
    ).select(
        "reading_id",
        "asset_id",
        "power_kw",
        col("previous.power_kw").alias("prev_power_kw"),
        col("next.power_kw").alias("next_power_kw"),
        (col("power_kw") - col("previous.power_kw")).alias("delta_kw"),
        elapsed_hours(col("previous.reading_ts"), col("reading_ts")).alias(
            "hours_since_prev"
        ),
    )


READING_DELTAS_SQL = f"""
SELECT reading_id, asset_id, power_kw, lag(power_kw) OVER series AS prev_power_kw,
    lead(power_kw) OVER series AS next_power_kw, power_kw - prev_power_kw AS delta_kw,
    date_diff('microsecond', lag(reading_ts) OVER series, reading_ts) / 3.6e9 AS hours_since_prev
FROM ({READINGS_SQL}) WHERE asset_id IS NOT NULL AND reading_ts IS NOT NULL
WINDOW series AS (PARTITION BY asset_id ORDER BY reading_ts, reading_id)
"""


def smooth_readings(
    spark: SparkSession, data_dir: str, window_size: int = 7
) -> DataFrame:
    """Add a per-asset moving average of power to timestamped readings to smooth out spikes."""
    readings = _read_power_series(spark, data_dir)
    return moving_average(
        readings, ["asset_id"], READING_ORDER, "power_kw", "smoothed_kw", window_size
    )


SMOOTH_READINGS_SQL = f"""
SELECT * EXCLUDE (temp_c),
    avg(power_kw) OVER (PARTITION BY asset_id ORDER BY reading_ts, reading_id ROWS 6 PRECEDING)
        AS smoothed_kw
FROM ({READINGS_SQL}) WHERE asset_id IS NOT NULL AND reading_ts IS NOT NULL
"""

_TIMED_READING_SCHEMA = (
    "reading_id bigint, asset_id string, reading_ts timestamp_ntz, temp_f double"
)


def to_fahrenheit(readings: pd.DataFrame) -> pd.DataFrame:
    """Drop readings with no asset ID or timestamp and convert temperatures to Fahrenheit."""
    valid_readings = readings.dropna(subset=["asset_id", "reading_ts"])
    return valid_readings.assign(temp_f=valid_readings["temp_c"] * 1.8 + 32).drop(
        columns="temp_c"
    )


def hold_last_power(series: pd.DataFrame) -> pd.DataFrame:
    """Forward-fill missing power values within a group of readings."""
    series["filled_power_kw"] = series.pop("power_kw").ffill()
    return series


def transform_asset_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert temperatures to Fahrenheit and forward-fill power using two pandas transforms."""
    records = transform_records(
        clean_readings(spark, data_dir),
        to_fahrenheit,
        f"{_TIMED_READING_SCHEMA}, power_kw double",
    )
    return transform_groups(
        materialize(records, "transformed_readings"),
        ["asset_id"],
        READING_ORDER,
        hold_last_power,
        f"{_TIMED_READING_SCHEMA}, filled_power_kw double",
        Lookback(rows=1, where=col("power_kw").isNotNull()),
    )


TRANSFORM_ASSET_READINGS_SQL = f"""
SELECT reading_id, asset_id, reading_ts, temp_c * 1.8 + 32 AS temp_f,
    last_value(power_kw IGNORE NULLS) OVER (PARTITION BY asset_id ORDER BY reading_ts, reading_id)
        AS filled_power_kw
FROM ({READINGS_SQL}) WHERE asset_id IS NOT NULL AND reading_ts IS NOT NULL
"""
