"""Training data generation and drift monitoring for telemetry."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeworks.functions.times import timestamp_ntz_literal
from lakeworks.ml.drift import count_by_bin, compute_psi
from lakeworks.ml.features import FeatureSet
from lakeworks.plans.maintenance import CLEAN_LOGS_SQL, clean_logs
from lakeworks.plans.telemetry import READINGS_SQL, clean_readings
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sources.tables import read_table
from lakeworks.workspace import materialize, new_temp_path

ASSET_FEATURES = FeatureSet(
    entity="asset_id",
    time="reading_ts",
    sequence="reading_id",
    values=("power_kw", "temp_c"),
    required=("power_kw",),
)
POWER_BIN_EDGES_KW = (10, 20, 40, 80, 160)


def point_in_time_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write training data from a point-in-time join of maintenance logs and asset features."""
    logs = clean_logs(read_table(spark, data_dir, "maintenance_logs_raw"))
    events = materialize(
        logs.select("log_id", "asset_id", "event_ts", "status"), "labelled_events"
    )
    features = ASSET_FEATURES.rows(read_table(spark, data_dir, "power_readings"))
    training_df = ASSET_FEATURES.at_events(events, features, "event_ts")
    return overwrite_table(training_df, output or new_temp_path(spark, "training_rows"))


FEATURE_ROWS_SQL = f"""
SELECT asset_id, reading_ts AS feature_ts, power_kw, temp_c FROM ({READINGS_SQL})
WHERE asset_id IS NOT NULL AND reading_ts IS NOT NULL AND power_kw IS NOT NULL
QUALIFY reading_id = max(reading_id) OVER (PARTITION BY asset_id, reading_ts)
"""

POINT_IN_TIME_FEATURES_SQL = f"""
SELECT log_id, logs.asset_id, event_ts, status, feature_ts, power_kw, temp_c,
    date_diff('microsecond', feature_ts, event_ts) / 3.6e9 AS feature_age_hours
FROM ({CLEAN_LOGS_SQL}) logs ASOF LEFT JOIN ({FEATURE_ROWS_SQL}) features
    ON logs.asset_id = features.asset_id AND event_ts >= feature_ts
"""


def measure_power_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff_time: datetime = datetime(2026, 1, 1),
    bin_edges: Sequence[float] = POWER_BIN_EDGES_KW,
) -> DataFrame:
    """Compute the population stability index (PSI) of power readings for each asset type.

    Readings before ``cutoff_time`` form the baseline.
    """
    is_baseline = col("reading_ts") < timestamp_ntz_literal(cutoff_time)
    bin_counts = count_by_bin(
        clean_readings(spark, data_dir),
        ["asset_id"],
        "power_kw",
        bin_edges,
        is_baseline,
    )
    asset_types = (
        read_table(spark, data_dir, "assets").select("asset_id", "asset_type").dropna()
    )
    return compute_psi(
        bin_counts.join(asset_types, "asset_id"), ["asset_type"], len(bin_edges) + 1
    )


MEASURE_POWER_DRIFT_SQL = f"""
WITH binned AS (
    SELECT asset_type, reading_ts < '2026-01-01' AS is_base, unnest(range(6)) AS bin,
        len([edge FOR edge IN [10, 20, 40, 80, 160] IF power_kw >= edge]) AS own_bin
    FROM ({READINGS_SQL}) JOIN assets USING (asset_id)
    WHERE asset_type IS NOT NULL AND reading_ts IS NOT NULL AND power_kw IS NOT NULL
), shares AS (
    SELECT asset_type, count(*) FILTER (is_base) AS base_count,
        count(*) FILTER (NOT is_base) AS current_count,
        (count(*) FILTER (is_base AND bin = own_bin) + 0.5) / (base_count + 3) AS was,
        (count(*) FILTER (NOT is_base AND bin = own_bin) + 0.5) / (current_count + 3) AS now
    FROM binned GROUP BY asset_type, bin
)
SELECT asset_type, base_count, current_count,
    CASE WHEN base_count > 0 AND current_count > 0 THEN sum((now - was) * ln(now / was)) END AS psi
FROM shares GROUP BY 1, 2, 3
"""
