"""Sessionization, audits and lineage derived from the dataset access log.

The log contains duplicate deliveries; each event is counted only once.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, substring_index

from lakeworks.functions.times import timestamp_ntz_literal
from lakeworks.governance.access import select_grants
from lakeworks.governance.lineage import direct_feeds, find_upstream_datasets
from lakeworks.operators.joins import lookup_join
from lakeworks.operators.sessions import flag_session_starts, sessionize
from lakeworks.plans import EXTRACT_TIME
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sources.tables import read_table
from lakeworks.workspace import new_temp_path

SESSION_TIMEOUT = timedelta(minutes=30)


def _read_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    log_df = read_table(spark, data_dir, "access_log")
    return log_df.select("event_id", "user_id", "event_ts").dropna()


def flag_new_sessions(
    spark: SparkSession, data_dir: str, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Flag each event that follows more than ``timeout`` of user inactivity."""
    raw_events_df = _read_user_events(spark, data_dir)
    return flag_session_starts(
        raw_events_df.distinct(),
        ["user_id"],
        "event_ts",
        "event_id",
        timeout,
        sample_from=raw_events_df,
    )


FLAG_NEW_SESSIONS_SQL = """
SELECT *, coalesce(
    event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id)
        + INTERVAL 30 MINUTES, false)::INT AS new_session_flag
FROM (SELECT DISTINCT event_id, user_id, event_ts FROM access_log)
WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
"""


def sessionize_access(
    spark: SparkSession, data_dir: str, timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Group each user's events into sessions that end after more than ``timeout`` of inactivity."""
    return sessionize(
        _read_user_events(spark, data_dir).distinct(), ["user_id"], "event_ts", timeout
    )


SESSIONIZE_ACCESS_SQL = f"""
SELECT user_id, (breaks + 1)::BIGINT AS session_no, min(event_ts) AS session_start,
    max(event_ts) AS session_end, count(*) AS event_count
FROM (
    SELECT *, sum(new_session_flag) OVER (PARTITION BY user_id ORDER BY event_ts) AS breaks
    FROM ({FLAG_NEW_SESSIONS_SQL})
) GROUP BY 1, 2
"""


def audit_dataset_access(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2026, 1, 1),
    end: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Summarize access by dataset and user from ``start`` (inclusive) to ``end`` (exclusive)."""
    event_ts = col("event_ts")
    is_allowed = col("outcome") == "allowed"
    action_counts = [
        count_if(is_allowed & (col("event_name") == action)).alias(f"{action}_count")
        for action in ("read", "write", "delete")
    ]
    return (
        read_table(spark, data_dir, "access_log")
        .filter(
            (event_ts >= timestamp_ntz_literal(start))
            & (event_ts < timestamp_ntz_literal(end))
        )
        .drop("principal", "run_id")
        .distinct()
        .groupBy("dataset", "user_id")
        .agg(
            count("*").alias("event_count"),
            *action_counts,
            count_if(col("outcome") == "denied").alias("denied_count"),
            F.min(event_ts).alias("first_ts"),
            F.max(event_ts).alias("last_ts"),
        )
    )


AUDIT_DATASET_ACCESS_SQL = """
SELECT dataset, user_id, count(*) AS event_count,
    count(*) FILTER (outcome = 'allowed' AND event_name = 'read') AS read_count,
    count(*) FILTER (outcome = 'allowed' AND event_name = 'write') AS write_count,
    count(*) FILTER (outcome = 'allowed' AND event_name = 'delete') AS delete_count,
    count(*) FILTER (outcome = 'denied') AS denied_count,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM (SELECT DISTINCT * FROM access_log)
WHERE event_ts >= '2026-01-01' AND event_ts < '2026-01-15' GROUP BY 1, 2
"""


def audit_ungranted_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allowed access events whose principal had no grant for the dataset's zone."""
    zone = substring_index("dataset", ".", 1).alias("lake_zone")
    allowed_df = (
        read_table(spark, data_dir, "access_log")
        .filter((col("outcome") == "allowed") & col("dataset").isNotNull())
        .select(
            "event_id",
            "user_id",
            "principal",
            "event_ts",
            "event_name",
            "dataset",
            zone,
        )
    )
    grants_df = select_grants(
        read_table(spark, data_dir, "access_grants"), "zone", "lake_zone"
    )
    return lookup_join(
        allowed_df, grants_df, ["principal", "lake_zone"], "left_anti"
    ).distinct()


AUDIT_UNGRANTED_ACCESS_SQL = """
SELECT DISTINCT event_id, user_id, principal, event_ts, event_name, dataset,
    split_part(dataset, '.', 1) AS lake_zone
FROM access_log e WHERE outcome = 'allowed' AND dataset IS NOT NULL AND NOT EXISTS (
    FROM access_grants g WHERE g.principal = e.principal AND grant_kind = 'zone'
        AND grant_value = split_part(dataset, '.', 1))
"""


def trace_lineage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's direct lineage edges and return all upstream sources of each dataset."""
    edges_df = direct_feeds(read_table(spark, data_dir, "access_log"))
    return find_upstream_datasets(
        overwrite_table(edges_df, output or new_temp_path(spark, "direct_feeds"))
    )


TRACE_LINEAGE_SQL = """
WITH RECURSIVE feeds AS (
    SELECT DISTINCT r.dataset AS source, w.dataset AS target
    FROM access_log r JOIN access_log w USING (run_id, outcome)
    WHERE outcome = 'allowed' AND r.event_name = 'read' AND w.event_name = 'write'
        AND r.dataset <> w.dataset
), paths(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1::BIGINT FROM feeds
    UNION ALL SELECT DISTINCT paths.source, feeds.target, hops + 1
    FROM paths JOIN feeds ON paths.target = feeds.source
    WHERE paths.source <> feeds.target AND NOT EXISTS (
        FROM recurring.paths seen WHERE seen.source = paths.source AND seen.target = feeds.target)
)
SELECT target AS dataset, source AS upstream_dataset, hops,
    source NOT IN (SELECT target FROM feeds) AS is_origin
FROM paths
"""
