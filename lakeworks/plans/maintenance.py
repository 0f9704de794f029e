"""Cleaning and facility-level aggregation of the maintenance export."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    upper,
    when,
)

from lakeworks.functions.numbers import (
    exact_mean,
    exact_sum,
    money_sum,
    parse_number,
    round_measure,
)
from lakeworks.functions.text import normalize_status, null_if_in, strip_white_space
from lakeworks.functions.times import MIXED_FORMATS, parse_timestamp
from lakeworks.operators.columns import fail_on_parse_error, require_columns
from lakeworks.operators.dedupe import latest_per_key
from lakeworks.operators.joins import join_with_indicator
from lakeworks.operators.skew import repartition_small_scan
from lakeworks.quality.quarantine import REASONS_COL, QuarantineResult, quarantine_rows
from lakeworks.sources.csv_files import (
    MISSING_MARKERS,
    RAGGED_RECORD_COLUMN,
    read_csv,
    read_csv_as_text,
    ragged_record_reason,
)
from lakeworks.sources.tables import SCHEMAS, read_table, table_schema
from lakeworks.workspace import new_temp_path

logger = logging.getLogger(__name__)


def _normalize_missing_values(raw_df: DataFrame) -> DataFrame:
    """Select columns in schema order, converting missing markers and blank numbers to null."""
    columns = table_schema("maintenance_logs_raw").names
    require_columns(raw_df, columns, "the maintenance export")
    normalized_columns = {
        name: null_if_in(col(name), MISSING_MARKERS) for name in columns
    }
    for name in ("labor_hours", "cost_usd"):
        normalized_columns[name] = when(
            strip_white_space(col(name)) != "", normalized_columns[name]
        )
    return raw_df.select(
        *[value.alias(name) for name, value in normalized_columns.items()]
    )


def _parse_typed_columns(
    time_formats: Sequence[str] = MIXED_FORMATS,
) -> dict[str, Column]:
    return {
        "event_ts": parse_timestamp(col("event_ts"), time_formats),
        "labor_hours": parse_number(col("labor_hours")),
        "cost_usd": parse_number(col("cost_usd")),
    }


def clean_logs(
    raw_df: DataFrame, strict: bool = False, time_formats: Sequence[str] = MIXED_FORMATS
) -> DataFrame:
    """Parse, normalize and deduplicate logs, keeping the latest revision per ``log_id``.

    A revision with a missing timestamp ranks as the latest; one with an unparseable timestamp ranks
    as the oldest. Unparseable timestamps and numbers become null or, if ``strict``, fail the job.
    """
    typed_columns = _parse_typed_columns(time_formats)
    if strict:
        typed_columns = {
            name: fail_on_parse_error(col(name), typed_columns[name], name)
            for name in typed_columns
        }
    normalized_columns = {
        "asset_id": upper("asset_id"),
        "status": normalize_status(col("status")),
        "undated": col("event_ts").isNull(),
    }
    revisions = (
        _normalize_missing_values(raw_df)
        .dropna(subset=["log_id"])
        .withColumns(typed_columns | normalized_columns)
    )
    return latest_per_key(revisions, ["log_id"], ["undated", "event_ts"]).drop(
        "undated"
    )


def clean_maintenance_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the maintenance export, returning one row per log sorted by ``log_id``."""
    return clean_logs(read_table(spark, data_dir, "maintenance_logs_raw")).orderBy(
        "log_id"
    )


_REVISIONS_SQL = r"""
SELECT log_id, upper(asset_id) AS asset_id,
    CASE WHEN regexp_full_match(stated.event_ts,
            '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d|\d\d(/\d\d/|-[A-Za-z]{3}-)\d{4} \d\d:\d\d')
        THEN try_strptime(stated.event_ts,
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M', '%d-%b-%Y %H:%M'])
    END AS event_ts,
    regexp_replace(lower(stated.status), '[^a-z]', '', 'g') AS letters,
    CASE WHEN letters IN ('op', 'operational') THEN 'operational'
        WHEN letters LIKE 'degrad%' THEN 'degraded'
        WHEN letters LIKE '%off%' THEN 'offline' ELSE 'unknown' END AS status,
    try_cast(regexp_replace(labor_hours, '[^0-9.-]', '', 'g') AS DOUBLE) AS labor_hours,
    try_cast(regexp_replace(cost_usd, '[^0-9.-]', '', 'g') AS DOUBLE) AS cost_usd,
    technician, stated
FROM (
    SELECT CASE WHEN COLUMNS(*) NOT IN ('', 'NA', 'N/A', 'null') THEN COLUMNS(*) END
    FROM maintenance_logs_raw
) stated
"""

CLEAN_LOGS_SQL = f"""
SELECT * EXCLUDE (letters, stated) FROM ({_REVISIONS_SQL}) WHERE log_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY log_id ORDER BY stated.event_ts IS NULL DESC,
    event_ts DESC, asset_id DESC, status DESC, labor_hours DESC, cost_usd DESC, technician DESC)
"""


def audit_maintenance_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parseable, missing and unparseable values in each typed column of the export.

    Cleaning converts both missing and unparseable values to null. The counts show how much data
    would be lost and whether strict mode can pass.
    """
    counts = [
        struct(
            lit(name).alias("column_name"),
            count(parsed_value).alias("readable_count"),
            count_if(col(name).isNull()).alias("missing_count"),
            (count(name) - count(parsed_value)).alias("unreadable_count"),
        )
        for name, parsed_value in _parse_typed_columns().items()
    ]
    normalized_df = _normalize_missing_values(
        read_table(spark, data_dir, "maintenance_logs_raw")
    )
    return normalized_df.agg(array(*counts).alias("columns")).select(inline("columns"))


_WHITESPACE_PATTERN = r"[\s\pZ\x0B\x1C-\x1F\x85]+"

AUDIT_MAINTENANCE_EXPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count({name}) AS readable_count,
    count(*) FILTER (coalesce(regexp_full_match(stated.{name}, '{blank_pattern}'), true)) AS missing_count,
    count(*) - readable_count - missing_count AS unreadable_count
FROM ({_REVISIONS_SQL})
"""
    for name, blank_pattern in {
        "event_ts": "",
        "labor_hours": _WHITESPACE_PATTERN,
        "cost_usd": _WHITESPACE_PATTERN,
    }.items()
)


def load_export(
    spark: SparkSession, csv_path: str, output: str, multi_line: bool = True
) -> QuarantineResult:
    """Ingest a CSV export as string columns and quarantine ragged records in their raw form."""
    records = read_csv_as_text(spark, csv_path, missing=[""], multi_line=multi_line)
    columns = table_schema("maintenance_logs_raw").names
    require_columns(records, columns, "the maintenance export")
    return quarantine_rows(
        records,
        ragged_record_reason(records),
        output,
        columns,
        ["log_id", RAGGED_RECORD_COLUMN],
    )


def list_export_records(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Load an export and return each stored record's validation status and rejection reason."""
    valid_df, quarantined_df = load_export(spark, csv_path, output)
    accepted_df = valid_df.withColumns({"accepted": lit(True), "reason": lit("")})
    rejected_df = quarantined_df.select(
        "log_id", lit(False).alias("accepted"), col(REASONS_COL).alias("reason")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def clean_export(
    spark: SparkSession,
    csv_path: str,
    strict: bool = False,
    staging: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Load and clean a CSV export, returning the logs sorted by ``log_id``.

    The files are parsed once into ``staging``, so even a single large file is cleaned in parallel.
    Ragged records are quarantined there and, if ``strict``, fail the job.
    """
    staging = staging or new_temp_path(spark, "maintenance_export")
    valid_df, quarantined_df = load_export(spark, csv_path, staging, multi_line)
    if not quarantined_df.isEmpty():
        message = f"{quarantined_df.count()} ragged record(s) of {csv_path} are quarantined in {staging}"
        if strict:
            raise ValueError(message)
        logger.warning(message)
    return clean_logs(repartition_small_scan(valid_df), strict).orderBy("log_id")


def read_asset_register(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the asset register from CSV files using the ``assets`` schema."""
    return read_csv(spark, csv_path, SCHEMAS["assets"])


def aggregate_maintenance_by_asset(logs: DataFrame) -> DataFrame:
    """Aggregate cleaned logs into per-asset counts and sums for later joins or rollups."""
    return logs.groupBy("asset_id").agg(
        count("*").alias("log_count"),
        count_if(col("status") == "offline").alias("offline_count"),
        exact_sum(col("cost_usd")).alias("cost_usd"),
        exact_sum(col("labor_hours")).alias("labor_hours"),
        count("labor_hours").alias("timed_logs"),
    )


def summarize_facilities(logs: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute event count, cost, mean labor hours and offline rate per facility from cleaned logs.

    Logs for unknown assets or assets without a facility are excluded. Logs are pre-aggregated so
    both sides of the join have one row per asset. The result is sorted by facility.
    """
    mean_labor = exact_mean(col("labor_hours"), count=F.sum("timed_logs"))
    return (
        aggregate_maintenance_by_asset(logs)
        .join(assets.select("asset_id", "facility").dropna(), "asset_id")
        .groupBy("facility")
        .agg(
            F.sum("log_count").alias("total_events"),
            money_sum(col("cost_usd"), if_none=0.0).alias("total_cost_usd"),
            round_measure(mean_labor, 3).alias("avg_labor_hours"),
            round_measure(F.sum("offline_count") / F.sum("log_count"), 3).alias(
                "pct_offline"
            ),
        )
        .orderBy("facility")
    )


def facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize maintenance events, cost, labor hours and offline rate for each facility."""
    logs = clean_logs(read_table(spark, data_dir, "maintenance_logs_raw"))
    return summarize_facilities(logs, read_table(spark, data_dir, "assets"))


FACILITY_SUMMARY_SQL = f"""
SELECT facility, count(*) AS total_events,
    round(coalesce(sum(cost_usd::DECIMAL(24, 6)), 0), 2)::DOUBLE AS total_cost_usd,
    round(avg(labor_hours)::DECIMAL(24, 9), 3)::DOUBLE AS avg_labor_hours,
    round(avg((status = 'offline')::INT)::DECIMAL(24, 9), 3)::DOUBLE AS pct_offline
FROM ({CLEAN_LOGS_SQL}) JOIN assets USING (asset_id)
WHERE facility IS NOT NULL GROUP BY facility
"""


def asset_log_coverage(
    spark: SparkSession, data_dir: str, join_type: str = "full"
) -> DataFrame:
    """Report which assets are in the export (``left_only``), the register (``right_only``) or both.

    ``join_type`` determines which unmatched assets are included: ``left``, ``right`` or ``full``.
    """
    log_counts = (
        read_table(spark, data_dir, "maintenance_logs_raw")
        .groupBy(upper("asset_id").alias("asset_id"))
        .agg(count("*").alias("log_rows"))
    )
    assets = read_table(spark, data_dir, "assets")
    coverage = join_with_indicator(log_counts, assets, ["asset_id"], join_type)
    return coverage.select("asset_id", "match_side", "log_rows", "facility")


ASSET_LOG_COVERAGE_SQL = """
WITH logged AS (SELECT upper(asset_id) AS id, count(*) AS n FROM maintenance_logs_raw GROUP BY 1)
SELECT coalesce(id, a.asset_id) AS asset_id,
    CASE WHEN n IS NULL THEN 'right_only' WHEN a.asset_id IS NULL THEN 'left_only' ELSE 'both' END
        AS match_side,
    n AS log_rows, facility
FROM logged FULL JOIN assets a ON id = a.asset_id
"""
