"""Data quality checks for the daily order loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, format_string

from lakeworks.functions.numbers import fraction_where
from lakeworks.operators.changes import delete_rows
from lakeworks.operators.columns import replace_nans_with_nulls
from lakeworks.plans import EXTRACT_TIME, format_run_name
from lakeworks.plans.orders import LATEST_VERSIONS_SQL, latest_versions, orders_sql
from lakeworks.quality import rules
from lakeworks.quality.checks import compare_tables, reconcile
from lakeworks.quality.gates import promote_daily_batches
from lakeworks.quality.monitoring import record_alerts, with_trend
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sinks.versioned import VersionedTable
from lakeworks.sources.tables import read_table
from lakeworks.workspace import new_temp_path

ORDER_STATUSES = ("active", "closed", "pending")
EMAIL_PATTERN = r"[A-Za-z0-9._+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
MAX_NULL_EMAIL_RATE = 0.05


def _structural_rules() -> list[rules.Rule]:
    return [
        rules.complete("customer_id"),
        rules.complete("email"),
        rules.unique("order_id"),
        rules.allowed("status", ORDER_STATUSES),
    ]


def report_rules() -> list[rules.Rule]:
    """Return the rules for the quality report on the full orders table."""
    return [
        *_structural_rules(),
        rules.in_range("total_non_negative", "order_total", lowest=0),
        rules.matches("email", EMAIL_PATTERN),
    ]


def promotion_rules() -> list[rules.Rule]:
    """Return the rules a load must pass. Malformed emails and all-null totals do not block it."""
    is_negative = col("order_total") < 0
    return [
        *_structural_rules(),
        rules.no_violations("total_non_negative", ["order_total"], is_negative),
    ]


def check_order_rules(
    spark: SparkSession, data_dir: str, rule_set: Sequence[rules.Rule] | None = None
) -> DataFrame:
    """Evaluate the raw orders against ``rule_set``, which defaults to :func:`report_rules`."""
    raw_orders = replace_nans_with_nulls(read_table(spark, data_dir, "orders_raw"))
    return rules.evaluate_rules(
        raw_orders, report_rules() if rule_set is None else rule_set
    )


CHECK_ORDER_RULES_SQL = f"""
WITH metrics AS (
    SELECT avg((customer_id IS NOT NULL)::INT) AS customer_id_complete,
        avg((email IS NOT NULL)::INT) AS email_complete,
        count(DISTINCT order_id) / nullif(count(*), 0) AS order_id_unique,
        avg(coalesce(status IN {ORDER_STATUSES}, false)::INT) AS status_allowed,
        avg((nullif(order_total, 'NaN') >= 0)::INT) AS total_non_negative,
        avg(regexp_full_match(email, '{EMAIL_PATTERN}')::INT) AS email_pattern
    FROM orders_raw
)
SELECT rule_name, metric, if(rule_name LIKE '%complete', 0.95, 1)::DOUBLE AS threshold,
    coalesce(metric > threshold OR metric = 1, false) AS passed
FROM metrics UNPIVOT INCLUDE NULLS (metric FOR rule_name IN (COLUMNS(*)))
"""


def promote_order_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Promote daily loads that pass every rule and quarantine failing loads in full."""
    raw_orders = read_table(spark, data_dir, "orders_raw")
    output = output or new_temp_path(spark, "order_promotion")
    return promote_daily_batches(
        raw_orders, "load_date", promotion_rules(), output, format_run_name(run_time)
    )


PROMOTE_ORDER_BATCHES_SQL = f"""
SELECT load_date, failed_rules = '' AS promoted, failed_rules,
    if(promoted, n, 0) AS promoted_rows, if(promoted, 0, n) AS quarantined_rows
FROM (
    SELECT load_date, count(*) AS n, concat_ws(',',
        CASE WHEN count(customer_id) * 100 <= n * 95 THEN 'customer_id_complete' END,
        CASE WHEN count(email) * 100 <= n * 95 THEN 'email_complete' END,
        CASE WHEN count(DISTINCT order_id) < n THEN 'order_id_unique' END,
        CASE WHEN count(*) FILTER (status IN {ORDER_STATUSES}) < n THEN 'status_allowed' END,
        CASE WHEN min(order_total) < 0 THEN 'total_non_negative' END) AS failed_rules
    FROM orders_raw GROUP BY load_date
)
"""


def reconcile_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the orders and reconcile row counts and control totals for each load date.

    Exact duplicates and rows with negative totals are both dropped, but only deduplication is an
    expected difference. A load containing a negative total is unbalanced and triggers an alert.
    """
    output = output or new_temp_path(spark, "order_load")
    source = replace_nans_with_nulls(read_table(spark, data_dir, "orders_raw"))
    expected = source.distinct()
    target = overwrite_table(
        delete_rows(expected, col("order_total") < 0), f"{output}/target"
    )
    metrics = reconcile(source, expected, target, ["load_date"], "order_total")
    report = overwrite_table(metrics, f"{output}/reconciliation")
    message = format_string("load %s does not balance", col("load_date").cast("string"))
    record_alerts(report.filter(~col("balanced")), message, f"{output}/alerts")
    return report


RECONCILE_ORDERS_SQL = """
WITH counted AS (
    SELECT * REPLACE (nullif(order_total, 'NaN') AS order_total), count(*) AS copies
    FROM orders_raw GROUP BY ALL
), priced AS (SELECT *, coalesce(order_total, 0)::DECIMAL(19, 6) AS dollars FROM counted)
SELECT load_date, sum(copies)::BIGINT AS source_rows, count(*) AS expected_rows,
    count(*) FILTER (dollars >= 0) AS target_rows,
    round(sum(dollars * copies), 2)::DOUBLE AS source_total,
    round(sum(dollars), 2)::DOUBLE AS expected_total,
    round(sum(greatest(dollars, 0)), 2)::DOUBLE AS target_total,
    target_rows = expected_rows AND target_total = expected_total AS balanced
FROM priced GROUP BY load_date
"""


def record_email_metrics(orders: DataFrame, history: VersionedTable) -> None:
    """Upsert row counts and email null rates into the history table, keyed by load date."""
    metrics = orders.groupBy("load_date").agg(
        count("*").alias("row_count"),
        fraction_where(col("email").isNull()).alias("null_rate"),
    )
    if history.next_version():
        metrics = metrics.unionByName(
            history.read().join(metrics, "load_date", "left_anti")
        )
    history.replace(metrics)


def order_quality_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track the email null rate per load, flagging increases before the threshold is breached."""
    output = output or new_temp_path(spark, "order_metrics")
    history = VersionedTable(spark, f"{output}/history")
    record_email_metrics(read_table(spark, data_dir, "orders_raw"), history)
    trend = with_trend(history.read(), "load_date", "null_rate", MAX_NULL_EMAIL_RATE)
    load_date = col("load_date").cast("string")
    null_percent = col("null_rate") * 100
    message = format_string(
        "load %s lacks %.1f%% of its emails", load_date, null_percent
    )
    record_alerts(trend.filter("breached"), message, f"{output}/alerts")
    return trend


ORDER_QUALITY_TREND_SQL = """
SELECT load_date, count(*) AS row_count, (row_count - count(email)) / row_count AS null_rate,
    avg(null_rate) OVER (ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
        AS baseline_rate,
    count(email) * 100 <= row_count * 95 AS breached,
    coalesce(null_rate - baseline_rate > 1e-9, false) AS rising
FROM orders_raw GROUP BY load_date
"""


def compare_order_tables(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 12, 1)
) -> DataFrame:
    """Compare a snapshot of the orders loaded before ``cutoff_date`` with the current table."""
    raw_orders = read_table(spark, data_dir, "orders_raw")
    snapshot = latest_versions(
        raw_orders.filter(col("load_date") < cutoff_date), through="status"
    )
    expected = latest_versions(raw_orders, through="status")
    return compare_tables(
        snapshot, expected, ["order_id"], float_columns=["order_total"]
    )


COMPARE_ORDER_TABLES_SQL = f"""
WITH e AS ({LATEST_VERSIONS_SQL}), d AS ({orders_sql("load_date < '2025-12-01'")}), counts AS (
    SELECT (SELECT count(*) FROM e ANTI JOIN d USING (order_id)) AS missing_rows,
        (SELECT count(*) FROM d ANTI JOIN e USING (order_id)) AS extra_rows,
        count(*) FILTER (d.customer_id IS DISTINCT FROM e.customer_id) AS customer_id,
        count(*) FILTER (coalesce(
            abs(d.order_total - e.order_total) > 0.02 + 0.00001 * abs(e.order_total),
            d.order_total IS DISTINCT FROM e.order_total)) AS order_total,
        count(*) FILTER (d.order_ts IS DISTINCT FROM e.order_ts) AS order_ts,
        count(*) FILTER (d.updated_at IS DISTINCT FROM e.updated_at) AS updated_at,
        count(*) FILTER (d.email IS DISTINCT FROM e.email) AS email,
        count(*) FILTER (d.status IS DISTINCT FROM e.status) AS status
    FROM e JOIN d USING (order_id)
)
SELECT *, mismatch_count = 0 AS passed
FROM counts UNPIVOT (mismatch_count FOR check_name IN (COLUMNS(*)))
"""
