"""Cross-table data quality checks for the data lake."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from lakeworks.functions.text import empty_to_null, normalize_email
from lakeworks.operators.columns import union_batches
from lakeworks.operators.skew import find_frequent_values, repartition_small_scan
from lakeworks.plans import EXTRACT_TIME
from lakeworks.plans.customers import CURRENT_CUSTOMERS_SQL, read_customers
from lakeworks.plans.work_orders import FLAT_WORK_ORDERS_SQL, extract_work_order_items
from lakeworks.quality import rules
from lakeworks.quality.checks import count_orphans, measure_agreement
from lakeworks.sources.tables import read_table

# Join and grouping keys of the large tables.
JOIN_KEYS = {
    "power_readings": "asset_id",
    "orders_raw": "customer_id",
    "access_log": "user_id",
}


def check_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    max_age_hours: float = 24.0,
) -> DataFrame:
    """Check the freshness of each facility's latest reading. Facilities with no readings fail."""
    rule = rules.fresh("reading_ts", as_of, max_age_hours)
    readings = read_table(spark, data_dir, "power_readings")
    latest_readings = readings.groupBy("asset_id").agg(
        F.max("reading_ts").alias("reading_ts")
    )
    return (
        read_table(spark, data_dir, "assets")
        .dropna(subset=["facility"])
        .join(latest_readings, "asset_id", "left")
        .groupBy("facility")
        .agg(F.max("reading_ts").alias("newest_ts"), rule.metric.alias("age_hours"))
        .withColumn("passed", rule.passes(col("age_hours")))
    )


CHECK_FRESHNESS_SQL = """
SELECT facility, max(reading_ts) AS newest_ts,
    date_diff('microsecond', newest_ts, TIMESTAMP '2026-01-15') / 3.6e9 AS age_hours,
    coalesce(age_hours < 24, false) AS passed
FROM assets LEFT JOIN power_readings USING (asset_id) WHERE facility IS NOT NULL GROUP BY facility
"""


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity of the asset and customer keys in readings, logs and orders."""
    assets = read_table(spark, data_dir, "assets")
    foreign_keys = {
        "power_readings": (assets, "asset_id", col),
        "maintenance_logs_raw": (assets, "asset_id", upper),
        "orders_raw": (read_customers(spark, data_dir), "customer_id", col),
    }
    reports = []
    for table, (parent_df, key, normalize_key) in foreign_keys.items():
        child_df = read_table(spark, data_dir, table).select(
            normalize_key(key).alias(key)
        )
        orphan_counts = count_orphans(child_df, parent_df, [key])
        reports.append(orphan_counts.select(lit(table).alias("child_table"), "*"))
    return union_batches(reports)


CHECK_REFERENCES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS child_table, count(*) AS checked_rows, count(orphan) AS orphan_rows,
    count(DISTINCT orphan) AS orphan_keys, count(orphan) = 0 AS passed
FROM (
    SELECT CASE WHEN {key} NOT IN ({parent_keys_sql}) THEN {key} END AS orphan
    FROM {table} WHERE {key} IS NOT NULL
)
"""
    for table, key, parent_keys_sql in (
        ("power_readings", "asset_id", "SELECT asset_id FROM assets"),
        ("maintenance_logs_raw", "upper(asset_id)", "SELECT asset_id FROM assets"),
        (
            "orders_raw",
            "customer_id",
            f"SELECT customer_id FROM ({CURRENT_CUSTOMERS_SQL})",
        ),
    )
)


def check_email_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each customer's order rows whose email differs from the customer record."""
    email = empty_to_null(normalize_email(col("email"))).alias("email")
    orders = (
        read_table(spark, data_dir, "orders_raw").select("customer_id", email).dropna()
    )
    customers = read_customers(spark, data_dir, "email").select("customer_id", email)
    conflict_count = col("checked_count") - col("matching_count")
    return measure_agreement(
        orders, customers, ["customer_id"], "email", ["customer_id"]
    ).select(
        "customer_id",
        col("checked_count").alias("compared_rows"),
        conflict_count.alias("conflicting_rows"),
        "agreement",
        (conflict_count == 0).alias("passed"),
    )


CHECK_EMAIL_CONSISTENCY_SQL = f"""
SELECT customer_id, count(*) AS compared_rows,
    count(*) FILTER (lower(trim(o.email, ' ')) <> lower(trim(c.email, ' '))) AS conflicting_rows,
    1 - conflicting_rows / compared_rows AS agreement, conflicting_rows = 0 AS passed
FROM orders_raw o JOIN ({CURRENT_CUSTOMERS_SQL}) c USING (customer_id)
WHERE trim(o.email, ' ') <> '' AND trim(c.email, ' ') <> '' GROUP BY customer_id
"""


def check_facility_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per facility, how often a work order item's facility matches the asset register."""
    payloads = repartition_small_scan(
        read_table(spark, data_dir, "work_order_payloads")
    )
    work_order_assets = extract_work_order_items(payloads).select(
        upper("work_order.asset.id").alias("asset_id"), "work_order.asset.facility"
    )
    assets = read_table(spark, data_dir, "assets").select("asset_id", "facility")
    metrics = measure_agreement(
        work_order_assets, assets, ["asset_id"], "facility", ["facility"]
    )
    return metrics.withColumnRenamed("agreement", "accuracy")


CHECK_FACILITY_ACCURACY_SQL = f"""
SELECT a.facility, count(*) AS checked_count,
    count(*) FILTER (w.facility = a.facility) AS matching_count,
    matching_count / checked_count AS accuracy
FROM ({FLAT_WORK_ORDERS_SQL}) w JOIN assets a ON upper(w.asset_id) = a.asset_id
WHERE a.facility IS NOT NULL GROUP BY a.facility
"""


def find_hot_keys(
    spark: SparkSession,
    data_dir: str,
    keys: Mapping[str, str] = JOIN_KEYS,
    min_share: float = 0.02,
) -> DataFrame:
    """Find key values that are frequent enough to cause data skew and overload a task."""
    return union_batches(
        find_frequent_values(read_table(spark, data_dir, table), key, min_share).select(
            lit(f"{table}.{key}").alias("key_column"),
            col(key).cast("string").alias("key_value"),
            col("share").alias("estimated_share"),
        )
        for table, key in keys.items()
    )


FIND_HOT_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{table}.{key}' AS key_column, {key}::VARCHAR AS key_value,
    count(*) / (SELECT count(*) FROM {table}) AS estimated_share
FROM {table} WHERE {key} IS NOT NULL GROUP BY {key}
HAVING count(*) * 50 >= (SELECT count(*) FROM {table})
""" for table, key in JOIN_KEYS.items())
