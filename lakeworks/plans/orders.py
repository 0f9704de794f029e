"""Pipelines that build clean order tables from daily extracts of order versions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit

from lakeworks.functions.text import normalize_email
from lakeworks.functions.times import leading_date, timestamp_ntz_literal
from lakeworks.operators.changes import delete_rows, update_rows
from lakeworks.operators.columns import fill_nulls, replace_nans_with_nulls
from lakeworks.operators.dedupe import latest_per_key
from lakeworks.operators.joins import salted_join
from lakeworks.plans.customers import CURRENT_CUSTOMERS_SQL, read_customers
from lakeworks.sinks.catalog import create_table_as, register_folder
from lakeworks.sinks.tables import overwrite_table, write_table
from lakeworks.sinks.versioned import VersionedTable
from lakeworks.sources.csv_files import read_csv
from lakeworks.sources.files import (
    days_between,
    read_day_partitions,
    read_table_or_empty,
)
from lakeworks.sources.tables import SCHEMAS, read_table, table_path, table_schema
from lakeworks.streaming.files import (
    run_available_now,
    read_file_stream,
    output_table_path,
)
from lakeworks.streaming.upserts import upsert_day_partitions
from lakeworks.workspace import new_temp_path, unique_name

# Order IDs are sequential, so a daily load touches only a few ID ranges.
ORDERS_PER_RANGE = 10_000_000

_STATUS_COLUMNS = (
    "order_id",
    "customer_id",
    "order_total",
    "updated_at",
    "status",
    "load_date",
)


def latest_versions(versions: DataFrame, through: str | None = None) -> DataFrame:
    """Return the latest row per order, breaking ties by the other columns in descending order.

    Tie-breakers apply from left to right, so later columns cannot affect earlier ones. Pass the
    last required column as ``through`` to prune the rest from the scan and shuffle. Columns up
    to and including ``updated_at`` are always kept.
    """
    columns = versions.columns
    if through:
        columns = columns[: max(map(columns.index, (through, "updated_at"))) + 1]
    return latest_per_key(
        replace_nans_with_nulls(versions.select(*columns)), ["order_id"], ["updated_at"]
    )


def with_order_date(orders: DataFrame) -> DataFrame:
    """Add ``order_date``, null where ``order_ts`` does not start with a valid date."""
    return orders.withColumn("order_date", leading_date(col("order_ts")))


DATED_VERSIONS_SQL = r"""
SELECT *, try_cast(regexp_extract(order_ts, '^\d{4}-\d\d-\d\d') AS DATE) AS order_date
FROM orders_raw
"""


def orders_sql(predicate: str = "true") -> str:
    """Build SQL for the latest version of each order among the rows matching ``predicate``."""
    return f"""
SELECT * FROM (
    SELECT * REPLACE (nullif(order_total, 'NaN') AS order_total) FROM ({DATED_VERSIONS_SQL})
) WHERE {predicate}
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, customer_id DESC,
    order_total DESC, order_ts DESC, email DESC, status DESC, sales_region DESC, product DESC,
    load_date DESC)
"""


LATEST_VERSIONS_SQL = orders_sql()


def _clean_orders(orders: DataFrame) -> DataFrame:
    valid_orders = orders.filter(col("order_total") > 0)
    return valid_orders.withColumn("email", normalize_email(col("email")))


def publish_latest_orders(
    spark: SparkSession, job_name: str, source_table: str, destination: str
) -> DataFrame:
    """Overwrite the output with each customer's latest valid order, partitioned by order date.

    An order is valid if its latest version has a positive total.
    """
    spark.sparkContext.setJobDescription(job_name)
    try:
        orders = with_order_date(
            _clean_orders(latest_versions(spark.table(source_table)))
        )
        latest_orders = latest_per_key(
            orders, ["customer_id"], ["updated_at", "order_id"]
        )
        return overwrite_table(latest_orders, destination, ["order_date"])
    finally:
        spark.sparkContext.setJobDescription(None)


def curate_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Register the raw orders in the catalog and publish each customer's latest valid order."""
    table_name = unique_name("orders_raw")
    path = table_path(data_dir, "orders_raw")
    register_folder(spark, table_name, path, "parquet", table_schema("orders_raw"))
    output = output or new_temp_path(spark, "curated_orders")
    return publish_latest_orders(spark, "curate orders", table_name, output)


CURATE_ORDERS_SQL = f"""
SELECT * REPLACE (lower(trim(email, ' ')) AS email) FROM ({LATEST_VERSIONS_SQL})
WHERE order_total > 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, order_id DESC) = 1
"""


def upsert_new_loads(spark: SparkSession, landing_dir: str, root_dir: str) -> None:
    """Incrementally upsert the files in ``landing_dir`` that no committed run has processed.

    The table keeps every order's latest version, even if invalid, so a late-arriving older
    version cannot restore a cancelled order. Read it with :func:`read_clean_orders`.
    """
    order_stream = with_order_date(
        read_file_stream(spark, landing_dir, SCHEMAS["orders_raw"])
    )
    id_range = floor(col("order_id") / ORDERS_PER_RANGE)
    run_available_now(
        upsert_day_partitions(
            order_stream,
            root_dir,
            ["order_id"],
            "order_date",
            latest_versions,
            id_range,
        )
    )


def read_clean_orders(spark: SparkSession, root_dir: str) -> DataFrame:
    """Read the valid orders from the table maintained by :func:`upsert_new_loads`."""
    schema = table_schema("orders_raw").add("order_date", "date")
    orders = _clean_orders(
        read_table_or_empty(spark, output_table_path(root_dir), schema)
    )
    detail_columns = ["order_date", "updated_at", "email", "status", "load_date"]
    return orders.select("order_id", "customer_id", "order_total", *detail_columns)


def convert_csv_table(
    spark: SparkSession,
    csv_path: str,
    table_name: str,
    output: str,
    multi_line: bool = True,
) -> DataFrame:
    """Convert raw CSV orders to a compressed Parquet catalog table partitioned by order date."""
    orders = with_order_date(
        read_csv(spark, csv_path, SCHEMAS["orders_raw"], multi_line)
    )
    return create_table_as(orders, table_name, output, ["order_date"])


def read_order_date_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: date = date(2025, 12, 20),
    end_date: date = date(2026, 1, 2),
) -> DataFrame:
    """Partition raw orders by load date and read a date range without listing other partitions."""
    output = output or new_temp_path(spark, "order_loads")
    raw_orders = read_table(spark, data_dir, "orders_raw")
    write_table(raw_orders, output, ["load_date"])
    orders = read_day_partitions(
        spark,
        output,
        raw_orders.schema,
        "load_date",
        days_between(start_date, end_date),
    )
    return orders.select(*_STATUS_COLUMNS)


READ_ORDER_DATE_RANGE_SQL = """
SELECT order_id, customer_id, order_total, updated_at, status, load_date FROM orders_raw
WHERE load_date BETWEEN '2025-12-20' AND '2026-01-02'
"""


def close_stale_orders(table: VersionedTable, stale_before: datetime) -> int:
    """Write a new version that drops orders with totals <= 0 and closes stale pending orders."""
    is_stale = (col("status") == "pending") & (
        col("updated_at") < timestamp_ntz_literal(stale_before)
    )
    remaining = delete_rows(table.read(), col("order_total") <= 0)
    return table.replace(update_rows(remaining, {"status": lit("closed")}, is_stale))


def update_delete_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stale_before: datetime = datetime(2025, 11, 1),
) -> DataFrame:
    """Delete orders with totals <= 0 and close stale orders in a table seeded from raw orders."""
    table = VersionedTable(spark, output or new_temp_path(spark, "orders"))
    if not table.next_version():
        table.replace(read_table(spark, data_dir, "orders_raw"))
    return table.read(close_stale_orders(table, stale_before)).select(*_STATUS_COLUMNS)


UPDATE_DELETE_ORDERS_SQL = """
SELECT order_id, customer_id, order_total, updated_at,
    if(status = 'pending' AND updated_at < '2025-11-01', 'closed', status) AS status, load_date
FROM orders_raw WHERE order_total > 0 OR order_total IS NULL
"""


def fill_order_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the raw orders, looking up missing emails from customers where possible.

    Only rows with a missing email are joined, which avoids shuffling the rest.
    """
    columns = [
        "order_id",
        "customer_id",
        "order_total",
        "status",
        "email",
        "updated_at",
    ]
    orders = replace_nans_with_nulls(read_table(spark, data_dir, "orders_raw")).select(
        *columns, "load_date"
    )
    customers = read_customers(spark, data_dir, "email").withColumnRenamed(
        "email", "known_email"
    )
    needs_lookup = col("email").isNull() & col("customer_id").isNotNull()
    enriched = salted_join(
        orders.filter(needs_lookup), customers, ["customer_id"], "left"
    )
    fallbacks = {
        "email": [col("known_email"), "unknown"],
        "order_total": [0.0],
        "status": ["unknown"],
        "updated_at": [col("load_date").cast("timestamp_ntz")],
    }
    all_orders = enriched.unionByName(
        orders.filter(~needs_lookup), allowMissingColumns=True
    )
    return fill_nulls(all_orders, fallbacks).select(*columns)


FILL_ORDER_DEFAULTS_SQL = f"""
SELECT order_id, customer_id, coalesce(nullif(order_total, 'NaN'), 0) AS order_total,
    coalesce(status, 'unknown') AS status, coalesce(o.email, c.email, 'unknown') AS email,
    coalesce(o.updated_at, o.load_date::TIMESTAMP) AS updated_at
FROM orders_raw o LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c USING (customer_id)
"""


def join_orders_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join raw orders to customers, adding each customer's current name and region."""
    orders = read_table(spark, data_dir, "orders_raw")
    customers = read_customers(spark, data_dir, "full_name", "sales_region")
    return salted_join(
        orders.select("order_id", "customer_id", "order_total", "updated_at"),
        customers.withColumnRenamed("sales_region", "customer_region"),
        ["customer_id"],
    )


JOIN_ORDERS_TO_CUSTOMERS_SQL = f"""
SELECT order_id, customer_id, order_total, o.updated_at, full_name,
    c.sales_region AS customer_region
FROM orders_raw o JOIN ({CURRENT_CUSTOMERS_SQL}) c USING (customer_id)
"""
