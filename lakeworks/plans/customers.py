"""Build the customer table from its only source, a change data capture (CDC) feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeworks.operators.changes import ChangeFeed, snapshots_as_of
from lakeworks.operators.dedupe import latest_per_key
from lakeworks.sinks.tables import overwrite_table
from lakeworks.sinks.merged import MergedTable
from lakeworks.sources.tables import read_table
from lakeworks.workspace import new_temp_path

CUSTOMER_FEED = ChangeFeed(
    keys=("customer_id",), sequence="change_id", operation="change_op"
)
CONTACT_DETAILS = ("full_name", "email", "sales_region")
MONTH_ENDS = (date(2025, 10, 31), date(2025, 11, 30), date(2025, 12, 31))


def get_current_customers(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``customer_id`` and ``columns`` for each customer that exists after all changes."""
    required_cols = dict.fromkeys(("customer_id", "change_id", "change_op", *columns))
    return CUSTOMER_FEED.current(changes_df.select(*required_cols)).select(
        "customer_id", *columns
    )


def read_customers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the raw CDC feed and apply :func:`get_current_customers`."""
    return get_current_customers(read_table(spark, data_dir, "customers_raw"), *columns)


def customers_sql(predicate: str = "true") -> str:
    """Build SQL for the customers that exist after applying the changes matching ``predicate``."""
    return f"""
SELECT DISTINCT * FROM customers_raw WHERE {predicate}
QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id) AND change_op <> 'D'
"""


CURRENT_CUSTOMERS_SQL = customers_sql()


def customer_table(spark: SparkSession, root: str) -> MergedTable:
    """Return the customer table used as the merge target for batch or streaming changes."""
    return MergedTable(spark, root, CUSTOMER_FEED.keys, CUSTOMER_FEED.deciding)


def get_customer_contacts(table: MergedTable) -> DataFrame:
    """Return customer contact details from ``table``, excluding tombstones."""
    active_df = table.read().filter(CUSTOMER_FEED.is_live)
    return active_df.select("customer_id", "change_id", "updated_at", *CONTACT_DETAILS)


def merge_customer_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_from: date = date(2025, 12, 1),
) -> DataFrame:
    """Merge the changes loaded on or after ``batch_from`` into the customer table.

    If the table does not exist, it is first initialized from the earlier changes. Returns the
    resulting customers, each with its ``merge_action``.
    """
    changes_df = read_table(spark, data_dir, "customers_raw")
    table = customer_table(spark, output or new_temp_path(spark, "customers"))
    if not table.next_version():
        table.merge(changes_df.filter(col("load_date") < batch_from))
    version = table.merge(changes_df.filter(col("load_date") >= batch_from))
    merged_df = CUSTOMER_FEED.with_merge_action(
        table.read(version - 1), table.read(version)
    )
    return merged_df.select(
        "customer_id", "change_id", "updated_at", *CONTACT_DETAILS, "merge_action"
    )


MERGE_CUSTOMER_CHANGES_SQL = f"""
SELECT customer_id, now.change_id, now.updated_at, now.full_name, now.email, now.sales_region,
    CASE WHEN was.change_id IS NULL THEN 'inserted'
        WHEN was.change_id = now.change_id THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM ({CURRENT_CUSTOMERS_SQL}) now
LEFT JOIN ({customers_sql("load_date < '2025-12-01'")}) was USING (customer_id)
"""


def customers_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    as_of_dates: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Write the customer history and return a point-in-time snapshot, by load date, for each date."""
    changes_df = read_table(spark, data_dir, "customers_raw")
    output = output or new_temp_path(spark, "customer_history")
    snapshots_df = snapshots_as_of(
        overwrite_table(CUSTOMER_FEED.history(changes_df, "load_date"), output),
        as_of_dates,
    )
    return snapshots_df.select(
        "as_of_date", "customer_id", "change_id", *CONTACT_DETAILS
    )


CUSTOMERS_AS_OF_SQL = " UNION ALL ".join(f"""
SELECT DATE '{day}' AS as_of_date, customer_id, change_id, full_name, email, sales_region
FROM ({customers_sql(f"load_date <= '{day}'")})
""" for day in MONTH_ENDS)


def latest_customer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest raw record by application timestamp, including deletes."""
    changes_df = read_table(spark, data_dir, "customers_raw").select(
        "customer_id", "change_id", "change_op", "updated_at", *CONTACT_DETAILS
    )
    return latest_per_key(changes_df, ["customer_id"], ["updated_at", "change_id"])


LATEST_CUSTOMER_RECORD_SQL = """
SELECT DISTINCT ON (customer_id)
    customer_id, change_id, change_op, updated_at, full_name, email, sales_region
FROM customers_raw ORDER BY customer_id, updated_at DESC, change_id DESC
"""
