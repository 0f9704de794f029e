"""Schemas and readers for the raw tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeworks.operators.columns import require_columns
from lakeworks.workspace import unique_name

_ENERGY_FEATURES = (
    "row_id bigint, rated_power_kw double, avg_load_pct double, runtime_hours double, "
    "asset_age_years int"
)

SCHEMAS = {
    "access_grants": "principal string, grant_kind string, grant_value string",
    "access_log": (
        "event_id bigint, user_id bigint, event_ts timestamp_ntz, principal string, "
        "event_name string, dataset string, outcome string, run_id bigint"
    ),
    "api_responses": (
        "feed string, page_no int, attempt int, page_cursor string, http_status int, "
        "retry_after_s int, payload string"
    ),
    "assets": (
        "asset_id string, facility string, asset_type string, commissioned_year int, "
        "rated_power_kw double"
    ),
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "customers_raw": (
        "change_id bigint, customer_id bigint, change_op string, updated_at timestamp_ntz, "
        "full_name string, email string, ssn string, sales_region string, notes string, "
        "load_date date"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "energy_test_features": _ENERGY_FEATURES,
    "energy_train": f"{_ENERGY_FEATURES}, energy_cost_usd double",
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "maintenance_logs_raw": (
        "log_id string, asset_id string, event_ts string, status string, labor_hours string, "
        "cost_usd string, technician string"
    ),
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "orders_raw": (
        "order_id bigint, customer_id bigint, order_total double, order_ts string, "
        "updated_at timestamp_ntz, email string, status string, sales_region string, "
        "product string, load_date date"
    ),
    "power_readings": (
        "reading_id bigint, asset_id string, reading_ts timestamp_ntz, power_kw double, "
        "temp_c double"
    ),
    "sensor_messages": (
        "message_id bigint, partition_key string, arrived_at timestamp_ntz, payload string"
    ),
    "work_order_payloads": "payload_id bigint, fetched_at timestamp_ntz, payload string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def table_schema(name: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(SCHEMAS[name])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_checked_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table, failing on missing columns instead of filling them with nulls."""
    require_columns(
        spark.read.parquet(table_path(data_dir, name)), table_schema(name).names, name
    )
    return read_table(spark, data_dir, name)


def query_tables(
    sql: str, tables: Mapping[str, DataFrame], **parameters: object
) -> DataFrame:
    """Run a SQL query over named DataFrames, binding ``:name`` placeholders to ``parameters``.

    Table names are scoped to this query, so the session's tables and views are unaffected.
    """
    spark = next(iter(tables.values())).sparkSession
    temp_views = {name: unique_name("table") for name in tables}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {view})" for name, view in temp_views.items()
    )
    query = sql.strip().removesuffix(";")
    try:
        for name, df in tables.items():
            # Dropping a view uncaches its plan, so add a no-op filter to keep the caller's cache.
            df.filter("true").createTempView(temp_views[name])
        return spark.sql(f"WITH {ctes} ({query}\n)", args=parameters)
    finally:
        for view in temp_views.values():
            spark.catalog.dropTempView(view)
