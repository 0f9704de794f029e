"""Fulfilment queries that join ``orders`` to their shipments in ``lineitem``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lakeworks.functions.numbers import nan_to_null
from lakeworks.sinks.catalog import write_bucketed
from lakeworks.sources.tables import read_table
from lakeworks.workspace import new_temp_path, unique_name


def _filter_orders_by_shipment(
    spark: SparkSession, data_dir: str, how: str
) -> DataFrame:
    """Semi- or anti-join orders to shipments, deduplicating shipment keys before the shuffle."""
    shipped_keys = (
        read_table(spark, data_dir, "lineitem").select("l_orderkey").distinct()
    )
    orders = read_table(spark, data_dir, "orders").drop("o_orderpriority")
    return orders.join(shipped_keys, col("o_orderkey") == col("l_orderkey"), how)


def shipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with at least one shipment."""
    return _filter_orders_by_shipment(spark, data_dir, "left_semi")


SHIPPED_ORDERS_SQL = """
SELECT * EXCLUDE (o_orderpriority) FROM orders SEMI JOIN lineitem ON o_orderkey = l_orderkey
"""


def unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with no shipments."""
    return _filter_orders_by_shipment(spark, data_dir, "left_anti")


UNSHIPPED_ORDERS_SQL = """
SELECT * EXCLUDE (o_orderpriority) FROM orders ANTI JOIN lineitem ON o_orderkey = l_orderkey
"""


def join_bucketed_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Bucket orders and line items by order key, then compute order totals without a shuffle.

    ``num_buckets`` defaults to ``spark.sql.shuffle.partitions``.
    """
    output = output or new_temp_path(spark, "bucketed_orders")
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def create_bucketed_table(table_name: str, bucket_key: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name)
        return write_bucketed(
            df,
            unique_name(table_name),
            f"{output}/{table_name}",
            bucket_key,
            num_buckets,
        )

    totals = (
        create_bucketed_table("lineitem", "l_orderkey")
        .groupBy(col("l_orderkey").alias("o_orderkey"))
        .agg(
            count("*").alias("line_count"),
            F.sum(nan_to_null(col("l_extendedprice"))).alias("total_price"),
        )
    )
    orders = create_bucketed_table("orders", "o_orderkey").select(
        "o_orderkey", "o_custkey"
    )
    return orders.join(totals.hint("merge"), "o_orderkey")


JOIN_BUCKETED_ORDERS_SQL = """
SELECT o_orderkey, o_custkey, count(*) AS line_count,
    sum(nullif(l_extendedprice, 'NaN')) AS total_price
FROM orders JOIN lineitem ON o_orderkey = l_orderkey GROUP BY ALL
"""
