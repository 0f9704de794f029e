"""Sales reports based on the latest version of each order, regardless of status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, desc

from lakeworks.functions.numbers import assign_tier, exact_sum, money_sum, round_measure
from lakeworks.operators.calendar import totals_by_period, with_rolling_totals
from lakeworks.operators.ranking import top_n_per_group
from lakeworks.operators.windows import running_sum
from lakeworks.plans.orders import LATEST_VERSIONS_SQL, latest_versions, with_order_date
from lakeworks.sources.tables import read_table

# The spend, in dollars, that a customer must exceed for each tier.
TIER_THRESHOLDS = {"gold": 1000, "silver": 100}
LOWEST_TIER = "bronze"

_SALES_SQL = (
    f"SELECT *, order_total::DECIMAL(24, 6) AS dollars FROM ({LATEST_VERSIONS_SQL})"
)


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_orders = read_table(spark, data_dir, "orders_raw")
    orders = with_order_date(latest_versions(raw_orders, through="order_ts"))
    return orders.select("order_id", "customer_id", "order_date", "order_total")


def customer_spend_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's total spend and assign a spend tier."""
    return (
        _read_sales(spark, data_dir)
        .dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(money_sum(col("order_total")).alias("spend"))
        .withColumn("tier", assign_tier(col("spend"), TIER_THRESHOLDS, LOWEST_TIER))
    )


CUSTOMER_SPEND_TIERS_SQL = f"""
SELECT customer_id, round(sum(dollars), 2)::DOUBLE AS spend,
    CASE WHEN spend > 1000 THEN 'gold' WHEN spend > 100 THEN 'silver' ELSE 'bronze' END AS tier
FROM ({_SALES_SQL}) WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def order_totals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and amounts by day, month and year."""
    return totals_by_period(
        _read_sales(spark, data_dir), "order_date", "order_total"
    ).select(
        "period_unit",
        "period_start",
        col("row_count").alias("order_count"),
        round_measure(col("total"), 2).alias("total_amount"),
    )


ORDER_TOTALS_BY_PERIOD_SQL = f"""
SELECT period_unit, date_trunc(period_unit, order_date)::DATE AS period_start,
    count(*) AS order_count, round(sum(dollars), 2)::DOUBLE AS total_amount
FROM (SELECT *, unnest(['day', 'month', 'year']) AS period_unit FROM ({_SALES_SQL})) GROUP BY 1, 2
"""


def top_products_per_region(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return each region's top products by revenue, using dense ranking so ties leave no gaps."""
    revenues = (
        latest_versions(read_table(spark, data_dir, "orders_raw"), through="product")
        .dropna(subset=["sales_region", "product", "order_total"])
        .groupBy("sales_region", "product")
        .agg(money_sum(col("order_total")).alias("revenue"))
    )
    by_revenue = [desc("revenue")]
    return top_n_per_group(
        revenues,
        ["sales_region"],
        by_revenue,
        places,
        "revenue_rank",
        method="dense_rank",
    )


TOP_PRODUCTS_PER_REGION_SQL = f"""
SELECT sales_region, product, round(sum(dollars), 2)::DOUBLE AS revenue,
    dense_rank() OVER (PARTITION BY sales_region ORDER BY revenue DESC) AS revenue_rank
FROM ({_SALES_SQL}) WHERE sales_region IS NOT NULL AND product IS NOT NULL AND dollars IS NOT NULL
GROUP BY 1, 2 QUALIFY revenue_rank <= 3
"""


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales with a running total and a moving average over seven days with sales.

    The unpartitioned windows process only one row per day.
    """
    date_window = Window.orderBy("order_date")
    return (
        _read_sales(spark, data_dir)
        .dropna(subset=["order_date", "order_total"])
        .groupBy("order_date")
        .agg(money_sum(col("order_total")).alias("amount"))
        .withColumn("running_total", exact_sum(col("amount"), date_window))
        .withColumn("moving_avg_7d", avg("amount").over(date_window.rowsBetween(-6, 0)))
    )


DAILY_SALES_TREND_SQL = f"""
SELECT order_date, round(sum(dollars), 2)::DOUBLE AS amount,
    sum(amount) OVER (ORDER BY order_date) AS running_total,
    avg(amount) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS moving_avg_7d
FROM ({_SALES_SQL}) WHERE order_date IS NOT NULL AND dollars IS NOT NULL GROUP BY order_date
"""


def order_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order with company-wide cumulative sales through the end of that day."""
    orders = with_rolling_totals(
        _read_sales(spark, data_dir), [], "order_date", "order_total"
    )
    running_total = round_measure(col("span_total"), 2).alias("running_total")
    return orders.select("order_id", "order_date", "order_total", running_total)


ORDER_RUNNING_TOTAL_SQL = f"""
SELECT order_id, order_date, order_total,
    round(sum(dollars) OVER (ORDER BY order_date), 2)::DOUBLE AS running_total
FROM ({_SALES_SQL}) WHERE order_date IS NOT NULL
"""


def customer_trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order with its customer's rolling seven-day order count and spend.

    The window ends on the order date, inclusive.
    """
    versions = with_order_date(read_table(spark, data_dir, "orders_raw"))
    orders = with_rolling_totals(
        _read_sales(spark, data_dir),
        ["customer_id"],
        "order_date",
        "order_total",
        7,
        versions,
    )
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        col("span_rows").alias("orders_7d"),
        round_measure(col("span_total"), 2).alias("spend_7d"),
    )


CUSTOMER_TRAILING_SPEND_SQL = f"""
SELECT order_id, customer_id, order_date, count(*) OVER week AS orders_7d,
    round(sum(dollars) OVER week, 2)::DOUBLE AS spend_7d
FROM ({_SALES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW week AS (PARTITION BY customer_id ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING)
"""


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated order with its customer's cumulative spend, including that order."""
    required_columns = ["customer_id", "order_date"]
    versions = with_order_date(read_table(spark, data_dir, "orders_raw")).dropna(
        subset=required_columns
    )
    orders = _read_sales(spark, data_dir).dropna(subset=required_columns)
    running_totals = running_sum(
        orders,
        ["customer_id"],
        ["order_date", "order_id"],
        "order_total",
        "spend",
        versions,
    )
    return running_totals.withColumn("spend", round_measure(col("spend"), 2))


CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT order_id, customer_id, order_date, order_total,
    round(sum(dollars) OVER (PARTITION BY customer_id ORDER BY order_date, order_id), 2)::DOUBLE
        AS spend
FROM ({_SALES_SQL}) WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
"""
