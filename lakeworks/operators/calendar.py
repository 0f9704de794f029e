"""Aggregate totals by calendar period and over rolling date windows.

Rows are pre-aggregated to daily totals, so downstream steps, including window functions, process
at most one row per key and calendar day regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    inline,
    lit,
    struct,
    trunc,
    unix_date,
)

from lakeworks.functions.numbers import exact_sum
from lakeworks.operators.joins import salted_join


def daily_totals(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Compute ``row_count`` and the exact ``total`` of ``value_col`` per key and date."""
    return df.groupBy(*keys, date_col).agg(
        count("*").alias("row_count"), exact_sum(col(value_col)).alias("total")
    )


def totals_by_period(
    df: DataFrame,
    date_col: str,
    value_col: str,
    units: Sequence[str] = ("day", "month", "year"),
) -> DataFrame:
    """Compute ``row_count`` and ``total`` per ``period_unit`` and ``period_start`` in one pass.

    Supported units are day, week, month, quarter and year. Null dates form one group per unit.
    """
    periods = [
        struct(
            lit(unit).alias("period_unit"),
            (col(date_col) if unit == "day" else trunc(date_col, unit)).alias(
                "period_start"
            ),
        )
        for unit in units
    ]
    return (
        daily_totals(df, [], date_col, value_col)
        .select(inline(array(*periods)), "row_count", "total")
        .groupBy("period_unit", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            exact_sum(col("total")).alias("total"),
        )
    )


def with_rolling_totals(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    window_days: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a rolling count (``span_rows``) and sum (``span_total``) per key over ``window_days``.

    The window ends on the row's date, inclusive, so rows with the same key and date share totals.
    If ``window_days`` is ``None``, totals are cumulative. Rows with a null key or date are dropped.
    """
    frame_start = Window.unboundedPreceding if window_days is None else 1 - window_days
    window = (
        Window.partitionBy(*keys)
        .orderBy(unix_date(date_col))
        .rangeBetween(frame_start, 0)
    )
    rolling_df = (
        daily_totals(df, keys, date_col, value_col)
        .dropna(subset=[date_col])
        .select(
            *keys,
            date_col,
            F.sum("row_count").over(window).alias("span_rows"),
            exact_sum(col("total"), window).alias("span_total"),
        )
    )
    if keys:
        return salted_join(df, rolling_df, [*keys, date_col], sample_from=sample_from)
    # Without keys there is only one row per date, so the totals are small enough to broadcast.
    return df.join(broadcast(rolling_df), date_col).select(
        *df.columns, "span_rows", "span_total"
    )
