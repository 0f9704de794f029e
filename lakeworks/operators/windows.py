"""Skew-resistant window functions that distribute hot keys across tasks.

Each returns the same result as the equivalent standard window function. ``order`` is ascending
with nulls first and must be unique within a key. With no keys, the whole table is one window
partition. For ``sample_from``, see :class:`lakeworks.operators.segments.Segments`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lag,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from lakeworks.functions.numbers import exact_add, exact_sum
from lakeworks.operators.segments import SEGMENT_COL, Segments

Order = Sequence[str | Column]


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous`` (lag) and ``next`` (lead) structs with ``columns`` of the adjacent rows.

    Each is null when the key has no such row. An unused struct adds no execution cost.
    """
    segments = Segments(df, keys, order, sample_from)
    values = struct(*columns)
    boundaries_df = segments.summarize(
        min_by(values, segments.position).alias("head"),
        max_by(values, segments.position).alias("tail"),
    )
    windowed_df = segments.rows.withColumns(
        {
            "previous": lag(values).over(segments.within),
            "next": lead(values).over(segments.within),
        }
    )
    joined_df = segments.attach(
        windowed_df,
        boundaries_df,
        _before=lag("tail").over(segments.across),
        _after=lead("head").over(segments.across),
    )
    return joined_df.withColumns(
        {
            "previous": coalesce("previous", "_before"),
            "next": coalesce("next", "_after"),
        }
    ).drop("_before", "_after")


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str,
    ties: Order = (),
) -> DataFrame:
    """Add the last non-null value of ``value_col`` up to and including the current row.

    ``ties`` lists tiebreakers for the few rows with equal ``order`` values. These may be wide
    columns, as they are not stored in the segment boundaries.
    """
    segments = Segments(df, keys, order)
    running_window = segments.so_far.orderBy(*segments.order, *ties)
    non_null_position = when(
        col(value_col).isNotNull(), struct(segments.position, *ties)
    )
    last_values_df = segments.summarize(
        max_by(value_col, non_null_position).alias("tail")
    )
    windowed_df = segments.rows.withColumn(
        output_col, last(value_col, ignorenulls=True).over(running_window)
    )
    prior_value = last("tail", ignorenulls=True).over(segments.earlier)
    joined_df = segments.attach(windowed_df, last_values_df, _carried=prior_value)
    return joined_df.withColumn(output_col, coalesce(output_col, "_carried")).drop(
        "_carried"
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the exact cumulative sum of ``value_col``, which is null until the first non-null value."""
    segments = Segments(df, keys, order, sample_from)
    totals_df = segments.summarize(exact_sum(col(value_col)).alias("total"))
    windowed_df = segments.rows.withColumn(
        output_col, exact_sum(col(value_col), segments.so_far)
    )
    joined_df = segments.attach(
        windowed_df, totals_df, _carried=exact_sum(col("total"), segments.earlier)
    )
    combined_sum = exact_add(col(output_col), col("_carried"))
    return joined_df.withColumn(
        output_col, coalesce(combined_sum, output_col, "_carried")
    ).drop("_carried")


def moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value_col: str,
    output_col: str,
    window_size: int = 7,
) -> DataFrame:
    """Add the trailing mean of ``value_col`` over up to ``window_size`` rows, current row included."""
    segments = Segments(df, keys, order)
    window = segments.within.rowsBetween(1 - window_size, Window.currentRow)
    return (
        segments.with_lead_in(window_size - 1, "_is_copy")
        .withColumn(output_col, avg(value_col).over(window))
        .filter(~col("_is_copy"))
        .drop("_is_copy", SEGMENT_COL)
    )
