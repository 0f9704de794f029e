"""Per-group and global ranking operators."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    dense_rank,
    lag,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from lakeworks.operators.columns import column
from lakeworks.operators.segments import SEGMENT_COL, Segments

_RANK_FUNCTIONS = {"row_number": row_number, "rank": F.rank, "dense_rank": dense_rank}


def top_n_rows(
    df: DataFrame, order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the global top ``n`` rows, numbered from 1. Each task keeps only its own top ``n``."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(
        rank_col, row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str,
    method: Literal["row_number", "rank", "dense_rank"] = "row_number",
) -> DataFrame:
    """Return the rows ranked at most ``n`` in each group. ``method`` controls how ties rank.

    Spark also applies the limit before the shuffle, so hot groups are pruned on the map side.
    """
    rank = _RANK_FUNCTIONS[method]().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
    return top_df.withColumn(rank_col, F.col(rank_col).cast("bigint"))


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add the row number, rank and dense rank within each group, by ascending ``order``.

    Values 1, 5, 5, 9 get ``row_no`` 1, 2, 3, 4 (ties broken by ``tiebreak_cols``),
    ``rank_with_gaps`` 1, 2, 2, 4 and ``rank_no_gaps`` 1, 2, 2, 3. Hot groups and large sets of
    tied rows are split across several tasks.
    """
    segments = Segments(df, keys, [*order, *tiebreak_cols])
    sort_key = struct(*[column(col).alias(f"_{i}") for i, col in enumerate(order)])
    is_new_rank = ~sort_key.eqNullSafe(lag(sort_key).over(segments.within))
    local_ranks = segments.rows.withColumns(
        {"_place": row_number().over(segments.within), "_opens": is_new_rank}
    ).withColumns(
        {
            "_rank": F.max(when(F.col("_opens"), F.col("_place"))).over(
                segments.so_far
            ),
            "_ties": count_if("_opens").over(segments.so_far),
        }
    )
    ranked_df = _with_rank_offsets(segments, local_ranks, sort_key)
    row_offset, dense_rank_offset = (
        coalesce(name, lit(0)) for name in ("_rows_ahead", "_ties_ahead")
    )
    continued_rank = when(F.col("_ties") == 1, F.col("_continued_rank"))
    return ranked_df.select(
        *map(column, df.columns),
        (row_offset + F.col("_place")).alias("row_no"),
        coalesce(continued_rank, row_offset + F.col("_rank")).alias("rank_with_gaps"),
        (dense_rank_offset + F.col("_ties")).alias("rank_no_gaps"),
    )


def _with_rank_offsets(
    segments: Segments, df: DataFrame, sort_key: Column
) -> DataFrame:
    """Add each segment's row and dense rank offsets, and the rank of any tie crossing into it."""
    value_counts = segments.cut_rows.groupBy(
        *segments.keys, SEGMENT_COL, sort_key.alias("_value")
    ).agg(count("*").alias("_size"))
    summary_df = value_counts.groupBy(*segments.keys, SEGMENT_COL).agg(
        F.sum("_size").alias("_rows"),
        count("*").alias("_values"),
        F.min("_value").alias("_lowest"),
        F.max("_value").alias("_highest"),
        max_by("_size", "_value").alias("_last_size"),
    )
    summary_df = summary_df.withColumns(
        {
            "_continues": F.col("_lowest").eqNullSafe(
                lag("_highest").over(segments.across)
            ),
            "_ahead": coalesce(F.sum("_rows").over(segments.earlier), lit(0)),
        }
    )
    continues_tie = F.col("_continues").cast("int")
    num_new_ranks = F.col("_values") - continues_tie
    last_rank = when(
        num_new_ranks > 0, F.col("_ahead") + F.col("_rows") - F.col("_last_size") + 1
    )
    previous_rank = F.max(last_rank).over(segments.earlier)
    return segments.attach(
        df,
        summary_df,
        _rows_ahead=F.col("_ahead"),
        _ties_ahead=F.sum(num_new_ranks).over(segments.earlier) - continues_tie,
        _continued_rank=when(F.col("_continues"), previous_rank),
    )
