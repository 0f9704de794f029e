"""Deduplication operators that keep one complete row per key."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    max_by,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from lakeworks.operators.columns import column
from lakeworks.operators.sizes import has_fixed_width

# Sorting takes about 100 bytes per narrow numeric row, so this is roughly 200 MB per task.
ROWS_PER_SORT = 2_000_000

# A key is hot if it is sampled at least HOT_SAMPLES times, which takes about 100,000 duplicates.
SAMPLED_SHARE = 0.001
HOT_SAMPLES = 100
MAX_HOT_KEYS = 1_000


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column] = (),
    keep: Literal["first", "last"] = "last",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first or last row per key in ascending ``order``. Null keys compare equal.

    Nulls sort first. Ties are broken by the remaining columns in schema order, so the result is
    independent of input row order. ``count_as`` names a column with the input row count per key.

    Uses an aggregation rather than a window: partial aggregation shuffles one candidate per key
    from each task, so a key with millions of duplicates does not cause skew.
    """
    order_exprs = {
        f"_order_{i}": col for i, col in enumerate(order) if isinstance(col, Column)
    }
    order_cols = [
        col if isinstance(col, str) else f"_order_{i}" for i, col in enumerate(order)
    ]
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    agg_fn = {"first": F.min, "last": F.max}[keep]
    deduped_df = (
        df.withColumns(order_exprs)
        .groupBy(*map(column, keys))
        .agg(
            agg_fn(struct(*map(column, order_cols + other_cols))).alias("_row"),
            count("*").alias("_n"),
        )
    )
    output_cols = [
        column(name) if name in keys else F.col("_row")[name].alias(name)
        for name in df.columns
    ]
    return deduped_df.select(
        *output_cols, *([F.col("_n").alias(count_as)] if count_as else [])
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Keep the row with the greatest ``order`` per key. Nulls sort below all other values."""
    return dedupe_by_key(df, keys, order, keep="last")


def dedupe_by_sequence(
    df: DataFrame,
    keys: Sequence[str],
    sequence: str,
    keep: Literal["first", "last"] = "last",
    count_as: str | None = None,
    rare_copies: bool = False,
) -> DataFrame:
    """Deduplicate like :func:`dedupe_by_key`, ordering by a ``sequence`` column.

    ``sequence`` must be non-null and may tie only between exact duplicates. Each column can then
    be aggregated independently, which avoids a sort for rows of numeric and temporal types.

    Set ``rare_copies`` for a stored table with mostly unique keys, where partial aggregation would
    buffer every row of each scan task and remove almost none. Only hot keys are then aggregated.
    The remaining rows are shuffled directly and sorted in tasks of bounded size.
    """
    agg_fn = {"first": min_by, "last": max_by}[keep]
    agg_exprs = {
        name: agg_fn(column(name), sequence) for name in df.columns if name not in keys
    }
    agg_exprs["_n"] = count("*")
    if rare_copies:
        deduped_df = _dedupe_sparse_duplicates(df, keys, sequence, agg_exprs)
    else:
        deduped_df = _dedupe_by_aggregation(df, keys, agg_exprs)
    count_cols = [F.col("_n").alias(count_as)] if count_as else []
    return deduped_df.select(*map(column, df.columns), *count_cols)


def _dedupe_sparse_duplicates(
    df: DataFrame, keys: Sequence[str], sequence: str, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    key_hash = xxhash64(*map(column, keys))
    hot_hashes, non_hot_count = _estimate_key_distribution(df, key_hash)
    if len(hot_hashes) >= MAX_HOT_KEYS:
        return _dedupe_by_aggregation(df, keys, agg_exprs)
    is_hot = key_hash.isin(hot_hashes)
    num_tasks = math.ceil(non_hot_count / ROWS_PER_SORT)
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Omitting the partition count lets Spark coalesce small partitions.
    repartition_args = [num_tasks] if num_tasks > shuffle_partitions else []
    non_hot_df = df.filter(~is_hot).repartition(*repartition_args, *map(column, keys))

    # Sort by fixed-width keys first because they compare faster than strings.
    sort_keys = sorted(
        keys, key=lambda name: not has_fixed_width(df.schema[name].dataType)
    )
    window = Window.partitionBy(*map(column, sort_keys)).orderBy(sequence)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_cols = [expr.over(full_window).alias(name) for name, expr in agg_exprs.items()]
    ranked_df = non_hot_df.select(
        *map(column, keys), *agg_cols, row_number().over(window).alias("_place")
    )
    deduped_df = ranked_df.filter("_place = 1").drop("_place")
    if not hot_hashes:
        return deduped_df
    return deduped_df.unionByName(
        _dedupe_by_aggregation(df.filter(is_hot), keys, agg_exprs)
    )


def _dedupe_by_aggregation(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, Column]
) -> DataFrame:
    agg_cols = [expr.alias(name) for name, expr in agg_exprs.items()]
    return df.groupBy(*map(column, keys)).agg(*agg_cols)


def _estimate_key_distribution(
    df: DataFrame, key_hash: Column
) -> tuple[list[int], float]:
    """Return the hashes of the hottest keys and the estimated row count of the non-hot keys.

    Both come from a single sample of the key columns, which affects only partitioning.
    """
    sample_counts = (
        df.sample(fraction=SAMPLED_SHARE, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    hot_hash = when(F.col("count") >= HOT_SAMPLES, F.col("hash"))
    sizes_df = sample_counts.groupBy(hot_hash).agg(F.sum("count").alias("size"))
    size_by_hash = dict(sizes_df.orderBy(desc("size")).take(MAX_HOT_KEYS + 1))
    non_hot_count = size_by_hash.pop(None, 0) / SAMPLED_SHARE
    return list(size_by_hash), non_hot_count
