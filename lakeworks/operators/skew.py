"""Hot key detection and split planning for skewed data.

A table is logically divided into equal-sized *splits*, several per shuffle partition. A key is hot
if it fills more than one split. Hot keys are detected from a sample sized by the split count rather
than the table size, so anything collected or broadcast here has at most about ``MAX_SPLITS``
entries. The sample affects only partitioning, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, count, inline, struct, when

from lakeworks.operators.columns import column
from lakeworks.operators.sizes import MAX_BROADCAST_BYTES, estimate_row_bytes

SPLITS_PER_PARTITION = 8
ROWS_PER_SPLIT = 1_000_000
MAX_SPLITS = 250_000
SAMPLES_PER_SPLIT = 32

NUM_SPLITS_COL = "_pieces"


def sample_for_split_planning(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SPLIT`` random rows per split.

    Oversized rows are excluded so that one row per split fits within the broadcast limit.
    """
    row_count = df.count()
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_splits = min(
        max(shuffle_partitions * SPLITS_PER_PARTITION, row_count // ROWS_PER_SPLIT),
        MAX_SPLITS,
    )
    sample_df = df.sample(
        fraction=min(1.0, num_splits * SAMPLES_PER_SPLIT / max(row_count, 1)), seed=0
    )
    return sample_df.filter(estimate_row_bytes(df) <= MAX_BROADCAST_BYTES // num_splits)


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot keys, including null keys, with their split counts in ``NUM_SPLITS_COL``.

    Returns ``None`` if there are no hot keys.
    """
    hot_keys = (
        sample_for_split_planning(df.select(*keys))
        .groupBy(*keys)
        .agg(ceil(count("*") / SAMPLES_PER_SPLIT).cast("int").alias(NUM_SPLITS_COL))
        .filter(col(NUM_SPLITS_COL) > 1)
    )
    arrow_table = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(arrow_table, hot_keys.schema)
        if arrow_table.num_rows
        else None
    )


def find_frequent_values(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null ``key`` values in at least ``min_share`` of all rows, with ``share``.

    The first pass finds candidates with a fixed-size sketch and the second counts them exactly, so
    the long tail of rare values is never shuffled.
    """
    candidates = df.stat.freqItems([key], support=min_share / 2).first()[0]
    candidate_expr = when(
        column(key).isin([v for v in candidates if v is not None]), column(key)
    )
    counts = df.groupBy(candidate_expr.alias(key)).count()
    return (
        counts.agg(
            collect_list(struct(key, "count")).alias("all"), F.sum("count").alias("n")
        )
        .select(inline("all"), "n")
        .select(key, (col("count") / col("n")).alias("share"))
        .filter(column(key).isNotNull() & (col("share") >= min_share))
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a freshly read table across all cores if it has too few files to use them.

    Use before expensive per-row work. A scan that is already parallel enough is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df.rdd.getNumPartitions() <= num_cores and 2 * len(df.inputFiles()) <= num_cores
    )
    return df.repartition(num_cores) if is_small else df
