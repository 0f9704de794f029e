"""Reproducible splits into training, validation and test sets."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakeworks.sinks.tables import build_overwrite_writer, write_table
from lakeworks.sources.files import read_table_or_empty

DEFAULT_SPLIT_RATIOS = {"train": 0.8, "validation": 0.1, "test": 0.1}
_HASH_RANGE = 2**40


def split_name(keys: Sequence[str], ratios: Mapping[str, float], seed: int) -> Column:
    """Assign each row to a split deterministically by hashing the seed and key columns.

    Duplicate records therefore never leak across splits, and assignments stay stable when other
    rows are added or removed.
    """
    if not math.isclose(sum(ratios.values()), 1):
        raise ValueError(f"the shares must add up to 1: {ratios}")
    # xxhash64 skips nulls, so also hash a null indicator for each key.
    key_hash = xxhash64(lit(seed), *keys, *map(isnull, keys))
    hash_fraction = pmod(key_hash, lit(_HASH_RANGE)) / _HASH_RANGE
    *split_bounds, (last_split, _) = zip(ratios, accumulate(ratios.values()))
    return coalesce(
        *[when(hash_fraction < bound, name) for name, bound in split_bounds],
        lit(last_split),
    )


def write_splits(
    df: DataFrame,
    keys: Sequence[str],
    root: str,
    source: str,
    ratios: Mapping[str, float] = DEFAULT_SPLIT_RATIOS,
    seed: int = 42,
) -> DataFrame:
    """Write the data to ``rows``, partitioned by split, and the split metadata to ``lineage``."""
    assigned_df = df.withColumn("split_name", split_name(keys, ratios, seed))
    build_overwrite_writer(assigned_df, f"{root}/rows", ["split_name"]).save(
        format="parquet"
    )
    stored_df = read_table_or_empty(df.sparkSession, f"{root}/rows", assigned_df.schema)
    counts = [count_if(col("split_name") == name).alias(name) for name in ratios]
    lineage_df = stored_df.agg(struct(*counts).alias("row_counts")).select(
        lit(source).alias("source"),
        lit(seed).alias("seed"),
        lit(list(keys)).alias("split_by"),
        struct(*[lit(ratio).alias(name) for name, ratio in ratios.items()]).alias(
            "shares"
        ),
        "row_counts",
    )
    write_table(lineage_df, f"{root}/lineage", file_format="json")
    return stored_df
