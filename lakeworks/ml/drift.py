"""Measure feature drift with the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, ln, when

# Pseudocount added to every bin so that an empty bin does not make the PSI infinite.
SMOOTHING = 0.5


def count_by_bin(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bin_edges: Sequence[float],
    is_baseline: Column,
) -> DataFrame:
    """Count ``base`` and ``current`` rows per key and ``bin``. Bins include their lower edge."""
    bin_index = sum(
        ((col(value_col) >= edge).cast("int") for edge in bin_edges), start=lit(0)
    )
    return (
        df.dropna(subset=[value_col])
        .filter(is_baseline.isNotNull())
        .groupBy(*keys, bin_index.alias("bin"))
        .agg(
            count_if(is_baseline).alias("base"), count_if(~is_baseline).alias("current")
        )
    )


def compute_psi(counts_df: DataFrame, keys: Sequence[str], bins: int) -> DataFrame:
    """Compute ``base_count``, ``current_count`` and ``psi`` per key from bin counts.

    PSI is 0 for identical distributions, increases with drift, and is null if either period is empty.
    """

    def compute_proportion(period_col: str, bin_index: int) -> Column:
        count = F.sum(when(col("bin") == bin_index, col(period_col)).otherwise(0))
        return (count + SMOOTHING) / (F.sum(period_col) + SMOOTHING * bins)

    proportions = [
        (compute_proportion("base", i), compute_proportion("current", i))
        for i in range(bins)
    ]
    psi = sum(
        (current - baseline) * ln(current / baseline)
        for baseline, current in proportions
    )
    return counts_df.groupBy(*keys).agg(
        F.sum("base").alias("base_count"),
        F.sum("current").alias("current_count"),
        when((F.sum("base") > 0) & (F.sum("current") > 0), psi).alias("psi"),
    )
