"""Cross-table data-quality checks.

Rows are always pre-aggregated by key before the shuffle, so hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    some,
    struct,
    when,
)

from lakeworks.functions.numbers import money_sum
from lakeworks.operators.columns import (
    union_batches,
    replace_nans_with_nulls,
    require_columns,
)

# Floats match if they differ by at most ABSOLUTE_TOLERANCE + RELATIVE_TOLERANCE * abs(expected).
ABSOLUTE_TOLERANCE = 0.02
RELATIVE_TOLERANCE = 0.00001

# Prevents rounding error from failing a difference that is exactly at the tolerance.
_FLOAT_EPSILON = 1e-10


def count_orphans(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a one-row count of child rows and keys with no parent. Null keys are skipped."""
    child_counts = (
        child.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("_rows"))
    )
    parent_keys = parent.select(*keys).distinct().withColumn("_known", lit(True))
    is_orphan = col("_known").isNull()
    return child_counts.join(parent_keys, list(keys), "left").agg(
        coalesce(F.sum("_rows"), lit(0)).alias("checked_rows"),
        coalesce(F.sum(when(is_orphan, col("_rows"))), lit(0)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        (count_if(is_orphan) == 0).alias("passed"),
    )


def measure_agreement(
    df: DataFrame,
    reference: DataFrame,
    keys: Sequence[str],
    value_col: str,
    by: Sequence[str],
) -> DataFrame:
    """Compute the match rate of ``value_col`` against ``reference``, which has one row per key.

    Only rows whose key has a non-null reference value are checked; a null in ``df`` is a mismatch.
    ``by`` can include key columns and ``value_col``, which groups by the reference value. Returns
    ``checked_count``, ``matching_count`` and the match rate as ``agreement``.
    """
    actual = df.select(*keys, value_col, lit(False).alias("_is_true"))
    expected = reference.select(*keys, value_col, lit(True).alias("_is_true")).dropna()
    is_reference = col("_is_true")
    per_key = (
        actual.unionByName(expected)
        .groupBy(*keys, value_col)
        .agg(
            count_if(~is_reference).alias("_rows"), some(is_reference).alias("_is_true")
        )
        .groupBy(*keys)
        .agg(
            F.max(when(is_reference, col(value_col))).alias(value_col),
            F.sum("_rows").alias("_checked"),
            F.sum(when(is_reference, col("_rows"))).alias("_matching"),
        )
    )
    return (
        per_key.filter(col(value_col).isNotNull() & (col("_checked") > 0))
        .groupBy(*by)
        .agg(
            F.sum("_checked").alias("checked_count"),
            F.sum("_matching").alias("matching_count"),
        )
        .withColumn("agreement", col("matching_count") / col("checked_count"))
    )


def compute_control_totals(
    tables: Mapping[str, DataFrame], by: Sequence[str], amount_col: str
) -> DataFrame:
    """Compute each table's ``<name>_rows`` and ``<name>_total`` per group; 0 if it has no rows."""
    totals = union_batches(
        table.groupBy(*by).agg(
            count("*").alias(f"{name}_rows"),
            money_sum(col(amount_col)).alias(f"{name}_total"),
        )
        for name, table in tables.items()
    )
    metric_cols = [
        f"{name}_{metric}" for metric in ("rows", "total") for name in tables
    ]
    return totals.groupBy(*by).agg(
        *[coalesce(F.max(c), lit(0)).alias(c) for c in metric_cols]
    )


def reconcile(
    source: DataFrame,
    expected: DataFrame,
    target: DataFrame,
    by: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Reconcile a load's row counts and control totals.

    ``expected`` is the source without the rows the load is meant to drop. A group is ``balanced``
    if the target's row count and total both match the expected values.
    """
    totals = compute_control_totals(
        {"source": source, "expected": expected, "target": target}, by, amount_col
    )
    counts_match = col("target_rows") == col("expected_rows")
    totals_match = col("target_total") == col("expected_total")
    return totals.withColumn("balanced", counts_match & totals_match)


def compare_tables(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    float_columns: Sequence[str] = (),
    tolerance: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Count missing rows, extra rows and per-column mismatches between two tables.

    Rows are matched by key, and both keys and values use null-safe equality. Keys should be unique:
    duplicates cannot be matched and count as missing or extra rows. Extra columns are ignored, and
    a missing column raises ``MissingColumnsError``.
    """
    require_columns(actual, expected.columns, "the delivered table")

    def pack_as_struct(df: DataFrame, side: str) -> DataFrame:
        return replace_nans_with_nulls(df).select(
            *keys, struct(*expected.columns).alias(side)
        )

    in_both_tables = col("got").isNotNull() & col("wanted").isNotNull()

    def is_mismatch(name: str) -> Column:
        actual_value = col("got")[name]
        expected_value = col("wanted")[name]
        is_equal = actual_value.eqNullSafe(expected_value)
        if name in float_columns:
            excess = (
                F.abs(actual_value - expected_value)
                - tolerance
                - RELATIVE_TOLERANCE * F.abs(expected_value)
            )
            is_equal = is_equal | (excess < _FLOAT_EPSILON).eqNullSafe(True)
        return in_both_tables & ~is_equal

    def count_unmatched(count_col: str) -> Column:
        return coalesce(F.sum(col(count_col) - in_both_tables.cast("int")), lit(0))

    combined = union_batches(
        [pack_as_struct(actual, "got"), pack_as_struct(expected, "wanted")]
    )
    paired = combined.groupBy(*keys).agg(
        *[F.max(side).alias(side) for side in ("got", "wanted")],
        *[count(side).alias(f"{side}_rows") for side in ("got", "wanted")],
    )
    counts = paired.agg(
        count_unmatched("wanted_rows").alias("missing_rows"),
        count_unmatched("got_rows").alias("extra_rows"),
        *[
            count_if(is_mismatch(name)).alias(name)
            for name in expected.columns
            if name not in keys
        ],
    )
    report = counts.unpivot([], None, "check_name", "mismatch_count")
    return report.withColumn("passed", col("mismatch_count") == 0)
