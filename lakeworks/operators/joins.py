"""Join operators that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from lakeworks.operators.columns import column
from lakeworks.operators.sizes import (
    MAX_BROADCAST_BYTES,
    NESTED_TYPES,
    fits_in_broadcast,
)
from lakeworks.operators.skew import NUM_SPLITS_COL, detect_hot_keys
from lakeworks.operators.windows import forward_fill

LeftSidedJoin = Literal["inner", "left", "left_semi", "left_anti"]


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: LeftSidedJoin = "left",
    null_safe: bool = False,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join a large fact table to a lookup table that is usually small.

    The lookup is broadcast if its measured size is within the limit, which avoids shuffling the
    fact table. Otherwise the join falls back to :func:`salted_join`.
    """
    if fits_in_broadcast(lookup_df, max_broadcast_bytes):
        return _join(fact_df, broadcast(lookup_df), on, how, null_safe)
    return salted_join(fact_df, lookup_df, on, how, null_safe)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: LeftSidedJoin = "inner",
    null_safe: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join two large tables, salting the left side's hot keys to distribute them across tasks.

    The result matches an unsalted join. Only right rows with hot keys are replicated, once per
    split. Adaptive query execution cannot handle this skew when the right side comes directly from
    an aggregation on the join key. ``sample_from`` is a DataFrame that is cheaper to sample and
    has the same key distribution as ``left``.
    """
    if how not in LeftSidedJoin.__args__:
        raise ValueError(
            f"a {how} join cannot be salted: it would repeat unmatched right rows"
        )
    hot_keys = detect_hot_keys(left if sample_from is None else sample_from, on)
    if hot_keys is None:
        return _join(left, right, on, how, null_safe)

    # The salt is stable across task retries. Hashing the partition ID spreads exact duplicates.
    scalar_cols = [
        column(f.name) for f in left.schema if not isinstance(f.dataType, NESTED_TYPES)
    ]
    salt = pmod(F.hash(*scalar_cols, spark_partition_id()), col(NUM_SPLITS_COL))
    all_salts = explode(sequence(lit(0), coalesce(col(NUM_SPLITS_COL) - 1, lit(0))))
    salted_left, salted_right = (
        join_null_safe(df, broadcast(hot_keys), on, "left")
        .withColumn("_salt", salt_expr)
        .drop(NUM_SPLITS_COL)
        for df, salt_expr in ((left, coalesce(salt, lit(0))), (right, all_salts))
    )
    return _join(salted_left, salted_right, [*on, "_salt"], how, null_safe).drop(
        "_salt"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner or left-sided join using null-safe equality on the join keys."""
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    return joined_df.drop(*right_aliases.values())


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on the given keys, keeping the left columns first and in their original order."""
    joined_df = (
        join_null_safe(left, right, on, how)
        if null_safe
        else left.join(right, list(on), how)
    )
    right_cols = [name for name in joined_df.columns if name not in left.columns]
    return joined_df.select(*map(column, left.columns + right_cols))


def join_with_indicator(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: Literal["inner", "left", "right", "full"] = "full",
    indicator: str = "match_side",
) -> DataFrame:
    """Join and label each row ``both``, ``left_only`` or ``right_only``.

    ``how`` determines which side's unmatched rows are kept. Null keys never match.
    """
    joined_df = left.withColumn("_in_left", lit(True)).join(
        right.withColumn("_in_right", lit(True)), list(on), how
    )
    match_side = (
        when(col("_in_right").isNull(), "left_only")
        .when(col("_in_left").isNull(), "right_only")
        .otherwise("both")
    )
    return joined_df.withColumn(indicator, match_side).drop("_in_left", "_in_right")


def as_of_join(
    events: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    event_time_col: str,
    history_time_col: str,
    sequence_col: str | None = None,
) -> DataFrame:
    """Join each event to the latest history row for its key at or before the event time.

    Ties on history time are broken by the greatest integer ``sequence_col``, then by the greatest
    remaining columns in schema order. Events with a null key, a null time or no prior history get
    nulls.

    Both tables are unioned into one timeline and the history is forward-filled, so the join costs
    one shuffle and never matches an event to more than one row.
    """
    value_cols = [name for name in history.columns if name not in on]
    history_rows = history.dropna(subset=[*on, history_time_col]).select(
        *on,
        col(history_time_col).alias("_time"),
        (column(sequence_col) if sequence_col else lit(0)).cast("bigint").alias("_id"),
        struct(*value_cols).alias("_known"),
    )
    scalar_cols = [
        column(f.name)
        for f in events.schema
        if not isinstance(f.dataType, NESTED_TYPES)
    ]
    event_rows = events.select(
        *on,
        col(event_time_col).alias("_time"),
        xxhash64(*scalar_cols).alias("_id"),
        struct("*").alias("_event"),
    )
    timeline_df = event_rows.unionByName(history_rows, allowMissingColumns=True)
    order = ["_time", isnotnull("_event"), "_id"]
    filled_df = forward_fill(
        timeline_df, on, order, "_known", "_latest", ties=["_known"]
    )
    return filled_df.filter(col("_event").isNotNull()).select("_event.*", "_latest.*")
