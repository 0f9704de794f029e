"""Identify documents by key without shuffling their text, and join results back to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from lakeworks.operators.joins import LeftSidedJoin, lookup_join

WORD = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ["doc_id", "text_hash"]

# Lookup rows are narrow, so their broadcast hash table is several times their measured size.
MAX_BROADCAST_BYTES = 16 * 2**20


def or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def key_columns() -> list[Column]:
    """Return the expressions that compute the ``KEY`` columns from a document row."""
    text_hash = xxhash64(or_empty("text"))
    return [col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")]


def document_sort_key() -> Column:
    """Return a sort key that orders documents by id, with nulls last."""
    return struct(col("doc_id").isNull().alias("without_id"), *KEY)


def to_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select ``KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*key_columns(), struct("*").alias("row"))


def attach(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: LeftSidedJoin = "left"
) -> DataFrame:
    """Run a null-safe join, broadcasting ``lookup`` if it is small and salting hot keys if not."""
    return lookup_join(
        rows, lookup, on, how, null_safe=True, max_broadcast_bytes=MAX_BROADCAST_BYTES
    )


def get_min_key_per_group(keys: DataFrame, group: str) -> DataFrame:
    """Return the minimum ``KEY`` in each group, with that key's row count as ``deliveries``."""
    key_counts = keys.groupBy(group, *KEY).agg(count("*").alias("deliveries"))
    min_key = min_by(struct(*KEY, "deliveries"), document_sort_key())
    return (
        key_counts.groupBy(group).agg(min_key.alias("first")).select(group, "first.*")
    )


def select_documents_by_key(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return exactly one document per row of a materialized :func:`get_min_key_per_group` result.

    Only documents with duplicate keys are aggregated. They are deduplicated by keeping the row
    whose JSON representation sorts first.
    """
    rows = to_keyed_rows(documents)
    unique_keys = selected_keys.filter("deliveries = 1")
    duplicate_keys = selected_keys.filter("deliveries > 1")
    selected_rows = attach(rows, unique_keys.select(KEY), KEY, "left_semi")
    if not duplicate_keys.isEmpty():
        duplicate_rows = attach(rows, duplicate_keys.select(KEY), KEY, "left_semi")
        min_row = min_by("row", to_json("row")).alias("row")
        selected_rows = selected_rows.unionByName(
            duplicate_rows.groupBy(KEY).agg(min_row)
        )
    return selected_rows.select("row.*")
