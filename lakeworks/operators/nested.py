"""Operators for parsing JSON strings and flattening nested data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, posexplode_outer
from pyspark.sql.types import DataType, StructType

from lakeworks.functions.payloads import parse_json_object
from lakeworks.operators.columns import column, with_column_evaluated_once
from lakeworks.session import ALLOW_DUPLICATE_KEYS_SETTING


def with_json_object(
    df: DataFrame, fields: str | None = None, text: str = "payload"
) -> DataFrame:
    """Add a ``document`` column with the parsed JSON, or null. See :func:`parse_json_object`.

    Duplicate keys are valid JSON, and the last value is used. For variants, Spark supports this
    only through a session config, which :func:`lakeworks.session.build_session` enables. In other
    sessions this function enables it, unless it has already been set explicitly.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        df.sparkSession.conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    return with_column_evaluated_once(
        df, "document", parse_json_object(column(text), fields)
    )


def parse_valid_json_objects(
    df: DataFrame, fields: str | None = None, text: str = "payload"
) -> DataFrame:
    """Parse ``text`` into ``document``, keeping only rows that hold a single valid JSON object."""
    return with_json_object(df, fields, text).filter(col("document").isNotNull())


def explode_array(
    df: DataFrame,
    array_expr: Column,
    position_col: str,
    item_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array into one row per element, with its zero-based position.

    Rows with a null or empty array are dropped unless ``keep_empty`` is set.
    """
    explode_fn = posexplode_outer if keep_empty else posexplode
    exploded_df = df.select("*", explode_fn(array_expr).alias(position_col, item_col))
    return exploded_df.withColumn(position_col, column(position_col).cast("bigint"))


def flatten_structs(df: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into columns named by their ``separator``-joined field paths."""

    def iter_leaves(
        expr: Column, data_type: DataType, path: str
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType):
            yield path, expr
            return
        for field in data_type:
            yield from iter_leaves(
                expr[field.name], field.dataType, path + separator + field.name
            )

    leaves = [
        leaf
        for f in df.schema
        for leaf in iter_leaves(column(f.name), f.dataType, f.name)
    ]
    collisions = [
        path for path, count in Counter(path for path, _ in leaves).items() if count > 1
    ]
    if collisions:
        raise ValueError(
            f"separator {separator!r} gives several fields the names {collisions}"
        )
    return df.select(*[expr.alias(path) for path, expr in leaves])
