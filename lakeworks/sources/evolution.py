"""Schema evolution on read for tables with added, renamed or retyped columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, struct, when
from pyspark.sql.types import DataType, StructType

from lakeworks.operators.columns import (
    union_batches,
    fail_on_parse_error,
    create_empty_dataframe,
)
from lakeworks.sources.paths import list_child_names


def conform_to_schema(
    df: DataFrame, schema: StructType, renames: Mapping[str, str]
) -> DataFrame:
    """Conform a DataFrame to the target ``schema``.

    ``renames`` maps old column names, or dotted struct paths, to current names. If both exist, the
    current column takes precedence unless it is null. Missing columns are filled with null. A
    value that cannot be cast to its new type fails the read.
    """
    conformed_cols = []
    for field in schema:
        legacy_paths = [
            old.split(".") for old, new in renames.items() if new == field.name
        ]
        candidates = [
            _get_nested_field(struct("*"), df.schema, path, field.dataType)
            for path in ([field.name], *legacy_paths)
        ]
        conformed_cols.append(coalesce(*candidates).alias(field.name))
    return df.select(*conformed_cols)


def _get_nested_field(
    parent: Column, parent_type: DataType, path: list[str], target_type: DataType
) -> Column:
    """Return the field at ``path`` cast to ``target_type``, or null if the field does not exist."""
    name, *remaining_path = path
    if not isinstance(parent_type, StructType) or name not in parent_type.names:
        return lit(None).cast(target_type)
    value = parent[name]
    source_type = parent_type[name].dataType
    if remaining_path:
        return _get_nested_field(value, source_type, remaining_path, target_type)
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        fields = [
            _get_nested_field(value, source_type, [f.name], f.dataType).alias(f.name)
            for f in target_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return (
        value
        if source_type == target_type
        else fail_on_parse_error(value, value.try_cast(target_type), name)
    )


def read_evolved(
    spark: SparkSession, root: str, schema: str, renames: Mapping[str, str]
) -> DataFrame:
    """Read the ``layout=...`` directories under ``root`` as one table without rewriting files.

    Each directory contains any number of Parquet batches with the same schema.
    """
    target_schema = StructType.fromDDL(schema)
    layout_dirs = [
        name for name in list_child_names(spark, root) if name.startswith("layout=")
    ]
    dfs = [
        conform_to_schema(spark.read.parquet(f"{root}/{name}"), target_schema, renames)
        for name in layout_dirs
    ]
    return union_batches(dfs or [create_empty_dataframe(spark, target_schema)])
