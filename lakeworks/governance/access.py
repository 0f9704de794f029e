"""Role-based access control that denies by default.

Grants are rows of ``principal``, ``grant_kind`` and ``grant_value``, matched as exact strings.
These functions produce protected datasets; the storage layer must secure the underlying files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    lit,
    sort_array,
    when,
)

from lakeworks.operators.joins import lookup_join

TAG_KEY = "classification"


def select_grants(grants: DataFrame, grant_kind: str, value_alias: str) -> DataFrame:
    """Return distinct ``principal`` and value pairs for one grant kind, aliasing the value."""
    matching_grants = grants.filter(
        (col("grant_kind") == grant_kind) & col("grant_value").isNotNull()
    )
    return matching_grants.select(
        "principal", col("grant_value").alias(value_alias)
    ).distinct()


def _get_principal_tags(grants: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return each principal granted any of ``tags``, with a sorted array of its matching tags."""
    tag_grants = select_grants(grants, "tag", "tag").filter(col("tag").isin(list(tags)))
    return tag_grants.groupBy("principal").agg(
        sort_array(collect_set("tag")).alias("_tags")
    )


def build_secure_view(
    df: DataFrame,
    grants: DataFrame,
    scope: str,
    open_columns: Sequence[str],
    guarded_columns: Mapping[str, str | None],
) -> DataFrame:
    """Return each row once per principal that has a ``rows`` grant for its ``scope`` value.

    A guarded column is null unless the principal also has a ``cells`` grant for that value and the
    column's tag, if any. Columns in neither ``open_columns`` nor ``guarded_columns`` are dropped.
    """
    tags = [tag for tag in guarded_columns.values() if tag]
    cell_grants = select_grants(grants, "cells", scope).withColumn("_cells", lit(True))
    permissions = (
        select_grants(grants, "rows", scope)
        .join(cell_grants, ["principal", scope], "left")
        .join(_get_principal_tags(grants, tags), "principal", "left")
    )
    masked_columns = []
    for name, tag in guarded_columns.items():
        has_access = (
            col("_cells") & array_contains("_tags", tag) if tag else col("_cells")
        )
        masked_columns.append(when(has_access, col(name)).alias(name))
    return lookup_join(df, permissions, [scope], "inner").select(
        "principal", *open_columns, *masked_columns
    )


def tag_columns(df: DataFrame, tags: Mapping[str, str]) -> DataFrame:
    """Store classification tags in column metadata, which is preserved in Parquet files."""
    for name, tag in tags.items():
        df = df.withMetadata(name, df.schema[name].metadata | {TAG_KEY: tag})
    return df


def build_tag_based_view(
    df: DataFrame, grants: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a masked copy of each row per principal granted at least one of the table's tags.

    Key columns are always visible, tagged columns require their tag, and other columns are dropped.
    Rows are masked once per distinct combination of granted tags, then joined to the principals
    with that combination.
    """
    tags = {f.name: f.metadata[TAG_KEY] for f in df.schema if TAG_KEY in f.metadata}
    principal_tags = _get_principal_tags(grants, list(tags.values()))
    # Only the table's own tags are considered, which bounds the number of combinations.
    tag_combinations = principal_tags.agg(collect_set("_tags")).scalar()
    masked_columns = {
        name: when(array_contains("_tags", tag), col(name))
        for name, tag in tags.items()
        if name not in keys
    }
    masked_df = (
        df.select(*keys, *masked_columns, tag_combinations.alias("_combinations"))
        .select(*keys, *masked_columns, explode("_combinations").alias("_tags"))
        .withColumns(masked_columns)
    )
    return lookup_join(masked_df, principal_tags, ["_tags"], "inner").select(
        "principal", *keys, *masked_columns
    )
