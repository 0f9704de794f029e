"""Streaming upserts that handle arbitrarily late data."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.operators.joins import lookup_join
from lakeworks.sinks.merged import MergedTable
from lakeworks.sinks.tables import distinct_days, replace_days, write_table
from lakeworks.sources.files import read_day_partitions, read_table_or_empty
from lakeworks.sources.paths import list_child_names, is_complete, make_folder
from lakeworks.streaming.files import (
    build_checkpointed_writer,
    for_each_batch,
    output_table_path,
)

_PLAN_SCHEMA = "batch_id bigint, days array<date>"
_START_VERSION_MARKER_PREFIX = "_stream_from_version_"


def for_each_version(
    stream: DataFrame,
    table: MergedTable,
    apply_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch`` to commit each micro-batch as a table version.

    The version is derived from the batch ID, so batches are atomic and retries after a restart are
    idempotent. The table may be populated before the stream first starts; after that, the stream
    must be its only writer.
    """

    @functools.cache
    def get_or_init_start_version() -> int:
        for name in list_child_names(table.spark, table.root):
            if name.startswith(_START_VERSION_MARKER_PREFIX):
                return int(name.removeprefix(_START_VERSION_MARKER_PREFIX))
        version = table.next_version()
        make_folder(
            table.spark, f"{table.root}/{_START_VERSION_MARKER_PREFIX}{version}"
        )
        return version

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = get_or_init_start_version() + batch_id
        if version < table.next_version():
            # Upstream stateful operators commit their state only if the batch is consumed.
            batch_df.write.save(format="noop", mode="overwrite")
        else:
            apply_batch(batch_df, version)

    return build_checkpointed_writer(stream, table.root).foreachBatch(process_batch)


def merge_stream(
    stream: DataFrame,
    table: MergedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Transform each micro-batch and merge it into the table. See :func:`for_each_version`."""
    return for_each_version(
        stream, table, lambda df, version: table.merge(transform(df), version)
    )


def upsert_day_partitions(
    stream: DataFrame,
    root: str,
    keys: Sequence[str],
    day_column: str,
    deduplicate: Callable[[DataFrame], DataFrame],
    key_range: Column | None = None,
) -> DataStreamWriter:
    """Upsert a stream into a date-partitioned table, reading only the affected partitions.

    ``deduplicate`` selects one row per key, which may move the key to another partition. An index,
    partitioned by ``key_range`` or by hash if omitted, tracks the days each key has appeared in.
    Only keys present in the batch are deduplicated. All affected partitions are staged before any
    is overwritten, so an interrupted batch can resume from the staged data.
    """
    spark, schema = stream.sparkSession, stream.schema
    table_path = output_table_path(root)
    staging_path = f"{root}/_stage/rows"
    plan_path = f"{root}/_stage/plan"
    index = MergedTable(
        spark, f"{root}/key_days", keys, lambda df: df.distinct(), key_range
    )

    def join_batch_keys(batch_df: DataFrame, df: DataFrame, how: str) -> DataFrame:
        return lookup_join(df, batch_df.select(*keys), keys, how, null_safe=True)

    def stage_partitions(batch_df: DataFrame, batch_id: int) -> list:
        if is_complete(spark, plan_path):
            staged_plan = spark.read.schema(_PLAN_SCHEMA).parquet(plan_path).first()
            if staged_plan.batch_id == batch_id:
                return staged_plan.days
        if not index.next_version():
            index.replace(
                read_table_or_empty(spark, table_path, schema).select(*keys, day_column)
            )
        key_days_df = join_batch_keys(
            batch_df, index.read(parts=index.parts_of(batch_df)), "left_semi"
        )
        candidates_df = read_day_partitions(
            spark,
            table_path,
            schema,
            day_column,
            distinct_days(key_days_df, day_column),
        )
        versions_df = join_batch_keys(batch_df, candidates_df, "left_semi").unionByName(
            batch_df
        )
        days = list(distinct_days(versions_df, day_column))
        unchanged_df = join_batch_keys(
            batch_df,
            read_day_partitions(spark, table_path, schema, day_column, days),
            "left_anti",
        )

        write_table(unchanged_df.unionByName(deduplicate(versions_df)), staging_path)
        index.merge(batch_df.select(*keys, day_column))
        plan = pa.table(
            {"batch_id": [batch_id], "days": pa.array([days], pa.list_(pa.date32()))}
        )
        write_table(spark.createDataFrame(plan), plan_path)
        return days

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = stage_partitions(batch_df, batch_id)
        replace_days(
            read_table_or_empty(spark, staging_path, schema),
            table_path,
            day_column,
            days,
        )

    return for_each_batch(stream, root, upsert_batch)
