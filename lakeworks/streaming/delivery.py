"""Buffered stream delivery to the data lake, with a transform step and dead-letter output."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.sinks.tables import overwrite_partitions
from lakeworks.streaming.files import format_interval, for_each_batch, read_file_stream


class BufferSettings(NamedTuple):
    """Micro-batch size limit and trigger interval. Each batch reads at least one file."""

    max_bytes: int = 5 * 2**20
    interval: timedelta = timedelta(seconds=60)


DEFAULT_BUFFER = BufferSettings()


def deliver_stream(
    spark: SparkSession,
    source: str,
    schema: str,
    transform: Callable[[DataFrame], DataFrame],
    root: str,
    buffer: BufferSettings = DEFAULT_BUFFER,
) -> DataStreamWriter:
    """Stream rows from ``source`` to Parquet, partitioned by day.

    ``transform`` must add a ``record`` struct with the output fields, including the date ``dt``.
    Records are written to ``delivered``; rows with a null record are written unchanged to
    ``dead_letters``. Each micro-batch has its own partitions, which are overwritten on retry.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def flatten_struct(struct_name: str) -> DataFrame:
            non_null_df = batch_df.filter(isnotnull(struct_name))
            return non_null_df.select(
                f"{struct_name}.*", lit(batch_id).alias("batch_id")
            )

        overwrite_partitions(
            flatten_struct("record"), f"{root}/delivered", ["dt", "batch_id"]
        )
        overwrite_partitions(
            flatten_struct("rejected"), f"{root}/dead_letters", ["batch_id"]
        )

    stream_df = read_file_stream(spark, source, schema, max_bytes=buffer.max_bytes)
    rejected = when(isnull("record"), struct(*stream_df.columns)).alias("rejected")
    writer = for_each_batch(
        transform(stream_df).select("record", rejected), root, write_batch
    )
    return writer.trigger(processingTime=format_interval(buffer.interval))
