"""Deduplication for streams with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.operators.joins import join_null_safe
from lakeworks.operators.sizes import fits_in_broadcast
from lakeworks.sinks.tables import distinct_days, overwrite_partitions
from lakeworks.sources.files import read_day_partitions
from lakeworks.streaming.files import for_each_batch, output_table_path


def write_deduplicated(
    stream_df: DataFrame, root: str, keys: Sequence[str], time: str
) -> DataStreamWriter:
    """Write the first record for each key, dropping duplicates no matter how late they arrive.

    Duplicates must have the same event ``time`` as the original. The output table is partitioned
    by event date and used to look up existing keys, which avoids unbounded streaming state. Each
    micro-batch reads only the key columns for its own dates, and a small batch shuffles only the
    existing keys that it matches.
    """
    table_path = output_table_path(root)

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = batch_df.withColumns(
            {"dt": col(time).cast("date"), "batch_id": lit(batch_id)}
        )
        existing_df = read_day_partitions(
            batch_df.sparkSession,
            table_path,
            incoming_df.schema,
            "dt",
            distinct_days(incoming_df, "dt"),
        )
        # Ignore output from an interrupted attempt at this batch, since it will be overwritten.
        existing_keys_df = existing_df.filter(col("batch_id") < batch_id).select(*keys)
        incoming_keys_df = incoming_df.select(*keys)
        if fits_in_broadcast(incoming_keys_df):
            existing_keys_df = join_null_safe(
                existing_keys_df, broadcast(incoming_keys_df), keys, "left_semi"
            )
        new_df = join_null_safe(
            incoming_df.dropDuplicates(list(keys)), existing_keys_df, keys, "left_anti"
        )
        overwrite_partitions(new_df, table_path, ["dt", "batch_id"])

    return for_each_batch(stream_df, root, append_new_records)
