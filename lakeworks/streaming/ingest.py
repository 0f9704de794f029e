"""Exactly-once stream ingestion: plain appends, appends with lineage columns, and replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lakeworks.functions.times import timestamp_ntz_literal
from lakeworks.governance.lineage import add_lineage_columns
from lakeworks.streaming.files import build_checkpointed_writer, output_table_path


def append_stream(stream: DataFrame, root: str) -> DataStreamWriter:
    """Append a stream to Parquet. Spark's file sink exposes only committed batches to readers."""
    return (
        build_checkpointed_writer(stream, root)
        .format("parquet")
        .option("path", output_table_path(root))
    )


def ingest_files(
    file_stream: DataFrame, root: str, run_no: int, ingested_at: datetime
) -> DataStreamWriter:
    """Ingest files not yet loaded by a committed run, adding lineage columns to each row."""
    return append_stream(add_lineage_columns(file_stream, run_no, ingested_at), root)


def replay_stream(
    stream: DataFrame, root: str, time_column: str, since: datetime
) -> DataStreamWriter:
    """Replay a stream's retained history from ``since``, inclusive.

    Use a dedicated ``root`` so that other consumers' checkpoints and output are unaffected.
    """
    return append_stream(
        stream.filter(col(time_column) >= timestamp_ntz_literal(since)), root
    )
