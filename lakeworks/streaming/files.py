"""File stream sources and helpers for checkpointing and running streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_files: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read a directory as a stream, optionally limiting the files or bytes per micro-batch."""
    limits = {"maxFilesPerTrigger": max_files, "maxBytesPerTrigger": max_bytes}
    options = {name: limit for name, limit in limits.items() if limit is not None}
    return spark.readStream.load(
        path, file_format, schema, maxFileAge=_MAX_FILE_AGE, **options
    )


def build_checkpointed_writer(stream: DataFrame, root: str) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint under ``root``."""
    return stream.writeStream.option("checkpointLocation", f"{root}/_progress")


def for_each_batch(
    stream: DataFrame, root: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that caches each micro-batch for repeated reads."""

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            process_batch(batch_df.persist(), batch_id)
        finally:
            batch_df.unpersist()

    return build_checkpointed_writer(stream, root).foreachBatch(process_cached_batch)


def output_table_path(root: str) -> str:
    """Return the output path for a job that writes a plain Parquet table."""
    return f"{root}/rows"


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers, windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query's last commit, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
