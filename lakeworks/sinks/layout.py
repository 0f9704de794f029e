"""Read-optimized physical layouts: time-sorted tables and file compaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    regexp_extract,
)
from pyspark.sql.types import StructType

from lakeworks.functions.times import time_bucket_index, timestamp_ntz_literal
from lakeworks.operators.joins import join_null_safe, lookup_join
from lakeworks.sinks.tables import build_overwrite_writer, write_table
from lakeworks.sources.paths import qualify_path
from lakeworks.workspace import materialize

# Measured in source file bytes. Compacted output is smaller, giving files of 128 MB to 1 GB.
TARGET_FILE_BYTES = 512 * 2**20

# Spark does not push TIMESTAMP_NTZ predicates down to Parquet. Sorted tables therefore also store
# the time as whole seconds, whose row-group and page statistics enable data skipping.
DATA_SKIPPING_COLUMN = "time_second"
_SECOND = timedelta(seconds=1)
_FILE_PATH_COLUMN = "_metadata.file_path"


def write_time_sorted(
    df: DataFrame, path: str, time_column: str, tiebreakers: Sequence[str]
) -> None:
    """Write rows in ascending time order, nulls last, both within and across files.

    Range partitioning includes the tiebreakers, so a heavily skewed timestamp spans several files.
    """
    sorted_df = df.orderBy(col(time_column).asc_nulls_last(), *tiebreakers)
    write_table(
        sorted_df.withColumn(
            DATA_SKIPPING_COLUMN, time_bucket_index(col(time_column), _SECOND)
        ),
        path,
    )


def read_time_range(
    spark: SparkSession, path: str, time_column: str, start: datetime, end: datetime
) -> DataFrame:
    """Read the range ``[start, end)`` from a time-sorted table using data skipping."""
    start_second, end_second = (
        (bound - datetime.min) // _SECOND for bound in (start, end)
    )
    in_range = (col(time_column) >= timestamp_ntz_literal(start)) & (
        col(time_column) < timestamp_ntz_literal(end)
    )
    df = spark.read.parquet(path).filter(
        col(DATA_SKIPPING_COLUMN).between(start_second, end_second) & in_range
    )
    return df.drop(DATA_SKIPPING_COLUMN)


def read_with_row_numbers(
    spark: SparkSession, path: str, output_column: str = "row_position"
) -> DataFrame:
    """Read a sorted table and add 1-based row numbers in storage order, without re-sorting it."""
    df = spark.read.parquet(path).withColumns(
        {"_file": col("_metadata.file_name"), output_column: col("_metadata.row_index")}
    )
    # Spark names files by task ID and per-task sequence number. The window has one row per file.
    task_id = regexp_extract("_file", r"^part-(\d+)-", 1).cast("int")
    row_offset = F.sum("count").over(
        Window.orderBy(task_id, length("_file"), "_file")
    ) - col("count")
    row_counts = df.groupBy("_file").count()
    file_offsets = materialize(
        row_counts.select("_file", row_offset.alias("_ahead")), "file_offsets"
    )
    numbered_df = lookup_join(df, file_offsets, ["_file"]).withColumn(
        output_column, col("_ahead") + col(output_column) + 1
    )
    return numbered_df.drop("_file", "_ahead", DATA_SKIPPING_COLUMN)


def compact_files(
    spark: SparkSession,
    source: str,
    destination: str,
    schema: StructType | str,
    day_column: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Copy a day-partitioned table into compacted files of one to two times ``target_bytes``.

    A smaller partition becomes one file, and no partition's file count increases. The source is
    not modified. Verifies row counts, then returns each day's ``row_count``, ``files_before`` and
    ``files_after``.
    """
    source_prefix, destination_prefix = (
        qualify_path(spark, path) + "/" for path in (source, destination)
    )
    if source_prefix.startswith(destination_prefix) or destination_prefix.startswith(
        source_prefix
    ):
        raise ValueError(
            "the source and the destination of a compaction must not overlap"
        )
    source_df = spark.read.schema(schema).parquet(source)
    plan = materialize(
        _plan_output_files(source_df, day_column, target_bytes), "compaction_plan"
    )
    repartitioned_df = _repartition_by_output_file(source_df, plan, day_column)
    build_overwrite_writer(repartitioned_df, destination, [day_column]).save(
        format="parquet"
    )

    output_stats = _compute_partition_stats(
        spark.read.schema(schema).parquet(destination), day_column
    )
    report = join_null_safe(
        plan.select(day_column, "row_count", col("files").alias("files_before")),
        output_stats.select(day_column, "row_count", col("files").alias("files_after")),
        [day_column, "row_count"],
        "left",
    )
    if not report.filter(col("files_after").isNull()).isEmpty():
        raise RuntimeError(
            f"the row counts of {destination} differ from those of {source}"
        )
    return report


def _compute_partition_stats(df: DataFrame, day_column: str) -> DataFrame:
    file_stats = df.groupBy(
        day_column, _FILE_PATH_COLUMN, "_metadata.file_size"
    ).count()
    return file_stats.groupBy(day_column).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def _plan_output_files(df: DataFrame, day_column: str, target_bytes: int) -> DataFrame:
    """Return one row per day with its output file count and the index of its first file."""
    target_file_count = greatest(floor(col("bytes") / target_bytes), lit(1))
    stats = _compute_partition_stats(df, day_column).withColumn(
        "_files", least(target_file_count, "files")
    )
    cumulative_files = F.sum("_files").over(Window.orderBy(day_column))
    return stats.withColumn("_first_file", cumulative_files - col("_files"))


def _repartition_by_output_file(
    df: DataFrame, plan: DataFrame, day_column: str
) -> DataFrame:
    """Repartition round-robin by source position, which is balanced and deterministic on retry."""
    file_count = plan.agg(F.sum("_files")).first()[0] or 1
    indexed_df = df.withColumn(
        "_turn", F.hash(_FILE_PATH_COLUMN) + col("_metadata.row_index")
    )
    file_ranges = plan.select(day_column, "_files", "_first_file")
    joined_df = lookup_join(indexed_df, file_ranges, [day_column], null_safe=True)
    partition_id = (col("_first_file") + pmod("_turn", "_files")).cast("int")
    return joined_df.repartitionById(file_count, partition_id).select(*df.columns)
