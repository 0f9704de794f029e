"""Distributed listing and reading of directories that contain many small files."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, substring_index, when

from lakeworks.operators.columns import union_batches
from lakeworks.sources.paths import hadoop_glob_to_regex
from lakeworks.workspace import materialize

TASK_BYTES = 64 * 2**20

# Estimated cost of opening a file, expressed as bytes read.
_FILE_OPEN_COST_BYTES = 4096
_BATCH_BYTES = 4 * 2**20
_BATCH_ENTRIES = 10_000

_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "is_folder": pa.bool_()}
)

# Names that Spark's readers skip as marker files or in-progress output.
_HIDDEN_NAME_PATTERN = r"^\.|^_[^=]*\z|\._COPYING_\z"


def estimate_read_tasks(spark: SparkSession, file_count: int, total_bytes: int) -> int:
    """Estimate the task count for evenly sized, bounded partitions that use all cores."""
    tasks_by_size = math.ceil(
        (total_bytes + file_count * _FILE_OPEN_COST_BYTES) / TASK_BYTES
    )
    return max(1, tasks_by_size, min(file_count, spark.sparkContext.defaultParallelism))


def read_folder(
    spark: SparkSession, file_system: fs.FileSystem, directory: str, name_pattern: str
) -> DataFrame:
    """Recursively read non-hidden, non-empty files as ``path``, ``length`` and ``content``.

    The listing is materialized in the shared directory, so the driver holds no per-file state.
    """

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(batch["path"].to_pylist(), 1):
                with file_system.open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    metadata = batch[files_read - len(contents) : files_read]
                    yield metadata.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    files_df, task_count = _list_files(spark, file_system, directory, name_pattern)
    repartitioned_df = files_df.repartition(task_count, "path")
    return repartitioned_df.mapInArrow(
        read_contents, "path string, length bigint, content binary"
    )


def _list_files(
    spark: SparkSession, file_system: fs.FileSystem, directory: str, name_pattern: str
) -> tuple[DataFrame, int]:
    """List files breadth-first and return them with the number of tasks needed to read them."""

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            file_infos = file_system.get_file_info(fs.FileSelector(parent))
            for start in range(0, len(file_infos), _BATCH_ENTRIES):
                chunk = file_infos[start : start + _BATCH_ENTRIES]
                rows = [
                    (info.path, info.size, info.type == fs.FileType.Directory)
                    for info in chunk
                ]
                yield pa.record_batch(
                    list(map(list, zip(*rows))), schema=_LISTING_SCHEMA
                )

    name = substring_index("path", "/", -1)
    is_folder = col("is_folder")
    is_input_file = (
        ~is_folder
        & (col("length") > 0)
        & name.rlike(hadoop_glob_to_regex(spark, name_pattern))
    )
    parents_df = spark.range(1, numPartitions=1).select(lit(directory).alias("path"))
    level_dfs, file_count, total_bytes = [], 0, 0
    while True:
        listing_df = parents_df.mapInArrow(
            list_children, "path string, length bigint, is_folder boolean"
        )
        entries_df = materialize(
            listing_df.filter(~name.rlike(_HIDDEN_NAME_PATTERN)), "listing"
        )
        subdir_count, level_file_count, level_bytes = entries_df.agg(
            count_if(is_folder),
            count_if(is_input_file),
            F.sum(when(is_input_file, col("length"))),
        ).first()
        level_dfs.append(entries_df.filter(is_input_file).select("path", "length"))
        file_count = file_count + level_file_count
        total_bytes = total_bytes + (level_bytes or 0)
        if not subdir_count:
            return union_batches(level_dfs), estimate_read_tasks(
                spark, file_count, total_bytes
            )
        task_count = min(subdir_count, 4 * spark.sparkContext.defaultParallelism)
        parents_df = entries_df.filter(is_folder).select("path").repartition(task_count)
