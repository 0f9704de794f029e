"""Shuffle billions of small integer records as compressed blocks instead of individual rows.

*Records* are the columns of a uint64 matrix. Each task partitions its records by shard and emits
one block per shard; Spark then groups the blocks by shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeworks.llm.arrays import (
    group_indices_by_label,
    find_run_boundaries,
    argsort_keys,
)
from lakeworks.session import changed_settings

BLOCK_SCHEMA = "shard int, block binary"

# Each task reduces several shards sequentially, as task startup costs as much as a small shard.
_SHARDS_PER_TASK = 4

# Without this, files from a completed shuffle stay on disk until JVM garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def pack_records(records: np.ndarray) -> bytes:
    """Compress records into a block. Records sorted by their first field compress best.

    Each byte position of each field is encoded separately because their distributions differ.
    """
    fields = [np.diff(records[0], prepend=np.uint64(0)), *records[1:]]
    widths = [(int(field.max(initial=0)).bit_length() + 7) // 8 for field in fields]
    params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, window_log=17
    )
    compressor = zstandard.ZstdCompressor(compression_params=params).compressobj()
    chunks = [records.shape[1].to_bytes(8), bytes([len(fields), *widths])]
    for field, width in zip(fields, widths):
        field_bytes = np.ascontiguousarray(field, "<u8").view(np.uint8)
        for offset in range(width):
            chunks.append(compressor.compress(field_bytes[offset::8].copy()))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack_records(block: bytes) -> np.ndarray:
    """Decompress a block into records, ignoring any trailing bytes."""
    count = int.from_bytes(block[:8])
    widths = block[9 : 9 + block[8]]
    stream = zstandard.ZstdDecompressor().stream_reader(block[9 + len(widths) :])
    records = np.zeros((len(widths), count), "<u8")
    for field, width in zip(records, widths):
        for offset in range(width):
            field.view(np.uint8)[offset::8] = np.frombuffer(
                stream.read(count), np.uint8
            )
    np.cumsum(records[0], out=records[0])
    return records


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key and the per-key sums of ``values`` along the last axis."""
    order = argsort_keys(keys)
    starts = find_run_boundaries(keys[order])[:-1]
    return order[starts], np.add.reduceat(values.take(order, -1), starts, -1, np.uint64)


def combine_counts(records: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sort records by their first field and sum the last field across records with equal hashes.

    A single sort handles both. In rare cases duplicates remain, and the reducer merges them.
    """
    first_field_bits = int(records[0].max(initial=1)).bit_length()
    order = argsort_keys(
        records[0] << 64 - first_field_bits | hashes >> first_field_bits
    )
    starts = find_run_boundaries(hashes.take(order))[:-1]
    combined = records.take(order[starts], axis=1)
    np.add.reduceat(records[-1].take(order), starts, out=combined[-1])
    return combined


def partition_records(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Pack records into one ``BLOCK_SCHEMA`` row per shard, preserving their order."""
    shard_ids, blocks = [], []
    for shard, indices in group_indices_by_label(shards):
        shard_ids.append(shard)
        blocks.append(pack_records(records.take(indices, axis=1)))
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def reduce_to_files(
    blocks: DataFrame,
    n_shards: int,
    reducer: Callable[[int, np.ndarray], Iterable[tuple[str, bytes]]],
    folder: str,
) -> None:
    """Apply ``reducer`` to each shard's records and write the (name, content) pairs it yields.

    Each output is written to its own file in ``folder/part=<name>``, with a trailing newline.
    Spark's text writer preserves raw bytes on any file system and uses the normal commit protocol.
    """

    def reduce_shard(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        outputs = reducer(
            shard,
            np.hstack([unpack_records(block.as_py()) for block in group["block"]]),
        )
        names, contents = zip(*outputs)
        return pa.table({"part": names, "content": contents})

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_shards // _SHARDS_PER_TASK, min(n_shards, cores))
    groups = blocks.repartitionById(n_tasks, "shard").groupBy("shard")
    files = groups.applyInArrow(reduce_shard, "part string, content binary")
    writer = files.withColumn("content", col("content").cast("string")).write
    with changed_settings(blocks.sparkSession, _SHUFFLE_CLEANUP_CONF):
        writer.partitionBy("part").option("maxRecordsPerFile", 1).text(
            folder, compression="none"
        )


def repartition_files(
    spark: SparkSession,
    folders: list[str],
    partitioner: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Read files of packed records and repartition them with :func:`partition_records`."""

    def repartition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                records = unpack_records(content.as_py())
                yield partition_records(records, partitioner(records))

    files = spark.read.format("binaryFile").load(folders, recursiveFileLookup=True)
    return files.select("content").mapInArrow(repartition_batches, BLOCK_SCHEMA)
