"""Multi-probe vector search that avoids shuffling one row per probed cell.

Cells are packed into *shards* of bounded size. Each question is routed once to every shard that
contains a cell it probes, along with a bitmask, and is compared only with cells whose bit is set.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from lakeworks.retrieval.search import rank_hits
from lakeworks.retrieval.vectors import (
    MAX_SCORES_PER_BATCH,
    top_k_pairs,
    filter_top_k_pairs,
    top_k_mask,
    to_normalized_matrix,
)

_BLOCK_ROWS = 256
_MIN_QUESTIONS_PER_TILE = 2048
_TILES_PER_CORE = 4


class CellIndex(NamedTuple):
    """A three-level index of ``vec_id`` and ``embedding`` rows. The lower two have a ``parent``.

    A cell's ``population`` is its number of members.
    """

    regions: DataFrame
    cells: DataFrame
    members: DataFrame


def search_shards(
    questions: DataFrame,
    index: CellIndex,
    probe_counts: tuple[int, int],
    count: int,
    shard_rows: int,
) -> DataFrame:
    """Return each question's top ``count`` members from the nearest cells of its nearest regions.

    ``probe_counts`` is the number of regions and of cells to probe. Regions and cells must be small
    enough to broadcast. A task holds at most about ``shard_rows`` members and as many questions.
    """
    spark = questions.sparkSession
    regions, cells = (
        df.toArrow().sort_by("vec_id") for df in (index.regions, index.cells)
    )
    shards = _assign_cells_to_shards(cells, shard_rows)
    num_questions = questions.count()
    tiles_for_parallelism = (
        _TILES_PER_CORE * spark.sparkContext.defaultParallelism / len(shards)
    )
    target_tiles = min(tiles_for_parallelism, num_questions / _MIN_QUESTIONS_PER_TILE)
    num_tiles = math.ceil(max(1, num_questions / shard_rows, target_tiles))

    tile_id = pmod(xxhash64("question_id"), lit(num_tiles)).cast("int")
    all_tile_ids = explode(sequence(lit(0), lit(num_tiles - 1)))
    routed_questions = _route_questions_to_shards(
        questions, regions, cells, shards, probe_counts
    ).withColumn("tile", tile_id)
    members = _assign_members_to_shards(index.members, cells, shards).withColumn(
        "tile", all_tile_ids
    )
    schema = questions.select("question_id").schema[:]
    schema.add("vec_id", members.schema["vec_id"].dataType).add("similarity", "double")

    def search_shard(question_tile: pa.Table, shard_members: pa.Table) -> pa.Table:
        return _search_probed_cells(question_tile, shard_members, count)

    cogrouped = routed_questions.groupBy("shard", "tile").cogroup(
        members.groupBy("shard", "tile")
    )
    return rank_hits(
        cogrouped.applyInArrow(search_shard, schema), ["question_id"], count
    )


def _assign_cells_to_shards(cells: pa.Table, shard_rows: int) -> list[list[int]]:
    """Return each shard's cell indices, grouping cells by parent and splitting oversized cells."""
    cell_sizes = cells["population"].to_pylist()
    shards = []
    remaining_capacity = 0
    for cell_idx in pc.sort_indices(cells["parent"]).to_pylist():
        num_splits = math.ceil(cell_sizes[cell_idx] / shard_rows)
        for split_size in [cell_sizes[cell_idx] / num_splits] * num_splits:
            if split_size > remaining_capacity:
                shards.append([])
                remaining_capacity = shard_rows
            shards[-1].append(cell_idx)
            remaining_capacity -= split_size
    return shards


def _assign_members_to_shards(
    members: DataFrame, cells: pa.Table, shards: list[list[int]]
) -> DataFrame:
    """Assign each member a ``shard`` and its cell's ``bit`` position in that shard's bitmask."""
    rows = [
        (cell, shard_id, bit)
        for shard_id, shard in enumerate(shards)
        for bit, cell in enumerate(shard)
    ]
    cell, shard, bit = np.array(rows, np.int32).T
    layout = pa.table(
        {"parent": cells["vec_id"].take(cell), "shard": shard, "bit": bit}
    )
    locations = sort_array(collect_list(struct("shard", "bit"))).alias("places")
    cell_locations = (
        members.sparkSession.createDataFrame(layout).groupBy("parent").agg(locations)
    )
    location = get("places", pmod(xxhash64("vec_id"), size("places")).cast("int"))
    return (
        members.join(broadcast(cell_locations), "parent")
        .withColumn("place", location)
        .select("place.*", "vec_id", "embedding")
    )


def _route_questions_to_shards(
    questions: DataFrame,
    regions: pa.Table,
    cells: pa.Table,
    shards: list[list[int]],
    probe_counts: tuple[int, int],
) -> DataFrame:
    """Return one row per question and target ``shard``, with a bitmask of the ``probed`` cells."""
    parent_indices = pc.index_in(cells["parent"], regions["vec_id"]).to_numpy()
    unit_vectors = [
        to_normalized_matrix(table["embedding"]) for table in (regions, cells)
    ]
    sc = questions.sparkSession.sparkContext
    broadcast_index = sc.broadcast(
        (*unit_vectors, parent_indices, list(map(np.array, shards)))
    )

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region_matrix, cell_matrix, region_by_cell, cells_by_shard = (
            broadcast_index.value
        )
        for sub_batch in (
            sub_batch
            for batch in batches
            for sub_batch in _iter_question_batches(batch, len(cell_matrix))
        ):
            question_matrix = to_normalized_matrix(sub_batch["embedding"])
            region_mask = top_k_mask(question_matrix, region_matrix, probe_counts[0])
            cell_mask = top_k_mask(
                question_matrix,
                cell_matrix,
                probe_counts[1],
                region_mask.take(region_by_cell, axis=1),
            )
            for shard_id, shard_cells in enumerate(cells_by_shard):
                packed_bits = np.packbits(cell_mask.take(shard_cells, axis=1), axis=1)
                question_idx = np.flatnonzero(packed_bits.any(axis=1))
                bitmasks = pa.array(
                    [row.tobytes() for row in packed_bits[question_idx]], pa.binary()
                )
                routed_questions = sub_batch.take(question_idx).append_column(
                    "probed", bitmasks
                )
                yield routed_questions.append_column(
                    "shard", pa.array(np.full(len(question_idx), shard_id, np.int32))
                )

    question_vectors = questions.select("question_id", "embedding")
    schema = question_vectors.schema[:].add("probed", "binary").add("shard", "integer")
    return question_vectors.mapInArrow(route_partition, schema)


def _iter_question_batches(
    questions: pa.Table | pa.RecordBatch, scores_per_question: int
) -> Iterator:
    batch_size = max(1, MAX_SCORES_PER_BATCH // scores_per_question)
    return (
        questions.slice(start, batch_size)
        for start in range(0, len(questions), batch_size)
    )


def _search_probed_cells(
    questions: pa.Table, members: pa.Table, count: int
) -> pa.Table:
    """Return each question's top ``count`` members from the cells it probes in one shard."""
    members = members.sort_by("vec_id")

    def build_hits_table(
        batch: pa.Table, question_idx, vector_idx, similarity
    ) -> pa.Table:
        ids = [
            batch["question_id"].take(question_idx),
            members["vec_id"].take(vector_idx),
        ]
        return pa.table([*ids, similarity], ["question_id", "vec_id", "similarity"])

    if not len(questions) or not len(members):
        return build_hits_table(questions, *_empty_pairs())
    vector_matrix = to_normalized_matrix(members["embedding"])
    bits = members["bit"].to_numpy()
    order = np.argsort(bits, kind="stable")
    blocks = [
        _VectorBlock(
            bits[block_rows[0]],
            block_rows,
            vector_matrix[block_rows].astype(np.float32),
        )
        for cell_rows in np.split(order, np.flatnonzero(np.diff(bits[order])) + 1)
        for block_rows in np.array_split(
            cell_rows, math.ceil(len(cell_rows) / _BLOCK_ROWS)
        )
    ]
    batches = _iter_question_batches(questions, max(len(blocks), count, _BLOCK_ROWS))
    results = [
        build_hits_table(
            batch, *_top_k_probed_pairs(batch, vector_matrix, blocks, count)
        )
        for batch in batches
    ]
    return pa.concat_tables(results)


class _VectorBlock(NamedTuple):
    """A block of one cell's members: their row indices and single-precision unit vectors."""

    bit: int
    rows: np.ndarray
    rough: np.ndarray


def _empty_pairs() -> tuple[np.ndarray, ...]:
    return np.empty(0, int), np.empty(0, int), np.empty(0)


def _top_k_probed_pairs(
    questions: pa.Table,
    vector_matrix: np.ndarray,
    blocks: list[_VectorBlock],
    count: int,
) -> tuple[np.ndarray, ...]:
    """Find each probed block's maximum score in float32, then rescore the top blocks exactly.

    A question's lowest-ranked hit scores at least as high as its ``count``-th largest block
    maximum, so blocks below that threshold can be pruned.
    """
    question_matrix = to_normalized_matrix(questions["embedding"])
    bitmasks = np.frombuffer(
        b"".join(questions["probed"].to_numpy()), np.uint8
    ).reshape(len(question_matrix), -1)
    is_probed = np.unpackbits(bitmasks, axis=1).T.astype(bool, order="C")
    questions_f32 = question_matrix.astype(np.float32)
    max_scores = np.full(
        (max(len(blocks), count), len(question_matrix)), -np.inf, np.float32
    )
    for block, block_max in zip(blocks, max_scores):
        question_idx = np.flatnonzero(is_probed[block.bit])
        block_max[question_idx] = (
            block.rough @ questions_f32.take(question_idx, axis=0).T
        ).max(axis=0)

    tolerance = 2 * (question_matrix.shape[1] + 2) * np.finfo(np.float32).eps
    threshold = (
        np.maximum(np.partition(max_scores, -count, axis=0)[-count], -1) - tolerance
    )
    results, num_buffered = [_empty_pairs()], 0
    for block, block_max in zip(blocks, max_scores):
        if len(question_idx := np.flatnonzero(block_max >= threshold)):
            pairs = top_k_pairs(
                question_matrix[question_idx],
                vector_matrix[block.rows],
                count,
                at_least=threshold[question_idx],
            )
            results.append((question_idx[pairs[0]], block.rows[pairs[1]], pairs[2]))
            num_buffered += sum(map(len, pairs))
        if num_buffered > MAX_SCORES_PER_BATCH:
            results = [filter_top_k_pairs(*map(np.concatenate, zip(*results)), count)]
            num_buffered = 0
    return filter_top_k_pairs(*map(np.concatenate, zip(*results)), count)
