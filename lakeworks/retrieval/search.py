"""Exact similarity search.

Questions have ``question_id`` and ``embedding``; stored vectors have ``vec_id`` and ``embedding``.
All embeddings must be valid (see :func:`lakeworks.retrieval.vectors.is_valid_vector`). Pairs are
scored in a bounded matrix within each task, which emits only its top candidates per question.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from lakeworks.operators.joins import lookup_join
from lakeworks.operators.ranking import top_n_per_group
from lakeworks.operators.sizes import MAX_BROADCAST_BYTES
from lakeworks.retrieval.vectors import top_k_matches

TILE_ROWS = 16_384


def rank_hits(candidates: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` candidates per key, ranked in ``hit_no``; lowest ID breaks ties."""
    order = [desc("similarity"), asc("vec_id")]
    return top_n_per_group(candidates, keys, order, count, "hit_no")


def nearest_vectors(questions: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` vectors most similar to each question."""
    candidates = generate_candidates(
        questions, vectors.select("vec_id", "embedding"), count
    )
    return rank_hits(candidates, ["question_id"], count)


def nearest_permitted_vectors(
    questions: DataFrame,
    vectors: DataFrame,
    permissions: DataFrame,
    count: int,
    places: int | None = None,
) -> DataFrame:
    """Return the top ``count`` accessible vectors for each principal and question.

    Vectors belong to a ``collection``, and ``permissions`` holds distinct pairs of ``principal``
    and ``collection``. The top hits are selected per collection, so an inaccessible vector never
    displaces an accessible one, and each vector is scored once regardless of how many principals
    can access it. If ``places`` is set, similarities are rounded before ranking.
    """
    permitted_collections = permissions.select("collection").distinct()
    stored_vectors = vectors.select("vec_id", "collection", "embedding")
    permitted_vectors = lookup_join(
        stored_vectors, permitted_collections, ["collection"], "left_semi"
    )
    candidates = generate_candidates(questions, permitted_vectors, count, places=places)
    collection_hits = rank_hits(candidates, ["question_id", "collection"], count)
    principal_hits = lookup_join(
        collection_hits.drop("hit_no"), permissions, ["collection"], "inner"
    )
    return rank_hits(
        principal_hits.drop("collection"), ["principal", "question_id"], count
    )


def generate_candidates(
    questions: DataFrame,
    vectors: DataFrame,
    count: int,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    tile_rows: int = TILE_ROWS,
    places: int | None = None,
) -> DataFrame:
    """Return a superset of each question's top ``count`` matches, per collection if present.

    If their measured size fits in ``max_broadcast_bytes``, the questions are broadcast and the
    vectors are scanned without a shuffle. Otherwise both sides are partitioned into tiles.
    """
    questions = questions.select("question_id", "embedding")
    num_questions, num_values = questions.agg(
        F.count("*"), F.sum(array_size("embedding"))
    ).first()
    if 8 * (num_values or 0) > max_broadcast_bytes:
        tile_counts = [
            lit(max(1, math.ceil(num_rows / tile_rows)))
            for num_rows in (num_questions, vectors.count())
        ]
        return match_in_tiles(questions, vectors, [], *tile_counts, count, places)
    broadcast_questions = vectors.sparkSession.sparkContext.broadcast(
        questions.toArrow()
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_in_batches(
                broadcast_questions.value, pa.table(batch), count, places
            ).to_batches()

    return vectors.mapInArrow(match_partition, _hit_schema(questions, vectors))


def match_in_tiles(
    questions: DataFrame,
    vectors: DataFrame,
    join_keys: Sequence[str],
    num_question_tiles: Column,
    num_vector_tiles: Column,
    count: int,
    places: int | None = None,
) -> DataFrame:
    """Match questions and vectors with equal ``join_keys``, in tiles of bounded size.

    Each side of a group is hash-partitioned into the given number of tiles. Each pair of tiles is
    one unit of work, so a skewed group is spread across many tasks.
    """

    def hash_to_tile(key: str, num_tiles: Column) -> Column:
        return pmod(xxhash64(key), num_tiles).cast("int")

    def explode_tile_ids(num_tiles: Column) -> Column:
        return explode(sequence(lit(0), (num_tiles - 1).cast("int")))

    tile_keys = [*join_keys, "_row", "_column"]
    vector_columns = [
        name
        for name in ("vec_id", "collection", "embedding")
        if name in vectors.columns
    ]
    tiled_questions = (
        questions.withColumn("_row", hash_to_tile("question_id", num_question_tiles))
        .withColumn("_column", explode_tile_ids(num_vector_tiles))
        .select(*tile_keys, "question_id", "embedding")
    )
    tiled_vectors = (
        vectors.withColumn(
            "_column", hash_to_tile("vec_id", num_vector_tiles)
        ).withColumn("_row", explode_tile_ids(num_question_tiles))
        # Alias the columns to avoid ambiguous references when both sides come from one table.
        .select(*[col(name).alias(name) for name in (*tile_keys, *vector_columns)])
    )

    def match_tile_pair(question_tile: pa.Table, vector_tile: pa.Table) -> pa.Table:
        return _match_in_batches(
            question_tile, vector_tile.select(vector_columns), count, places
        )

    cogrouped = tiled_questions.groupBy(*tile_keys).cogroup(
        tiled_vectors.groupBy(*tile_keys)
    )
    return cogrouped.applyInArrow(
        match_tile_pair, _hit_schema(questions, vectors.select(*vector_columns))
    )


def _match_in_batches(
    questions: pa.Table, vectors: pa.Table, count: int, places: int | None
) -> pa.Table:
    if not questions.num_rows or not vectors.num_rows:
        fields = [
            questions.field("question_id"),
            *vectors.drop_columns("embedding").schema,
        ]
        return pa.schema([*fields, ("similarity", pa.float64())]).empty_table()
    if "collection" not in vectors.column_names:
        return top_k_matches(questions, vectors, count, places)
    vectors = vectors.sort_by("collection")
    collection_names = vectors["collection"].to_numpy()
    _, starts, sizes = np.unique(
        collection_names, return_index=True, return_counts=True
    )
    groups = (vectors.slice(start, size) for start, size in zip(starts, sizes))
    return pa.concat_tables(
        top_k_matches(questions, group, count, places) for group in groups
    )


def _hit_schema(questions: DataFrame, vectors: DataFrame) -> StructType:
    schema = StructType()
    for field in [questions.schema["question_id"], *vectors.drop("embedding").schema]:
        schema.add(field.name, field.dataType)
    return schema.add("similarity", "double")
