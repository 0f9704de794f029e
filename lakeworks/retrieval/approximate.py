"""Batch approximate nearest neighbour (ANN) search in which every stored vector is also a query.

The index has two levels: each vector belongs to one *cell*, and each cell to one *region*. A query
probes its nearest regions, then the nearest cells within them, and is scored only against the
vectors in those cells. Probe counts are calibrated by running an exact search for a small sample
of queries and probing just enough to reach the target recall. Clustered data needs few probes.

Centroids are broadcast if they fit, which lets a query probe many cells at once (see
:mod:`lakeworks.retrieval.shards`). Otherwise each level runs as a tiled distributed join that
returns the same hits, so neither the vectors nor the centroids have to fit on one machine.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    lit,
    lpad,
    posexplode,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from lakeworks.operators.columns import union_batches
from lakeworks.operators.joins import lookup_join, salted_join
from lakeworks.operators.ranking import top_n_per_group
from lakeworks.operators.sizes import MAX_BROADCAST_BYTES, fits_in_broadcast
from lakeworks.retrieval.search import (
    TILE_ROWS,
    match_in_tiles,
    nearest_vectors,
    rank_hits,
)
from lakeworks.retrieval.shards import CellIndex, search_shards
from lakeworks.retrieval.vectors import is_valid_vector
from lakeworks.workspace import materialize

logger = logging.getLogger(__name__)

NUM_CALIBRATION_QUERIES = 256

# Exponents: n distinct vectors give about n ** _REGIONS regions and n ** _CELLS cells.
_REGIONS, _CELLS = 1 / 3, 2 / 3
_NO_LIMIT = 2**31 - 1

# Only the probed part of a shard is scored, so a shard can be larger than a tile.
_TILES_PER_SHARD = 4


@dataclass(frozen=True)
class _NeighbourSearcher:
    """Nearest neighbour search over ``size`` distinct vectors, in tiles of ``tile_rows`` rows."""

    size: int
    tile_rows: int

    def among_regions(
        self, queries: DataFrame, regions: DataFrame, count: int
    ) -> DataFrame:
        tile_counts = [
            lit(int(self.size**exponent) // self.tile_rows + 1)
            for exponent in (1, _REGIONS)
        ]
        candidates = match_in_tiles(queries, regions, [], *tile_counts, count)
        return rank_hits(candidates, ["question_id"], count)

    def among_siblings(
        self, queries: DataFrame, children: DataFrame, count: int
    ) -> DataFrame:
        """Search within each query's ``parent``, splitting skewed parents across multiple tasks."""
        combined = queries.selectExpr("parent", "true AS asks")
        combined = combined.union(children.selectExpr("parent", "false AS asks"))
        tile_grids = combined.groupBy("parent").agg(
            ceil(count_if("asks") / self.tile_rows).alias("rows"),
            ceil(count_if(~col("asks")) / self.tile_rows).alias("columns"),
        )
        skewed = materialize(tile_grids.filter("rows * columns > 1"), "crowded_parents")
        skewed = broadcast(skewed) if fits_in_broadcast(skewed) else skewed
        inputs = [df.join(skewed, "parent", "left") for df in (queries, children)]
        tile_counts = [coalesce(name, lit(1)) for name in ("rows", "columns")]
        candidates = match_in_tiles(*inputs, ["parent"], *tile_counts, count)
        return rank_hits(candidates, ["question_id"], count)

    def below(
        self,
        queries: DataFrame,
        parent_hits: DataFrame,
        children: DataFrame,
        count: int,
    ) -> DataFrame:
        """Find each query's nearest neighbours among the children of its ``parent_hits``."""
        parents = materialize(_hits_to_parent_ids(parent_hits), "visits")
        probes = parents.join(queries.select("question_id", "embedding"), "question_id")
        return self.among_siblings(probes, children, count)

    def in_shards(
        self,
        queries: DataFrame,
        index: CellIndex,
        probe_counts: tuple[int, int],
        count: int,
    ) -> DataFrame:
        """Search each query's nearest regions and cells using broadcast centroids."""
        return search_shards(
            queries, index, probe_counts, count, _TILES_PER_SHARD * self.tile_rows
        )

    def by_joins(
        self,
        queries: DataFrame,
        index: CellIndex,
        probe_counts: tuple[int, int],
        count: int,
    ) -> DataFrame:
        """Return the hits of :meth:`in_shards` without a broadcast, shuffling one row per probe."""
        regions = self.among_regions(queries, index.regions, probe_counts[0])
        cells = self.below(queries, regions, index.cells, probe_counts[1])
        return self.below(queries, cells, index.members, count)


def find_approximate_neighbours(
    vectors: DataFrame,
    count: int,
    recall: float = 0.9,
    tile_rows: int = TILE_ROWS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours of each vector, excluding the vector itself.

    The query's ``vec_id`` is returned as ``question_id``. The fraction of hits that are true
    nearest neighbours is about ``recall``, and every ``similarity`` is exact. Queries with too few
    hits are retried with more probes. Duplicate vectors are searched only once.
    """
    digests = [
        lpad(F.hex(xxhash64(lit(seed), "embedding")), 16, "0") for seed in (1, 2)
    ]
    hashed = vectors.select(
        "vec_id", "embedding", unhex(concat(*digests)).alias("question_id")
    )
    # Fetch one extra hit to allow for the self-match. Duplicates beyond top_k can never be hits.
    top_k = count + 1
    first_copies = top_n_per_group(
        hashed, ["question_id"], [asc("vec_id")], top_k, "copy_no"
    )
    candidates = materialize(first_copies, "vectors")
    hits = _search(candidates, top_k, recall, tile_rows, max_broadcast_bytes)

    sorted_hits = sort_array(collect_list(struct("hit_no", "vec_id", "similarity")))
    hits_by_query = hits.groupBy("question_id").agg(sorted_hits.alias("hits"))
    query_ids = hashed.select("question_id", col("vec_id").alias("asker"))
    neighbours = F.slice(
        F.filter("hits", lambda hit: hit["vec_id"] != col("asker")), 1, count
    )
    return (
        salted_join(query_ids, hits_by_query, ["question_id"])
        .select("asker", posexplode(neighbours).alias("place", "hit"))
        .select(
            col("asker").alias("question_id"),
            (col("place") + 1).cast("bigint").alias("hit_no"),
            "hit.vec_id",
            "hit.similarity",
        )
    )


def _search(
    vectors: DataFrame,
    count: int,
    recall: float,
    tile_rows: int,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Return the hits for each distinct vector, including its self-match."""
    queries = vectors.filter("copy_no = 1")
    row_count, distinct_count, dimensions, min_hash_fraction = vectors.agg(
        F.count("*"),
        expr("count_if(copy_no = 1)"),
        F.max(F.size("embedding")),
        F.min(_query_hash_fraction()),
    ).first()
    if not row_count:
        return nearest_vectors(queries, vectors, count)
    searcher = _NeighbourSearcher(distinct_count, tile_rows)
    index = _build_index(vectors, searcher, dimensions, min_hash_fraction)
    region_probes, cell_probes = _estimate_probe_counts(index, queries, count, recall)
    centroid_bytes = 8 * dimensions * (index.regions.count() + index.cells.count())
    search_fn = (
        searcher.in_shards
        if centroid_bytes <= max_broadcast_bytes
        else searcher.by_joins
    )

    required_hits, results = min(count, row_count), []
    while True:
        hits = materialize(
            search_fn(queries, index, (region_probes, cell_probes), count), "hits"
        )
        completed_ids = hits.filter(col("hit_no") == required_hits).select(
            "question_id"
        )
        queries = queries.join(completed_ids, "question_id", "left_anti")
        if queries.isEmpty():
            return union_batches([*results, hits])
        results.append(hits.join(completed_ids, "question_id", "left_semi"))
        region_probes = 2 * region_probes
        cell_probes = max(2 * cell_probes, required_hits)


def _query_hash_fraction() -> Column:
    return shiftrightunsigned(xxhash64("question_id"), 11) / 2.0**53


def _hits_to_parent_ids(hits: DataFrame) -> DataFrame:
    return hits.select("question_id", col("vec_id").alias("parent"))


def _build_index(
    vectors: DataFrame,
    searcher: _NeighbourSearcher,
    dimensions: int,
    min_hash_fraction: float,
) -> CellIndex:
    """Sample at least one pivot per index level and assign each vector to its nearest pivot."""

    def is_pivot(exponent: float) -> Column:
        return _query_hash_fraction() <= max(
            searcher.size ** (exponent - 1), min_hash_fraction
        )

    distinct = vectors.filter("copy_no = 1")
    regions = materialize(distinct.filter(is_pivot(_REGIONS)), "regions")
    region_assignments = _hits_to_parent_ids(
        searcher.among_regions(distinct, regions, 1)
    )
    # Pin each region pivot to its own region. Rounding could otherwise assign it to a
    # near-duplicate's region and leave its own with no cells.
    region_id = when(is_pivot(_REGIONS), col("vec_id")).otherwise(col("parent"))
    assigned = materialize(
        distinct.join(region_assignments, "question_id").withColumn(
            "parent", region_id
        ),
        "homes",
    )

    pivots = assigned.filter(is_pivot(_CELLS))
    cell_assignments = _hits_to_parent_ids(searcher.among_siblings(assigned, pivots, 1))
    members = materialize(vectors.join(cell_assignments, "question_id"), "cell_members")
    cells = _compute_centroids(members, dimensions).join(pivots, "vec_id")
    cell_embedding = coalesce("centre", "embedding").alias("embedding")
    cells = cells.select("vec_id", "parent", "population", cell_embedding)
    return CellIndex(regions, materialize(cells, "cells"), members)


def _compute_centroids(members: DataFrame, dimensions: int) -> DataFrame:
    """Compute each cell's centroid (mean direction), which routes queries better than its pivot."""
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    # Compute the norm before the explode; in the same select it would be recomputed per element.
    with_norm = members.withColumn("length", norm)
    exploded = with_norm.select("parent", "length", posexplode("embedding"))
    # Use fixed-point integers so the sum does not depend on row order.
    quantized = F.round(col("col") / col("length") * 2**20).cast("bigint")
    sums = exploded.groupBy("parent", "pos").agg(
        F.sum(quantized).cast("float").alias("total"), F.count("*").alias("population")
    )
    centroid = sort_array(collect_list(struct("pos", "total")))["total"]
    centroids = sums.groupBy(col("parent").alias("vec_id")).agg(
        centroid.alias("centre"), F.max("population").alias("population")
    )
    valid_centroid = when(is_valid_vector(col("centre"), dimensions), col("centre"))
    return centroids.withColumn("centre", valid_centroid)


def _estimate_probe_counts(
    index: CellIndex, queries: DataFrame, count: int, recall: float
) -> tuple[int, int]:
    """Estimate how many regions and cells to probe to reach ``recall`` on a sample of queries."""
    sample = queries.orderBy(xxhash64(lit(1), "question_id")).limit(
        NUM_CALIBRATION_QUERIES
    )
    sample = materialize(sample, "trial_questions")
    exact_hits = materialize(
        nearest_vectors(sample, index.members, count), "trial_hits"
    )
    cell_assignments = index.members.selectExpr(
        "vec_id", "question_id AS own", "parent AS cell"
    )
    ground_truth = lookup_join(
        cell_assignments, exact_hits, ["vec_id"], "inner"
    ).filter("own != question_id")
    ground_truth = ground_truth.join(
        index.cells.selectExpr("vec_id AS cell", "parent AS region"), "cell"
    )
    for level, centroids in (("region", index.regions), ("cell", index.cells)):
        ranked = nearest_vectors(sample, centroids, _NO_LIMIT)
        ranks = ranked.selectExpr(
            "question_id", f"vec_id AS {level}", f"hit_no AS {level}_rank"
        )
        ground_truth = ground_truth.join(ranks, ["question_id", level])
    rank_pairs = ground_truth.select("region_rank", "cell_rank").collect() or [(1, 1)]

    # Allocate a third of the allowed recall loss to the region level.
    region_probes = sorted(rank for rank, _ in rank_pairs)[
        math.ceil((2 + recall) / 3 * len(rank_pairs)) - 1
    ]
    cell_ranks = sorted(
        cell_rank
        for region_rank, cell_rank in rank_pairs
        if region_rank <= region_probes
    )
    cell_probes = cell_ranks[math.ceil(recall * len(rank_pairs)) - 1]
    logger.info(
        "each question probes %d regions and %d cells", region_probes, cell_probes
    )
    return region_probes, cell_probes
