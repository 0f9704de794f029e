"""Exact similarity search over 64-bit fingerprints with vantage-point trees (Yianilos, 1993).

Each node splits its fingerprints into inner and outer partitions by Hamming distance from a vantage
point. By the triangle inequality, a matching pair either lies in one partition or straddles the
boundary, with both points within ``reach`` of it. A node's children are therefore the two partitions
and a *boundary shard* that overlaps both and is searched only for cross-boundary pairs. All
other pairs are pruned.

Over all 64 bits, nearly every point is within 4 of a boundary. The bits are therefore split into
enough blocks that a matching pair differs by at most 1 in some block, and each block gets a tree
that measures distance on its bits only. If a block gives no balanced split, all bits are tried.

Spark builds the upper levels until every shard fits in a task; tasks build the rest. Shards shrink
even within a huge near-duplicate cluster. Sampling only affects vantage points, never the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    concat,
    count,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from lakeworks.llm.components import UnionFind
from lakeworks.llm.documents import attach
from lakeworks.workspace import materialize

SHARD_SIZE = 2**16
MAX_LEAF_PAIRS = 2**16

_ALL_BITS = -1
_SAMPLE_SIZE = 128
_MAX_VANTAGE_ATTEMPTS = 3
_BALANCE_THRESHOLD = 0.25

# Boundary shards compare their left side with their right side. Other shards are self-joined.
_BOTH, _LEFT, _RIGHT = 0, 1, 2


class Split(NamedTuple):
    """A Hamming ball over the bits in ``mask``, where matching pairs differ by at most ``reach``."""

    vantage: int
    mask: int
    radius: int
    reach: int


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    shard_size: int = SHARD_SIZE,
    leaf_pairs: int = MAX_LEAF_PAIRS,
) -> DataFrame:
    """Return edges (``node``, ``other``) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``fingerprint`` values. Each shard emits
    at most one edge per member, which avoids a quadratic number of edges for large clusters.
    """
    if not 0 <= max_distance < 64 or shard_size < 4 or leaf_pairs < 1:
        raise ValueError(
            "the distance must be below 64, and shards must hold at least 4 members"
        )

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("fingerprint")
        points = shard["fingerprint"].to_numpy()
        sides = shard["side"].to_numpy()
        union_find = UnionFind(len(points))
        block_mask = shard["block"][0].as_py()
        for left, right in _iter_leaves(
            points, sides, block_mask, max_distance, leaf_pairs
        ):
            matches = np.flatnonzero(
                _bit_count(points[left, None] ^ points[right]) <= max_distance
            )
            if len(matches):
                union_find.link(
                    left[matches // len(right)], right[matches % len(right)]
                )
        roots = points[union_find.roots()]
        return pa.table(
            {"node": points[roots != points], "other": roots[roots != points]}
        )

    shards = _partition_into_shards(fingerprints, max_distance, shard_size)
    return shards.groupBy("shard").applyInArrow(
        search_shard, "node bigint, other bigint"
    )


def _bit_count(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _build_block_masks(max_distance: int) -> list[int]:
    """Return enough block masks that some block has at most one of ``max_distance`` differing bits."""
    blocks = np.array_split(
        np.uint64(1) << np.arange(64, dtype=np.uint64), max_distance // 2 + 1
    )
    return [int(block.sum().view(np.int64)) for block in blocks]


def _choose_split(points: np.ndarray, block_mask: int, max_distance: int) -> Split:
    """Choose a split with two non-empty partitions. Requires at least two distinct points."""
    best_balance, best_split = -1.0, None
    for mask, reach in ((block_mask, min(1, max_distance)), (_ALL_BITS, max_distance)):
        for attempt in range(_MAX_VANTAGE_ATTEMPTS):
            vantage = int(points[hash((len(points), attempt)) % len(points)])
            distance_cdf = np.cumsum(
                np.bincount(_bit_count((points ^ vantage) & mask))
            ) / len(points)
            balance = np.minimum(distance_cdf, 1 - distance_cdf)
            radius = int(balance.argmax())
            if balance[radius] > best_balance:
                best_balance = balance[radius]
                best_split = Split(vantage, mask, radius, reach)
            if best_balance >= _BALANCE_THRESHOLD:
                return best_split
    return best_split


def _iter_leaves(
    points: np.ndarray,
    sides: np.ndarray,
    block_mask: int,
    max_distance: int,
    leaf_pairs: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build a shard's tree and yield the two arrays of point indices to compare at each leaf."""

    def partition_members(members: np.ndarray, split: Split) -> tuple[np.ndarray, ...]:
        margin = _bit_count((points[members] ^ split.vantage) & split.mask).view(
            np.int8
        )
        margin = margin - split.radius
        is_inner = margin <= 0
        near_boundary = (-split.reach < margin) & (margin <= split.reach)
        return (
            members[is_inner],
            members[~is_inner],
            members[is_inner & near_boundary],
            members[~is_inner & near_boundary],
        )

    left = np.flatnonzero(sides != _RIGHT)
    stack = [(left, left if sides[0] == _BOTH else np.flatnonzero(sides == _RIGHT))]
    while stack:
        left, right = stack.pop()
        if len(left) * len(right) <= leaf_pairs:
            yield left, right
            continue
        split = _choose_split(
            points[max(left, right, key=len)], block_mask, max_distance
        )
        inner, outer, inner_boundary, outer_boundary = partition_members(left, split)
        if left is right:
            stack += [(inner, inner), (outer, outer), (inner_boundary, outer_boundary)]
        else:
            right_inner, right_outer, right_inner_boundary, right_outer_boundary = (
                partition_members(right, split)
            )
            stack += [(inner, right_inner), (inner_boundary, right_outer_boundary)]
            stack += [(outer, right_outer), (outer_boundary, right_inner_boundary)]


def _partition_into_shards(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Split shards level by level until none exceeds ``shard_size``. ``shard`` holds the tree path."""
    roots = [
        struct(
            lit(f"{block_idx}:").alias("shard"),
            lit(block_mask).cast("bigint").alias("block"),
        )
        for block_idx, block_mask in enumerate(_build_block_masks(max_distance))
    ]
    members = fingerprints.select(
        inline(array(*roots)), lit(_BOTH).alias("side"), "fingerprint"
    )
    final_shards = []
    while not (
        splits := _choose_oversized_shard_splits(members, max_distance, shard_size)
    ).isEmpty():
        final_shards.append(
            attach(members, splits.select("shard"), ["shard"], "left_anti")
        )
        members = materialize(
            _assign_child_shards(attach(members, splits, ["shard"], "inner")), "shards"
        )
    return reduce(DataFrame.unionByName, final_shards, members)


def _choose_oversized_shard_splits(
    members: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    schema = pa.schema(
        [("shard", pa.string())] + [(name, pa.int64()) for name in Split._fields]
    )

    def choose_shard_split(sample: pa.Table) -> pa.Table:
        sides = sample["side"].to_numpy()
        counts = sample["count"].to_numpy()
        if counts.sum() <= shard_size:
            return schema.empty_table()
        points = sample["fingerprint"].to_numpy()[
            sides == np.bincount(sides, counts).argmax()
        ]
        block_mask = sample["block"][0].as_py()
        shard = sample["shard"][0].as_py()
        split = _choose_split(np.sort(points), block_mask, max_distance)
        return pa.Table.from_pylist([{"shard": shard, **split._asdict()}], schema)

    sample_key = xxhash64("shard", "fingerprint")
    buckets = members.groupBy(
        "shard", "block", "side", pmod(sample_key, lit(_SAMPLE_SIZE)).alias("at")
    )
    samples = buckets.agg(
        count("*").alias("count"),
        min_by("fingerprint", sample_key).alias("fingerprint"),
    )
    split_ddl = ", ".join(f"{name} bigint" for name in Split._fields)
    splits = samples.groupBy("shard").applyInArrow(
        choose_shard_split, f"shard string, {split_ddl}"
    )
    return materialize(splits, "splits")


def _assign_child_shards(members: DataFrame) -> DataFrame:
    """Assign each row to its inner or outer shard, and also to a boundary shard if near the boundary."""

    def build_child(path_suffix: Column, new_side: Column) -> Column:
        return struct(
            concat("shard", path_suffix).alias("shard"), new_side.alias("side")
        )

    side, reach = col("side"), col("reach")
    differing_bits = (
        col("fingerprint").bitwiseXOR(col("vantage")).bitwiseAND(col("mask"))
    )
    margin = bit_count(differing_bits) - col("radius")
    is_inner = margin <= 0
    near_boundary = (-reach < margin) & (margin <= reach)
    boundary_side = when(side != _BOTH, side).when(is_inner, _LEFT).otherwise(_RIGHT)
    primary_child = build_child(when(is_inner, "i").otherwise("o"), side)
    boundary_child = build_child(
        when(is_inner == (boundary_side == _LEFT), "a").otherwise("b"), boundary_side
    )
    children = when(near_boundary, array(primary_child, boundary_child)).otherwise(
        array(primary_child)
    )
    return members.select(inline(children), "block", "fingerprint")
