"""Graph reachability over edge tables, with iterations logarithmic in the longest path length."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, explode, lit, struct

from lakeworks.operators.joins import lookup_join, salted_join
from lakeworks.workspace import materialize

MAX_LINKS_PER_ROW = 50_000


def follow_links(
    links: DataFrame,
    group_col: str,
    start_node: str,
    max_links_per_row: int = MAX_LINKS_PER_ROW,
) -> DataFrame:
    """Return every distinct ``node`` reachable from ``start_node`` in each group.

    ``links`` has one row per group and ``node``, with the ``next`` node or null. A chain may
    contain a cycle or end at a node that has no row; that node is included in the result.

    Groups with at most ``max_links_per_row`` links are collected into one row and traversed with a
    single shuffle. Larger groups use pointer doubling, which distributes links across all tasks.
    """
    group_sizes = links.groupBy(group_col).count()
    large_groups = group_sizes.filter(col("count") > max_links_per_row).select(
        group_col
    )
    if large_groups.isEmpty():
        return _traverse_collected_links(links, group_col, start_node)
    small_group_links, large_group_links = (
        lookup_join(links, large_groups, [group_col], how)
        for how in ("left_anti", "left_semi")
    )
    start_nodes = large_groups.withColumn("node", lit(start_node))
    return _traverse_collected_links(
        small_group_links, group_col, start_node
    ).unionByName(
        _traverse_by_pointer_doubling(large_group_links, start_nodes, group_col)
    )


def _traverse_collected_links(
    links: DataFrame, group_col: str, start_node: str
) -> DataFrame:
    def traverse_chain(edges: list[dict]) -> list[str]:
        successors = {edge["node"]: edge["next"] for edge in edges}
        visited, node = set(), start_node
        while node is not None and node not in visited:
            visited.add(node)
            node = successors.get(node)
        return sorted(visited)

    @arrow_udf("array<string>")
    def find_reachable_nodes(chains: pa.Array) -> pa.Array:
        return pa.array(
            [traverse_chain(chain.as_py()) for chain in chains], pa.list_(pa.string())
        )

    chains_df = links.groupBy(group_col).agg(
        collect_list(struct("node", "next")).alias("_chain")
    )
    return chains_df.select(
        group_col, explode(find_reachable_nodes("_chain")).alias("node")
    )


def _traverse_by_pointer_doubling(
    links: DataFrame, start_nodes: DataFrame, group_col: str
) -> DataFrame:
    """Find the nodes reachable from ``start_nodes`` by pointer doubling.

    In iteration k, ``visited`` holds a chain's first 2**k nodes and ``jumps`` span 2**k links.
    """
    visited = start_nodes
    jumps = links.dropna(subset=["next"])
    while True:
        targets = visited.join(jumps, [group_col, "node"]).select(
            group_col, col("next").alias("node")
        )
        new_nodes = materialize(
            targets.distinct().join(visited, [group_col, "node"], "left_anti"),
            "reached",
        )
        if new_nodes.isEmpty():
            return visited
        visited = visited.unionByName(new_nodes)
        next_jumps = jumps.select(
            group_col, col("node").alias("next"), col("next").alias("beyond")
        )
        doubled_jumps = salted_join(jumps, next_jumps, [group_col, "next"])
        jumps = materialize(
            doubled_jumps.select(group_col, "node", col("beyond").alias("next")),
            "jumps",
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and minimum ``hops`` for each connected pair of distinct nodes.

    Once all distances up to d are known, every longer shortest path of up to 2d hops is a path of
    exactly d hops followed by a known path. Only those pairs are joined, and cycles need no special
    handling. Salting distributes the paths through a high-degree node across several tasks.
    """
    distinct_edges = (
        edges.filter(col("source") != col("target"))
        .select("source", "target")
        .distinct()
    )
    paths = frontier = materialize(
        distinct_edges.withColumn("hops", lit(1).cast("bigint")), "paths"
    )
    distance = 1
    while not frontier.isEmpty():
        prefixes = frontier.select("source", col("target").alias("via"))
        candidates = (
            salted_join(prefixes, paths.withColumnRenamed("source", "via"), ["via"])
            .filter(col("source") != col("target"))
            .groupBy("source", "target")
            .agg((F.min("hops") + distance).alias("hops"))
        )
        new_paths = materialize(
            candidates.join(paths, ["source", "target"], "left_anti"), "paths"
        )
        distance *= 2
        paths = paths.unionByName(new_paths)
        frontier = new_paths.filter(col("hops") == distance)
    return paths
