"""Connected components of a graph, with task-local and distributed implementations."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from lakeworks.llm.documents import attach
from lakeworks.workspace import materialize

_MAX_PENDING_EDGES = 2**18


class UnionFind:
    """Union-find over node ids in ``range(size)``. Memory use is independent of the edge count."""

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._pending: list[np.ndarray] = []
        self._n_pending = 0

    def link(self, src_nodes: np.ndarray, dst_nodes: np.ndarray) -> None:
        """Union each node in ``src_nodes`` with the corresponding node in ``dst_nodes``."""
        edges = self._roots[np.stack([src_nodes, dst_nodes])]
        self._pending.append(edges[:, edges[0] != edges[1]])
        self._n_pending += self._pending[-1].shape[1]
        if self._n_pending > _MAX_PENDING_EDGES:
            self.roots()

    def roots(self) -> np.ndarray:
        """Apply pending edges and return the smallest node id in each node's component."""
        edges = np.concatenate([np.empty((2, 0), np.int64), *self._pending], axis=1)
        self._pending, self._n_pending = [], 0
        while edges.size:
            np.minimum.at(self._roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            edges = self._roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        return self._roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in a (``node``, ``other``) edge list.

    Each iteration contracts the graph by relabelling every node to the lowest-ranked of itself and
    its neighbours, then dropping self-loops. The ranking alternates between node id order, which
    collapses the star graphs from :class:`UnionFind` in one step, and a new random order, which
    shrinks any graph by a constant fraction (Bögeholz, Brand and Todor, 2020).
    """
    mappings = []
    edges = materialize(edges.select("node", "other").distinct(), "links")
    for iteration in itertools.count():
        mappings.append(materialize(_choose_merge_targets(edges, iteration), "moves"))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", mappings[-1]), "other", mappings[-1]
        )
        edges = materialize(relabelled.filter("node != other").distinct(), "links")
        if edges.isEmpty():
            break

    labels = mappings[0].select(
        col("mover").alias("node"), col("to").alias("component")
    )
    for mapping in mappings[1:]:
        labels = _relabel_nodes(labels, "component", mapping)
    return materialize(labels, "components")


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def rank(column: str) -> Column:
        return xxhash64(column, lit(iteration)) if iteration % 2 else col(column)

    target = when(rank("node") < rank("other"), col("node")).otherwise(col("other"))
    candidates = edges.select(
        explode(array("node", "other")).alias("mover"), target.alias("to")
    )
    return candidates.groupBy("mover").agg(min_by("to", rank("to")).alias("to"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = attach(df, mapping.withColumnRenamed("mover", column), [column])
    return joined.withColumn(column, coalesce("to", column)).drop("to")
