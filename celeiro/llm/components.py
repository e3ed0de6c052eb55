"""Connected components of a document graph, each labelled with its minimum id."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.runtime import Batches, Columns, map_batches, checkpoint_and_cleanup
from celeiro.operators.components import connected_components
from celeiro.operators.joins import skew_join


class DisjointSets:
    """Union-find in which the root of a set is its smallest member."""

    def __init__(self) -> None:
        self.parents: dict[int, int] = {}

    def find(self, node: int) -> int:
        while (parent := self.parents.get(node, node)) != node:
            self.parents[node] = self.parents.get(parent, parent)
            node = parent
        return node

    def unite(self, node_a: int, node_b: int) -> None:
        min_root, max_root = sorted([self.find(node_a), self.find(node_b)])
        if min_root != max_root:
            self.parents[max_root] = min_root


def find_connected_components(edges: DataFrame, max_edges_per_task: int) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, omitting the minimum nodes themselves.

    ``edges`` holds materialised ``(a, b)`` pairs. Graphs with up to ``max_edges_per_task`` edges use union-find in a
    single task. Larger graphs are contracted in parallel passes.
    """
    if edges.count() <= max_edges_per_task:
        return checkpoint_and_cleanup(
            map_batches(
                edges.coalesce(1), _union_find_partition, "node long, component long"
            ),
            "components",
        )
    labels = checkpoint_and_cleanup(connected_components(edges), "labels")
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    relabelled = skew_join(labels, min_nodes, ["component"]).select(
        "node", F.col("smallest").alias("component")
    )
    return checkpoint_and_cleanup(relabelled.filter("node != component"), "components")


def _union_find_partition(batches: Batches) -> Iterator[Columns]:
    sets = DisjointSets()
    for batch in batches:
        for node_a, node_b in zip(
            batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True
        ):
            sets.unite(node_a, node_b)
    nodes = list(sets.parents)
    yield [nodes, [sets.find(node) for node in nodes]]
