"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.operators.frames import materialise
from celeiro.operators.joins import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member node.

    Nodes with only self-loops are excluded. Each iteration merges every node into a nearby one chosen by a newly
    seeded hash. This shrinks even a long chain by a constant factor, so the iteration count is logarithmic.
    High-degree nodes never end up in a single task: they are partially aggregated and split in the joins.
    """
    edges = _materialise_edges(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(_find_merge_targets(edges, seed=len(mappings)))
        edges = _materialise_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1])
        )
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _materialise_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return materialise(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct(),
        "links",
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then apply one pointer-jumping step."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("id")
            )
            for name in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("choice")
    )
    targets = candidates.groupBy("node").agg(F.min("choice")["id"].alias("component"))
    return materialise(_relabel_nodes(targets, "component", targets), "merges")


def _relabel_nodes(df: DataFrame, node_col: str, targets: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    mapping = targets.select(
        F.col("node").alias(node_col), F.col("component").alias("_target")
    )
    relabelled = skew_join(df, mapping, [node_col], "left").withColumn(
        node_col, F.coalesce("_target", node_col)
    )
    return relabelled.select(*df.columns)
