"""Connected components of a distributed edge table, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.common import stored


def _ordered(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Each edge between different nodes once, the lesser node first."""
    return edges.where(F.col(a) != F.col(b)).select(
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _to_roots(parent: DataFrame) -> DataFrame:
    """Replace each node's parent by the root of its tree, doubling the distance each time."""
    while True:
        up = parent.select(F.col("node").alias("parent"), F.col("parent").alias("_root"))
        parent = stored(parent.join(up, "parent").select(
            "node", F.col("_root").alias("parent"),
            (F.col("_root") != F.col("parent")).alias("_moved")), "components")
        moved = parent.where("_moved").limit(1).count()
        parent = parent.drop("_moved")
        if not moved:
            return parent


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of the undirected edges (a, b) the least node of its component.

    Each pass points every node to its least neighbour, follows these pointers to their roots,
    and keeps only the edges between different roots; the number of nodes at least halves. All
    tables are written between passes, so that a node with very many edges is a large side of
    a plain join, which adaptive execution splits. Edges with a null end are left out.
    Returns (node, component); nodes without an edge to another node are absent.
    """
    edges = stored(_ordered(edges, "a", "b"), "components")
    labels = None
    while labels is None or edges.limit(1).count():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = _to_roots(stored(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("node"), F.least("a", "b").alias("parent")), "components"))
        roots = {side: parent.select(F.col("node").alias(side), F.col("parent").alias(f"_{side}"))
                 for side in "ab"}
        edges = stored(_ordered(edges.join(roots["a"], "a").join(roots["b"], "b"), "_a", "_b"),
                       "components")
        if labels is None:
            labels = parent.withColumnRenamed("parent", "component")
        else:
            up = parent.select(F.col("node").alias("component"), "parent")
            labels = stored(labels.join(up, "component", "left").select(
                "node", F.coalesce("parent", "component").alias("component")), "components")
    return labels
