"""Merkle trees over a dataset: one root digest that vouches for every row, and proofs per row.

Leaves are numbered within their group and hashed eight at a time until one node is left. The tree is
kept as aligned blocks of 512 leaves, whose tops are the leaves of the next blocks, up to a single top.
A changed leaf makes a new version of the tree that shares all nodes with the old one but those above
the leaf, which are copied block by block (Driscoll et al., "Making Data Structures Persistent", 1989).
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.llm.common import stored

#: Nodes hashed into one, and levels of a block.
FANOUT, HEIGHT = 8, 3
BLOCK = FANOUT ** HEIGHT

NODES = "grp string, at long, n long, digest string"
#: Beside the way from a node to the top lie other nodes: on each level, those before and those after it.
PATHS = "grp string, at long, before array<string>, after array<string>, top string"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def block_levels(digests: list[str], n: int) -> list[list[str]]:
    """All levels of one block, the given nodes first; `n` is the number of nodes in the whole level."""
    levels = [digests]
    for _ in range(HEIGHT):
        if n == 1:
            break
        below, n = levels[-1], -(-n // FANOUT)
        levels.append([digest_of("".join(below[i:i + FANOUT])) for i in range(0, len(below), FANOUT)])
    return levels


def siblings(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """What lies before and after the way from node `at` of a block to its top, level by level."""
    before, after = [], []
    for level in levels[:-1]:
        run = at - at % FANOUT
        before.append("".join(level[run:at]))
        after.append("".join(level[at + 1:run + FANOUT]))
        at //= FANOUT
    return before, after


def copied_path(leaf: str, before: list[str], after: list[str]) -> list[str]:
    """The nodes that a version with this leaf copies, up to its top; all others are shared."""
    path = [leaf]
    for left, right in zip(before, after):
        path.append(digest_of(left + path[-1] + right))
    return path


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number rows within `grp` by `order`: adds at (from 0) and n (rows of the group).

    Rows are sorted across tasks by ranges, so that a group of any size is spread over many. Only the
    number of each group's rows in each task is gathered.
    """
    ranged = rows.repartitionByRange("grp", *order).sortWithinPartitions("grp", *order)
    ranged = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "ranged").withColumn(
        "_task", F.shiftright("_id", 33))
    parts = ranged.groupBy("grp", "_task").agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_size"))
    group = Window.partitionBy("grp")
    earlier = group.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    places = parts.select("grp", "_task", F.sum("_size").over(group).alias("n"), (
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return ranged.join(places, ["grp", "_task"]).withColumn("at", F.col("_id") + F.col("_shift")).drop(
        "_id", "_task", "_shift")


def _blocks(nodes: DataFrame):
    return nodes.groupBy("grp", F.expr(f"at div {BLOCK}").alias("block"))


def _block_top(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    n = nodes["n"][0].as_py()
    top = block_levels(nodes["digest"].to_pylist(), n)[-1]
    return pa.table({"grp": nodes["grp"][:1], "at": [nodes["at"][0].as_py() // BLOCK],
                     "n": [-(-n // BLOCK)], "digest": top})


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("at")
    levels = block_levels(nodes["digest"].to_pylist(), nodes["n"][0].as_py())
    upper = above.to_pylist()[0]
    ways = [siblings(levels, i) for i in range(len(nodes))]
    return pa.table({
        "grp": nodes["grp"], "at": nodes["at"],
        "before": pa.array([b + upper["before"] for b, _ in ways], pa.list_(pa.string())),
        "after": pa.array([a + upper["after"] for _, a in ways], pa.list_(pa.string())),
        "top": [upper["top"]] * len(nodes)})


def paths_above(nodes: DataFrame) -> DataFrame:
    """The way from the top of each block of nodes to the top of its group, as PATHS.

    `nodes` has the columns of NODES. The tops of blocks are the nodes of the next round, which has 512
    times fewer of them.
    """
    tops = stored(_blocks(nodes.select("grp", "at", "n", "digest")).applyInArrow(_block_top, NODES), "tops")
    if tops.where("n > 1").isEmpty():
        none = F.array().cast("array<string>")
        return tops.select("grp", "at", none.alias("before"), none.alias("after"), F.col("digest").alias("top"))
    return stored(node_paths(tops, paths_above(tops)), "paths")


def node_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The way from each node to the top of its group, given `paths_above` of them."""
    return _blocks(nodes).cogroup(above.groupBy("grp", "at")).applyInArrow(_node_paths, PATHS)


def _proved(leaves: pa.Table, above: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("at")
    levels = block_levels(leaves["digest"].to_pylist(), leaves["n"][0].as_py())
    upper = above.to_pylist()[0]
    rest = "".join(b + a for b, a in zip(upper["before"], upper["after"]))
    proofs, roots = [], []
    for i, received in enumerate(leaves["received"].to_pylist()):
        before, after = siblings(levels, i)
        proofs.append(digest_of("".join(b + a for b, a in zip(before, after)) + rest))
        version = copied_path(received, before, after)
        roots.append(copied_path(version[-1], upper["before"], upper["after"])[-1])
    same = [upper["root"]] * len(leaves)
    return pa.table({
        "id": leaves["id"], "leaf": leaves["digest"], "subroot": [upper["top"]] * len(leaves), "root": same,
        "proof_sha256": proofs, "folded_root": roots, "verified": [r == upper["root"] for r in roots]})


def row_digest(*columns: Column) -> Column:
    """A row's leaf: SHA-256 of its values, each as `-` if null, else its UTF-8 length, `:` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def verified_rows(rows: DataFrame, leaf: Column, received: Column, id_col: str = "doc_id",
                  group_col: str = "lang") -> DataFrame:
    """Check received rows against the Merkle tree of the original ones.

    `leaf` and `received` are digests (see `row_digest`) of each row as it was and as it came. Each group
    (nulls are one) has a tree of its rows by id; the groups' tops, by name and null first, are the leaves
    of the dataset's tree. Returns per row: id, leaf, subroot (its group's top), root, proof_sha256 (of the
    nodes beside its way to the root), folded_root (the root of the version that has the received row in
    place of the original) and verified (whether that is the root). Rows with equal ids are ordered by
    their digests; a null id comes first. An empty table has no root and gives no rows.
    """
    leaves = stored(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("grp"),
        F.col(id_col).alias("id"), leaf.alias("digest"), received.alias("received")), "leaves")
    leaves = stored(numbered(leaves, "id", "digest", "received"), "numbered")
    above = paths_above(leaves)
    tops = stored(numbered(above.where("at = 0").select(
        F.lit("").alias("grp"), F.col("grp").alias("name"), F.col("top").alias("digest")), "name"), "subroots")
    groups = node_paths(tops.drop("name"), paths_above(tops)).join(tops.select("at", "name"), "at").select(
        F.col("name").alias("grp"), F.col("before").alias("_b"), F.col("after").alias("_a"),
        F.col("top").alias("root"))
    above = above.join(groups, "grp").select(
        "grp", "at", F.concat("before", "_b").alias("before"), F.concat("after", "_a").alias("after"), "top",
        "root")
    kind = leaves.schema["id"].dataType.simpleString()
    return _blocks(leaves).cogroup(above.groupBy("grp", "at")).applyInArrow(
        _proved, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, "
                 "folded_root string, verified boolean")
