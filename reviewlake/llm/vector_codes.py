"""Compressing vectors to short codes: each part of a vector becomes the number of a codebook entry.

Codebooks come from Lloyd's rounds (k-means). So that a round need not compare every vector with every
entry, the parts of some thousand vectors are kept in a cover tree, with the running sums of its points.
By the triangle inequality, a node whose nearest entry leads by more than the node's diameter gives all
its points to that entry at once. Only points below the other nodes are compared one by one.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.common import stored
from reviewlake.llm.vector_search import scaled_integers
from reviewlake.sources.tables import read_table

#: Parts of a vector, entries of a codebook, and Lloyd's rounds.
PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Vectors per cover tree, and points of a node that is not divided further.
BLOCK, LEAF = 4096, 32
#: Greatest scaled component; squared distances are exact up to here.
LARGEST = 1 << 24


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points (rows) to all entries (columns)."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


@dataclass
class CoverTree:
    """Points in an order in which every node is a stretch, and the nodes, parents first.

    A node's centre is its first point and all its points lie within `radius` of it. Its children's centres
    are more than half that radius apart, and the first child shares its centre.
    """

    order: np.ndarray
    points: np.ndarray
    sums: np.ndarray
    first: np.ndarray
    end: np.ndarray
    child: np.ndarray
    children: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, leaf: int = LEAF) -> CoverTree:
        order, nodes, k = np.arange(len(points)), [(0, len(points))] if len(points) else [], 0
        child, children, radius = [], [], []
        while k < len(nodes):
            first, end = nodes[k]
            own = order[first:end]
            far = squared(points[own], points[own[:1]])[:, 0]
            radius.append(float(np.sqrt(far.max())))
            child.append(len(nodes))
            if end - first > leaf and radius[-1] > 0:
                nearest, centres, half = np.zeros(len(own), np.int64), 1, radius[-1] / 2
                while np.sqrt(far.max()) > half:
                    to_new = squared(points[own], points[own[[far.argmax()]]])[:, 0]
                    nearest[to_new < far] = centres
                    far, centres = np.minimum(far, to_new), centres + 1
                # Within a child, its centre (at distance 0) comes first.
                by_child = np.lexsort((far, nearest))
                order[first:end] = own[by_child]
                cuts = first + np.cumsum(np.bincount(nearest))
                nodes += zip([first, *cuts[:-1].tolist()], cuts.tolist())
            children.append(len(nodes) - child[-1])
            k += 1
        first, end = np.array(nodes, np.int64).reshape(-1, 2).T
        sums = np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)])
        return cls(order, points[order], sums, first, end, np.array(child, np.int64),
                   np.array(children, np.int64), np.array(radius))

    def assigned(self, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Stretches of points and the nearest entry of each: arrays of first, end and entry.

        Of equally near entries, the first one counts.
        """
        # An entry equal to an earlier one never wins.
        own = np.sort(np.unique(entries, axis=0, return_index=True)[1])
        entries, nodes = entries[own], np.arange(min(1, len(self.first)))
        while len(nodes):
            to = np.sqrt(squared(self.points[self.first[nodes]], entries))
            near = to.argmin(axis=1)
            best = to[np.arange(len(nodes)), near]
            to[np.arange(len(nodes)), near] = np.inf
            sure = to.min(axis=1) - best > 2 * self.radius[nodes] * (1 + 1e-9) + 1e-6
            yield self.first[nodes[sure]], self.end[nodes[sure]], own[near[sure]]
            open_ = nodes[~sure]
            final = open_[self.children[open_] == 0]
            at = _stretches(self.first[final], self.end[final])
            yield at, at + 1, own[squared(self.points[at], entries).argmin(axis=1)]
            nodes = _stretches(self.child[open_], self.child[open_] + self.children[open_])

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the sum of the points of each entry."""
        counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
        for first, end, entry in self.assigned(entries):
            np.add.at(counts, entry, end - first)
            np.add.at(sums, entry, self.sums[end] - self.sums[first])
        return counts, sums

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's entry and squared distance to it, in the order that the points were given."""
        code, error = np.zeros(len(self.order), np.int64), np.zeros(len(self.order), np.int64)
        for first, end, entry in self.assigned(entries):
            code[_stretches(first, end)] = np.repeat(entry, end - first)
        error[self.order] = ((self.points - entries[code]) ** 2).sum(axis=1)
        code[self.order] = code.copy()
        return code, error


def _stretches(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from `first` to before `end`, one range after the other."""
    size = end - first
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, filled up with zeros."""
    size = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(size), width), np.int64)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    out[np.repeat(np.arange(len(size)), size), at] = vectors.flatten().to_numpy()
    return out


def cover_trees(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """One row per block of vectors: their ids and, pickled, a cover tree for each part."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK):
                block = batch.slice(first, BLOCK)
                trees = [CoverTree.of(p) for p in np.split(_matrix(block["v"], width), parts, axis=1)]
                ids = pa.ListArray.from_arrays(pa.array([0, len(block)], pa.int32()), block["id"])
                yield pa.RecordBatch.from_arrays([ids, pa.array([pickle.dumps(trees)])], ["ids", "trees"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(build, f"ids array<{kind}>, trees binary")


def improved(trees: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One of Lloyd's rounds: each entry becomes the mean of its points, rounded down.

    Entries without points stay. `codebooks` has the axes part, entry and component. Every task sends one
    sum per component of an entry, whatever it has read.
    """
    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for batch in batches:
            for pickled in batch["trees"]:
                for part, tree in enumerate(pickle.loads(pickled.as_py())):
                    n, s = tree.totals(codebooks[part])
                    counts[part] += n
                    sums[part] += s
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size)), pa.array(np.repeat(
            counts.ravel(), sums.shape[2])), pa.array(sums.ravel())], ["place", "n", "total"])

    found = trees.select("trees").mapInArrow(total, "place long, n long, total long").groupBy("place").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").toPandas()
    n, sums = (found[c].to_numpy(np.int64).reshape(codebooks.shape) for c in ("n", "total"))
    return np.where(n > 0, sums // np.maximum(n, 1), codebooks)


def compressed(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
               entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = 256
               ) -> tuple[DataFrame, np.ndarray]:
    """Learn a codebook for each of `parts` consecutive parts of the vectors, and encode all vectors.

    Components x are taken as floor(scale * x). The codebooks begin with the vectors of the smallest ids.
    Returns a table of id, code (two hexadecimal digits for each part) and error (the squared distance
    between the vector and its code's entries), and the codebooks with the axes part, entry and component.
    Vectors that are null or have a null or infinite component are left out. Shorter ones count as filled
    up with zeros, as does a length that `parts` doesn't divide. Rows that repeat an id are encoded each.
    Scaled components above 2**24 raise an error.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = vectors.select(F.col(id_col).alias("id"), scaled_integers(vector, scale).alias("v")).where(
        "v is not null")
    width, largest = rows.agg(F.max(F.size("v")), F.max(F.array_max(F.transform("v", F.abs)))).first()
    if (largest or 0) > LARGEST:
        raise ValueError(f"vector components must not exceed {LARGEST / scale}")
    width = max(1, -(-(width or 0) // parts)) * parts
    trees = stored(cover_trees(rows, width, parts), "cover-trees")
    start = _matrix(rows.orderBy("id", "v").limit(entries).select("v").toArrow()["v"].combine_chunks(), width)
    codebooks = np.stack(np.split(start, parts, axis=1))
    if len(start):
        for _ in range(rounds):
            codebooks = improved(trees, codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, pickled in enumerate(batch["trees"]):
                found = [t.codes(c) for t, c in zip(pickle.loads(pickled.as_py()), codebooks)]
                codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch["ids"][k].values, pa.array([c.tobytes().hex() for c in codes], pa.string()),
                     pa.array(sum(e for _, e in found))], ["id", "code", "error"])

    kind = rows.schema["id"].dataType.simpleString()
    return trees.mapInArrow(encode, f"id {kind}, code string, error long"), codebooks


def embedding_codes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of its label, and a digest of the codebooks."""
    rows = read_table(spark, tables_dir, "embeddings").select(
        F.struct("vec_id", "label").alias("id"), "embedding")
    found, codebooks = compressed(rows, "id")
    found = stored(found.select("id.vec_id", "id.label", "code", "error"), "codes")
    labels = found.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return found.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
