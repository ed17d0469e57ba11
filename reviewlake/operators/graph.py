"""Graph algorithms on edge DataFrames.

Connected components use the alternating large-star / small-star rounds of Kiveris et al.
("Connected Components in MapReduce and Beyond", 2014), which converge in O(log^2 n) rounds
whatever the graph's diameter. Each round is a grouped `min` and a join, and the edge table is
checkpointed to the session's reliable checkpoint folder after every round so lineage never
grows. Hub and authority scores are power iterations of two sparse matrix-vector products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources.tables import work_root


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    d = _undirected(e)
    m = d.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least("src", "m").alias("m"))
    out = d.join(m, "src").where(F.col("dst") > F.col("src")).select(
        F.col("dst").alias("src"), F.col("m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    d = _undirected(e).where(F.col("dst") < F.col("src"))
    m = d.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = d.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    centers = m.select("src", F.col("m").alias("dst"))
    out = spokes.unionByName(centers)
    return out.where(F.col("src") != F.col("dst")).distinct()


def _signature(e: DataFrame) -> tuple:
    h = F.xxhash64("src", "dst")
    row = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("x"),
                F.sum(F.pmod(h, F.lit(2_147_483_647))).alias("s")).first()
    return (row["n"], row["x"], row["s"])


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Label every node of an undirected graph with the least node of its component.

    `edges` has string columns src and dst. Returns (node, component). Nodes appear only
    through their edges.
    """
    work_root(edges.sparkSession)
    e = _undirected(edges).checkpoint()
    sig = _signature(e)
    for _ in range(max_rounds):
        e = _small_star(_large_star(e)).checkpoint()
        new_sig = _signature(e)
        if new_sig == sig:
            break
        sig = new_sig
    else:
        raise RuntimeError("connected components did not converge")
    nodes = _undirected(edges).select(F.col("src").alias("node")).distinct()
    labels = _undirected(e).groupBy("src").agg(F.min("dst").alias("m")).select(
        F.col("src").alias("node"), F.least("src", "m").alias("component"))
    return nodes.join(labels, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def _best_mix(overlap: np.ndarray, product: np.ndarray) -> tuple[float, np.ndarray]:
    """The mix of a few vectors v with the greatest v'Bv / v'v, and that quotient.

    `overlap` holds the vectors' inner products and `product` those with B applied to one side.
    """
    length = np.sqrt(np.maximum(np.diag(overlap), 0))
    scale = np.divide(1.0, length, out=np.zeros_like(length), where=length > 0)
    size, axes = np.linalg.eigh(overlap * np.outer(scale, scale))
    basis = axes[:, size > 1e-12] / np.sqrt(size[size > 1e-12])
    values, mixes = np.linalg.eigh(basis.T @ (product * np.outer(scale, scale)) @ basis)
    return float(values[-1]), scale * (basis @ mixes[:, -1])


def hits(edges: DataFrame, tol: float = 1e-9, max_iter: int = 200) -> tuple[DataFrame, DataFrame]:
    """Hub and authority scores of a weighted bipartite graph (src -> dst, weight w).

    Both are unit-length, the leading singular vectors of A. The authorities are the leading
    eigenvector x of B = A'A, found by the locally optimal conjugate gradient method: each round
    takes the best mix of x, its residual r = Bx - qx and the last step p, which converges much
    faster than repeated multiplication when the two greatest singular values are close. Vectors
    stay in a table, checkpointed every round; only their 3 x 3 inner products reach the driver.
    Fails if the residual is still above `tol` times the eigenvalue q after `max_iter` rounds.
    """
    work_root(edges.sparkSession)
    e = edges.select("src", "dst", F.col("w").cast("double").alias("w")).persist()

    def hubs_from(auth: DataFrame) -> DataFrame:
        return e.join(auth, "dst").groupBy("src").agg(
            F.sum(F.col("w") * F.col("score")).alias("score"))

    def multiplied(v: DataFrame, name: str) -> DataFrame:
        return e.join(hubs_from(v), "src").groupBy("dst").agg(
            F.sum(F.col("w") * F.col("score")).alias(name))

    start = e.select("dst").distinct().select("dst", F.lit(1.0).alias("x"))
    state = start.join(multiplied(start.withColumnRenamed("x", "score"), "bx"), "dst").select(
        "*", F.lit(0.0).alias("p"), F.lit(0.0).alias("bp")).checkpoint()
    q, size = state.agg(F.sum(F.col("x") * F.col("bx")) / F.sum(F.col("x") * F.col("x")),
                        F.sqrt(F.sum(F.col("x") * F.col("x")))).first()
    names = ("x", "r", "p")
    for _ in range(max_iter):
        if q is None:
            break
        state = state.withColumn("r", F.col("bx") - q * F.col("x"))
        if state.agg(F.sqrt(F.sum(F.col("r") * F.col("r")))).first()[0] <= tol * q * size:
            break
        state = state.join(multiplied(state.select("dst", F.col("r").alias("score")), "br"),
                           "dst").checkpoint()
        sums = np.array(state.agg(*[F.sum(F.col(a) * F.col(kind + b)) for kind in ("", "b")
                                    for a in names for b in names]).first()).reshape(2, 3, 3)
        q, (cx, cr, cp) = _best_mix(sums[0], (sums[1] + sums[1].T) / 2)
        size = 1.0
        step = {k: float(cr) * F.col(k + "r") + float(cp) * F.col(k + "p") for k in ("", "b")}
        state = state.select("dst", (float(cx) * F.col("x") + step[""]).alias("x"),
                             (float(cx) * F.col("bx") + step["b"]).alias("bx"),
                             step[""].alias("p"), step["b"].alias("bp"))
    else:
        raise RuntimeError("hub scores did not converge")

    def scores(v: DataFrame, key: str) -> DataFrame:
        norm = v.agg(F.sqrt(F.sum(F.col("score") * F.col("score")))).first()[0]
        return v.select(key, (F.abs("score") / norm).alias("score"))

    authorities = scores(state.select("dst", F.col("x").alias("score")), "dst").checkpoint()
    hubs = scores(hubs_from(authorities), "src").checkpoint()
    e.unpersist()
    return hubs, authorities
