"""Exact nearest vectors by inner product, with candidates eliminated through a pivot table.

The distances of every vector to a set of pivots are computed once. By the triangle inequality the
largest difference between a query's and a vector's distances to a pivot bounds their distance from
below, and so their inner product from above. Vectors are evaluated in the order of their bounds
until no bound can reach the results found (Micó, Oncina and Vidal, 1994).

The table is grouped by nearest pivot. Each query searches its own group first, and then only the
groups whose ranges of distances allow a score as good as the results it has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.common import stored
from reviewlake.sources.tables import read_table

#: Pivots, and the vector components that a block of rows or of queries holds, on average.
PIVOTS, BLOCK_VALUES = 32, 1 << 20


def scaled_integers(vector: str = "embedding", scale: int = 256) -> Column:
    """floor(scale * x) of each component; null if the vector or a component is unusable."""
    usable = F.forall(vector, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def best_in_block(query: np.ndarray, own: int, to_pivots: np.ndarray, vectors: np.ndarray,
                  squares: np.ndarray, table: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int, least: float = -np.inf) -> list[tuple[int, int]]:
    """The k best rows of a block for one query, as (score, position), ties to the smaller id.

    `table` has a line of distances for each pivot. Rows that don't reach the score `least` are left out.
    """
    bound = np.abs(table - to_pivots[:, None]).max(axis=0)
    most = (query @ query + squares - bound * bound) / 2
    most += 1 + 1e-9 * (query @ query + squares)
    most[rows == own] = -np.inf
    left, best, step = np.flatnonzero(most >= least), [], 64
    while len(left):
        if len(left) > step:
            first = np.argpartition(-most[left], step - 1)
            now, left = left[first[:step]], left[first[step:]]
        else:
            now, left = left, left[:0]
        now = now[most[now] > -np.inf]
        scores = vectors[now] @ query
        # Only rows that may be among the best are taken out of the arrays to be put in order.
        kth = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        good = scores >= max(least, kth)
        best += zip((-scores[good]).tolist(), ids[now[good]].tolist(), now[good].tolist())
        best = sorted(best)[:k]
        if len(best) == k:
            left = left[most[left] >= -best[-1][0]]
        step *= 4
    return [(int(-score), at) for score, _, at in best]


def _per_group(numbers: np.ndarray) -> Column:
    """The number that belongs to a row's group."""
    return F.array(*[F.lit(int(x)) for x in numbers])[F.col("group")]


def _compared(asked: DataFrame, table: DataFrame, sizes: np.ndarray, width: int, k: int) -> DataFrame:
    """The k best rows of each query in each block of the groups it is sent to.

    Groups are cut into blocks of rows and of queries, so a group of any size is spread over tasks.
    """
    most = max(1, BLOCK_VALUES // max(1, width))
    queries = np.zeros(len(sizes), np.int64)
    for group, n in asked.groupBy("group").count().collect():
        queries[group] = n
    row_blocks, query_blocks = _per_group(sizes // most + 1), _per_group(-(-queries // most))
    own_block = F.xxhash64("row")
    # New names for the columns of one side, as both sides come from the same table.
    table = table.where(query_blocks > 0).select(
        *[F.col(c).alias(c) for c in ("id", "v", "row", "pivots", "group")], F.pmod(own_block, row_blocks).cast("int").alias("a"),
        F.explode(F.sequence(F.lit(1), query_blocks)).alias("b"))
    asked = asked.select(
        "id", "v", "row", "pivots", "least", "group",
        (F.pmod(own_block, query_blocks) + 1).cast("int").alias("b"),
        F.explode(F.sequence(F.lit(0), row_blocks - 1)).alias("a"))

    def search(asked: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
        found, ids, numbers = [], table["id"].to_numpy(), table["row"].to_numpy()
        if len(table) and len(asked):
            block, to = _matrix(table["v"], width), np.stack(table["pivots"], axis=1)
            squares = (block * block).sum(axis=1)
            for id_, v, own, p, least in zip(asked["id"], _matrix(asked["v"], width), asked["row"],
                                             asked["pivots"], asked["least"]):
                found += [(own, id_, ids[at], score) for score, at in best_in_block(
                    v, own, p, block, squares, to, ids, numbers, k, least)]
        return pd.DataFrame(found, columns=["row", "query_id", "vec_id", "score"])

    kind = table.schema["id"].dataType.simpleString()
    keys = ["group", "a", "b"]
    return asked.groupBy(*keys).cogroup(table.groupBy(*keys)).applyInPandas(
        search, f"row long, query_id {kind}, vec_id {kind}, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def groups_in_reach(to: np.ndarray, least: np.ndarray, low: np.ndarray, high: np.ndarray
                    ) -> np.ndarray:
    """Whether a group may hold a row that scores `least` or more, for each query and group.

    `to` holds the queries' distances to the pivots, `low` and `high` the ranges of each group's
    rows. The first pivot is the origin, so its distances are the lengths of the vectors.
    """
    out = np.zeros((len(to), len(low)), bool)
    for group, (a, b) in enumerate(zip(low, high)):
        apart = np.maximum(np.maximum(a - to, to - b).max(axis=1), 0)
        squares = to[:, 0] ** 2 + b[0] ** 2
        out[:, group] = (squares - apart ** 2) / 2 + 1 + 1e-9 * squares >= least
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector: str = "embedding", scale: int = 256) -> DataFrame:
    """The k vectors with the greatest inner product for each query row, itself excluded.

    Components are turned into integers first, so that scores are exact. Rows that can't be scored
    (null vectors, null or infinite components, null ids) take no part; a shorter vector counts as
    filled up with zeros. Rows that repeat an id are rows of their own. Returns (query_id, rank,
    vec_id, score). Vectors in clusters let most groups be skipped; if all vectors lie about equally
    far apart, every query meets every group.
    """
    rows = stored(vectors.select(
        F.col(id_col).alias("id"), scaled_integers(vector, scale).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
        F.monotonically_increasing_id().alias("row")).where("id is not null and v is not null"),
        "vectors")
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0
    chosen = rows.orderBy(F.xxhash64("row")).limit(PIVOTS).select("v").toPandas()["v"]
    pivots = np.vstack([np.zeros((1, width)), _matrix(chosen, width)])

    @F.pandas_udf("array<double>")
    def to_pivots(v: pd.Series) -> pd.Series:
        return pd.Series(list(distances(_matrix(v, width), pivots)))

    @F.pandas_udf("int")
    def nearest_pivot(to: pd.Series) -> pd.Series:
        return pd.Series([int(d[1:].argmin()) for d in to], dtype="int32")

    rows = stored(rows.withColumn("pivots", to_pivots("v")).withColumn(
        "group", nearest_pivot("pivots")), "pivot-table")
    each = [F.col("pivots")[i] for i in range(len(pivots))]
    sizes = np.zeros(PIVOTS, np.int64)
    low, high = np.zeros((2, PIVOTS, len(pivots)))
    for group, n, a, b in rows.groupBy("group").agg(
            F.count(F.lit(1)), F.array(*map(F.min, each)), F.array(*map(F.max, each))).collect():
        sizes[group], low[group], high[group] = n, a, b

    queries = rows.where("query")
    near = stored(_ranked(_compared(queries.withColumn("least", F.lit(float("-inf"))), rows, sizes,
                                    width, k), k).drop("rank"), "own-groups")

    @F.pandas_udf("array<int>")
    def others(to: pd.Series, own: pd.Series, least: pd.Series) -> pd.Series:
        if not len(to):
            return pd.Series([], dtype=object)
        reach = groups_in_reach(np.stack(to), least.to_numpy(), low, high) & (sizes > 0)
        reach[np.arange(len(own)), own] = False
        return pd.Series([np.flatnonzero(r).astype(np.int32) for r in reach])

    reached = near.groupBy("row").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score").cast("double")).alias("least"))
    asked = queries.join(reached, "row", "left").withColumn(
        "least", F.coalesce("least", F.lit(float("-inf")))).withColumn(
        "group", F.explode(others("pivots", "group", "least")))
    far = _compared(asked, rows, sizes, width, k)
    return _ranked(near.unionByName(far), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth id."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


#: The same matches for DuckDB, by comparing all pairs.
NEAREST_EMBEDDINGS_SQL = """
WITH v AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
s AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.e, c.e)::BIGINT AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
       vec_id, score FROM s QUALIFY rank <= 5
"""
