"""Cheap estimates over the review stream: distinct reviewers, text lengths, heavy hitters, and a
reproducible stratified sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.operators.entities import valid_reviews
from reviewlake.plans.sqlbase import ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.plans.store import entities_of


def approx_distinct_reviewers(entities: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per business: exact valid review count and an estimate of its distinct reviewers.

    One HyperLogLog sketch per business, built where the rows are and merged after the shuffle. It
    grows with its content up to 2**lg_k bytes, and its standard error is about 1 / sqrt(2**lg_k).
    """
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    return valid_reviews(entities).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_k)).alias("approx_reviewers"))


def approx_distinct_reviewers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_reviewers(entities_of(spark, tables_dir))


# Exact figures the estimates are checked against.
EXACT_DISTINCT_REVIEWERS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_business_id AS business_id, count(*) AS n_reviews,
       count(DISTINCT CASE WHEN t_user_id <> '' THEN t_user_id END) AS exact_reviewers
FROM vr GROUP BY 1
"""


def approx_text_length_quantiles(entities: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per star value: exact count and approximate 50th, 90th and 99th percentile of the text
    length in code points; each returned length occurs in the data, rank error n / accuracy.
    """
    v = valid_reviews(entities).select("stars", F.char_length("text").alias("len"))
    agg = v.groupBy("stars").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("stars", "n", *[F.col("q")[i].cast("int").alias(name)
                                      for i, name in enumerate(("p50", "p90", "p99"))])


def approx_text_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_text_length_quantiles(entities_of(spark, tables_dir))


TEXT_LENGTHS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT star AS stars, length(t_text) AS len FROM vr
"""


def heavy_hitter_businesses(entities: DataFrame, phi: float = 0.01,
                            tracked: int = 10000) -> DataFrame:
    """Businesses with at least a `phi` share of valid reviews, from one pass of bounded memory.

    A frequent-items sketch follows `tracked` businesses while the same aggregate counts all
    reviews. Its estimates are off by a few reviews in `tracked`, so that the cut at 0.95 * phi
    keeps every business with a share of phi and none with less than 0.9 * phi.
    """
    most = int(1 / (0.9 * phi)) + 1
    found = valid_reviews(entities).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(business_id, {most}, {max(tracked, most)})").alias("_top"))
    return found.select("_n", F.explode("_top").alias("_item")).where(
        F.col("_item.count") >= phi * 0.95 * F.col("_n")).select(
        F.col("_item.item").alias("business_id"), F.col("_item.count").alias("approx_reviews"))


def heavy_hitter_businesses_job(spark: SparkSession, tables_dir: str,
                                phi: float = 0.01) -> DataFrame:
    return heavy_hitter_businesses(entities_of(spark, tables_dir), phi)


BUSINESS_REVIEW_SHARES_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_business_id AS business_id, count(*) AS n, count(*) / (SELECT count(*) FROM vr) AS share
FROM vr GROUP BY 1
"""


def sample_reviews_by_stars(entities: DataFrame, fraction: float | dict[int, float] = 0.01,
                            seed: int = 7) -> DataFrame:
    """Keep each valid review row independently with its star value's fraction.

    Equal rows are counted and numbered, and a hash of the row, its number and the seed decides. So
    the same seed and rows give the same sample, however they are stored.
    """
    fr = fraction if isinstance(fraction, dict) else {s: float(fraction) for s in range(1, 6)}
    names = ["review_id", "business_id", "user_id", "stars"]
    rows = valid_reviews(entities).groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).select(
        *names, F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("_copy"))
    share = F.coalesce(*[F.when(F.col("stars") == s, F.lit(float(f))) for s, f in fr.items()],
                       F.lit(0.0))
    chance = F.pmod(F.xxhash64(*names, "_copy", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return rows.where(chance < share).select(*names)


def sample_reviews_by_stars_job(spark: SparkSession, tables_dir: str,
                                fraction: float = 0.01, seed: int = 7) -> DataFrame:
    return sample_reviews_by_stars(entities_of(spark, tables_dir), fraction, seed)
