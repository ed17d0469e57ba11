"""Jobs about reviewers: how far their stars can be relied on, and whether they stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import tstrip, valid_date
from reviewlake.operators.entities import of_type, valid_reviews
from reviewlake.plans.sqlbase import ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.plans.store import entities_of


def reviewer_trust_scores(entities: DataFrame) -> DataFrame:
    """Per user, how far their stars lie from what others gave the same businesses.

    A review is compared with the mean stars of the business's valid reviews by anyone else. That mean
    follows from two sums, of the business and of the user there, so reviews never meet each other; each
    user's reviews of a business are one row with a count per star value.
    """
    stars = range(1, 6)
    by_user = valid_reviews(entities).groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"),
        *[F.count_if(F.col("stars") == k).alias(f"n{k}") for k in stars])
    total = by_user.groupBy("business_id").agg(F.sum("n").alias("all_n"), F.sum("s").alias("all_s"))
    others = F.col("all_n") - F.col("n")
    mean = F.when(others > 0, (F.col("all_s") - F.col("s")) / others)
    compared = by_user.where("user_id <> ''").join(total, "business_id").withColumn("mean", mean)
    distance = sum((F.col(f"n{k}") * F.abs(k - F.col("mean")) for k in stars), F.lit(0.0))
    users = compared.groupBy("user_id").agg(
        F.sum("n").alias("n_reviews"),
        F.coalesce(F.sum(F.when(F.col("mean").isNotNull(), F.col("n"))), F.lit(0)).alias("n_compared"),
        F.sum(F.col("s") - F.col("n") * F.col("mean")).alias("above"), F.sum(distance).alias("distance"))
    off = F.when(F.col("n_compared") > 0, F.col("distance") / F.col("n_compared"))
    return users.select(
        "user_id", "n_reviews", "n_compared",
        F.when(F.col("n_compared") > 0, F.col("above") / F.col("n_compared")).alias("bias"),
        off.alias("mean_abs_deviation"), (1 / (1 + off)).alias("trust"))


def reviewer_trust_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_trust_scores(entities_of(spark, tables_dir))


# The same scores by comparing each review with every other review of its business.
REVIEWER_TRUST_SCORES_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, r AS (SELECT row_number() OVER () AS rid, t_user_id AS u, t_business_id AS b, star FROM vr),
m AS (SELECT r.rid, any_value(r.u) AS u, any_value(r.star) - avg(o.star) AS d
      FROM r LEFT JOIN r o ON o.b = r.b AND o.u <> r.u WHERE r.u <> '' GROUP BY r.rid)
SELECT u AS user_id, count(*) AS n_reviews, count(d) AS n_compared, avg(d) AS bias,
       avg(abs(d)) AS mean_abs_deviation, 1 / (1 + avg(abs(d))) AS trust
FROM m GROUP BY u
"""


def reviewer_cohort_retention(entities: DataFrame) -> DataFrame:
    """Of the users whose first review fell in a month, how many wrote one in each later month.

    Reviews are first reduced to one row per user and month, so that no user has many rows.
    """
    months = of_type(entities, "review").select(
        tstrip("user_id").alias("user_id"),
        F.trunc(valid_date("review_date"), "month").alias("month")).where(
        "user_id <> '' and month is not null").distinct()
    first = F.min("month").over(Window.partitionBy("user_id"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = months.withColumn("cohort_month", first).groupBy(
        "cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("n_active"))
    # Everybody is active in the month that they begin in.
    sizes = active.where("months_since = 0").select("cohort_month", F.col("n_active").alias("cohort_size"))
    return active.join(sizes, "cohort_month").withColumn(
        "retention", F.col("n_active") / F.col("cohort_size"))


def reviewer_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_cohort_retention(entities_of(spark, tables_dir))


REVIEWER_COHORT_RETENTION_SQL = with_ctes(ENTITY_CTE) + """
, r AS (SELECT t_user_id AS u, date_trunc('month', rdate)::DATE AS m FROM e
        WHERE kind = 'review' AND t_user_id <> '' AND rdate IS NOT NULL),
c AS (SELECT u, min(m) AS c FROM r GROUP BY u),
s AS (SELECT c, count(*) AS n FROM c GROUP BY c)
SELECT c.c AS cohort_month, date_diff('month', c.c, r.m)::INTEGER AS months_since,
       count(DISTINCT r.u) AS n_active, any_value(s.n) AS cohort_size,
       count(DISTINCT r.u) / any_value(s.n) AS retention
FROM r JOIN c USING (u) JOIN s ON s.c = c.c GROUP BY 1, 2
"""
