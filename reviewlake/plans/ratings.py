"""Rating summaries: per business, city, category, state, user and month.

Every summary first aggregates valid reviews per business (or per business and month), which
Spark combines on the map side, and only then meets the business details: the joins are between
per-business tables, never between the review stream and anything large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import star_int, tstrip, valid_date
from reviewlake.functions.lists import ITEM, LIST, list_items
from reviewlake.operators.entities import latest_details, of_type, valid_reviews
from reviewlake.plans.sqlbase import DETAILS_CTE, ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.plans.store import entities_of


def per_business(valid: DataFrame) -> DataFrame:
    """(business_id, n, s): count and 64-bit star sum of valid reviews per business."""
    return valid.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stars").cast("long")).alias("s"))


def _mean(s: str = "s", n: str = "n"):
    return F.when(F.col(n) > 0, F.col(s) / F.col(n))


# --- per business --------------------------------------------------------------------------

def business_rating_summary(entities: DataFrame) -> DataFrame:
    """Per business: valid reviews, distinct reviewers, exact mean and the star histogram."""
    v = valid_reviews(entities)
    hist = [F.sum(F.when(F.col("stars") == i, 1).otherwise(0)).cast("long").alias(f"n{i}")
            for i in range(1, 6)]
    return v.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("n_reviewers"),
        F.avg("stars").alias("mean_stars"),
        *hist,
    )


def business_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_rating_summary(entities_of(spark, tables_dir))


BUSINESS_RATING_SUMMARY_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_business_id AS business_id, count(*) AS n_reviews,
       count(DISTINCT CASE WHEN t_user_id <> '' THEN t_user_id END) AS n_reviewers,
       avg(star) AS mean_stars,
       count(*) FILTER (WHERE star = 1) AS n1, count(*) FILTER (WHERE star = 2) AS n2,
       count(*) FILTER (WHERE star = 3) AS n3, count(*) FILTER (WHERE star = 4) AS n4,
       count(*) FILTER (WHERE star = 5) AS n5
FROM vr GROUP BY t_business_id
"""


def top_rated_per_city(entities: DataFrame, k: int = 5, min_reviews: int = 10) -> DataFrame:
    """The k best businesses per city by exact mean, among those with enough valid reviews.

    Ranking uses `row_number` limited to k, which Spark plans with a per-partition group
    limit before the window's shuffle.
    """
    agg = per_business(valid_reviews(entities)).where(F.col("n") >= min_reviews)
    cities = latest_details(entities).where(F.col("city") != "").select("business_id", "city")
    scored = agg.join(cities, "business_id").select(
        "city", "business_id", (F.col("s") / F.col("n")).alias("mean_stars"),
        F.col("n").alias("n_reviews"))
    w = Window.partitionBy("city").orderBy(F.desc("mean_stars"), F.desc("n_reviews"),
                                           "business_id")
    ranked = scored.withColumn("city_rank", F.row_number().over(w)).where(F.col("city_rank") <= k)
    return ranked.select("city", "city_rank", "business_id", "mean_stars", "n_reviews")


def top_rated_per_city_job(spark: SparkSession, tables_dir: str, k: int = 5,
                           min_reviews: int = 10) -> DataFrame:
    return top_rated_per_city(entities_of(spark, tables_dir), k, min_reviews)


TOP_RATED_PER_CITY_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE, DETAILS_CTE) + """
SELECT city, CAST(city_rank AS INTEGER) AS city_rank, business_id, mean_stars, n_reviews FROM (
  SELECT d.t_city AS city, a.business_id, a.mean_stars, a.n_reviews,
         row_number() OVER (PARTITION BY d.t_city
           ORDER BY a.mean_stars DESC, a.n_reviews DESC, a.business_id) AS city_rank
  FROM (SELECT t_business_id AS business_id, avg(star) AS mean_stars, count(*) AS n_reviews
        FROM vr GROUP BY 1 HAVING count(*) >= 10) a
  JOIN d ON d.t_business_id = a.business_id WHERE d.t_city <> '') x
WHERE city_rank <= 5
"""


def top_rated_damped(entities: DataFrame, k: int = 10, c: float = 10.0) -> DataFrame:
    """Top k businesses by (s + c*g) / (n + c), g the mean of all valid reviews.

    The global mean is a scalar subquery, planned once and shared by every row.
    """
    agg = per_business(valid_reviews(entities))
    g = agg.select((F.sum("s") / F.sum("n")).alias("g")).scalar()
    scored = agg.select("business_id", F.col("n").alias("n_reviews"),
                        ((F.col("s") + F.lit(c) * g) / (F.col("n") + F.lit(c))).alias("score"))
    return scored.orderBy(F.desc("score"), "business_id").limit(k).orderBy(
        F.desc("score"), "business_id")


def top_rated_damped_job(spark: SparkSession, tables_dir: str, k: int = 10,
                         c: float = 10.0) -> DataFrame:
    return top_rated_damped(entities_of(spark, tables_dir), k, c)


TOP_RATED_DAMPED_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, a AS (SELECT t_business_id AS business_id, count(*) AS n, sum(star) AS s FROM vr GROUP BY 1)
SELECT business_id, n AS n_reviews,
       (s + 10.0 * (SELECT sum(s) / sum(n) FROM a)) / (n + 10.0) AS score
FROM a ORDER BY score DESC, business_id LIMIT 10
"""


# --- per place and category ----------------------------------------------------------------

def _business_ratings_with(entities: DataFrame, *cols: str) -> DataFrame:
    """Every business with details: the chosen detail columns plus its review n and s."""
    extra = tuple(c for c in cols if c not in ("full_address", "categories", "city"))
    details = latest_details(entities, extra=extra).select("business_id", *cols)
    agg = per_business(valid_reviews(entities))
    return details.join(agg, "business_id", "left").fillna(0, ["n", "s"])


def city_rating_summary(entities: DataFrame) -> DataFrame:
    """Per trimmed city of the latest details: businesses, valid reviews, exact mean."""
    b = _business_ratings_with(entities, "city")
    return b.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.sum("n").cast("long").alias("n_reviews"),
        F.sum("s").alias("s")).select("city", "n_businesses", "n_reviews",
                                      _mean("s", "n_reviews").alias("mean_stars"))


def city_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_rating_summary(entities_of(spark, tables_dir))


_PER_BUSINESS_SQL = """pb AS (
  SELECT d.t_business_id AS business_id, d.t_city AS city, d.t_state AS state,
         d.t_categories AS categories,
         coalesce(a.n, 0) AS n, coalesce(a.s, 0) AS s
  FROM d LEFT JOIN (SELECT t_business_id, count(*) AS n, sum(star) AS s FROM vr GROUP BY 1) a
    ON a.t_business_id = d.t_business_id
)"""

CITY_RATING_SUMMARY_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE, DETAILS_CTE,
                                    _PER_BUSINESS_SQL) + """
SELECT city, count(*) AS n_businesses, CAST(sum(n) AS BIGINT) AS n_reviews,
       CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS mean_stars
FROM pb GROUP BY city
"""


def business_categories(entities: DataFrame) -> DataFrame:
    """One row per distinct (business_id, category) of each business's latest details."""
    d = latest_details(entities).select("business_id", "categories")
    items = d.select("business_id", F.explode(list_items(F.col("categories"))).alias("category"))
    return items.distinct()


def business_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_categories(entities_of(spark, tables_dir))


def category_rating_summary(entities: DataFrame) -> DataFrame:
    """Per category: businesses carrying it, their valid reviews and exact mean stars."""
    cats = business_categories(entities)
    agg = per_business(valid_reviews(entities))
    b = cats.join(agg, "business_id", "left").fillna(0, ["n", "s"])
    return b.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_businesses"), F.sum("n").cast("long").alias("n_reviews"),
        F.sum("s").alias("s")).select("category", "n_businesses", "n_reviews",
                                      _mean("s", "n_reviews").alias("mean_stars"))


def category_rating_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_rating_summary(entities_of(spark, tables_dir))


def state_city_rollup(entities: DataFrame) -> DataFrame:
    """Businesses and valid reviews by (state, city), per state and overall, via `rollup`."""
    b = _business_ratings_with(entities, "state", "city")
    g = b.rollup("state", "city").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_businesses"),
        F.sum("n").cast("long").alias("n_reviews"), F.sum("s").alias("s"))
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "state").otherwise("all")
    return g.select(level.alias("level"), "state", "city", "n_businesses", "n_reviews",
                    _mean("s", "n_reviews").alias("mean_stars"))


def state_city_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_city_rollup(entities_of(spark, tables_dir))


STATE_CITY_ROLLUP_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE, DETAILS_CTE,
                                  _PER_BUSINESS_SQL) + """
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, count(*) AS n_businesses, CAST(sum(n) AS BIGINT) AS n_reviews,
       CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS mean_stars
FROM pb GROUP BY ROLLUP (state, city)
"""


# --- per user and month --------------------------------------------------------------------

def top_reviewers(entities: DataFrame, k: int = 10) -> DataFrame:
    """The k users with most valid reviews: breadth and exact mean; ties by user_id."""
    v = valid_reviews(entities).where(F.col("user_id") != "")
    agg = v.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"))
    return agg.orderBy(F.desc("n_reviews"), "user_id").limit(k).orderBy(
        F.desc("n_reviews"), "user_id")


def top_reviewers_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_reviewers(entities_of(spark, tables_dir), k)


TOP_REVIEWERS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_user_id AS user_id, count(*) AS n_reviews, count(DISTINCT t_business_id) AS n_businesses,
       avg(star) AS mean_stars
FROM vr WHERE t_user_id <> '' GROUP BY 1 ORDER BY n_reviews DESC, user_id LIMIT 10
"""


def user_activity_summary(entities: DataFrame) -> DataFrame:
    """Per reviewing user: review rows, valid ones, mean stars, date range, declared count."""
    r = of_type(entities, "review").where(tstrip("user_id") != "").select(
        tstrip("user_id").alias("user_id"), star_int("stars").alias("stars"),
        valid_date("review_date").alias("d"))
    agg = r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count("stars").alias("n_valid"),
        F.avg("stars").alias("mean_stars"), F.min("d").alias("first_date"),
        F.max("d").alias("last_date"))
    u = of_type(entities, "user").select(
        tstrip("user_id").alias("user_id"),
        F.struct(F.col("loaded_at"), tstrip("review_count").alias("rc")).alias("v"))
    declared = u.groupBy("user_id").agg(F.max("v").alias("v")).select(
        "user_id",
        F.when(F.col("v.rc").rlike(r"^[+-]?[0-9]+$"),
               F.col("v.rc").try_cast("bigint")).alias("declared"))
    return agg.join(declared, "user_id", "left").select(
        "user_id", "n_reviews", "n_valid", "mean_stars", "first_date", "last_date", "declared")


def user_activity_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity_summary(entities_of(spark, tables_dir))


USER_ACTIVITY_SUMMARY_SQL = with_ctes(ENTITY_CTE) + """
, ur AS (
  SELECT t_user_id AS user_id, t_review_count AS rc,
         row_number() OVER (PARTITION BY t_user_id ORDER BY loaded_at DESC, t_review_count DESC) AS rn
  FROM e WHERE kind = 'user'
)
SELECT r.t_user_id AS user_id, count(*) AS n_reviews, count(star) AS n_valid,
       avg(star) AS mean_stars, min(rdate) AS first_date, max(rdate) AS last_date,
       any_value(CASE WHEN regexp_full_match(ur.rc, '[+-]?[0-9]+') THEN TRY_CAST(ur.rc AS BIGINT) END)
         AS declared
FROM e r LEFT JOIN ur ON ur.user_id = r.t_user_id AND ur.rn = 1
WHERE r.kind = 'review' AND r.t_user_id <> '' GROUP BY r.t_user_id
"""


def _dated_valid(entities: DataFrame) -> DataFrame:
    return valid_reviews(entities).where(F.col("review_date").isNotNull())


def monthly_review_volume(entities: DataFrame) -> DataFrame:
    """Per calendar month of the review date: valid reviews, businesses, exact mean."""
    v = _dated_valid(entities).withColumn("month", F.trunc("review_date", "month"))
    return v.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"))


def monthly_review_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_review_volume(entities_of(spark, tables_dir))


MONTHLY_REVIEW_VOLUME_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT CAST(date_trunc('month', rdate) AS DATE) AS month, count(*) AS n_reviews,
       count(DISTINCT t_business_id) AS n_businesses, avg(star) AS mean_stars
FROM vr WHERE rdate IS NOT NULL GROUP BY 1
"""


def business_monthly_trend(entities: DataFrame) -> DataFrame:
    """Per business and month: reviews, mean, and the cumulative count and mean so far.

    Reviews are first reduced to one row per (business, month), so the running totals are a
    window over at most one row per month of each business.
    """
    v = _dated_valid(entities).withColumn("month", F.trunc("review_date", "month"))
    m = v.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col("stars").cast("long")).alias("s"))
    w = Window.partitionBy("business_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "business_id", "month", "n_reviews", (F.col("s") / F.col("n_reviews")).alias("mean_stars"),
        F.sum("n_reviews").over(w).alias("cum_reviews"),
        (F.sum("s").over(w) / F.sum("n_reviews").over(w)).alias("cum_mean"))


def business_monthly_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_monthly_trend(entities_of(spark, tables_dir))


BUSINESS_MONTHLY_TREND_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, m AS (SELECT t_business_id AS business_id, CAST(date_trunc('month', rdate) AS DATE) AS month,
               count(*) AS n_reviews, sum(star) AS s
        FROM vr WHERE rdate IS NOT NULL GROUP BY 1, 2)
SELECT business_id, month, n_reviews, s / n_reviews AS mean_stars,
       CAST(sum(n_reviews) OVER w AS BIGINT) AS cum_reviews,
       sum(s) OVER w / sum(n_reviews) OVER w AS cum_mean
FROM m WINDOW w AS (PARTITION BY business_id ORDER BY month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# The list patterns as SQL string literal bodies (single quotes doubled).
_ITEM_SQL = ITEM.replace("'", "''")
_LIST_SQL = LIST.replace("'", "''")

BUSINESS_CATEGORIES_SQL = with_ctes(ENTITY_CTE, DETAILS_CTE) + f"""
SELECT DISTINCT t_business_id AS business_id, item[2:length(item) - 1] AS category
FROM (SELECT t_business_id, unnest(regexp_extract_all(t_categories, '{_ITEM_SQL}')) AS item
      FROM d WHERE regexp_full_match(t_categories, '{_LIST_SQL}'))
"""

CATEGORY_RATING_SUMMARY_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE, DETAILS_CTE,
                                        _PER_BUSINESS_SQL) + f"""
, cats AS (
  SELECT DISTINCT t_business_id AS business_id, item[2:length(item) - 1] AS category
  FROM (SELECT t_business_id, unnest(regexp_extract_all(t_categories, '{_ITEM_SQL}')) AS item
        FROM d WHERE regexp_full_match(t_categories, '{_LIST_SQL}'))
)
SELECT category, count(*) AS n_businesses, CAST(sum(n) AS BIGINT) AS n_reviews,
       CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS mean_stars
FROM cats JOIN pb USING (business_id) GROUP BY category
"""
