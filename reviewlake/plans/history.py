"""Time-ordered jobs: change history, as-of lookups, rolling and running figures, sequences.

Windows are always over pre-reduced rows where the answer allows it: one row per business and
day for the rolling mean, one row per user and day for bursts and gaps, one row per business
and load time for versions. A business or user with a huge share of all reviews therefore
never puts its raw reviews into one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import tstrip, valid_date
from reviewlake.operators.entities import latest_details, of_type, valid_reviews
from reviewlake.plans.sqlbase import DETAILS_CTE, ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.plans.store import entities_of
from reviewlake.sources.tables import new_output_dir, work_root

VERSION_FIELDS = ("name", "full_address", "categories", "city", "state", "is_open")


# --- business versions ---------------------------------------------------------------------

def business_history_scd2(entities: DataFrame) -> DataFrame:
    """Validity intervals of each business's versions (type-2 slowly changing dimension).

    Rows of an id are ordered by loaded_at, then the version tuple; a row opens a new version
    unless its tuple equals the previous row's.
    """
    b = of_type(entities, "business").where(tstrip("business_id") != "")
    rows = b.select(tstrip("business_id").alias("business_id"), "loaded_at",
                    *[tstrip(c).alias(c) for c in VERSION_FIELDS]).distinct()
    order = ["loaded_at", *VERSION_FIELDS]
    w = Window.partitionBy("business_id").orderBy(*order)
    tup = F.struct(*VERSION_FIELDS)
    starts = rows.withColumn("_prev", F.lag(tup).over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != tup))
    nxt = F.lead("loaded_at").over(w)
    out = starts.select("business_id", *VERSION_FIELDS, F.col("loaded_at").alias("valid_from"),
                        nxt.alias("valid_to"), F.lead(F.lit(1)).over(w).isNull().alias(
                            "is_current"))
    return out.select("business_id", "name", "full_address", "city", "categories", "state",
                      "is_open", "valid_from", "valid_to", "is_current")


def business_history_scd2_job(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write the history table to a new folder and return it."""
    path = out_dir or new_output_dir(spark, "business_history")
    business_history_scd2(entities_of(spark, tables_dir)).write.mode("errorifexists").parquet(
        path)
    return spark.read.parquet(path)


BUSINESS_HISTORY_SCD2_SQL = with_ctes(ENTITY_CTE) + """
, r AS (SELECT DISTINCT t_business_id AS business_id, loaded_at, t_name AS name,
          t_full_address AS full_address, t_categories AS categories, t_city AS city,
          t_state AS state, t_is_open AS is_open
        FROM e WHERE kind = 'business' AND t_business_id <> ''),
s AS (SELECT *, lag((name, full_address, categories, city, state, is_open)) OVER w AS prev
      FROM r WINDOW w AS (PARTITION BY business_id
        ORDER BY loaded_at, name, full_address, categories, city, state, is_open))
SELECT business_id, name, full_address, city, categories, state, is_open,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM s WHERE prev IS NULL OR prev <> (name, full_address, categories, city, state, is_open)
WINDOW w AS (PARTITION BY business_id
  ORDER BY loaded_at, name, full_address, categories, city, state, is_open)
"""


def business_versions_by_load(entities: DataFrame) -> DataFrame:
    """Per business and load time, the version in force from then until the next load time.

    Rows loaded at the same time resolve to the greatest (full_address, categories, city).
    """
    b = of_type(entities, "business").where(tstrip("business_id") != "")
    per_load = b.groupBy(tstrip("business_id").alias("business_id"), "loaded_at").agg(
        F.max(F.struct(*[tstrip(c).alias(c) for c in ("full_address", "categories", "city")]))
        .alias("v"))
    w = Window.partitionBy("business_id").orderBy("loaded_at")
    return per_load.select("business_id", F.col("loaded_at").alias("valid_from"),
                           F.lead("loaded_at").over(w).alias("valid_to"),
                           F.col("v.city").alias("city"))


def review_business_as_of(entities: DataFrame) -> DataFrame:
    """Each review with the business version loaded at or before the review's load time.

    An equi-join on business_id with a range condition on the version's validity interval;
    each review meets exactly the one interval containing its load time, or none.
    """
    r = of_type(entities, "review").where(tstrip("business_id") != "").select(
        tstrip("review_id").alias("review_id"), tstrip("business_id").alias("business_id"),
        F.col("loaded_at").alias("review_loaded_at"))
    v = business_versions_by_load(entities).withColumnRenamed("business_id", "_bid")
    cond = ((r["business_id"] == v["_bid"]) & (v["valid_from"] <= r["review_loaded_at"])
            & (v["valid_to"].isNull() | (r["review_loaded_at"] < v["valid_to"])))
    return r.join(v, cond, "left").select(
        "review_id", "business_id", "review_loaded_at",
        F.col("valid_from").alias("business_loaded_at"), "city")


def review_business_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_business_as_of(entities_of(spark, tables_dir))


REVIEW_BUSINESS_AS_OF_SQL = with_ctes(ENTITY_CTE) + """
, b AS (SELECT t_business_id AS bid, loaded_at AS bl, t_full_address, t_categories, t_city
        FROM e WHERE kind = 'business' AND t_business_id <> ''),
r AS (SELECT t_review_id AS review_id, t_business_id AS business_id,
             loaded_at AS review_loaded_at FROM e
      WHERE kind = 'review' AND t_business_id <> '')
SELECT review_id, business_id, review_loaded_at,
       (SELECT bl FROM b WHERE bid = r.business_id AND bl <= r.review_loaded_at
        ORDER BY bl DESC, t_full_address DESC, t_categories DESC, t_city DESC LIMIT 1)
         AS business_loaded_at,
       (SELECT t_city FROM b WHERE bid = r.business_id AND bl <= r.review_loaded_at
        ORDER BY bl DESC, t_full_address DESC, t_categories DESC, t_city DESC LIMIT 1) AS city
FROM r
"""


# --- per business over time ----------------------------------------------------------------

def _dated(entities: DataFrame) -> DataFrame:
    return valid_reviews(entities).where(F.col("review_date").isNotNull())


def rolling_rating_90_days(entities: DataFrame, days: int = 90) -> DataFrame:
    """Per business and review day: reviews that day, and count and mean over `days` days."""
    d = _dated(entities).groupBy("business_id", F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_day"), F.sum(F.col("stars").cast("long")).alias("s_day"))
    w = Window.partitionBy("business_id").orderBy(F.unix_date("day")).rangeBetween(
        -(days - 1), 0)
    n90 = F.sum("n_day").over(w)
    return d.select("business_id", "day", "n_day", n90.alias("n_90"),
                    (F.sum("s_day").over(w) / n90).alias("mean_90"))


def rolling_rating_90_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_rating_90_days(entities_of(spark, tables_dir))


ROLLING_RATING_90_DAYS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, d AS (SELECT t_business_id AS business_id, rdate AS day, count(*) AS n_day, sum(star) AS s_day
        FROM vr WHERE rdate IS NOT NULL GROUP BY 1, 2)
SELECT business_id, day, n_day,
       CAST(sum(n_day) OVER w AS BIGINT) AS n_90, sum(s_day) OVER w / sum(n_day) OVER w AS mean_90
FROM d WINDOW w AS (PARTITION BY business_id ORDER BY day
                    RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""


def city_rating_percentiles(entities: DataFrame, min_reviews: int = 5,
                            partitions: int | None = None) -> DataFrame:
    """Dense rank and percent rank of each business's exact mean within its city.

    Businesses are range-partitioned by (city, mean descending), so a city with a large share
    of all businesses spans many partitions while equal (city, mean) keys stay together. Ranks
    are taken inside each (city, partition) and shifted by running totals over the small
    per-(city, partition) count table, which gives the exact city-wide ranks.
    """
    agg = valid_reviews(entities).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("stars").alias("mean_stars")).where(
        F.col("n") >= min_reviews)
    b = agg.join(latest_details(entities).select("business_id", "city"), "business_id")
    spark = entities.sparkSession
    work_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Checkpointed so both uses below see the same partition ids, even after a lost executor.
    ranged = b.repartitionByRange(parts, "city", F.desc("mean_stars")).withColumn(
        "_pid", F.spark_partition_id()).checkpoint()
    blocks = ranged.groupBy("city", "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("mean_stars").alias("_d"))
    before = Window.partitionBy("city").orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "city", "_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_off_d"),
        F.sum("_n").over(Window.partitionBy("city")).alias("_m"))
    local = Window.partitionBy("city", "_pid").orderBy(F.desc("mean_stars"))
    ranked = ranged.select("business_id", "city", "mean_stars", "_pid",
                           F.rank().over(local).alias("_r"),
                           F.dense_rank().over(local).alias("_dr"))
    j = ranked.join(offsets, ["city", "_pid"])
    r = F.col("_off_n") + F.col("_r")
    return j.select(
        "business_id", "city", "mean_stars",
        (F.col("_off_d") + F.col("_dr")).cast("int").alias("dense_rank"),
        F.when(F.col("_m") > 1, (r - 1) / (F.col("_m") - 1)).otherwise(F.lit(0.0))
        .alias("pct_rank"))


def city_rating_percentiles_job(spark: SparkSession, tables_dir: str,
                                min_reviews: int = 5) -> DataFrame:
    return city_rating_percentiles(entities_of(spark, tables_dir), min_reviews)


CITY_RATING_PERCENTILES_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE, DETAILS_CTE) + """
, a AS (SELECT t_business_id AS business_id, avg(star) AS mean_stars FROM vr
        GROUP BY 1 HAVING count(*) >= 5)
SELECT a.business_id, d.t_city AS city, a.mean_stars,
       CAST(dense_rank() OVER w AS INTEGER) AS dense_rank, percent_rank() OVER w AS pct_rank
FROM a JOIN d ON d.t_business_id = a.business_id
WINDOW w AS (PARTITION BY d.t_city ORDER BY a.mean_stars DESC)
"""


def first_review_per_business(entities: DataFrame) -> DataFrame:
    """Each business's earliest valid review by date, then load time, then review id."""
    v = _dated(entities).where(F.col("review_id") != "")
    first = F.min(F.struct("review_date", "loaded_at", "review_id", "user_id", "stars"))
    return v.groupBy("business_id").agg(first.alias("f")).select(
        "business_id", "f.review_id", "f.user_id", "f.review_date", "f.stars")


def first_review_per_business_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_review_per_business(entities_of(spark, tables_dir))


FIRST_REVIEW_PER_BUSINESS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT business_id, review_id, user_id, review_date, stars FROM (
  SELECT t_business_id AS business_id, t_review_id AS review_id, t_user_id AS user_id,
         rdate AS review_date, star AS stars,
         row_number() OVER (PARTITION BY t_business_id
           ORDER BY rdate, loaded_at, t_review_id, t_user_id, star) AS rn
  FROM vr WHERE rdate IS NOT NULL AND t_review_id <> '') x
WHERE rn = 1
"""


def paged_business_reviews(entities: DataFrame, business_id: str | None = None, page: int = 3,
                           page_size: int = 20) -> DataFrame:
    """One page of a business's valid dated reviews, newest first.

    Without `business_id`, the business with most valid reviews (ties by least id) is used.
    The page is a top-(page * page_size) sort, so only that many rows ever leave a partition.
    """
    v = _dated(entities)
    if business_id is None:
        counts = valid_reviews(entities).groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
        busiest = counts.orderBy(F.desc("n"), "business_id").limit(1).select("business_id")
        v = v.join(F.broadcast(busiest), "business_id", "left_semi")
    else:
        v = v.where(F.col("business_id") == business_id)
    order = [F.desc("review_date"), F.desc("loaded_at"), "review_id", "text", "user_id", "stars"]
    head = v.orderBy(*order).limit(page * page_size)
    w = Window.orderBy(*order)
    numbered = head.withColumn("position", F.row_number().over(w).cast("long"))
    return numbered.where(F.col("position") > (page - 1) * page_size).select(
        "position", "review_id", "user_id", "review_date", "stars", "text")


def paged_business_reviews_job(spark: SparkSession, tables_dir: str,
                               business_id: str | None = None, page: int = 3,
                               page_size: int = 20) -> DataFrame:
    return paged_business_reviews(entities_of(spark, tables_dir), business_id, page, page_size)


PAGED_BUSINESS_REVIEWS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, top AS (SELECT t_business_id FROM vr GROUP BY 1 ORDER BY count(*) DESC, t_business_id LIMIT 1),
p AS (SELECT row_number() OVER (ORDER BY rdate DESC, loaded_at DESC, t_review_id, t_text,
                                t_user_id, star) AS position,
             t_review_id AS review_id, t_user_id AS user_id, rdate AS review_date, star AS stars,
             t_text AS text
      FROM vr WHERE rdate IS NOT NULL AND t_business_id IN (SELECT t_business_id FROM top))
SELECT * FROM p WHERE position BETWEEN 41 AND 60
"""


# --- per user over time --------------------------------------------------------------------

def user_review_gaps(entities: DataFrame) -> DataFrame:
    """Per user's reviews in (date, review_id) order: the previous review and days since.

    The order is resolved in three levels so no window partition holds a busy user's reviews:
    by review_id inside each (user, day, two-character id prefix), then over one row per
    (user, day, prefix) holding that bucket's last review, then over one row per (user, day)
    holding that day's last review. A prefix block sorts exactly where its ids sort.
    """
    r = of_type(entities, "review").select(
        tstrip("user_id").alias("user_id"), tstrip("review_id").alias("review_id"),
        tstrip("business_id").alias("business_id"), valid_date("review_date").alias("d"),
        "loaded_at").where((F.col("user_id") != "") & (F.col("review_id") != "")
                           & F.col("d").isNotNull())
    one = r.groupBy("user_id", "review_id").agg(
        F.max(F.struct("loaded_at", "business_id", "d")).alias("p")).select(
        "user_id", "review_id", F.col("p.business_id").alias("business_id"),
        F.col("p.d").alias("review_date"), F.substring("review_id", 1, 2).alias("pre"))
    last = F.max(F.struct("review_id", "business_id")).alias("last")
    in_bucket = Window.partitionBy("user_id", "review_date", "pre").orderBy("review_id")
    rows = one.select("*", F.lag(F.struct("review_id", "business_id")).over(in_bucket)
                      .alias("_p1"))
    buckets = one.groupBy("user_id", "review_date", "pre").agg(last)
    over_buckets = Window.partitionBy("user_id", "review_date").orderBy("pre")
    buckets = buckets.select("user_id", "review_date", "pre",
                             F.lag("last").over(over_buckets).alias("_p2"))
    days = one.groupBy("user_id", "review_date").agg(last)
    over_days = Window.partitionBy("user_id").orderBy("review_date")
    days = days.select("user_id", "review_date",
                       F.lag("review_date").over(over_days).alias("_prev_day"),
                       F.lag("last").over(over_days).alias("_p3"))
    j = rows.join(buckets, ["user_id", "review_date", "pre"]).join(
        days, ["user_id", "review_date"])
    same_day = F.col("_p1").isNotNull() | F.col("_p2").isNotNull()
    prev = F.coalesce("_p1", "_p2", "_p3")
    prev_date = F.when(same_day, F.col("review_date")).otherwise(F.col("_prev_day"))
    return j.select(
        "user_id", "review_id", "review_date",
        prev["review_id"].alias("prev_review_id"),
        prev["business_id"].alias("prev_business_id"),
        F.datediff("review_date", prev_date).alias("gap_days"))


def user_review_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_review_gaps(entities_of(spark, tables_dir))


USER_REVIEW_GAPS_SQL = with_ctes(ENTITY_CTE) + """
, one AS (SELECT user_id, review_id, business_id, review_date FROM (
  SELECT t_user_id AS user_id, t_review_id AS review_id, t_business_id AS business_id,
         rdate AS review_date,
         row_number() OVER (PARTITION BY t_user_id, t_review_id
                            ORDER BY loaded_at DESC, t_business_id DESC) AS rn
  FROM e WHERE kind = 'review' AND t_user_id <> '' AND t_review_id <> '' AND rdate IS NOT NULL)
  WHERE rn = 1)
SELECT user_id, review_id, review_date, lag(review_id) OVER w AS prev_review_id,
       lag(business_id) OVER w AS prev_business_id,
       CAST(review_date - lag(review_date) OVER w AS INTEGER) AS gap_days
FROM one WINDOW w AS (PARTITION BY user_id ORDER BY review_date, review_id)
"""


def user_review_bursts(entities: DataFrame, gap: int = 1, min_reviews: int = 3) -> DataFrame:
    """Runs of a user's valid reviews where each is at most `gap` days after the previous.

    Bursts are found on one row per (user, day), then reviews are joined back to their burst
    for the counts, distinct businesses and mean.
    """
    v = _dated(entities).where(F.col("user_id") != "")
    days = v.select("user_id", "review_date").distinct()
    w = Window.partitionBy("user_id").orderBy("review_date")
    starts = days.withColumn("_prev", F.lag("review_date").over(w)).withColumn(
        "_new", F.col("_prev").isNull() | (F.datediff("review_date", "_prev") > gap))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = starts.select("user_id", "review_date", F.max(
        F.when(F.col("_new"), F.col("review_date"))).over(run).alias("start_date"))
    b = v.join(days, ["user_id", "review_date"]).groupBy("user_id", "start_date").agg(
        F.max("review_date").alias("end_date"), F.count(F.lit(1)).alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"), F.avg("stars").alias("mean_stars"))
    return b.where(F.col("n_reviews") >= min_reviews)


def user_review_bursts_job(spark: SparkSession, tables_dir: str, gap: int = 1,
                           min_reviews: int = 3) -> DataFrame:
    return user_review_bursts(entities_of(spark, tables_dir), gap, min_reviews)


USER_REVIEW_BURSTS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, v AS (SELECT t_user_id AS user_id, t_business_id AS business_id, rdate, star FROM vr
        WHERE rdate IS NOT NULL AND t_user_id <> ''),
dd AS (SELECT DISTINCT user_id, rdate FROM v),
s AS (SELECT *, CASE WHEN lag(rdate) OVER w IS NULL OR rdate - lag(rdate) OVER w > 1
                     THEN 1 ELSE 0 END AS is_new
      FROM dd WINDOW w AS (PARTITION BY user_id ORDER BY rdate)),
g AS (SELECT user_id, rdate, max(CASE WHEN is_new = 1 THEN rdate END)
        OVER (PARTITION BY user_id ORDER BY rdate ROWS UNBOUNDED PRECEDING) AS start_date FROM s)
SELECT v.user_id, g.start_date, max(v.rdate) AS end_date, count(*) AS n_reviews,
       count(DISTINCT v.business_id) AS n_businesses, avg(v.star) AS mean_stars
FROM v JOIN g USING (user_id, rdate) GROUP BY v.user_id, g.start_date HAVING count(*) >= 3
"""


def business_rating_drift(entities: DataFrame, min_change: float = 0.5,
                          min_recent: int = 5, days: int = 90) -> DataFrame:
    """Businesses whose mean stars over their last `days` review days (ending at their latest
    review date) differ from their all-time mean by at least `min_change`, with at least
    `min_recent` reviews in that window.

    One row per business and day is built first, so the window sums never see raw reviews.
    """
    d = _dated(entities).groupBy("business_id", F.col("review_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("stars").cast("long")).alias("s"))
    last = d.groupBy("business_id").agg(
        F.max("day").alias("last_day"), F.sum("n").alias("n_all"), F.sum("s").alias("s_all"))
    recent = d.join(last, "business_id").where(
        F.datediff("last_day", "day") < days).groupBy("business_id").agg(
        F.sum("n").alias("n_recent"), F.sum("s").alias("s_recent"))
    j = last.join(recent, "business_id")
    out = j.select(
        "business_id", "last_day", F.col("n_all").cast("long").alias("n_reviews"),
        (F.col("s_all") / F.col("n_all")).alias("mean_all"),
        F.col("n_recent").cast("long").alias("n_recent"),
        (F.col("s_recent") / F.col("n_recent")).alias("mean_recent"))
    out = out.withColumn("change", F.col("mean_recent") - F.col("mean_all"))
    return out.where((F.col("n_recent") >= min_recent) & (F.abs("change") >= min_change))


def business_rating_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_rating_drift(entities_of(spark, tables_dir))


BUSINESS_RATING_DRIFT_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, d AS (SELECT t_business_id AS business_id, rdate AS day, star FROM vr WHERE rdate IS NOT NULL),
l AS (SELECT business_id, max(day) AS last_day, count(*) AS n_reviews, avg(star) AS mean_all
      FROM d GROUP BY 1),
r AS (SELECT d.business_id, count(*) AS n_recent, avg(star) AS mean_recent
      FROM d JOIN l USING (business_id) WHERE l.last_day - d.day < 90 GROUP BY 1)
SELECT business_id, last_day, n_reviews, mean_all, n_recent, mean_recent,
       mean_recent - mean_all AS change
FROM l JOIN r USING (business_id) WHERE n_recent >= 5 AND abs(mean_recent - mean_all) >= 0.5
"""


# --- lasting changes -----------------------------------------------------------------------

def business_rating_shifts(entities: DataFrame, least: int = 5, bar: float = 3.0) -> DataFrame:
    """Per business, the month that best splits its ratings into two levels, and whether they differ.

    Both sides need `least` reviews. The score is the difference of the two means in units of its standard
    error if nothing had changed; at `bar` = 3, about one steady business of 100 counts as shifted.
    Months are split by running sums over one row per business and month.
    """
    dated = valid_reviews(entities).where("review_date is not null")
    months = dated.groupBy("business_id", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"),
        F.sum(F.col("stars") * F.col("stars")).alias("ss"))
    business = Window.partitionBy("business_id")
    before = business.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    split = months.select(
        "business_id", "month", *[F.sum(c).over(business).alias(f"{c}_all") for c in ("n", "s", "ss")],
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "s")]).withColumn(
        "n_after", F.col("n_all") - F.col("n_before")).where(
        (F.col("n_before") >= least) & (F.col("n_after") >= least))
    spread = F.sqrt(F.col("n_all") * F.col("ss_all") - F.col("s_all") * F.col("s_all")) / F.col("n_all")
    scored = split.select(
        "business_id", "month", "n_before", (F.col("s_before") / F.col("n_before")).alias("mean_before"),
        "n_after", ((F.col("s_all") - F.col("s_before")) / F.col("n_after")).alias("mean_after"),
        spread.alias("spread"), F.sqrt(F.col("n_before") * F.col("n_after") / F.col("n_all")).alias("weight"))
    scored = scored.withColumn("score", F.when(F.col("spread") > 0, F.abs(
        F.col("mean_after") - F.col("mean_before")) * F.col("weight") / F.col("spread")).otherwise(0.0))
    columns = ("month", "n_before", "mean_before", "n_after", "mean_after", "score")
    near_best = F.col("score") >= F.max("score").over(business) - 1e-9
    best = scored.withColumn("_best", near_best).where("_best").groupBy("business_id").agg(
        F.min(F.struct(*columns)).alias("b"))
    return best.select("business_id", "b.*", (F.col("b.score") >= bar - 1e-9).alias("shifted"))


def business_rating_shifts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_rating_shifts(entities_of(spark, tables_dir))


# The same by averaging both sides of every month anew.
BUSINESS_RATING_SHIFTS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
, r AS (SELECT t_business_id AS b, star, date_trunc('month', rdate)::DATE AS m FROM vr WHERE rdate IS NOT NULL),
p AS (SELECT x.b, x.m, count(*) FILTER (r.m < x.m) AS n1, avg(star) FILTER (r.m < x.m) AS m1,
             count(*) FILTER (r.m >= x.m) AS n2, avg(star) FILTER (r.m >= x.m) AS m2, stddev_pop(star) AS s
      FROM (SELECT DISTINCT b, m FROM r) x JOIN r ON r.b = x.b GROUP BY x.b, x.m),
c AS (SELECT *, CASE WHEN s > 1e-9 THEN abs(m2 - m1) * sqrt(n1 * n2 / (n1 + n2)) / s ELSE 0 END AS score
      FROM p WHERE n1 >= 5 AND n2 >= 5)
SELECT b AS business_id, m AS month, n1 AS n_before, m1 AS mean_before, n2 AS n_after, m2 AS mean_after, score,
       score >= 3 - 1e-9 AS shifted
FROM (SELECT *, max(score) OVER (PARTITION BY b) AS best FROM c)
WHERE score >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY b ORDER BY m) = 1
"""
