"""Data-quality jobs over the entity store: checks, quarantine, deduplication and orphans.

Jobs that produce a cleaned or quarantined table write it to a new folder under the session's
checkpoint folder and return the written table, so later work reads the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import is_kind, nz, star_int, tstrip, valid_date, valid_star
from reviewlake.operators.entities import latest_details, of_type
from reviewlake.plans.sqlbase import DETAILS_CTE, ENTITY_CTE, with_ctes
from reviewlake.plans.store import entities_of
from reviewlake.schema import FIELDS, HEADER_TYPE, KINDS
from reviewlake.sources.tables import new_output_dir


def _write(spark: SparkSession, df: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    path = out_dir or new_output_dir(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- checks --------------------------------------------------------------------------------

QUALITY_CHECKS = ("header_row", "other_type", "empty_key", "bad_stars", "bad_date",
                  "repeated_row", "repeated_review", "orphan_review")


def entities_quality_report(entities: DataFrame) -> DataFrame:
    """One row per data-quality check with the number of rows failing it.

    Five checks come from one scan with conditional sums; repeated rows and repeated reviews
    are totals minus distinct counts; orphans come from an anti join against business ids.
    """
    header = F.lower(tstrip("type")) == HEADER_TYPE
    kinds = [is_kind(k) for k in KINDS]
    any_kind = kinds[0] | kinds[1] | kinds[2]
    is_b, is_r, is_u = kinds
    empty = (
        (is_b & (tstrip("business_id") == ""))
        | (is_r & ((tstrip("review_id") == "") | (tstrip("business_id") == "")
                   | (tstrip("user_id") == "")))
        | (is_u & (tstrip("user_id") == ""))
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    scan = entities.agg(
        n(header).alias("header_row"),
        n(~header & ~any_kind).alias("other_type"),
        n(empty).alias("empty_key"),
        n(is_r & ~valid_star("stars")).alias("bad_stars"),
        n(is_r & valid_date("review_date").isNull()).alias("bad_date"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # Distinct rows are counted on a SHA-256 digest of each row's JSON, so the shuffle carries
    # 32-byte keys, not whole rows. Null fields read as ''. JSON would cut times to
    # milliseconds, so the load time goes in as microseconds.
    exact = entities.select(*[nz(c).alias(c) for c in FIELDS], F.unix_micros("loaded_at").alias("loaded_at"))
    digest = F.sha2(F.to_json(F.struct(*exact.columns)), 256)
    distinct_rows = exact.agg(F.count_distinct(digest).alias("_distinct"))
    revs = of_type(entities, "review").select(tstrip("review_id").alias("review_id"))
    rev_ids = revs.agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.count_distinct(F.when(F.col("review_id") != "", F.col("review_id"))).alias("_ids"))
    bids = of_type(entities, "business").select(tstrip("business_id").alias("business_id"))
    orphans = (
        of_type(entities, "review").select(tstrip("business_id").alias("business_id"))
        .where(F.col("business_id") != "")
        .join(bids.distinct(), "business_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("orphan_review"))
    )
    simple = scan.select(F.stack(
        F.lit(5), *[x for c in QUALITY_CHECKS[:5] for x in (F.lit(c), F.col(c))]
    ).alias("check_name", "n"))
    rows = scan.select(F.lit("repeated_row").alias("check_name"),
                       (F.col("_rows") - distinct_rows.select("_distinct").scalar()).alias("n"))
    reviews = rev_ids.select(F.lit("repeated_review").alias("check_name"),
                             (F.col("_reviews") - F.col("_ids")).alias("n"))
    orphan = orphans.select(F.lit("orphan_review").alias("check_name"),
                            F.col("orphan_review").alias("n"))
    return simple.unionByName(rows).unionByName(reviews).unionByName(orphan)


def entities_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities_quality_report(entities_of(spark, tables_dir))


_DISTINCT_FIELDS = ", ".join(f"coalesce({c}, '')" for c in FIELDS)

ENTITIES_QUALITY_REPORT_SQL = with_ctes(ENTITY_CTE) + f"""
SELECT 'header_row' AS check_name, count(*) FILTER (WHERE lower(t_type) = 'type') AS n FROM e
UNION ALL SELECT 'other_type', count(*) FILTER (WHERE lower(t_type) <> 'type'
  AND kind NOT IN ('business', 'review', 'user')) FROM e
UNION ALL SELECT 'empty_key', count(*) FILTER (WHERE
  (kind = 'business' AND t_business_id = '')
  OR (kind = 'review' AND (t_review_id = '' OR t_business_id = '' OR t_user_id = ''))
  OR (kind = 'user' AND t_user_id = '')) FROM e
UNION ALL SELECT 'bad_stars', count(*) FILTER (WHERE kind = 'review' AND star IS NULL) FROM e
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE kind = 'review' AND rdate IS NULL) FROM e
UNION ALL SELECT 'repeated_row',
  (SELECT count(*) FROM entities) - (SELECT count(*) FROM (SELECT DISTINCT {_DISTINCT_FIELDS}, loaded_at FROM entities))
UNION ALL SELECT 'repeated_review', count(*) - count(DISTINCT CASE WHEN t_review_id <> ''
  THEN t_review_id END) FROM e WHERE kind = 'review'
UNION ALL SELECT 'orphan_review', count(*) FROM e WHERE kind = 'review' AND t_business_id <> ''
  AND t_business_id NOT IN (SELECT t_business_id FROM e WHERE kind = 'business')
"""


def review_failures(entities: DataFrame) -> DataFrame:
    """Review rows failing at least one check, with the sorted names of the failed checks."""
    checks = [
        ("bad_date", valid_date("review_date").isNull()),
        ("bad_stars", ~valid_star("stars")),
        ("empty_business_id", tstrip("business_id") == ""),
        ("empty_review_id", tstrip("review_id") == ""),
        ("empty_user_id", tstrip("user_id") == ""),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks]))
    r = of_type(entities, "review").select(
        tstrip("review_id").alias("review_id"), tstrip("business_id").alias("business_id"),
        F.col("stars"), F.col("review_date"), "loaded_at", F.array_sort(reasons).alias("reasons"))
    return r.where(F.size("reasons") > 0)


def quarantine_invalid_reviews_job(spark: SparkSession, tables_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Write failing review rows to a quarantine table and return it."""
    return _write(spark, review_failures(entities_of(spark, tables_dir)),
                  "review_quarantine", out_dir)


QUARANTINE_INVALID_REVIEWS_SQL = with_ctes(ENTITY_CTE) + """
SELECT review_id, business_id, stars, review_date, loaded_at, reasons FROM (
  SELECT t_review_id AS review_id, t_business_id AS business_id, stars, review_date, loaded_at,
         list_sort(list_filter([
           CASE WHEN rdate IS NULL THEN 'bad_date' END,
           CASE WHEN star IS NULL THEN 'bad_stars' END,
           CASE WHEN t_business_id = '' THEN 'empty_business_id' END,
           CASE WHEN t_review_id = '' THEN 'empty_review_id' END,
           CASE WHEN t_user_id = '' THEN 'empty_user_id' END], lambda x: x IS NOT NULL)) AS reasons
  FROM e WHERE kind = 'review') x
WHERE len(reasons) > 0
"""


def dedupe_reviews(entities: DataFrame) -> DataFrame:
    """One typed row per review id: its latest loaded copy, with the number of copies.

    The pick is a `max` over (loaded_at, trimmed fields), aggregated partially on the map side.
    """
    r = of_type(entities, "review").where(tstrip("review_id") != "")
    pick = F.struct(
        "loaded_at", tstrip("business_id").alias("business_id"),
        tstrip("user_id").alias("user_id"), tstrip("stars").alias("stars"),
        tstrip("review_date").alias("review_date"), tstrip("text").alias("text"))
    g = r.groupBy(tstrip("review_id").alias("review_id")).agg(
        F.max(pick).alias("p"), F.count(F.lit(1)).alias("copies"))
    return g.select(
        "review_id", F.col("p.business_id").alias("business_id"),
        F.col("p.user_id").alias("user_id"), F.col("p.text").alias("text"),
        star_int(F.col("p.stars")).alias("stars"),
        valid_date(F.col("p.review_date")).alias("review_date"),
        F.col("p.loaded_at").alias("loaded_at"), "copies")


def dedupe_reviews_job(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """Write the clean review table and return it."""
    return _write(spark, dedupe_reviews(entities_of(spark, tables_dir)), "clean_reviews", out_dir)


DEDUPE_REVIEWS_SQL = with_ctes(ENTITY_CTE) + """
SELECT review_id, business_id, user_id, text, stars, review_date, loaded_at, copies FROM (
  SELECT t_review_id AS review_id, t_business_id AS business_id, t_user_id AS user_id,
         t_text AS text, star AS stars, rdate AS review_date, loaded_at,
         count(*) OVER (PARTITION BY t_review_id) AS copies,
         row_number() OVER (PARTITION BY t_review_id ORDER BY loaded_at DESC, t_business_id DESC,
           t_user_id DESC, t_stars DESC, t_review_date DESC, t_text DESC) AS rn
  FROM e WHERE kind = 'review' AND t_review_id <> '') x
WHERE rn = 1
"""


# --- referential checks --------------------------------------------------------------------

def _business_ids(entities: DataFrame) -> DataFrame:
    return of_type(entities, "business").select(
        tstrip("business_id").alias("business_id")).distinct()


def orphan_reviews(entities: DataFrame) -> DataFrame:
    """Business ids that reviews point at but no business row has, with review counts."""
    r = of_type(entities, "review").select(tstrip("business_id").alias("business_id"),
                                           "loaded_at").where(F.col("business_id") != "")
    agg = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
    return agg.join(_business_ids(entities), "business_id", "left_anti")


def orphan_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_reviews(entities_of(spark, tables_dir))


ORPHAN_REVIEWS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_business_id AS business_id, count(*) AS n_reviews, min(loaded_at) AS first_loaded,
       max(loaded_at) AS last_loaded
FROM e WHERE kind = 'review' AND t_business_id <> ''
  AND t_business_id NOT IN (SELECT t_business_id FROM e WHERE kind = 'business')
GROUP BY 1
"""


def businesses_without_reviews(entities: DataFrame) -> DataFrame:
    """Non-empty business ids no review row refers to, with their latest city."""
    d = latest_details(entities, keep_empty_id=False).select("business_id", "city")
    reviewed = of_type(entities, "review").select(
        tstrip("business_id").alias("business_id")).distinct()
    return d.join(reviewed, "business_id", "left_anti")


def businesses_without_reviews_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return businesses_without_reviews(entities_of(spark, tables_dir))


BUSINESSES_WITHOUT_REVIEWS_SQL = with_ctes(ENTITY_CTE, DETAILS_CTE) + """
SELECT t_business_id AS business_id, t_city AS city FROM d
WHERE t_business_id <> ''
  AND t_business_id NOT IN (SELECT t_business_id FROM e WHERE kind = 'review')
"""


def duplicate_business_conflicts(entities: DataFrame) -> DataFrame:
    """Business ids with two or more distinct versions (name, address, categories, city, state).

    Rows are first reduced to one per (id, version), then per id, so a business with many
    repeated rows is combined before any shuffle.
    """
    b = of_type(entities, "business").where(tstrip("business_id") != "")
    version = [tstrip(c).alias(c) for c in ("name", "full_address", "categories", "city", "state")]
    per_version = b.groupBy(tstrip("business_id").alias("business_id"), *version).agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("lo"),
        F.max("loaded_at").alias("hi"))
    per_id = per_version.groupBy("business_id").agg(
        F.sum("rows").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
        F.min("lo").alias("first_loaded"), F.max("hi").alias("last_loaded"),
        (F.count_distinct("city") > 1).alias("city_changed"))
    return per_id.where(F.col("n_versions") >= 2)


def duplicate_business_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_business_conflicts(entities_of(spark, tables_dir))


DUPLICATE_BUSINESS_CONFLICTS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_business_id AS business_id, count(*) AS n_rows,
       count(DISTINCT (t_name, t_full_address, t_categories, t_city, t_state)) AS n_versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT t_city) > 1 AS city_changed
FROM e WHERE kind = 'business' AND t_business_id <> '' GROUP BY 1
HAVING count(DISTINCT (t_name, t_full_address, t_categories, t_city, t_state)) >= 2
"""


def business_review_coverage(entities: DataFrame) -> DataFrame:
    """Businesses and reviews matched from both sides by a full outer join of two aggregates."""
    b = of_type(entities, "business").select(tstrip("business_id").alias("business_id")).where(
        F.col("business_id") != "").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_business_rows"))
    r = of_type(entities, "review").select(
        tstrip("business_id").alias("business_id"), valid_star("stars").alias("ok")).where(
        F.col("business_id") != "").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum(F.when(F.col("ok"), 1).otherwise(0)).cast("long").alias("n_valid"))
    j = b.join(r, "business_id", "full")
    zero = F.lit(0).cast("long")
    has_b = F.col("n_business_rows").isNotNull()
    has_r = F.col("n_reviews").isNotNull()
    return j.select(
        "business_id", has_b.alias("has_business"),
        F.coalesce("n_business_rows", zero).alias("n_business_rows"),
        F.coalesce("n_reviews", zero).alias("n_reviews"),
        F.coalesce("n_valid", zero).alias("n_valid"),
        F.when(has_b & has_r, "both").when(has_b, "business_only").otherwise("reviews_only")
        .alias("status"))


def business_review_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_review_coverage(entities_of(spark, tables_dir))


BUSINESS_REVIEW_COVERAGE_SQL = with_ctes(ENTITY_CTE) + """
, b AS (SELECT t_business_id AS business_id, count(*) AS nb FROM e
        WHERE kind = 'business' AND t_business_id <> '' GROUP BY 1),
r AS (SELECT t_business_id AS business_id, count(*) AS nr, count(star) AS nv FROM e
      WHERE kind = 'review' AND t_business_id <> '' GROUP BY 1)
SELECT business_id, b.nb IS NOT NULL AS has_business, coalesce(b.nb, 0) AS n_business_rows,
       coalesce(r.nr, 0) AS n_reviews, coalesce(r.nv, 0) AS n_valid,
       CASE WHEN b.nb IS NOT NULL AND r.nr IS NOT NULL THEN 'both'
            WHEN b.nb IS NOT NULL THEN 'business_only' ELSE 'reviews_only' END AS status
FROM b FULL OUTER JOIN r USING (business_id)
"""

