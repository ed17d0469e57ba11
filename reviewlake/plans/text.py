"""Jobs over review text and votes: keyword search, word statistics, copied texts, votes.

Words are maximal runs of Unicode letters and digits after lower-casing, split with a built-in
regular expression, so tokenizing stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import nz, tstrip, words
from reviewlake.operators.entities import latest_details, of_type, valid_reviews
from reviewlake.plans.sqlbase import DETAILS_CTE, ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.plans.store import entities_of

# DuckDB form of the word rule, for the SQL statements of the answers.
_WORDS_SQL = r"list_filter(regexp_split_to_array(lower({c}), '[^\p{{L}}\p{{Nd}}]+'), lambda w: w <> '')"


def _equals(term: str):
    return lambda w: w == F.lit(term)


def keyword_review_search(entities: DataFrame,
                          terms: Sequence[str] = ("rude", "manager")) -> DataFrame:
    """Review rows whose text has every term as a word, with the total number of term hits."""
    ts = [t.lower() for t in terms]
    # A plain substring test leaves few texts to be split into words.
    r = of_type(entities, "review")
    for t in ts:
        r = r.where(F.lower("text").contains(t))
    r = r.select(
        tstrip("review_id").alias("review_id"), tstrip("business_id").alias("business_id"),
        tstrip("user_id").alias("user_id"), nz("stars").alias("stars"),
        words("text").alias("_w"))
    counts = [F.size(F.filter("_w", _equals(t))) for t in ts]
    hit = r.select("*", *[c.alias(f"_c{i}") for i, c in enumerate(counts)])
    cond = F.lit(True)
    total = F.lit(0)
    for i in range(len(ts)):
        cond = cond & (F.col(f"_c{i}") > 0)
        total = total + F.col(f"_c{i}")
    return hit.where(cond).select("review_id", "business_id", "user_id", "stars",
                                  total.cast("int").alias("hits"))


def keyword_review_search_job(spark: SparkSession, tables_dir: str,
                              terms: Sequence[str] = ("rude", "manager")) -> DataFrame:
    return keyword_review_search(entities_of(spark, tables_dir), terms)


KEYWORD_REVIEW_SEARCH_SQL = with_ctes(ENTITY_CTE) + f"""
, w AS (SELECT t_review_id, t_business_id, t_user_id, coalesce(stars, '') AS stars,
               {_WORDS_SQL.format(c="coalesce(text, '')")} AS ws
        FROM e WHERE kind = 'review')
SELECT t_review_id AS review_id, t_business_id AS business_id, t_user_id AS user_id, stars,
       CAST(len(list_filter(ws, lambda x: x = 'rude'))
            + len(list_filter(ws, lambda x: x = 'manager')) AS INTEGER) AS hits
FROM w WHERE list_contains(ws, 'rude') AND list_contains(ws, 'manager')
"""


def word_counts_by_stars(entities: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Per star value and word: occurrences, and review rows containing it.

    Two explodes, one of every word and one of each review's distinct words, meet in a single
    aggregation that Spark combines on the map side, so raw words are never shuffled.
    """
    v = valid_reviews(entities).select("stars", words("text").alias("w"))
    every = v.select("stars", F.explode("w").alias("word"), F.lit(1).alias("occ"),
                     F.lit(0).alias("rev"))
    once = v.select("stars", F.explode(F.array_distinct("w")).alias("word"), F.lit(0).alias("occ"),
                    F.lit(1).alias("rev"))
    agg = every.unionByName(once).groupBy("stars", "word").agg(
        F.sum("occ").cast("long").alias("n_occurrences"),
        F.sum("rev").cast("long").alias("n_reviews"))
    return agg.where(F.col("n_reviews") >= min_reviews)


def word_counts_by_stars_job(spark: SparkSession, tables_dir: str,
                             min_reviews: int = 5) -> DataFrame:
    return word_counts_by_stars(entities_of(spark, tables_dir), min_reviews)


WORD_COUNTS_BY_STARS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + f"""
, r AS (SELECT row_number() OVER () AS rid, star,
               {_WORDS_SQL.format(c="t_text")} AS ws FROM vr),
x AS (SELECT rid, star, unnest(ws) AS word FROM r)
SELECT star AS stars, word, count(*) AS n_occurrences, count(DISTINCT rid) AS n_reviews
FROM x GROUP BY 1, 2 HAVING count(DISTINCT rid) >= 5
"""


def duplicate_review_texts(entities: DataFrame) -> DataFrame:
    """Trimmed texts held by two or more distinct review ids, with users and businesses.

    Texts are grouped by their SHA-256 digest, so the shuffles carry 32-byte keys instead of
    texts of up to tens of thousands of characters; the text itself travels once per group.
    """
    r = of_type(entities, "review").select(
        tstrip("text").alias("text"), tstrip("review_id").alias("review_id"),
        tstrip("user_id").alias("user_id"), tstrip("business_id").alias("business_id")).where(
        (F.col("review_id") != "") & (F.col("text") != ""))
    agg = r.groupBy(F.sha2("text", 256).alias("digest")).agg(
        F.max("text").alias("text"),
        F.count_distinct("review_id").alias("n_review_ids"),
        F.count_distinct(F.when(F.col("user_id") != "", F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(F.col("business_id") != "", F.col("business_id")))
        .alias("n_businesses"))
    return agg.where(F.col("n_review_ids") >= 2).drop("digest")


def duplicate_review_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_review_texts(entities_of(spark, tables_dir))


DUPLICATE_REVIEW_TEXTS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_text AS text, count(DISTINCT t_review_id) AS n_review_ids,
       count(DISTINCT CASE WHEN t_user_id <> '' THEN t_user_id END) AS n_users,
       count(DISTINCT CASE WHEN t_business_id <> '' THEN t_business_id END) AS n_businesses
FROM e WHERE kind = 'review' AND t_review_id <> '' AND t_text <> ''
GROUP BY 1 HAVING count(DISTINCT t_review_id) >= 2
"""


def vote_count(votes, name: str):
    """The integer after the quoted vote name in a votes text such as {'useful': 3}; else 0."""
    pattern = r"""['"]""" + name + r"""['"]\s*:\s*(-?[0-9]+)"""
    v = F.regexp_extract(nz(votes), pattern, 1)
    return F.when(v != "", v.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def most_useful_reviews(entities: DataFrame, k: int = 20) -> DataFrame:
    """The k reviews with most useful votes (then cool votes, then id), latest copy per id."""
    r = of_type(entities, "review").where(tstrip("review_id") != "")
    one = r.groupBy(tstrip("review_id").alias("review_id")).agg(F.max(F.struct(
        "loaded_at", nz("votes").alias("votes"), tstrip("business_id").alias("business_id")))
        .alias("p"))
    scored = one.select("review_id", F.col("p.business_id").alias("business_id"),
                        *[vote_count(F.col("p.votes"), n).alias(n)
                          for n in ("useful", "funny", "cool")])
    order = [F.desc("useful"), F.desc("cool"), "review_id"]
    return scored.orderBy(*order).limit(k).orderBy(*order)


def most_useful_reviews_job(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return most_useful_reviews(entities_of(spark, tables_dir), k)


def _vote_sql(name: str) -> str:
    return (f"coalesce(TRY_CAST(nullif(regexp_extract(votes, '[''\"]{name}[''\"]\\s*:\\s*"
            f"(-?[0-9]+)', 1), '') AS BIGINT), 0)")


MOST_USEFUL_REVIEWS_SQL = with_ctes(ENTITY_CTE) + f"""
, one AS (SELECT * FROM (
  SELECT t_review_id, t_business_id, coalesce(votes, '') AS votes,
         row_number() OVER (PARTITION BY t_review_id
           ORDER BY loaded_at DESC, coalesce(votes, '') DESC, t_business_id DESC) AS rn
  FROM e WHERE kind = 'review' AND t_review_id <> '') x WHERE rn = 1)
SELECT t_review_id AS review_id, t_business_id AS business_id, {_vote_sql('useful')} AS useful,
       {_vote_sql('funny')} AS funny, {_vote_sql('cool')} AS cool
FROM one ORDER BY useful DESC, cool DESC, review_id LIMIT 20
"""


def users_reviewing_both_areas(entities: DataFrame, a: str = "Palo Alto",
                               b: str = "Stanford") -> DataFrame:
    """Users with review rows of businesses in area a and in area b (city contains the text)."""
    business_rows = of_type(entities, "business")
    if a and b:
        # Only ids with some row whose raw city holds either text can be in an area; that test
        # reaches the Parquet scan, and versions are reduced only for those ids.
        candidates = business_rows.where(
            F.col("city").contains(a) | F.col("city").contains(b)).select(
            tstrip("business_id").alias("_id"))
        business_rows = business_rows.join(
            candidates, tstrip("business_id") == F.col("_id"), "left_semi")
    d = latest_details(business_rows).select(
        "business_id", F.col("city").contains(a).alias("in_a"),
        F.col("city").contains(b).alias("in_b")).where(F.col("in_a") | F.col("in_b"))
    r = of_type(entities, "review").select(
        tstrip("user_id").alias("user_id"), tstrip("business_id").alias("business_id")).where(
        F.col("user_id") != "")
    agg = r.join(d, "business_id").groupBy("user_id").agg(
        F.sum(F.col("in_a").cast("long")).alias("n_a"),
        F.sum(F.col("in_b").cast("long")).alias("n_b"))
    return agg.where((F.col("n_a") > 0) & (F.col("n_b") > 0))


def users_reviewing_both_areas_job(spark: SparkSession, tables_dir: str, a: str = "Palo Alto",
                                   b: str = "Stanford") -> DataFrame:
    return users_reviewing_both_areas(entities_of(spark, tables_dir), a, b)


USERS_REVIEWING_BOTH_AREAS_SQL = with_ctes(ENTITY_CTE, DETAILS_CTE) + """
SELECT r.t_user_id AS user_id,
       CAST(sum(CASE WHEN contains(d.t_city, 'Palo Alto') THEN 1 ELSE 0 END) AS BIGINT) AS n_a,
       CAST(sum(CASE WHEN contains(d.t_city, 'Stanford') THEN 1 ELSE 0 END) AS BIGINT) AS n_b
FROM e r JOIN d ON d.t_business_id = r.t_business_id
WHERE r.kind = 'review' AND r.t_user_id <> ''
GROUP BY 1 HAVING n_a > 0 AND n_b > 0
"""
