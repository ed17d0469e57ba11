"""The project's five questions over the entity store, and the building blocks they share.

Each question has a DataFrame function over the `entities` table and a job function that reads
the stored tables from a folder. Ratings use the project's truncated mean by default: the star
sum integer-divided by the review count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import nz, tstrip
from reviewlake.operators.entities import (
    drop_header,
    latest_details,
    of_type,
    valid_reviews,
)
from reviewlake.operators.relational import (
    count_by,
    matching,
    mean_by,
    top_k,
    union_tagged,
)
from reviewlake.plans.sqlbase import DETAILS_CTE, ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.sources.tables import new_output_dir, read_table
from reviewlake.sources.tsv import read_tsv, write_tsv


def entities_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "entities")


# --- record counts -------------------------------------------------------------------------

def entity_counts(entities: DataFrame) -> DataFrame:
    """Records per trimmed type, case kept, header rows left out; ordered by type."""
    typed = drop_header(entities).select(tstrip("type").alias("entity_type"))
    return count_by(typed, ["entity_type"]).orderBy("entity_type")


def entity_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_counts(entities_of(spark, tables_dir))


ENTITY_COUNTS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_type AS entity_type, count(*) AS n FROM e
WHERE lower(t_type) <> 'type' GROUP BY t_type ORDER BY entity_type
"""


# --- businesses by address -----------------------------------------------------------------

def businesses_at_address(entities: DataFrame, needle: str = "Palo Alto") -> DataFrame:
    """Trimmed ids of business rows whose untrimmed address contains `needle`.

    Repeated rows and several versions of one business give repeated ids. For a non-empty
    needle the test is on the bare column (a null address never matches), so Spark pushes it
    to the Parquet scan as a string-contains filter.
    """
    address = F.col("full_address") if needle else nz("full_address")
    b = of_type(entities, "business").where(address.contains(needle))
    return b.select(tstrip("business_id").alias("business_id"))


def businesses_at_address_job(spark: SparkSession, tables_dir: str,
                              needle: str = "Palo Alto") -> DataFrame:
    return businesses_at_address(entities_of(spark, tables_dir), needle)


BUSINESSES_AT_ADDRESS_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_business_id AS business_id FROM e
WHERE kind = 'business' AND contains(coalesce(full_address, ''), 'Palo Alto')
"""


# --- ratings -------------------------------------------------------------------------------

def business_ratings(entities: DataFrame, exact: bool = False) -> DataFrame:
    """Per trimmed business_id with valid reviews: (business_id, avg_stars)."""
    return mean_by(valid_reviews(entities), ["business_id"], "stars", exact=exact)


def top_rated_businesses(entities: DataFrame, k: int = 10, exact: bool = False) -> DataFrame:
    """The k businesses with the greatest mean stars, ties by business_id; rank order."""
    ranked = top_k(business_ratings(entities, exact), "avg_stars", k, tie_break=["business_id"])
    return ranked.orderBy(F.desc("avg_stars"), "business_id")


def top_rated_businesses_job(spark: SparkSession, tables_dir: str, k: int = 10,
                             exact: bool = False) -> DataFrame:
    return top_rated_businesses(entities_of(spark, tables_dir), k, exact)


TOP_RATED_BUSINESSES_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_business_id AS business_id,
       CAST(CAST(sum(star) AS BIGINT) // count(*) AS DOUBLE) AS avg_stars
FROM vr GROUP BY t_business_id ORDER BY avg_stars DESC, business_id LIMIT 10
"""


def business_mean_stars(entities: DataFrame) -> DataFrame:
    """Per business with valid reviews: count, star sum, truncated and exact mean."""
    agg = valid_reviews(entities).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum(F.col("stars").cast("long")).alias("sum_stars"))
    return agg.select(
        "business_id", "n_reviews", "sum_stars",
        F.expr("sum_stars div n_reviews").cast("double").alias("mean_truncated"),
        (F.col("sum_stars") / F.col("n_reviews")).alias("mean_exact"),
    )


def business_mean_stars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_mean_stars(entities_of(spark, tables_dir))


BUSINESS_MEAN_STARS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_business_id AS business_id, count(*) AS n_reviews, CAST(sum(star) AS BIGINT) AS sum_stars,
       CAST(CAST(sum(star) AS BIGINT) // count(*) AS DOUBLE) AS mean_truncated,
       sum(star) / count(*) AS mean_exact
FROM vr GROUP BY t_business_id
"""


# --- details -------------------------------------------------------------------------------

def latest_business_versions(entities: DataFrame) -> DataFrame:
    """One current row per non-empty business id, with the number of versions stored."""
    d = latest_details(entities, keep_empty_id=False, extra=("name", "state"))
    return d.select("business_id", "name", "full_address", "categories", "city", "state",
                    "loaded_at", "n_versions")


def latest_business_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_business_versions(entities_of(spark, tables_dir))


LATEST_BUSINESS_VERSIONS_SQL = with_ctes(ENTITY_CTE, DETAILS_CTE) + """
SELECT d.t_business_id AS business_id, t_name AS name, t_full_address AS full_address,
       t_categories AS categories, t_city AS city, t_state AS state, loaded_at,
       (SELECT count(*) FROM e b WHERE b.kind = 'business' AND b.t_business_id = d.t_business_id)
         AS n_versions
FROM d WHERE d.t_business_id <> ''
"""


def top_rated_details(entities: DataFrame, k: int = 10, exact: bool = False) -> DataFrame:
    """The top k rated businesses with the address and categories of their latest version.

    The ranking is taken first; its k ids (a broadcast of k rows) select the business rows
    whose versions are then reduced, so details are computed for k businesses only. Ids
    without a business row drop out. Ordered by business_id.
    """
    top = top_k(business_ratings(entities, exact), "avg_stars", k, tie_break=["business_id"])
    ranked_ids = F.broadcast(top.select(F.col("business_id").alias("_id")))
    candidates = of_type(entities, "business").join(
        ranked_ids, tstrip("business_id") == F.col("_id"), "left_semi")
    details = latest_details(candidates).select("business_id", "full_address", "categories")
    return (top.join(details, "business_id")
            .select("business_id", "full_address", "categories", "avg_stars")
            .orderBy("business_id"))


def top_rated_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_details(entities_of(spark, tables_dir))


TOP_RATED_DETAILS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE, DETAILS_CTE, """top AS (
  SELECT t_business_id AS business_id,
         CAST(CAST(sum(star) AS BIGINT) // count(*) AS DOUBLE) AS avg_stars
  FROM vr GROUP BY t_business_id ORDER BY avg_stars DESC, business_id LIMIT 10
)""") + """
SELECT top.business_id, d.t_full_address AS full_address, d.t_categories AS categories,
       top.avg_stars
FROM top JOIN d ON d.t_business_id = top.business_id ORDER BY business_id
"""


def reviews_in_city(entities: DataFrame, needle: str = "Stanford") -> DataFrame:
    """Trimmed author and text of every review row of a business whose city contains `needle`.

    The city test is made on each business's latest details, and reviews are filtered by a
    semi join against the matching ids: reviews are never multiplied, and the matching set is
    small enough for adaptive execution to broadcast it.
    """
    business_rows = of_type(entities, "business")
    if needle:
        # The trimmed city is a substring of the raw one, so only ids with some row whose raw
        # city contains the needle can match; that test is pushed to the Parquet scan, and
        # versions are then reduced only for those ids (all of their rows).
        candidates = business_rows.where(F.col("city").contains(needle)).select(
            tstrip("business_id").alias("_id"))
        business_rows = business_rows.join(
            candidates, tstrip("business_id") == F.col("_id"), "left_semi")
    cities = latest_details(business_rows).select("business_id", "city")
    revs = of_type(entities, "review").select(
        tstrip("business_id").alias("business_id"),
        tstrip("user_id").alias("user_id"), tstrip("text").alias("text"))
    hits = matching(revs, cities, "business_id", F.col("city").contains(needle))
    return hits.select("user_id", "text")


def reviews_in_city_job(spark: SparkSession, tables_dir: str,
                        needle: str = "Stanford") -> DataFrame:
    return reviews_in_city(entities_of(spark, tables_dir), needle)


REVIEWS_IN_CITY_SQL = with_ctes(ENTITY_CTE, DETAILS_CTE) + """
SELECT t_user_id AS user_id, t_text AS text FROM e
WHERE kind = 'review'
  AND t_business_id IN (SELECT t_business_id FROM d WHERE contains(t_city, 'Stanford'))
"""


def reviews_with_business_city(entities: DataFrame) -> DataFrame:
    """Every review of a known business, with the city of that business's latest details."""
    cities = latest_details(entities).select("business_id", "city")
    revs = of_type(entities, "review").select(
        tstrip("review_id").alias("review_id"), tstrip("business_id").alias("business_id"),
        tstrip("user_id").alias("user_id"), nz("stars").alias("stars"))
    return revs.join(cities, "business_id").select(
        "review_id", "business_id", "user_id", "stars", "city")


def reviews_with_business_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviews_with_business_city(entities_of(spark, tables_dir))


REVIEWS_WITH_BUSINESS_CITY_SQL = with_ctes(ENTITY_CTE, DETAILS_CTE) + """
SELECT e.t_review_id AS review_id, e.t_business_id AS business_id, e.t_user_id AS user_id,
       coalesce(e.stars, '') AS stars, d.t_city AS city
FROM e JOIN d ON d.t_business_id = e.t_business_id WHERE e.kind = 'review'
"""


def tagged_ratings_and_details(entities: DataFrame) -> DataFrame:
    """Truncated ratings (source 'a') stacked on business details (source 'b')."""
    ratings = business_ratings(entities)
    details = latest_details(entities).select("business_id", "full_address", "categories")
    out = union_tagged({"a": ratings, "b": details})
    return out.select("source", "business_id", "avg_stars", "full_address", "categories")


def tagged_ratings_and_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_ratings_and_details(entities_of(spark, tables_dir))


TAGGED_RATINGS_AND_DETAILS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE, DETAILS_CTE) + """
SELECT 'a' AS source, t_business_id AS business_id,
       CAST(CAST(sum(star) AS BIGINT) // count(*) AS DOUBLE) AS avg_stars,
       CAST(NULL AS VARCHAR) AS full_address, CAST(NULL AS VARCHAR) AS categories
FROM vr GROUP BY t_business_id
UNION ALL
SELECT 'b', t_business_id, NULL, t_full_address, t_categories FROM d
"""


def business_city_index(entities: DataFrame) -> DataFrame:
    """Every business row's trimmed id and city, sorted by id (a range-partitioned sort)."""
    b = of_type(entities, "business").select(
        tstrip("business_id").alias("business_id"), tstrip("city").alias("city"))
    return b.orderBy("business_id")


def business_city_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_city_index(entities_of(spark, tables_dir))


BUSINESS_CITY_INDEX_SQL = with_ctes(ENTITY_CTE) + """
SELECT t_business_id AS business_id, t_city AS city FROM e WHERE kind = 'business'
ORDER BY business_id
"""


# --- tab-separated hand-over ---------------------------------------------------------------

RATINGS_TSV_SCHEMA = "business_id string, avg_stars double"


def ratings_tsv_round_trip(spark: SparkSession, entities: DataFrame,
                           out_dir: str | None = None) -> DataFrame:
    """Write truncated ratings as 'business_id TAB avg_stars' to a new folder, read them back.

    The write fails if the folder exists. The returned DataFrame reads the written folder.
    """
    path = out_dir or new_output_dir(spark, "ratings_tsv")
    write_tsv(business_ratings(entities), path)
    return read_tsv(spark, path, RATINGS_TSV_SCHEMA)


def ratings_tsv_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_tsv_round_trip(spark, entities_of(spark, tables_dir))


RATINGS_TSV_ROUND_TRIP_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + """
SELECT t_business_id AS business_id,
       CAST(CAST(sum(star) AS BIGINT) // count(*) AS DOUBLE) AS avg_stars
FROM vr GROUP BY t_business_id
"""

