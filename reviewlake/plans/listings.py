"""Jobs for a directory of businesses: their documents, likely duplicates, and linked categories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import star_int, tstrip, valid_date, words
from reviewlake.operators.entities import latest_details, of_type
from reviewlake.plans.places import EARTH_RADIUS_KM, as_degrees, great_circle_km
from reviewlake.plans.ratings import BUSINESS_CATEGORIES_SQL, business_categories
from reviewlake.plans.sqlbase import ENTITY_CTE, with_ctes
from reviewlake.plans.store import entities_of
from reviewlake.sources.tables import new_output_dir, work_root

# --- documents -----------------------------------------------------------------------------

def business_documents(entities: DataFrame, n: int = 3) -> DataFrame:
    """One row per business: its latest details, its rating, and its n newest dated reviews.

    Of each review id, the copy loaded last counts. Reviews are ranked within each task before they are
    exchanged, so that at most n reviews of a business leave a task, however many it has.
    """
    details = latest_details(entities, keep_empty_id=False, extra=("name", "state"))
    fields = ("business_id", "user_id", "stars", "review_date", "text")
    copies = of_type(entities, "review").where(tstrip("review_id") != "").groupBy(
        tstrip("review_id").alias("review_id")).agg(
        F.max(F.struct("loaded_at", *[tstrip(c).alias(c) for c in fields])).alias("r"))
    reviews = copies.select("review_id", "r.business_id", "r.user_id", valid_date("r.review_date").alias(
        "review_date"), star_int("r.stars").alias("stars"), "r.text").where("stars is not null")
    ratings = reviews.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"))
    newest = Window.partitionBy("business_id").orderBy(F.desc("review_date"), "review_id")
    listed = reviews.where("review_date is not null").withColumn("_at", F.row_number().over(newest)).where(
        F.col("_at") <= n).groupBy("business_id").agg(F.array_sort(F.collect_list(F.struct(
            "_at", "review_id", "user_id", "review_date", "stars", "text"))).alias("latest_reviews"))
    entry = "array<struct<review_id:string,user_id:string,review_date:date,stars:int,text:string>>"
    return details.join(ratings, "business_id", "left").join(listed, "business_id", "left").select(
        "business_id", "name", "full_address", "categories", "city", "state",
        F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), "mean_stars",
        F.coalesce(F.transform("latest_reviews", lambda r: r.dropFields("_at")), F.array()).cast(entry)
        .alias("latest_reviews"))


def business_documents_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the documents to a new folder as JSON, one business per line, and read them back."""
    found, path = business_documents(entities_of(spark, tables_dir)), out_dir or new_output_dir(spark, "documents")
    found.write.mode("errorifexists").json(path)
    return spark.read.schema(found.schema).json(path)


BUSINESS_DOCUMENTS_SQL = with_ctes(ENTITY_CTE) + """
, d AS (SELECT * FROM e WHERE kind = 'business' AND t_business_id <> ''
  QUALIFY row_number() OVER (PARTITION BY t_business_id ORDER BY loaded_at DESC, t_full_address DESC,
    t_categories DESC, t_city DESC, t_name DESC, t_state DESC) = 1),
r AS (SELECT * FROM (SELECT * FROM e WHERE kind = 'review' AND t_review_id <> ''
  QUALIFY row_number() OVER (PARTITION BY t_review_id ORDER BY loaded_at DESC, t_business_id DESC,
    t_user_id DESC, t_stars DESC, t_review_date DESC, t_text DESC) = 1) x WHERE star IS NOT NULL),
s AS (SELECT t_business_id, count(*) AS n, avg(star) AS m,
  list((t_review_id, t_user_id, rdate, star, t_text) ORDER BY rdate DESC, t_review_id)
    FILTER (rdate IS NOT NULL) AS l FROM r GROUP BY 1)
SELECT d.t_business_id AS business_id, d.t_name AS name, d.t_full_address AS full_address,
       d.t_categories AS categories, d.t_city AS city, d.t_state AS state, coalesce(n, 0) AS n_reviews,
       m AS mean_stars, coalesce(l[1:3], []) AS latest_reviews
FROM d LEFT JOIN s USING (t_business_id)
"""


# --- likely duplicates ---------------------------------------------------------------------

def business_duplicate_candidates(entities: DataFrame, min_similarity: float = 0.5,
                                  radius_km: float = 1.0) -> DataFrame:
    """Pairs of businesses with similar names that lie at most `radius_km` apart.

    Names are compared by the share of their words that they have in common. Points are laid on the globe
    in space and sorted into cubes as wide as the radius, so that near ones are in neighbouring cubes, at
    the poles and the date line too. Of a name, only its rarest words are joined on, as many as are needed
    for two similar names to have one of them in common. So only businesses that share both a rare word and
    a neighbourhood meet.
    """
    if not 0 < min_similarity <= 1 or radius_km < 0:
        raise ValueError("min_similarity must be above 0 and at most 1, radius_km not negative")
    work_root(entities.sparkSession)
    found = latest_details(entities, keep_empty_id=False, extra=("name", "latitude", "longitude")).select(
        "business_id", F.array_distinct(words("name")).alias("w"), as_degrees(F.col("latitude")).alias("lat"),
        as_degrees(F.col("longitude")).alias("lon")).where(
        (F.size("w") > 0) & (F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf"))).checkpoint()

    each = found.select("business_id", F.explode("w").alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    ranked = each.join(counts, "word").groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("r"))
    needed = F.size("r") - F.ceil(F.size("r") * min_similarity - 1e-9).cast("int") + 1
    rare = ranked.select("business_id", F.explode(F.slice("r", F.lit(1), needed)).alias("_r")).select(
        "business_id", F.col("_r.word").alias("word"))

    # The straight line through the globe that belongs to the radius, a little longer for rounding.
    half_turn = min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)
    side = max(2 * EARTH_RADIUS_KM * math.sin(half_turn) * (1 + 1e-6), 1e-3)
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = found.join(rare, "business_id").select(
        "*", *[F.floor(v * EARTH_RADIUS_KM / side).alias(k) for k, v in axes.items()])
    a = placed.select(F.struct("business_id", "w", "lat", "lon").alias("a"), "word", "x", "y", "z")
    for axis in axes:
        a = a.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    b = placed.select(F.struct("business_id", "w", "lat", "lon").alias("b"), "word", "x", "y", "z")
    similarity = F.size(F.array_intersect("a.w", "b.w")) / F.size(F.array_union("a.w", "b.w"))
    distance = great_circle_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return a.join(b, ["word", "x", "y", "z"]).where("a.business_id < b.business_id").select(
        F.col("a.business_id").alias("business_a"), F.col("b.business_id").alias("business_b"),
        similarity.alias("name_similarity"), distance.alias("distance_km")).where(
        (F.col("name_similarity") >= min_similarity) & (F.col("distance_km") <= radius_km)).distinct()


def business_duplicate_candidates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_duplicate_candidates(entities_of(spark, tables_dir))


# The same pairs by comparing every business with every other.
BUSINESS_DUPLICATE_CANDIDATES_SQL = with_ctes(ENTITY_CTE) + r"""
, d AS (SELECT t_business_id AS id, TRY_CAST(t_latitude AS DOUBLE) AS lat, TRY_CAST(t_longitude AS DOUBLE) AS lon,
    list_distinct(list_filter(regexp_split_to_array(lower(t_name), '[^\p{L}\p{Nd}]+'), lambda w: w <> '')) AS w
  FROM (SELECT * FROM e WHERE kind = 'business' AND t_business_id <> ''
    QUALIFY row_number() OVER (PARTITION BY t_business_id ORDER BY loaded_at DESC, t_full_address DESC,
      t_categories DESC, t_city DESC, t_name DESC, t_latitude DESC, t_longitude DESC) = 1)
  WHERE regexp_full_match(t_latitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND regexp_full_match(t_longitude, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
p AS (SELECT a.id AS business_a, b.id AS business_b,
    len(list_intersect(a.w, b.w)) / len(list_distinct(a.w || b.w)) AS name_similarity,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat))
      * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km
  FROM d a JOIN d b ON a.id < b.id WHERE len(a.w) > 0 AND len(b.w) > 0)
SELECT * FROM p WHERE name_similarity >= 0.5 AND distance_km <= 1
"""


# --- associated categories -----------------------------------------------------------------

def category_associations(entities: DataFrame, min_share: float = 0.01, min_businesses: int = 3,
                          min_confidence: float = 0.5) -> DataFrame:
    """Rules that businesses with one or two categories usually have another one as well.

    Sets of categories are counted by their size, and a set is only counted if its smaller ones are frequent
    (Agrawal and Srikant, 1994). As categories must occur in a share of all businesses, few are left, however
    long a business's own list is.
    """
    spark = entities.sparkSession
    work_root(spark)
    rows = business_categories(entities).checkpoint()
    total = rows.select("business_id").distinct().count()
    # Counts are whole numbers, so a limit on them can be compared exactly.
    least = max(min_businesses, math.ceil(total * min_share - 1e-9))
    single = rows.groupBy("category").count().where(F.col("count") >= least)
    lists = rows.join(single, "category", "left_semi").groupBy("business_id").agg(
        F.sort_array(F.collect_set("category")).alias("c"))

    def larger(sets: DataFrame) -> DataFrame:
        """Each business's sets with one more of its categories, behind the last one."""
        return sets.withColumn("more", F.explode(F.filter(
            "c", lambda x: x > F.element_at("items", -1)))).withColumn("items", F.concat("items", F.array("more")))

    def frequent(sets: DataFrame) -> DataFrame:
        return sets.groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)

    pairs = larger(lists.select("c", F.explode("c").alias("_one")).select("c", F.array("_one").alias("items")))
    frequent_pairs = frequent(pairs).checkpoint()
    triples = frequent(larger(pairs.join(frequent_pairs, "items", "left_semi")))
    sets = single.select(F.array("category").alias("items"), F.col("count").alias("n")).unionByName(
        frequent_pairs).unionByName(triples).checkpoint()

    rules = sets.where(F.size("items") > 1).select("n", "items", F.explode("items").alias("consequent")).select(
        F.array_except("items", F.array("consequent")).alias("antecedent"), "consequent", "n")
    given = sets.select(F.col("items").alias("antecedent"), F.col("n").alias("n_given"))
    share = single.select(F.col("category").alias("consequent"), F.col("count").alias("n_consequent"))
    confidence = F.col("n") / F.col("n_given")
    return rules.join(given, "antecedent").where(confidence >= min_confidence).join(share, "consequent").select(
        "antecedent", "consequent", F.col("n").alias("n_businesses"), (F.col("n") / total).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_consequent") / total)).alias("lift"))


def category_associations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_associations(entities_of(spark, tables_dir))


CATEGORY_ASSOCIATIONS_SQL = f"""
WITH c AS ({BUSINESS_CATEGORIES_SQL}), t AS (SELECT count(DISTINCT business_id) AS n FROM c),
one AS (SELECT [category] AS a, category, count(*) AS n FROM c GROUP BY category),
two AS (SELECT [x.category, y.category] AS a, count(*) AS n FROM c x JOIN c y ON x.business_id = y.business_id
        AND x.category < y.category GROUP BY ALL),
given AS (SELECT a, n FROM one UNION ALL SELECT a, n FROM two),
lists AS (SELECT business_id, [category] AS a FROM c UNION ALL
  SELECT x.business_id, [x.category, y.category] FROM c x JOIN c y ON x.business_id = y.business_id
    AND x.category < y.category),
rules AS (SELECT a, category AS consequent, count(*) AS n FROM lists JOIN c USING (business_id)
          WHERE NOT list_contains(a, category) GROUP BY ALL)
SELECT r.a AS antecedent, r.consequent, r.n AS n_businesses, r.n / t.n AS support,
       r.n / g.n AS confidence, (r.n / g.n) / (o.n / t.n) AS lift
FROM rules r JOIN given g ON g.a = r.a JOIN one o ON o.category = r.consequent, t
WHERE r.n >= 3 AND 100 * r.n >= t.n AND 2 * r.n >= g.n
"""
