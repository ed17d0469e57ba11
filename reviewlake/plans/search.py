"""Words as a way into the reviews: a kept index for ranked search, and what sets a business apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import nz, tstrip, words
from reviewlake.operators.entities import of_type, valid_reviews
from reviewlake.plans.sqlbase import ENTITY_CTE, VALID_REVIEWS_CTE, with_ctes
from reviewlake.plans.store import entities_of
from reviewlake.sources.tables import new_output_dir, work_root

# --- ranked search -------------------------------------------------------------------------

# Folders that the index's words are spread over; a query reads only those of its words.
INDEX_BUCKETS = 64

DEFAULT_QUERIES = ("friendly dentist", "burnt pizza", "crème brûlée")


def _bucket(word: str):
    return F.pmod(F.xxhash64(word), F.lit(INDEX_BUCKETS)).cast("int")


def review_postings(entities: DataFrame) -> DataFrame:
    """A row per word and review: word, review_id, length, f and opens, as `build_search_index` stores them.

    A review's words are counted within its own row, as runs of equal words in sorted order, so no task
    holds the counts of more than one review.
    """
    latest = of_type(entities, "review").where(tstrip("review_id") != "").groupBy(
        tstrip("review_id").alias("review_id")).agg(
        F.max(F.struct("loaded_at", nz("text").alias("text"))).alias("r"))
    texts = latest.select("review_id", words("r.text").alias("w")).select(
        "review_id", F.size("w").cast("long").alias("length"), F.get("w", F.lit(0)).alias("first"),
        F.sort_array("w").alias("w"))
    starts = F.filter(F.sequence(F.lit(0), F.size("w") - 1),
                      lambda i: (i == 0) | (F.get("w", i) != F.get("w", i - 1)))
    # For an inner explode, Spark would split each text once more, to drop reviews without words before it.
    runs = texts.select("*", starts.alias("starts")).select("*", F.posexplode_outer("starts").alias("run", "at"))
    word, end = F.get("w", "at"), F.coalesce(F.get("starts", F.col("run") + 1), "length")
    return runs.select(word.alias("word"), "review_id", "length", (end - F.col("at")).alias("f"),
                       (word == F.col("first")).alias("opens")).where("word is not null")


def build_search_index(entities: DataFrame, out_dir: str) -> str:
    """Write an index of all reviews' words below a new folder.

    `postings` has a row per word and review: bucket, word, review_id, f (how often the review has it) and
    length (the review's words). Each task writes the words of its own reviews, sorted, so postings never
    move and a very common word is spread over many files; `opens` marks the word a review begins with.
    `totals` has the number of reviews and of their words. Of each review id, the text
    loaded last counts; reviews without words are left out.
    """
    counts = review_postings(entities)
    (counts.withColumn("bucket", _bucket("word")).sortWithinPartitions("bucket", "word", "review_id").write.partitionBy("bucket")
     .parquet(f"{out_dir}/postings"))
    written = counts.sparkSession.read.parquet(f"{out_dir}/postings")
    written.agg(F.count_if("opens").alias("n"), F.sum("f").alias("words")).write.parquet(
        f"{out_dir}/totals")
    return out_dir


def search_reviews(spark: SparkSession, index_dir: str, queries: Sequence[str] = DEFAULT_QUERIES,
                   k: int = 10) -> DataFrame:
    """The k best reviews for each query by BM25 (k1 = 1.2, b = 0.75), from a written index.

    Reviews with any of a query's words count. Scores that differ by less than 1e-9 are ties, which go to
    the smaller review id. Only the files of the queries' own words are read.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    terms = asked.select("query", F.explode(F.array_distinct(words("query"))).alias("word")).withColumn(
        "bucket", _bucket("word")).collect()
    postings = spark.read.parquet(f"{index_dir}/postings").where(
        F.col("bucket").isin([t["bucket"] for t in terms]) & F.col("word").isin([t["word"] for t in terms]))
    totals = spark.read.parquet(f"{index_dir}/totals").select("n", (F.col("words") / F.col("n")).alias("mean"))
    n, mean = totals.first()
    rarity = postings.groupBy("word").agg(F.count(F.lit(1)).alias("d")).select(
        "word", F.log(1 + (n - F.col("d") + 0.5) / (F.col("d") + 0.5)).alias("rarity"))
    wanted = spark.createDataFrame([(t["query"], t["word"]) for t in terms], "query string, word string")
    weight = 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(mean)))
    hits = postings.join(F.broadcast(wanted.join(rarity, "word")), "word").select(
        "query", "review_id", F.struct("word", (F.col("rarity") * weight).alias("s")).alias("part"))
    # Parts are added in the order of their words, so equal reviews get equal scores.
    scores = hits.groupBy("query", "review_id").agg(F.aggregate(
        F.array_sort(F.collect_list("part")), F.lit(0.0), lambda total, p: total + p["s"]).alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc(F.round("score", 9)), "review_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query", "rank", "review_id", "score")


def ranked_review_search_job(spark: SparkSession, tables_dir: str, queries: Sequence[str] = DEFAULT_QUERIES,
                             k: int = 10) -> DataFrame:
    """Build the index of the stored reviews in a new folder and answer the queries from it."""
    index = build_search_index(entities_of(spark, tables_dir), new_output_dir(spark, "search_index"))
    return search_reviews(spark, index, queries, k)


_WORDS_OF = r"list_filter(regexp_split_to_array(lower({}), '[^\p{{L}}\p{{Nd}}]+'), lambda w: w <> '')"

# The same answers by scoring every review.
RANKED_REVIEW_SEARCH_SQL = with_ctes(ENTITY_CTE) + f"""
, r AS (SELECT t_review_id AS id, {_WORDS_OF.format("coalesce(text, '')")} AS w FROM e
  WHERE kind = 'review' AND t_review_id <> ''
  QUALIFY row_number() OVER (PARTITION BY t_review_id ORDER BY loaded_at DESC, coalesce(text, '') DESC) = 1),
t AS (SELECT id, w, len(w) AS l FROM r WHERE len(w) > 0),
a AS (SELECT count(*) AS n, avg(l) AS a FROM t),
q AS (SELECT query, unnest(list_distinct({_WORDS_OF.format('query')})) AS word
      FROM (SELECT unnest({list(DEFAULT_QUERIES)}) AS query)),
f AS (SELECT query, word, id, l, len(list_filter(w, lambda x: x = word)) AS f FROM t, q WHERE list_contains(w, word)),
d AS (SELECT word, count(DISTINCT id) AS d FROM f GROUP BY word),
s AS (SELECT query, id, sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))) AS score
      FROM f JOIN d USING (word), a GROUP BY query, id)
SELECT query, row_number() OVER (PARTITION BY query ORDER BY round(score, 9) DESC, id)::INTEGER AS rank,
       id AS review_id, score FROM s QUALIFY rank <= 10
"""


# --- distinctive words ---------------------------------------------------------------------

def business_distinctive_words(entities: DataFrame, k: int = 10) -> DataFrame:
    """The k words whose share of a business's reviews most exceeds their share of all reviews.

    Reviews are reduced to counts per business and word where they are read, so a business with very many
    reviews is spread over all tasks. Differences are compared as whole numbers.
    """
    work_root(entities.sparkSession)
    valid = valid_reviews(entities)
    sizes = valid.groupBy("business_id").agg(F.count(F.lit(1)).alias("size"))
    counts = valid.select("business_id", F.explode(F.array_distinct(words("text"))).alias("word")).groupBy(
        "business_id", "word").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    everywhere = counts.groupBy("word").agg(F.sum("n").alias("all_n"))
    total = valid.agg(F.count(F.lit(1)).alias("total"))
    joined = counts.join(everywhere, "word").join(sizes, "business_id").withColumn("total", total.scalar())

    def times(a: str, b: str):
        return F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")

    # n / size - all_n / total, times size and total, which are the same for all words of a business.
    lead = times("n", "total") - times("all_n", "size")
    best = Window.partitionBy("business_id").orderBy(F.desc("lead"), "word")
    return joined.withColumn("lead", lead).where("lead > 0").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select(
        "business_id", "rank", "word", F.col("n").alias("n_reviews"),
        (F.col("n") / F.col("size") - F.col("all_n") / F.col("total")).alias("score"))


def business_distinctive_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return business_distinctive_words(entities_of(spark, tables_dir))


BUSINESS_DISTINCTIVE_WORDS_SQL = with_ctes(ENTITY_CTE, VALID_REVIEWS_CTE) + f"""
, x AS (SELECT t_business_id AS b, unnest(list_distinct({_WORDS_OF.format('t_text')})) AS word FROM vr),
n AS (SELECT b, word, count(*) AS n FROM x GROUP BY ALL), a AS (SELECT word, count(*) AS a FROM x GROUP BY word),
s AS (SELECT t_business_id AS b, count(*) AS s FROM vr GROUP BY 1), t AS (SELECT count(*) AS t FROM vr)
SELECT b AS business_id, row_number() OVER (PARTITION BY b
         ORDER BY n::HUGEINT * t - a::HUGEINT * s DESC, word)::INTEGER AS rank,
       word, n AS n_reviews, n / s - a / t AS score
FROM n JOIN a USING (word) JOIN s USING (b), t WHERE n::HUGEINT * t > a::HUGEINT * s QUALIFY rank <= 10
"""
