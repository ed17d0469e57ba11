"""Jobs that change the record store: folding in dumps with a report on ratings, and erasing users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions import star_int, tstrip
from reviewlake.plans.dump_jobs import MERGE_DUMP_INTO_ENTITIES_SQL, ingest_dump, merge_dump_into_entities
from reviewlake.plans.sqlbase import trim_sql
from reviewlake.schema import ENTITY_SCHEMA
from reviewlake.sources.tables import new_output_dir, read_table, work_root

# --- changed ratings -----------------------------------------------------------------------

def merged_ratings(store: DataFrame) -> DataFrame:
    """Per business of a merged store: the number of rated reviews and the sum of their stars."""
    rated = store.where(F.col("kind") == "review").select(
        tstrip("business_id").alias("business_id"), star_int("stars").alias("stars"))
    return rated.where("business_id <> '' and stars is not null").groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"))


def rating_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Businesses whose `merged_ratings` differ, with their counts and exact means on both sides."""
    old, new = (t.select("business_id", F.col("n").alias(f"n_{k}"), F.col("s").alias(f"s_{k}"))
                for k, t in (("before", before), ("after", after)))
    both = old.join(new, "business_id", "full").fillna(0)
    return both.where("n_before <> n_after or s_before <> s_after").select("business_id", *[
        c for k in ("before", "after") for c in (f"n_{k}", F.when(F.col(f"n_{k}") > 0, F.col(f"s_{k}")
                                                                   / F.col(f"n_{k}")).alias(f"mean_{k}"))])


def dump_rating_changes_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the delivered dump files into the store and list the businesses whose rating changed.

    Writes below a new folder: `dump` (the dump's records and rejects), `entities.parquet` (the merged
    store, which can be merged again), `ratings` (of all businesses) and `changes`.
    """
    root = out_dir or new_output_dir(spark, "rating_changes")
    entities, files = (read_table(spark, tables_dir, t) for t in ("entities", "dump_files"))
    records = ingest_dump(spark, read_table(spark, tables_dir, "dump_lines"), f"{root}/dump").records
    merge_dump_into_entities(entities, records, files).write.parquet(f"{root}/entities.parquet")
    merged_ratings(read_table(spark, root, "entities")).write.parquet(f"{root}/ratings")
    before = merged_ratings(merge_dump_into_entities(entities, records.limit(0), files))
    rating_changes(before, spark.read.parquet(f"{root}/ratings")).write.parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes")


def _ratings_sql(store: str) -> str:
    return f"""SELECT {trim_sql('business_id')} AS business_id, count(*) AS n, avg({trim_sql('stars')}::INT) AS m
  FROM ({store}) x WHERE kind = 'review' AND {trim_sql('business_id')} <> ''
    AND {trim_sql('stars')} IN ('1', '2', '3', '4', '5') GROUP BY 1"""


DUMP_RATING_CHANGES_SQL = f"""
WITH b AS ({_ratings_sql(MERGE_DUMP_INTO_ENTITIES_SQL.replace('FROM dump_files', 'FROM dump_files WHERE false'))}),
a AS ({_ratings_sql(MERGE_DUMP_INTO_ENTITIES_SQL)})
SELECT business_id, coalesce(b.n, 0) AS n_before, b.m AS mean_before, coalesce(a.n, 0) AS n_after,
       a.m AS mean_after
FROM b FULL JOIN a USING (business_id) WHERE b.n IS DISTINCT FROM a.n OR round(b.n * b.m) <> round(a.n * a.m)
"""


# --- erasing users -------------------------------------------------------------------------

def erase_users(entities: DataFrame, requests: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The store without the users in `requests` (user_id), each business's reviews and stars kept.

    Their user rows go. Their other rows stay without author and text; so do copies of their reviews that
    lack the author. Everything else is unchanged. Below a new folder, `store` holds the result and `log`,
    per request, the rows removed and blanked. Nothing is published if a requested id is still there.
    """
    spark = entities.sparkSession
    work_root(spark)
    root = out_dir or new_output_dir(spark, "erased_users")
    asked = requests.select(tstrip("user_id").alias("asked")).where("asked <> ''").distinct().checkpoint()
    is_user, user, review = F.lower(tstrip("type")) == "user", tstrip("user_id"), tstrip("review_id")
    # Rows without an id get a key that no trimmed id equals, so that they don't all meet in one task.
    none = F.concat(F.lit(" "), F.xxhash64("loaded_at", "business_id", "user_id", "review_id").cast("string"))
    rows = entities.select(
        F.struct(*ENTITY_SCHEMA.fieldNames()).alias("row"), is_user.alias("is_user"),
        F.when(user != "", user).otherwise(none).alias("user"),
        F.when(~is_user & (review != ""), review).otherwise(none).alias("review"))
    owned = rows.join(asked, F.col("user") == F.col("asked"), "left")
    reviews = owned.where("not is_user and asked is not null and review not like ' %'").groupBy(
        F.col("review").alias("_review")).agg(F.min("asked").alias("author"))
    marked = owned.join(reviews, F.col("review") == F.col("_review"), "left").select(
        "row", "is_user", F.coalesce("asked", "author").alias("request"))
    hit = F.col("request").isNotNull()
    blank = {c: F.when(~hit, F.col(f"row.{c}")).alias(c) for c in ("user_id", "text")}
    kept = marked.where(~(hit & F.col("is_user"))).select(
        *[blank.get(c, F.col(f"row.{c}")) for c in ENTITY_SCHEMA.fieldNames()]).checkpoint()
    if not kept.join(asked, tstrip("user_id") == F.col("asked"), "left_semi").isEmpty():
        raise RuntimeError("a user who asked to be erased is still in the store")
    kept.write.mode("errorifexists").parquet(f"{root}/store")
    counts = marked.where(hit).groupBy(F.col("request").alias("asked")).agg(
        F.count_if("is_user").alias("n_removed"), F.count_if(~F.col("is_user")).alias("n_blanked"))
    asked.join(counts, "asked", "left").fillna(0).withColumnRenamed("asked", "user_id").write.parquet(f"{root}/log")
    return spark.read.schema(kept.schema).parquet(f"{root}/store")
