"""Directory, reviewer and search jobs, checked against SQL on DuckDB and on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.plans import history, listings, reviewers, search
from reviewlake.schema import ENTITY_SCHEMA, FIELDS
from reviewlake.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("business_documents", listings.business_documents_job, listings.BUSINESS_DOCUMENTS_SQL),
    ("duplicates", listings.business_duplicate_candidates_job, listings.BUSINESS_DUPLICATE_CANDIDATES_SQL),
    ("associations", listings.category_associations_job, listings.CATEGORY_ASSOCIATIONS_SQL),
    ("trust", reviewers.reviewer_trust_scores_job, reviewers.REVIEWER_TRUST_SCORES_SQL),
    ("retention", reviewers.reviewer_cohort_retention_job, reviewers.REVIEWER_COHORT_RETENTION_SQL),
    ("search", search.ranked_review_search_job, search.RANKED_REVIEW_SEARCH_SQL),
    ("distinctive_words", search.business_distinctive_words_job, search.BUSINESS_DISTINCTIVE_WORDS_SQL),
    ("rating_shifts", history.business_rating_shifts_job, history.BUSINESS_RATING_SHIFTS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql):
    d = data_dir("sf0.1" if name == "duplicates" and tables != "odd" else tables)
    assert assert_same(job(spark, d), sql, d) > 0 or d == data_dir("odd")


def entities(spark, rows):
    """Made-up entity rows; fields that are not given are empty."""
    when = dt.datetime(2013, 1, 1)
    return spark.createDataFrame([tuple(r.get(f, "") for f in FIELDS) + (when,) for r in rows], ENTITY_SCHEMA)


def test_duplicates_at_the_poles_and_the_date_line(spark):
    places = {"a": ("Café Sol", 0.0, 179.9999), "b": ("sol CAFÉ", 0.0, -179.9999), "c": ("Sol", 89.9999, 0),
              "d": ("Sol", 89.9999, 180), "e": ("Sol", -89.9999, 90), "f": ("Luna", 0.0, 180), "g": ("!", 0.0, 180),
              "h": ("Café Sol", 0.0, 179.98)}
    rows = [{"type": "business", "business_id": i, "name": n, "latitude": str(a), "longitude": str(b)}
            for i, (n, a, b) in places.items()]
    found = listings.business_duplicate_candidates(entities(spark, rows)).collect()
    assert sorted((r.business_a, r.business_b, r.name_similarity) for r in found) == [("a", "b", 1.0), ("c", "d", 1.0)]
    far = listings.business_duplicate_candidates(entities(spark, rows), 0.5, 30_000).count()
    assert far == 6 * 5 // 2


def test_planted_rating_change_is_found(spark):
    rows = [{"type": "review", "business_id": b, "stars": str(s), "review_date": f"2012-{m:02}-10"}
            for b, stars in {"sold": [5, 4, 5, 5, 2, 1, 2, 1], "steady": [3, 4] * 4}.items()
            for m, s in enumerate(stars, 1) for _ in range(3)]
    found = {r.business_id: r for r in history.business_rating_shifts(entities(spark, rows)).collect()}
    assert found["sold"].shifted and found["sold"].month == dt.date(2012, 5, 1)
    assert not found["steady"].shifted


def test_documents_are_json_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "documents")
    n = listings.business_documents_job(spark, data_dir("odd"), path).count()
    lines = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert len(lines) == n == len({x["business_id"] for x in lines})


def test_search_reads_only_its_words(spark, scratch_dir):
    path = search.build_search_index(read_table(spark, data_dir("sf0.01"), "entities"), f"{scratch_dir}/index")
    plan = search.search_reviews(spark, path, ["pizza"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [(bucket" in plan
    assert search.search_reviews(spark, path, ["", "pizza PIZZA"], 3).where("query = ''").count() == 0
    postings = spark.read.parquet(f"{path}/postings")
    assert postings.groupBy("word", "review_id").count().where("count > 1").count() == 0
    assert postings.where(F.col("word") == "").count() == 0


def test_cohorts_cover_all_users(spark):
    d = data_dir("sf0.01")
    found = reviewers.reviewer_cohort_retention_job(spark, d).where("months_since = 0").collect()
    assert all(r.retention == 1 for r in found)
    users = read_table(spark, d, "entities").where("lower(type) = 'review'").selectExpr(
        "trim(user_id) u", "try_to_date(trim(review_date), 'yyyy-MM-dd') d").where("u <> '' and d is not null")
    assert sum(r.cohort_size for r in found) == users.select("u").distinct().count()


def test_a_review_is_indexed_by_one_task(spark, scratch_dir):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        path = search.build_search_index(read_table(spark, data_dir("sf0.001"), "entities"), f"{scratch_dir}/by_task")
    finally:
        spark.conf.unset(setting)
    task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
    tasks = spark.read.parquet(f"{path}/postings").select("review_id", task.alias("task")).groupBy("review_id").agg(
        F.count_distinct("task").alias("n"))
    assert tasks.where("n > 1").count() == 0


def test_words_are_counted_within_each_review(spark):
    """Made-up reviews, one of them without words, one without text and one loaded twice."""
    texts = [("a", "Pizza, pizza and more PIZZA and"), ("b", "?!"), ("c", None), ("d", "b a"), ("d", "b a")]
    found = search.review_postings(entities(spark, [
        {"type": "review", "review_id": i, "text": t} for i, t in texts]))
    assert sorted(tuple(r) for r in found.select("review_id", "word", "f", "length", "opens").collect()) == [
        ("a", "and", 2, 6, False), ("a", "more", 1, 6, False), ("a", "pizza", 3, 6, True),
        ("d", "a", 1, 2, False), ("d", "b", 1, 2, True)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == plan.count("split(") == 1
