"""Rating summaries, checked against SQL on DuckDB."""

from __future__ import annotations

import pytest

from reviewlake.plans import ratings as rt
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("business_rating_summary", rt.business_rating_summary_job,
     rt.BUSINESS_RATING_SUMMARY_SQL, False),
    ("top_rated_per_city", rt.top_rated_per_city_job, rt.TOP_RATED_PER_CITY_SQL, False),
    ("top_rated_damped", rt.top_rated_damped_job, rt.TOP_RATED_DAMPED_SQL, True),
    ("city_rating_summary", rt.city_rating_summary_job, rt.CITY_RATING_SUMMARY_SQL, False),
    ("business_categories", rt.business_categories_job, rt.BUSINESS_CATEGORIES_SQL, False),
    ("category_rating_summary", rt.category_rating_summary_job,
     rt.CATEGORY_RATING_SUMMARY_SQL, False),
    ("state_city_rollup", rt.state_city_rollup_job, rt.STATE_CITY_ROLLUP_SQL, False),
    ("top_reviewers", rt.top_reviewers_job, rt.TOP_REVIEWERS_SQL, True),
    ("user_activity_summary", rt.user_activity_summary_job, rt.USER_ACTIVITY_SUMMARY_SQL, False),
    ("monthly_review_volume", rt.monthly_review_volume_job, rt.MONTHLY_REVIEW_VOLUME_SQL, False),
    ("business_monthly_trend", rt.business_monthly_trend_job,
     rt.BUSINESS_MONTHLY_TREND_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, ordered):
    d = data_dir(tables)
    assert_same(job(spark, d), sql, d, ordered=ordered)


def test_list_items(spark):
    from pyspark.sql import functions as F

    from reviewlake.functions.lists import list_items

    rows = [("['Food', 'Cafes']",), ("[\"Men's Clothing\", 'Books, Mags, Music & Video']",),
            ("[]",), ("",), (None,), ("Food, Cafes",), ("['Food', 'Caf",)]
    df = spark.createDataFrame(rows, "c string")
    got = [r[0] for r in df.select(list_items(F.col("c"))).collect()]
    assert got == [["Food", "Cafes"], ["Men's Clothing", "Books, Mags, Music & Video"],
                   [], [], [], [], []]


def test_per_city_top_k_limits_before_the_shuffle(spark):
    df = rt.top_rated_per_city_job(spark, data_dir("sf0.001"))
    df.collect()
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()
