"""Text and geographic jobs, checked against SQL on DuckDB."""

from __future__ import annotations

import pytest

from reviewlake.plans import places, text
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("keyword_review_search", text.keyword_review_search_job, text.KEYWORD_REVIEW_SEARCH_SQL, False),
    ("word_counts_by_stars", text.word_counts_by_stars_job, text.WORD_COUNTS_BY_STARS_SQL, False),
    ("duplicate_review_texts", text.duplicate_review_texts_job,
     text.DUPLICATE_REVIEW_TEXTS_SQL, False),
    ("most_useful_reviews", text.most_useful_reviews_job, text.MOST_USEFUL_REVIEWS_SQL, True),
    ("users_reviewing_both_areas", text.users_reviewing_both_areas_job,
     text.USERS_REVIEWING_BOTH_AREAS_SQL, False),
    ("businesses_near_point", places.businesses_near_point_job,
     places.BUSINESSES_NEAR_POINT_SQL, True),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, ordered):
    d = data_dir(tables)
    assert_same(job(spark, d), sql, d, ordered=ordered)


def test_keyword_search_finds_rows(spark):
    # The stored reviews mention rude managers in places; the search must find some.
    assert text.keyword_review_search_job(spark, data_dir("sf0.01")).count() > 0
