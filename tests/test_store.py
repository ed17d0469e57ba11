"""The project's questions over the entity store, checked against SQL on DuckDB."""

from __future__ import annotations

import pytest

from reviewlake.plans import store
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("entity_counts", store.entity_counts_job, store.ENTITY_COUNTS_SQL, True),
    ("businesses_at_address", store.businesses_at_address_job,
     store.BUSINESSES_AT_ADDRESS_SQL, False),
    ("top_rated_businesses", store.top_rated_businesses_job, store.TOP_RATED_BUSINESSES_SQL, True),
    ("business_mean_stars", store.business_mean_stars_job, store.BUSINESS_MEAN_STARS_SQL, False),
    ("latest_business_versions", store.latest_business_versions_job,
     store.LATEST_BUSINESS_VERSIONS_SQL, False),
    ("top_rated_details", store.top_rated_details_job, store.TOP_RATED_DETAILS_SQL, True),
    ("reviews_in_city", store.reviews_in_city_job, store.REVIEWS_IN_CITY_SQL, False),
    ("reviews_with_business_city", store.reviews_with_business_city_job,
     store.REVIEWS_WITH_BUSINESS_CITY_SQL, False),
    ("tagged_ratings_and_details", store.tagged_ratings_and_details_job,
     store.TAGGED_RATINGS_AND_DETAILS_SQL, False),
    ("ratings_tsv_round_trip", store.ratings_tsv_round_trip_job,
     store.RATINGS_TSV_ROUND_TRIP_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, ordered):
    d = data_dir(tables)
    assert_same(job(spark, d), sql, d, ordered=ordered)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_city_index_sorted(spark, tables):
    d = data_dir(tables)
    rows = store.business_city_index_job(spark, d).collect()
    ids = [r.business_id for r in rows]
    assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
    assert_same(store.business_city_index_job(spark, d), store.BUSINESS_CITY_INDEX_SQL, d)
