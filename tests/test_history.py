"""Time-ordered jobs, checked against SQL on DuckDB."""

from __future__ import annotations

import pytest

from reviewlake.plans import history as h
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("business_history_scd2", h.business_history_scd2_job, h.BUSINESS_HISTORY_SCD2_SQL, False),
    ("review_business_as_of", h.review_business_as_of_job, h.REVIEW_BUSINESS_AS_OF_SQL, False),
    ("rolling_rating_90_days", h.rolling_rating_90_days_job, h.ROLLING_RATING_90_DAYS_SQL, False),
    ("city_rating_percentiles", h.city_rating_percentiles_job,
     h.CITY_RATING_PERCENTILES_SQL, False),
    ("first_review_per_business", h.first_review_per_business_job,
     h.FIRST_REVIEW_PER_BUSINESS_SQL, False),
    ("paged_business_reviews", h.paged_business_reviews_job, h.PAGED_BUSINESS_REVIEWS_SQL, True),
    ("user_review_gaps", h.user_review_gaps_job, h.USER_REVIEW_GAPS_SQL, False),
    ("user_review_bursts", h.user_review_bursts_job, h.USER_REVIEW_BURSTS_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, ordered):
    d = data_dir(tables)
    assert_same(job(spark, d), sql, d, ordered=ordered)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rating_drift_matches_sql(spark, tables):
    d = data_dir(tables)
    assert_same(h.business_rating_drift_job(spark, d), h.BUSINESS_RATING_DRIFT_SQL, d)


def test_review_gaps_across_buckets(spark):
    from reviewlake.schema import ENTITY_SCHEMA, FIELDS

    def row(rid, day, biz="b1"):
        v = {f: "" for f in FIELDS}
        v.update(type="review", user_id="u1", review_id=rid, review_date=day, business_id=biz)
        return tuple(v[f] for f in FIELDS) + (None,)

    # Made-up reviews: one user, ids in several prefix buckets on one day, then a later day.
    rows = [row("Ab1", "2012-01-01"), row("Ab0", "2012-01-01"), row("Zz", "2012-01-01", "b2"),
            row("a", "2012-01-01"), row("B", "2012-01-05", "b3")]
    df = spark.createDataFrame(rows, ENTITY_SCHEMA)
    got = sorted((r.review_id, r.prev_review_id, r.prev_business_id, r.gap_days)
                 for r in h.user_review_gaps(df).collect())
    assert got == sorted([("Ab0", None, None, None), ("Ab1", "Ab0", "b1", 0),
                          ("Zz", "Ab1", "b1", 0), ("a", "Zz", "b2", 0), ("B", "a", "b1", 4)])


def test_paging_picks_busiest_by_all_valid_reviews(spark):
    from reviewlake.schema import ENTITY_SCHEMA, FIELDS

    def row(biz, day, rid):
        v = {f: "" for f in FIELDS}
        v.update(type="review", business_id=biz, review_date=day, review_id=rid, stars="4")
        return tuple(v[f] for f in FIELDS) + (None,)

    # Made-up reviews: b1 has more valid reviews, but most of them carry a bad date.
    rows = [row("b1", "bad", f"x{i}") for i in range(5)] + [row("b1", "2012-01-01", "y")]
    rows += [row("b2", "2012-01-02", f"z{i}") for i in range(3)]
    df = spark.createDataFrame(rows, ENTITY_SCHEMA)
    page = h.paged_business_reviews(df, page=1, page_size=20).collect()
    assert [r.review_id for r in page] == ["y"]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_city_percentiles_do_not_depend_on_partitions(spark, parts):
    from reviewlake.sources.tables import read_table

    d = data_dir("odd")
    df = h.city_rating_percentiles(read_table(spark, d, "entities"), partitions=parts)
    assert_same(df, h.CITY_RATING_PERCENTILES_SQL, d)
