"""Data-quality jobs, checked against SQL on DuckDB."""

from __future__ import annotations

import pytest

from reviewlake.plans import quality as q
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("entities_quality_report", q.entities_quality_report_job, q.ENTITIES_QUALITY_REPORT_SQL),
    ("quarantine_invalid_reviews", q.quarantine_invalid_reviews_job,
     q.QUARANTINE_INVALID_REVIEWS_SQL),
    ("dedupe_reviews", q.dedupe_reviews_job, q.DEDUPE_REVIEWS_SQL),
    ("orphan_reviews", q.orphan_reviews_job, q.ORPHAN_REVIEWS_SQL),
    ("businesses_without_reviews", q.businesses_without_reviews_job,
     q.BUSINESSES_WITHOUT_REVIEWS_SQL),
    ("duplicate_business_conflicts", q.duplicate_business_conflicts_job,
     q.DUPLICATE_BUSINESS_CONFLICTS_SQL),
    ("business_review_coverage", q.business_review_coverage_job, q.BUSINESS_REVIEW_COVERAGE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql):
    d = data_dir(tables)
    assert_same(job(spark, d), sql, d)


def test_report_has_every_check(spark):
    rows = q.entities_quality_report_job(spark, data_dir("odd")).collect()
    assert sorted(r.check_name for r in rows) == sorted(q.QUALITY_CHECKS)
