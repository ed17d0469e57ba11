"""Estimates checked against exact figures computed on DuckDB, within their stated bounds."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from reviewlake.plans import estimates as est
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_reviewers_within_bound(spark, tables):
    d = data_dir(tables)
    got = {r.business_id: (r.n_reviews, r.approx_reviewers)
           for r in est.approx_distinct_reviewers_job(spark, d).collect()}
    _, exact = duck(est.EXACT_DISTINCT_REVIEWERS_SQL, d)
    assert len(got) == len(exact)
    for bid, n, x in exact:
        n_got, approx = got[bid]
        assert n_got == n
        assert abs(approx - x) <= max(2, 0.05 * x), (bid, approx, x)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_length_quantiles_within_bound(spark, tables):
    d = data_dir(tables)
    _, rows = duck(est.TEXT_LENGTHS_SQL, d)
    by_star: dict[int, list[int]] = {}
    for s, ln in rows:
        by_star.setdefault(s, []).append(ln)
    got = est.approx_text_length_quantiles_job(spark, d).collect()
    assert sorted(r.stars for r in got) == sorted(by_star)
    for r in got:
        lens = by_star[r.stars]
        assert r.n == len(lens)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in lens
            below = sum(1 for x in lens if x < v)
            at_or_below = sum(1 for x in lens if x <= v)
            assert below <= (q + 0.01) * len(lens)
            assert at_or_below >= (q - 0.01) * len(lens)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_heavy_hitters_within_bound(spark, tables):
    d = data_dir(tables)
    _, rows = duck(est.BUSINESS_REVIEW_SHARES_SQL, d)
    total = sum(n for _, n, _ in rows)
    got = {r.business_id: r.approx_reviews
           for r in est.heavy_hitter_businesses_job(spark, d).collect()}
    for bid, n, share in rows:
        if share >= 0.01:
            assert bid in got
        if share < 0.009:
            assert bid not in got
        if bid in got:
            assert abs(got[bid] - n) <= 0.001 * total


def test_sample_is_reproducible_and_sized(spark):
    d = data_dir("sf0.1")
    a = est.sample_reviews_by_stars_job(spark, d, fraction=0.05, seed=3)
    b = est.sample_reviews_by_stars_job(spark, d, fraction=0.05, seed=3)
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb
    _, rows = duck(est.TEXT_LENGTHS_SQL, d)
    n_by = Counter(s for s, _ in rows)
    kept = Counter(r[3] for r in ra)
    for s, n in n_by.items():
        f = 0.05
        assert abs(kept[s] - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_sample_does_not_depend_on_how_rows_are_stored(spark):
    from reviewlake.sources.tables import read_table

    rows = read_table(spark, data_dir("sf0.01"), "entities")
    few, many = (sorted(map(tuple, est.sample_reviews_by_stars(rows.repartition(n), 0.1).collect()))
                 for n in (2, 13))
    assert few and few == many


def test_distinct_reviewers_mostly_within_two_percent(spark):
    d = data_dir("sf0.1")
    got = {r.business_id: r.approx_reviewers
           for r in est.approx_distinct_reviewers_job(spark, d).collect()}
    _, exact = duck(est.EXACT_DISTINCT_REVIEWERS_SQL, d)
    close = sum(abs(got[bid] - x) <= 0.02 * x for bid, _, x in exact)
    assert close >= 0.95 * len(exact)
