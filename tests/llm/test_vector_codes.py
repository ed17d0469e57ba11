"""Codebooks and codes, compared with k-means over all points and entries."""

from __future__ import annotations

import numpy as np
import pytest

from reviewlake.llm import vector_codes as vc
from reviewlake.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("n,spread", [(1, 1), (40, 0), (500, 1), (500, 50), (4096, 300)])
def test_trees_assign_like_all_comparisons(n, spread):
    points = np.floor(np.random.default_rng(n).normal(0, spread, (n, 4))).astype(np.int64)
    entries, tree = points[:64], vc.CoverTree.of(points, 8)
    code, error = tree.codes(entries)
    far = vc.squared(points, entries)
    assert (code == far.argmin(axis=1)).all() and (error == far.min(axis=1)).all()
    counts, sums = tree.totals(entries)
    assert (counts == np.bincount(code, minlength=len(entries))).all()
    assert (sums == [points[code == k].sum(axis=0) for k in range(len(entries))]).all()


def test_wide_apart_points_are_assigned_by_whole_nodes():
    # Made-up points in two far clusters: no point needs a comparison of its own.
    points = np.random.default_rng(5).integers(0, 9, (1000, 4)) + 10_000 * (np.arange(1000) % 2)[:, None]
    stretches = list(vc.CoverTree.of(points).assigned(np.array([[0] * 4, [10_000] * 4])))
    assert sum(len(first) for first, _, _ in stretches) == 2


def by_hand(rows, parts, entries, rounds):
    rows = sorted(r for r in rows if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all())
    points = np.split(np.floor(np.array([v for _, v in rows], float) * 256).astype(np.int64), parts, axis=1)
    books = [p[:entries].copy() for p in points]
    for step in range(rounds + 1):
        near = [vc.squared(p, b).argmin(axis=1) for p, b in zip(points, books)]
        if step < rounds:
            for p, b, a in zip(points, books, near):
                for k in np.unique(a):
                    b[k] = p[a == k].sum(axis=0) // (a == k).sum()
    error = sum(((p - b[a]) ** 2).sum(axis=1) for p, b, a in zip(points, books, near))
    codes = np.stack(near, axis=1)
    return [(i, "".join(f"{c:02x}" for c in code), e) for (i, _), code, e in zip(rows, codes, error)], books


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_stored_vectors(spark, tables):
    vectors = read_table(spark, data_dir(tables), "embeddings")
    want, books = by_hand([tuple(r) for r in vectors.select("vec_id", "embedding").collect()], 16, 64, 2)
    found, codebooks = vc.compressed(vectors)
    assert sorted(map(tuple, found.collect())) == want
    assert (codebooks == np.stack(books)).all()


def test_odd_vectors(spark):
    # Made-up vectors: unusable ones are left out, short ones end in zeros, equal ones share a code.
    rows = [(1, [1.0, 2.0, 3.0]), (2, [1.0]), (3, None), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (1, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, codebooks = vc.compressed(table, parts=2, entries=3)
    assert codebooks.shape == (2, 3, 2)
    assert sorted(map(tuple, found.collect())) == [(1, "0000", 0), (1, "0000", 0), (2, "0202", 0)]
    assert vc.compressed(table.limit(0))[0].count() == 0
    with pytest.raises(ValueError):
        vc.compressed(spark.createDataFrame([(1, [1e30])], table.schema))


def test_label_errors_add_up(spark):
    found = vc.embedding_codes_job(spark, data_dir("odd")).collect()
    labels = {r.vec_id: r.label for r in read_table(spark, data_dir("odd"), "embeddings").collect()}
    for r in found:
        assert r.label_error == sum(x.error for x in found if labels[x.vec_id] == labels[r.vec_id])
