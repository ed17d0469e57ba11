"""Merkle proofs, compared with a tree built in one list."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from reviewlake.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, paths):
    """The top of [(digest, leaves below)]; adds the nodes beside each leaf's way to `paths`."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for j, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(([d for d, _ in run[:j]], [d for d, _ in run[j + 1:]]))
        nodes = [(digest(*[d for d, _ in run]), [x for _, below in run for x in below]) for run in runs]
    return nodes[0]


def by_hand(rows):
    paths, groups = {r[0]: [] for r in rows}, {}
    for r in sorted(rows):
        groups.setdefault(r[1], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = {g: tree([(r[2], [r[0]]) for r in groups[g]], paths) for g in order}
    root, _ = tree([tops[g] for g in order], paths)
    out = []
    for i, g, leaf, received in rows:
        version = received
        for before, after in paths[i]:
            version = digest(*before, version, *after)
        beside = digest(*[d for before, after in paths[i] for d in before + after])
        out.append((i, leaf, tops[g][0], root, beside, version, version == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9, None: 1, "": 8}, {"en": 5000, "é": 512, "z": 513, None: 3},
                                   {str(i): 1 + i % 3 for i in range(20)}])
def test_equals_one_tree(spark, sizes):
    # Groups of made-up digests; those with more than 512 rows need several blocks.
    rows = []
    for group, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 10_007
            rows.append((i, group, digest(str(i)), digest(str(i), "x" * (i % 3 == 0)) if i % 2 else digest(str(i))))
    table = spark.createDataFrame(rows, "doc_id long, lang string, a string, b string").repartition(5)
    found = merkle.verified_rows(table, F.col("a"), F.col("b"))
    assert sorted(map(tuple, found.collect())) == by_hand(rows)


def test_odd_rows(spark):
    # Made-up rows with null and repeated ids; the digest tells a null from an empty text.
    rows = spark.createDataFrame([(None, None, "a"), (1, None, None), (1, None, ""), (1, None, "")],
                                 "doc_id long, lang string, text string")
    leaf = merkle.row_digest(F.col("doc_id"), F.col("text"))
    found = merkle.verified_rows(rows, leaf, leaf).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.leaf for r in found}) == 3
    assert {digest("-", "1:a"), digest("1:1", "-"), digest("1:1", "0:")} == {r.leaf for r in found}
    assert merkle.verified_rows(rows.limit(0), leaf, leaf).count() == 0
