"""Benchmark texts in documents, compared with trying every window at every place."""

from __future__ import annotations

import random
import re

import pytest

from reviewlake.llm import decontamination as dc
from reviewlake.sources.tables import read_table
from tests.conftest import data_dir


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def windows(items, size):
    """The items that have each run of words."""
    out = {}
    for name, text in items:
        w = words(text)
        n = min(size, len(w))
        for a in range(len(w) - n + 1 if n else 0):
            out.setdefault(tuple(w[a:a + n]), set()).add(str(name))
    return out


def by_hand(docs, items, size):
    wanted, out = windows(items, size), []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in {len(x) for x in wanted}:
            for a in range(len(w) - n + 1):
                if tuple(w[a:a + n]) in wanted:
                    hit |= set(range(a, a + n))
                    found |= wanted[tuple(w[a:a + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out)


def found(docs, items, size):
    got = dc.contamination(docs, items, size).select("id", "n_words", dc.n_hit().alias("n"), "items")
    return sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_documents(spark, tables):
    docs, items = (read_table(spark, data_dir(tables), t) for t in ("documents", "benchmark"))
    want = by_hand(docs.select("doc_id", "text").collect(), items.collect(), 10)
    assert found(docs, items, 10) == want and any(w[2] for w in want)


@pytest.mark.parametrize("seed,block", [(1, 1 << 20), (2, 1 << 20), (3, 40)])
def test_few_words_in_many_texts(spark, monkeypatch, seed, block):
    # Made-up texts of very few different words repeat each other everywhere. Small blocks of test texts
    # are searched one after the other.
    monkeypatch.setattr(dc, "BLOCK_BYTES", block)
    rng = random.Random(seed)
    vocabulary = ["a", "B", "é", "x1", "ЖЖ"][:1 + seed]

    def text(most):
        return None if rng.random() < 0.1 else rng.choice([" ", ", "]).join(rng.choices(vocabulary, k=rng.randint(0, most)))

    items = [(i, text(20)) for i in range(5)] + [(0, "b a b"), (9, "")]
    docs = [(i, text(40)) for i in range(30)] + [(3, "a " * 50), (3, "a " * 50)]
    rows = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(items, "item_id long, text string")
    assert found(rows, tests, 4) == by_hand(docs, items, 4)


def test_longest_matches_and_removal(spark):
    # Made-up texts: the first document holds five words of the test text, the second three.
    docs = spark.createDataFrame([(1, "x one two three four five", 7), (2, "Three, four five! six", 8), (3, None, 9)],
                                 "doc_id long, text string, id long")
    tests = spark.createDataFrame([("t", "one two three four five six")], "item_id string, text string")
    got = {r.item_word: (r.length, r.id, r.word) for r in dc.longest_matches(docs, tests, 2).collect()}
    assert got == {0: (5, 1, 1), 1: (4, 1, 2), 2: (4, 2, 0), 3: (3, 2, 1), 4: (2, 2, 2)}
    left = dc.without_test_texts(docs, tests, 5)
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == [
        (2, "Three, four five! six", 8), (3, None, 9)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    tests = spark.createDataFrame([("t", "a")], "item_id string, text string")
    assert found(docs, tests.limit(0), 10) == [(1, 2, 0, [])]
    assert found(docs.limit(0), tests, 10) == []
    assert dc.longest_matches(docs, tests.limit(0)).count() == 0
