"""Operators on texts, on small made-up rows: nulls, empty and long texts, ties and repeated rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import exact_dedup, licences, mixing, packing, quality, toxicity
from tests.compare import duck
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def words(seed: int, n: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5000, n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts, with a column whose name the operators use themselves."""
    base, other = words(1, 300), words(2, 40)
    texts = [" ".join(base), " ".join(base), "\n".join(base), " ".join(base[:150] + ["new"] + base[151:]),
             " ".join(base[:100] + words(3, 100) + base[200:]), " ".join(words(4, 30_000)),
             " ".join(other), " ".join(other).upper(), "one", "One", "a b", "", None, None, " \t ",
             "é ß <|endoftext|> 漢字"]
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, 0, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[8], (None, "no id", None, None, None, None)], DOCS)


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_are_grouped(docs):
    rows = [tuple(r)[:2] for r in docs.collect()]
    found = exact_dedup.duplicates(docs).collect()
    assert len(found) == len(rows)
    groups = {}
    for i, text in rows:
        groups.setdefault(normal(text), []).append(i)
    least = {i: min((x for x in g if x is not None), default=None)
             for g in groups.values() for i in g}
    assert all(r.keep_id == least[r.id] for r in found)
    assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.without_duplicates(docs).count() == len(groups)
    assert exact_dedup.duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_exact_copies_match_sql(spark, tables):
    d = data_dir(tables)
    _, want = duck(exact_dedup.DUPLICATE_DOCUMENTS_SQL, d)
    assert sorted(map(tuple, exact_dedup.duplicate_documents_job(spark, d).collect())) == sorted(want)


def brute_components(rows, k, percent):
    """Compare all pairs of shingle sets and merge the labels of linked ones."""
    sets = {}
    for i, text in rows:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x)
             for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(w[j:j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                new, old = sorted((label[a], label[b]))
                label = {i: new if x == old else x for i, x in label.items()}
    return {i: (len(s), label[i]) for i, s in sets.items()}


def test_mix_meets_targets(docs):
    found = mixing.mix(docs, weights=(3, 1, 2)).collect()
    again = mixing.mix(docs.repartition(5), weights=(3, 1, 2)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert len(found) == docs.count()
    by = {}
    for r in found:
        assert 0 <= r.taken <= 2 * r.size
        taken, size = by.get(r.source, (0, 0))
        by[r.source] = taken + r.taken, size + r.size
        target = r.target, r.source_size
        assert target[0] <= 2 * target[1]
    for r in found:
        assert by[r.source][1] == r.source_size and abs(by[r.source][0] - r.target) <= 1
    total = sum(size for _, size in by.values())
    assert abs(sum(taken for taken, _ in by.values()) - 1.5 * total) <= len(by)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.pack(docs, folder, keep_ids=True).collect()
    want = sorted(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
                  for r in docs.collect())
    whole, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        ids = np.frombuffer(p.ids, "<u2")
        assert zlib.crc32(ids.astype("<u4").tobytes()) == p.ids_crc32
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        whole.setdefault((p.id, p.doc_tokens), []).append(ids.tolist())
    assert sum(p.length for p in pieces) == sum(map(len, want))
    assert {tuple(sum(v, [])) for k, v in whole.items() if k[0] not in (8, 13)} <= set(map(tuple, want))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert packing.pack(docs.limit(0), folder).count() == 0


def test_sequences_hold_their_documents_tokens(docs):
    folder = os.environ["TOKENIZER_DIR"]
    encoder, texts = packing.TextEncoder(folder), {r.doc_id: r.text for r in docs.collect()}
    found = packing.packed_sequences(packing.pack(docs, folder, keep_ids=True)).collect()
    whole = {i: encoder.ids(t or "") + [1] for i, t in texts.items() if i not in (5, 8)}
    for r in found:
        assert len(r.input_ids) <= 2048
        for i, ids in whole.items():
            if i in r.doc_ids:
                text, part = (" ".join(map(str, x)) for x in (r.input_ids, ids))
                assert f" {part} " in f" {text} "
    assert sum(r.doc_ids.count(8) for r in found) == 2


@pytest.mark.parametrize("capacity", [2048, 2050, 100, 7])
@pytest.mark.parametrize("lengths", [[9] * 5000, [1] * 5000, list(range(1, 60)) * 50, list(range(1, 2049)) * 3])
def test_pieces_of_any_length_fill_few_sequences(capacity, lengths):
    lengths = np.array([n for n in lengths if n <= capacity] or [1])
    counts = np.bincount(lengths, minlength=capacity + 1)
    ranks = np.concatenate([np.arange(n) for n in counts])
    lengths, slots = np.sort(lengths), packing.Slots.of(counts)
    at = slots.assign(lengths, ranks)
    fill = np.bincount(at, weights=lengths)
    assert fill.max() <= capacity
    # No packing needs fewer sequences than these bounds: all tokens, and pieces longer than a half.
    least = max(-(-lengths.sum() // capacity), (2 * lengths > capacity).sum(),
                *[-(-(lengths == n).sum() // (capacity // n)) for n in np.unique(lengths)[:1] if len(set(lengths)) == 1])
    assert len(np.unique(at)) <= 1.02 * least + 2


def test_packing_takes_texts_with_very_many_spaces(spark):
    text = "a" + " " * 1_000_000 + "b"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    pieces = packing.pack(docs, os.environ["TOKENIZER_DIR"])
    assert pieces.agg(F.sum("length"), F.max("doc_tokens")).first() == (1_000_002, 1_000_002)


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts: word stems tell the grades apart, in endings that are not all in training."""
    rng, rows = np.random.default_rng(5), []
    for i in range(900):
        grade = i % 3
        body = words(i + 10, 40)
        for at in rng.integers(0, 40, 5):
            body[at] = ("plainly", f"grumbl{rng.integers(99)}", f"vexatio{rng.integers(99)}")[grade]
        rows.append((i, " ".join(body), grade, int(grade == 2)))
    return spark.createDataFrame(rows, "doc_id long, text string, grade int, toxic int").cache()


def test_toxic_texts_are_found_among_held_out_ones(spark, rated, docs):
    found = toxicity.toxicity(rated, rated).join(rated, F.col("id") == F.col("doc_id"))
    held = found.where(toxicity.held_out()).collect()
    right = sum((r.score >= 0.5) == r.toxic for r in held)
    assert len(held) > 100 and right >= 0.9 * len(held)
    odd = toxicity.toxicity(docs, rated).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    clean = toxicity.without_toxic(rated, rated)
    assert clean.columns == rated.columns and clean.where("toxic = 1").count() < 30
    assert clean.where("toxic = 0").count() > 570


def test_toxicity_of_stored_texts(spark):
    """Some two fifths of the stored toxic labels can't be told from the text; the others rank first."""
    d = data_dir("sf0.1")
    rows = toxicity.toxic_documents_job(spark, d).where("held_out").join(
        spark.read.parquet(f"{d}/labels.parquet"), "doc_id").where("toxic is not null").select(
        "score", "toxic").toPandas().sort_values("score")
    rank, toxic = np.arange(1, len(rows) + 1), rows["toxic"].to_numpy() == 1
    n = toxic.sum()
    assert (rank[toxic].sum() - n * (n + 1) / 2) / (n * (len(rows) - n)) >= 0.9
    assert (rows["score"][~toxic] < 0.5).mean() > 0.98 and (rows["score"][toxic] >= 0.5).mean() > 0.55


def test_exact_copies_with_text_ids_and_a_large_batch(spark, monkeypatch):
    # Made-up texts with few distinct ones early on, so that the batch is larger than the snapshot.
    monkeypatch.setattr(exact_dedup, "BUCKET_DIGESTS", 16)
    rows = [(f"{i:04}", "same" if i < 300 else f"text {i % 250}") for i in range(600)]
    found = exact_dedup.duplicates(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    first = {}
    for i, text in rows:
        first.setdefault(text, i)
    assert {r.id: r.keep_id for r in found} == {i: first[t] for i, t in rows}
    assert sum(r.kept for r in found) == len(first)


def test_expected_grades_follow_the_ratings(rated, docs):
    training = rated.where(~toxicity.held_out("doc_id"))
    found = quality.quality(rated, training, 3, 2).join(rated, F.col("id") == F.col("doc_id"))
    means = dict(map(tuple, found.where(toxicity.held_out()).groupBy("grade").agg(
        F.avg("expected_grade")).collect()))
    assert means[0] + 0.3 < means[1] < means[2] - 0.3
    odd = quality.quality(docs, training.limit(0), 3, 2).collect()
    assert len(odd) == docs.count() and len({r.expected_grade for r in odd}) == 1


def test_licence_notices(spark):
    # Made-up texts around real notices.
    rows = [(1, "Some text.\nreleased under the  MIT licence\nMore text."), (2, None), (3, ""),
            (4, "The museum released a license plate."), (5, "All rights reserved."),
            (6, "word " * 50_000 + "\nLicensed under the Apache License, Version 2.0.")]
    found = licences.licence_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.id, r.licence) for r in found} == {(1, "MIT"), (5, "all-rights-reserved"),
                                                  (6, "Apache-2.0")}
    assert all(rows[r.id - 1][1][r.start:r.end].strip() for r in found)


def test_licence_texts_and_headers_are_known():
    known = licences.standard_templates()
    found = licences.Templates(known, 0.8)
    for name, texts in known.items():
        for text in texts:
            # A made-up owner before each real text.
            notices = list(found.scan(f"Copyright 2020 Foo\n\n{' '.join(text.split())}\n"))
            assert name in {n for _, _, n, _ in notices}, text[:80]
    assert len(known["MIT"][-2].split()) > 150 and len(known["GPL-3.0"][0].split()) > 5000


@pytest.mark.parametrize("text, name", [
    ("Copyright 2020 Foo. All rights reserved.", "all-rights-reserved"),
    ("Copyright 2020 Foo Inc. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
    ("We wrote this at home and it is\nreleased under the\nMIT License. Have fun with it.", "MIT")])
def test_licence_notices_share_lines_with_other_words(text, name):
    # Made-up texts around real notices.
    found = licences.Templates(licences.standard_templates(), 0.8)
    assert [n for _, _, n, _ in found.scan(text)] == [name]
    longer = f"{'some other words ' * 50}{text}{' and more of them' * 50}"
    assert [n for _, _, n, _ in found.scan(longer)] == [name]


def test_licence_runs_match_all_runs():
    # Made-up texts of few different words, so that many runs are nearly alike.
    rng = np.random.default_rng(5)
    for _ in range(300):
        template, text = (list("abcde"[i] for i in rng.integers(0, 5, n)) for n in (rng.integers(1, 9), 25))
        def grams(run):
            return Counter(zip(["", *run], [*run, ""]))
        want = max(2 * (grams(text[a:b]) & grams(template)).total() / (b - a + len(template) + 2)
                   for a in range(25) for b in range(a + 1, 26))
        found = list(licences.Templates({"x": " ".join(template)}, 0.8).scan(" ".join(text)))
        assert bool(found) == (want >= 0.8)
        for a, b, _, dice in found:
            run = " ".join(text)[a:b].split()
            assert dice == 2 * (grams(run) & grams(template)).total() / (len(run) + len(template) + 2)
