"""Vector search, URL filters, chats and the numeric helpers, on small made-up rows."""

from __future__ import annotations

import itertools
import re
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.llm import chat, url_filter, vector_search
from reviewlake.llm.cutting_stock import patterns_for
from reviewlake.llm.fuse_filter import FuseFilter
from tests.compare import duck
from tests.conftest import data_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_nearest_vectors_match_all_pairs(spark, tables):
    d = data_dir(tables)
    _, want = duck(vector_search.NEAREST_EMBEDDINGS_SQL, d)
    found = vector_search.nearest_embeddings_job(spark, d).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_nearest_vectors_with_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [float("nan"), 1.0]), (4, None),
            (5, [None, 1.0]), (6, [0.5, 9.0]), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(vectors, F.col("vec_id").isin(0, 4), k=3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 65536), (0, 2, 2, 65536), (0, 3, 6, 32768)]
    assert vector_search.nearest(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("values", [1 << 20, 200])
def test_nearest_vectors_in_clusters(spark, monkeypatch, values):
    """Small blocks and far groups change nothing. Half of the made-up rows lie in one cluster."""
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", values)
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 8)) * 4
    of = np.where(random.random(600) < 0.5, 0, random.integers(0, 12, 600))
    x = centres[of] + random.normal(size=(600, 8)) * 0.1
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                    "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 20 == 0)
    whole = np.floor(256 * x).astype(np.int64)
    want = []
    for q in range(0, 600, 20):
        scores = whole @ whole[q]
        best = sorted((-int(scores[i]), i) for i in range(600) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_a_block_gives_only_rows_that_reach_the_least_score():
    """Made-up vectors, each of them twice, so that equal scores are put in the order of their ids."""
    x = np.repeat(np.random.default_rng(3).integers(-99, 99, (300, 8)), 2, axis=0).astype(float)
    ids, rows = np.arange(600)[::-1], np.arange(600)
    to = vector_search.distances(np.vstack([np.zeros(8), x[::40]]), x)
    for own in range(0, 600, 50):
        scores = x @ x[own]
        want = sorted((-int(scores[i]), ids[i], i) for i in rows if i != own)[:5]
        for least in (-np.inf, -want[2][0], -want[0][0] + 1):
            found = vector_search.best_in_block(x[own], own, to[:, own], x, (x * x).sum(axis=1), to, ids, rows, 5, least)
            assert found == [(-score, i) for score, _, i in want if -score >= least]


def test_groups_out_of_reach_hold_no_better_row():
    random = np.random.default_rng(2)
    centres = random.normal(size=(20, 8)) * 1000
    centres *= 1000 / np.linalg.norm(centres, axis=1)[:, None]
    x = np.repeat(centres, 50, axis=0) + random.normal(size=(1000, 8)) * 10
    to = vector_search.distances(x, np.vstack([np.zeros(8), centres])).reshape(20, 50, 21)
    best = (x @ x.T).reshape(1000, 20, 50).max(axis=2)
    least = np.sort(x @ x.T, axis=1)[:, -6]
    reach = vector_search.groups_in_reach(to.reshape(1000, 21), least, to.min(axis=1), to.max(axis=1))
    assert reach[best >= least[:, None]].all()
    assert reach.mean() < 0.2


def test_decisions_reach_other_addresses(spark):
    # Made-up addresses; the third and fourth name pages that a rule decides on.
    link = '<link href="http://x.net/a" rel="canonical">'
    jump = '<meta http-equiv="refresh" content="0; url=http://y.org/fr/1">'
    rows = [(1, "http://X.net/a?b", ""), (2, "https://a.example.net/en/1", None),
            (3, "http://mirror.example/a", link), (4, "http://mirror.example/b", jump + link),
            (5, "http://other.example/", ""), (6, None, link), (7, "x.net/a", ""), (8, "http://net", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages).collect()}
    assert found[1] == ("x.net", "/a", "net/", "block")
    assert found[2] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[3][2:] == found[4][2:] == (None, "allow")
    assert found[5][3] == "allow" and found[6] == found[7] == ("", "", None, "allow")
    assert found[8] == ("net", "", None, "allow")
    alone = url_filter.filter_urls(pages.where("page_id in (1, 3)")).collect()
    assert {r.verdict for r in alone} == {"block"}


@pytest.mark.parametrize("html", [
    '<link rel="canonical" href="/de/new">', '<link rel="canonical" href="//example.com/de/x">',
    '<link rel="canonical" href="../de/./new?a=http://y.org/">',
    """<meta http-equiv="refresh" content="0; url='http://example.com/de/x'">""",
    """<meta http-equiv="refresh" content="0; url=/de/go?url=/en/">""",
    '<base href="/de/"><link rel="canonical" href="new">',
    '<link rel="canonical" href="/en/1"><link rel="canonical" href="/de/2">',
    """<link rel='canonical' href="/de/it's new">""", '<LINK title="a > b" REL=canonical HREF=/de/new>',
    '<link rel="canonical" href="//example.com&#47;x"><link rel="canonical" href="/de/?a&amp;b">'])
def test_decisions_reach_pages_with_relative_and_quoted_links(spark, html):
    # Made-up pages; a rule blocks the target of the first one's link.
    rows = [(1, "http://example.com/a/old", html), (2, "http://example.com/a/other", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert found == {1: "block", 2: "allow"}


def test_references_are_resolved_and_comments_skipped(spark):
    # Made-up pages; a rule blocks the address with two parameters.
    link = '<link rel="canonical" href="http://example.com/%s">'
    rows = [(1, "http://a.example/1", link % "x?a=1&amp;b=2"), (2, "http://example.net/?", None),
            (3, "http://a.example/3", "<!-- " + link % "de/x" + " -->"), (4, "http://a.example/4", "<!--" + link % "de/x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.source, r.target) for r in url_filter.page_links(pages).collect()}
    assert ("http://a.example/1", "http://example.com/x?a=1&b=2") in found
    assert {r.id: r.verdict for r in url_filter.filter_urls(pages).collect()} == {1: "allow", 2: "block", 3: "allow", 4: "allow"}


def by_hand_verdicts(addresses, links):
    """Judge made-up addresses by following their links step by step."""
    def rule(address):
        host, _, path = address.partition("://")[2].partition("/")
        fits = [(len(r.host + r.path), r.verdict) for r in url_filter.RULES
                if (host == r.host or host.endswith("." + r.host)) and ("/" + path).startswith(r.path)]
        return max(fits, default=(0, None))[1]

    out = []
    for start in addresses:
        group = {start}
        while more := {b for pair in links for a, b in (pair, pair[::-1]) if a in group} - group:
            group |= more
        found = {rule(a) for a in group} - {None}
        out.append(rule(start) or ("allow" if "allow" in found or not found else "block"))
    return out


def test_verdicts_match_links_followed_by_hand(spark):
    rng = np.random.default_rng(8)
    hosts = ["a.net", "www1.example.net", "example.com", "b.org", "c.example", "d.example", "e.example"]
    addresses = [f"http://{h}/{p}/{k}" for h in hosts for p in ("de", "en", "fr") for k in range(3)]
    links = [tuple(addresses[i] for i in rng.integers(0, len(addresses), 2)) for _ in range(30)]
    html = {a: "".join(f'<link rel=canonical href="{t}">' for s, t in links if s == a) for a in addresses}
    pages = spark.createDataFrame([(i, a, html[a]) for i, a in enumerate(addresses)],
                                  "page_id long, url string, html string")
    found = {r.id: r.verdict for r in url_filter.filter_urls(pages).collect()}
    assert [found[i] for i in range(len(addresses))] == by_hand_verdicts(addresses, links)


def test_targets_are_resolved_like_urljoin(spark):
    bases = ["http://a.org/b/c/d?q=/x/#f", "https://a.org", "http://a.org/"]
    targets = ["g", "./g", "g/", "/g", "//h.org/g", "?y", "g?y=1/../2", "..", "../", "../g", "../..", "../../g",
               "../../../g", "g/./h", "g/../h", ".", "./", "g;x=1/../y", "..g", "g.."]
    pairs = spark.createDataFrame([(b, t) for b in bases for t in targets], "base string, target string")
    for r in pairs.withColumn("found", url_filter.resolved(F.col("target"), F.col("base"))).collect():
        assert r.found == urljoin(r.base, r.target), (r.base, r.target)
    odd = spark.createDataFrame([("http://a.org/", "mailto:x@a.org"), ("a.org", "/g"), ("http://a.org/", "")],
                                "base string, target string")
    assert {r[0] for r in odd.select(url_filter.resolved(F.col("target"), F.col("base"))).collect()} == {""}


def cheapest(roles):
    """Cost of the best repair, trying all roles for each turn."""
    best = np.inf
    for states in itertools.product((1, 2, 3), repeat=len(roles)):
        steps = zip(roles, (0, *states), states)
        best = min(best, sum(chat.COSTS[r, a, b] for r, a, b in steps) + chat.END_COST[states[-1]])
    return best


@pytest.mark.parametrize("bits", [1, 16])
def test_chats_are_repaired_at_least_cost(spark, monkeypatch, bits):
    # Made-up chat turns; with one bit, conversations are repaired in stretches of two turns.
    monkeypatch.setattr(chat, "STRETCH_BITS", bits)
    rng, rows = np.random.default_rng(3), []
    for conv in range(40):
        for turn in range(1 + conv % 6):
            role = [None, "system", "user", "assistant"][rng.integers(4)]
            rows.append((conv, turn, role, None if turn == 3 else f"text {turn} <|im_end|>"))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat.format_chats(turns.repartition(4)).toPandas().sort_values(["conv_id", "block", "place"])
    assert len(found) == len(rows)
    one = r"<\|im_start\|>%s\n[^|]*<\|im_end\|>\n"
    text = re.compile(f"({one % 'system'})?({one % 'user'}{one % 'assistant'})+")
    for conv, part in found.groupby("conv_id"):
        given = [chat.ROLES.index(r or "") for c, _, r, _ in rows if c == conv]
        assert text.fullmatch("".join(part["rendered"]).replace("< |im_end|>", ""))
        states = [chat.ROLES.index(r) for r in part["role"]]
        cost = sum(chat.COSTS[r, a, b] for r, a, b in zip(given, [0, *states], states))
        assert cost + chat.END_COST[states[-1]] == cheapest(given)
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_fuse_filter_has_its_members():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 30_000).astype(np.uint64)
    for n in (0, 1, 2, 10, 10_000):
        made = FuseFilter.build(np.repeat(keys[:n], 2))
        assert made.has(keys[:n]).all()
        assert made.has(keys[10_000:]).mean() < 0.001


@pytest.mark.parametrize("demand", [[0] * 16, [5] * 16, [0, 0, 9, 0, 0, 40, 7, 0, 0, 0, 3, 0, 0, 0, 0, 90]])
def test_patterns_meet_the_demand(demand):
    demand = np.array(demand)
    patterns, uses = patterns_for(demand, 16)
    lengths = np.arange(1, 17)
    assert (uses @ patterns == demand).all() and (patterns @ lengths <= 16).all()
    assert uses.sum() <= 1.1 * demand @ lengths / 16 + 2
