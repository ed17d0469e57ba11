"""Table operators and column expressions on small rows built here, odd rows included."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlake.functions import strip, valid_date
from reviewlake.operators.entities import businesses, drop_header, of_type, reviews
from reviewlake.operators.relational import (
    containing,
    count_by,
    lookup,
    matching,
    mean_by,
    one_per_key,
    sort_by_key,
    top_k,
    union_tagged,
)
from reviewlake.plans import store
from reviewlake.schema import ENTITY_SCHEMA, FIELDS
from reviewlake.sources.dump import by_outcome, good_records, rejected_records
from reviewlake.sources.tsv import read_tsv, read_tsv_lines, write_tsv
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _entity(**kw):
    row = {f: "" for f in FIELDS}
    row.update(kw)
    row.setdefault("loaded_at", None)
    return tuple(row.get(f) for f in [*FIELDS, "loaded_at"])


def test_strip_removes_control_characters(spark):
    df = spark.createDataFrame([("\x00\t a b \r\n",), (" ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip(F.col("s"))).collect()] == ["a b", "", None]


def test_valid_date_is_strict(spark):
    df = spark.createDataFrame([("2012-02-29",), ("2011-02-29",), ("2011-2-3",), (" 2011-12-31 ",),
                                ("",), (None,)], "s string")
    got = [r[0] for r in df.select(valid_date("s")).collect()]
    assert [str(x) if x else None for x in got] == ["2012-02-29", None, None, "2011-12-31",
                                                     None, None]


def test_containing_is_literal_and_case_sensitive(spark):
    df = spark.createDataFrame([("Palo Alto",), ("palo alto",), ("a.b",), (None,)], "s string")
    assert [r.s for r in containing(df, "s", "Palo Alto").collect()] == ["Palo Alto"]
    assert [r.s for r in containing(df, "s", ".").collect()] == ["a.b"]


def test_count_and_means(spark):
    df = spark.createDataFrame([("a", 5), ("a", 4), ("a", 5), ("b", 1), ("b", None), ("c", None)],
                               "k string, v int")
    assert sorted(map(tuple, count_by(df, ["k"]).collect())) == [("a", 3), ("b", 2), ("c", 1)]
    trunc = dict(map(tuple, mean_by(df, ["k"], "v").collect()))
    exact = dict(map(tuple, mean_by(df, ["k"], "v", exact=True).collect()))
    assert trunc == {"a": 4.0, "b": 1.0}
    assert exact["a"] == pytest.approx(14 / 3)


def test_one_per_key_keeps_greatest(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "b"), ("a", 2, "c"), ("b", None, "z")],
                               "k string, t int, v string")
    got = sorted(map(tuple, one_per_key(df, ["k"], ["t"]).collect()))
    assert got == [("a", 2, "c"), ("b", None, "z")]


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 4.0), ("d", 3.0)],
                               "k string, v double")
    got = [r.k for r in top_k(df, "v", 3, tie_break=["k"]).collect()]
    assert got == ["a", "b", "c"]
    assert "TakeOrderedAndProject" in _plan(top_k(df, "v", 3, tie_break=["k"]))
    assert top_k(df, "v", 10, tie_break=["k"]).count() == 4


def test_sort_by_key_uses_binary_order(spark):
    df = spark.createDataFrame([("b",), ("B",), ("1",), ("a",), ("a",)], "k string")
    assert [r.k for r in sort_by_key(df, ["k"]).collect()] == ["1", "B", "a", "a", "b"]


def test_union_tagged_fills_missing_columns(spark):
    a = spark.createDataFrame([("x", 1.0)], "id string, avg double")
    b = spark.createDataFrame([("x", "addr")], "id string, address string")
    rows = sorted(map(tuple, union_tagged({"a": a, "b": b}).collect()), key=str)
    assert rows == [("a", "x", 1.0, None), ("b", "x", None, "addr")]


def test_joins_and_strategies(spark):
    fact = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("z", 4)], "k string, v int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B"), ("b", "B2")], "k string, name string")
    named = sorted(tuple(r) for r in lookup(fact, dim, "k").collect())
    assert named == [("a", 1, "A"), ("a", 2, "A"), ("b", 3, "B"), ("b", 3, "B2")]
    semi = matching(fact, dim, "k", F.col("name") != "A")
    assert sorted(r.v for r in semi.collect()) == [3]


def test_entity_views_guard_the_star_cast(spark):
    rows = [
        _entity(type="review", business_id=" b1 ", stars="4.5"),
        _entity(type="Review", business_id="b1", stars=" 5 "),
        _entity(type=" review ", business_id="b1", stars="3"),
        _entity(type="business", business_id="b1", city="Palo Alto", stars="3.5"),
        _entity(type="type", business_id="business_id", stars="stars"),
        _entity(type=None, business_id=None),
    ]
    df = spark.createDataFrame(rows, ENTITY_SCHEMA)
    revs = reviews(df).collect()
    assert [(r.business_id, r.stars) for r in revs] == [("b1", None), ("b1", 5)]
    assert [r.city for r in businesses(df).collect()] == ["Palo Alto"]
    assert drop_header(df).count() == 5
    assert of_type(df, "review").count() == 2


def test_arity_and_columns(spark):
    ok = "::".join(["f"] * 24)
    bad = "::".join(["f"] * 25)
    recs = by_outcome(spark.createDataFrame(
        [(1, 1, 1, ok, 24, "good"), (1, 2, 2, bad, 25, "field_count")],
        "file_id bigint, record_no bigint, first_line bigint, record string, n_fields int, "
        "status string"))
    good = good_records(recs).collect()
    assert [(r.record_no, r.votes, r.tag) for r in good] == [(1, "f", "f")]
    assert [(r.record_no, r.record) for r in rejected_records(recs).collect()] == [(2, bad)]


def test_tsv_round_trip_and_folder_rule(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    df = spark.createDataFrame([(" b1", 4.0), ("b2", 5.0), ("b3", None)],
                               "business_id string, avg_stars double")
    write_tsv(df, folder)
    lines = sorted(r.value for r in spark.read.text(folder).collect())
    assert lines == [" b1\t4.0", "b2\t5.0", "b3\t"]
    back = sorted(map(tuple, read_tsv(spark, folder, "business_id string, avg_stars double")
                      .collect()), key=str)
    assert back == [("b1", 4.0), ("b2", 5.0), ("b3", None)]
    assert sorted(r.key for r in read_tsv_lines(spark, folder).collect()) == ["b1", "b2", "b3"]
    with pytest.raises(Exception):
        write_tsv(df, folder)


@pytest.mark.parametrize("job", [store.entity_counts_job, store.top_rated_details_job,
                                 store.reviews_in_city_job, store.businesses_at_address_job])
def test_core_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_dense_index_numbers_distinct_values(spark):
    from reviewlake.operators.relational import dense_index

    df = spark.createDataFrame([(f"u{i % 37}",) for i in range(500)] + [(None,)], "k string")
    got = dense_index(df, "k", buckets=8).collect()
    assert sorted(r.idx for r in got) == list(range(37))
    assert len({r.k for r in got}) == 37


def test_address_filter_reaches_the_scan(spark):
    df = store.businesses_at_address_job(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "StringContains(full_address,Palo Alto)" in plan
    assert "ReadSchema: struct<business_id:string,full_address:string,type:string>" in plan


def test_partitioned_store_gives_the_same_answers(spark):
    from reviewlake.plans import quality, ratings
    from reviewlake.sources.tables import read_table, write_store

    d = data_dir("odd")
    flat = read_table(spark, d, "entities")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    write_store(flat, folder)
    parted = spark.read.option("basePath", folder).parquet(folder)
    jobs = [store.top_rated_details, store.reviews_in_city, store.entity_counts,
            ratings.business_rating_summary, quality.dedupe_reviews]
    for job in jobs:
        a = sorted(map(tuple, job(flat).collect()), key=str)
        b = sorted(map(tuple, job(parted).collect()), key=str)
        assert a == b, job.__name__
    plan = _plan(store.top_rated_businesses(parted))
    assert "PartitionFilters: [isnotnull(untrimmed_kind" in plan and "(untrimmed_kind#" in plan


def test_city_filter_reaches_the_scan(spark):
    df = store.reviews_in_city_job(spark, data_dir("sf0.001"))
    assert "StringContains(city,Stanford)" in _plan(df)
