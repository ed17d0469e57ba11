"""Stateful stream operators on small made-up streams, one file per micro-batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

from reviewlake.schema import ENTITY_SCHEMA, FIELDS
from reviewlake.streaming import jobs
from reviewlake.streaming.jobs import StreamDirs


def _row(kind, loaded, **kw):
    v = {f: "" for f in FIELDS}
    v.update(type=kind, **kw)
    return tuple(v[f] for f in FIELDS) + (loaded,)


def _stream(spark, batches):
    """Write each batch as its own Parquet file, oldest first, and open a file stream on them."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    base = time.time() - 600
    for i, rows in enumerate(batches):
        part = os.path.join(root, f"part{i}")
        spark.createDataFrame(rows, ENTITY_SCHEMA).coalesce(1).write.parquet(part)
        (name,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
        target = os.path.join(landing, f"{i:04d}.parquet")
        os.link(os.path.join(part, name), target)
        os.utime(target, (base + i, base + i))
    stream = spark.readStream.schema(ENTITY_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        landing)
    return stream, StreamDirs(os.path.join(root, "ck"), os.path.join(root, "out"))


def t(day, hour=0):
    return dt.datetime(2012, 1, day, hour)


def test_reviews_follow_the_business_city_over_time(spark):
    # Made-up rows: b1 is in Stanford, then moves away, then back; b2 never matches.
    batches = [
        [_row("business", t(1), business_id="b1", city="Stanford"),
         _row("review", t(1), business_id="b1", user_id="u1", text="same time, after business"),
         _row("review", t(1), business_id="b2", user_id="u2", text="other business")],
        [_row("review", t(2), business_id="b1", user_id="u3", text="matched"),
         _row("business", t(3), business_id="b1", city="Palo Alto"),
         _row("review", t(3), business_id="b1", user_id="u4", text="moved away")],
        [_row("business", t(4), business_id="b1", city="Stanford University"),
         _row("review", t(5), business_id="b1", user_id="u5", text="back again")],
    ]
    stream, dirs = _stream(spark, batches)
    out = jobs.run_reviews_in_city(spark, stream, dirs)
    got = sorted((r.user_id, r.text) for r in out.collect())
    assert got == [("u1", "same time, after business"), ("u3", "matched"), ("u5", "back again")]


def test_days_close_and_late_reviews_are_set_aside(spark):
    # Made-up rows: reviews of 2012-01-01 whose deadline is 2012-01-05 00:00 (end of day + 3).
    r = dict(business_id="b1", review_date="2012-01-01")
    batches = [
        [_row("review", t(2), review_id="r1", stars="4", **r),
         _row("review", t(4, 23), review_id="r2", stars="2", **r)],
        [_row("review", t(5), review_id="r3", stars="5", **r),
         _row("review", t(9), review_id="r4", stars="3", business_id="b1",
              review_date="2012-01-08")],
        [_row("review", t(20), review_id="r5", stars="1", **r)],
    ]
    stream, dirs = _stream(spark, batches)
    out = {r.day.isoformat(): (r.n_on_time, r.mean_on_time, r.n_late)
           for r in jobs.run_daily_review_counts(spark, stream, dirs).collect()}
    assert out == {"2012-01-01": (2, 3.0, 2), "2012-01-08": (1, 3.0, 0)}
    late = sorted(r.review_id for r in spark.read.parquet(f"{dirs.output}/late_reviews").collect())
    assert late == ["r3", "r5"]
    # The last batch (loaded on the 20th) passes both deadlines, so both days are closed.
    closed = jobs.closed_days(spark, dirs).collect()
    assert sorted(r.day.isoformat() for r in closed) == ["2012-01-01", "2012-01-08"]


def test_dedupe_emits_each_review_once(spark):
    # Made-up rows: r1 arrives in three batches, r2 twice within one batch.
    batches = [
        [_row("review", t(1), review_id="r1", business_id="b1", text="first"),
         _row("review", t(1, 5), review_id="r2", business_id="b2", text="x"),
         _row("review", t(1, 5), review_id="r2", business_id="b1", text="x")],
        [_row("review", t(2), review_id="r1", business_id="b1", text="again")],
        [_row("review", t(3), review_id="r1", business_id="b9", text="later"),
         _row("review", t(3), review_id="r3", business_id="b3", text="new")],
    ]
    stream, dirs = _stream(spark, batches)
    final = {r.review_id: (r.business_id, r.text, r.copies_seen)
             for r in jobs.run_dedupe_reviews(spark, stream, dirs).collect()}
    assert final == {"r1": ("b1", "first", 3), "r2": ("b1", "x", 2), "r3": ("b3", "new", 1)}
    firsts = spark.read.parquet(f"{dirs.output}/first_copies").collect()
    assert sorted((r.review_id, r.batch_id) for r in firsts) == [("r1", 0), ("r2", 0), ("r3", 2)]


def test_daily_counts_lose_no_review_loaded_at_one_time(spark):
    # Made-up rows: five files share a load time, and an older and a late one arrive afterwards.
    def review(i, loaded):
        return [_row("review", loaded, business_id="b1", review_id=f"r{i}", stars="4",
                     review_date="2012-01-01")]

    stream, dirs = _stream(spark, [*[review(i, t(2)) for i in range(5)], review(5, t(9)),
                                   review(6, t(1))])
    (day,) = jobs.run_daily_review_counts(spark, stream, dirs).collect()
    assert (day.n_on_time, day.mean_on_time, day.n_late) == (6, 4.0, 1)
    assert [r.n for r in jobs.closed_days(spark, dirs).collect()] == [6]
