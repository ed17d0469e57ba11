"""Dump ingest and the questions over raw dump files, checked against SQL on DuckDB."""

from __future__ import annotations

import tempfile

import pytest

from reviewlake.plans import dump_jobs as dj
from reviewlake.plans import store
from reviewlake.schema import ENTITY_SCHEMA
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    ("dump_ingest_records", dj.dump_ingest_records_job, dj.DUMP_INGEST_RECORDS_SQL, False),
    ("dump_rejects", dj.dump_rejects_job, dj.DUMP_REJECTS_SQL, False),
    ("dump_entity_counts", dj.dump_entity_counts_job, dj.DUMP_ENTITY_COUNTS_SQL, True),
    ("dump_businesses_at_address", dj.dump_businesses_at_address_job,
     dj.DUMP_BUSINESSES_AT_ADDRESS_SQL, False),
    ("dump_top_rated", dj.dump_top_rated_job, dj.DUMP_TOP_RATED_SQL, True),
    ("dump_top_rated_details", dj.dump_top_rated_details_job, dj.DUMP_TOP_RATED_DETAILS_SQL, True),
    ("dump_reviews_in_city", dj.dump_reviews_in_city_job, dj.DUMP_REVIEWS_IN_CITY_SQL, False),
    ("dump_file_audit", dj.dump_file_audit_job, dj.DUMP_FILE_AUDIT_SQL, False),
]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, job, sql, ordered):
    d = data_dir(tables)
    assert_same(job(spark, d), sql, d, ordered=ordered)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_merge_matches_sql(spark, tables):
    d = data_dir(tables)
    assert_same(dj.merge_dump_into_entities_job(spark, d), dj.MERGE_DUMP_INTO_ENTITIES_SQL, d)


def test_merge_is_idempotent(spark):
    from reviewlake.sources.tables import read_table

    d = data_dir("odd")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    dj.merge_dump_into_entities_job(spark, d, out_dir=f"{folder}/entities.parquet")
    once = read_table(spark, folder, "entities")
    assert set(ENTITY_SCHEMA.fieldNames()) <= set(once.columns)
    # Merging the same files into the merged store must change nothing.
    records = dj.ingest_dump(spark, read_table(spark, d, "dump_lines")).records
    twice = dj.merge_dump_into_entities(once, records, read_table(spark, d, "dump_files"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    # Other jobs can read the merged store; its own columns don't change their answers.
    assert sum(r.n for r in store.entity_counts_job(spark, folder).collect()) == once.count()
    plain = once.select(*ENTITY_SCHEMA.fieldNames())
    for job in (store.business_mean_stars, store.latest_business_versions):
        assert sorted(map(tuple, job(once).collect())) == sorted(map(tuple, job(plain).collect()))


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_late_files_match_sql(spark, tables):
    d = data_dir(tables)
    assert_same(dj.late_dump_files_job(spark, d), dj.LATE_DUMP_FILES_SQL, d)


def test_published_folder_must_be_new(spark):
    import os
    import tempfile

    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "counts")
    d = data_dir("sf0.001")
    rows = [tuple(r) for r in dj.dump_entity_counts_job(spark, d, out_dir=folder).collect()]
    lines = sorted(r.value for r in spark.read.text(folder).collect())
    assert lines == sorted(f"{t}\t{n}" for t, n in rows)
    with pytest.raises(Exception):
        dj.dump_entity_counts_job(spark, d, out_dir=folder)


def test_late_files_from_names(spark):
    import datetime as dt

    # Made-up manifest rows: a late file announced twice, a prompt one, and a malformed name.
    rows = [(1, "dump-2013-01-10-0000-0001.txt", dt.datetime(2013, 1, 14, 23, 0), 5),
            (1, "dump-2013-01-10-0000-0001.txt", dt.datetime(2013, 1, 20, 1, 0), 5),
            (2, "dump-2013-01-11-0000-0002.txt", dt.datetime(2013, 1, 11, 6, 0), 3),
            (3, "dump-2013-02-30-0000-0003.txt", dt.datetime(2013, 3, 1, 6, 0), 3)]
    files = spark.createDataFrame(
        rows, "file_id bigint, file_name string, arrived_at timestamp, declared_records bigint")
    got = {r.file_id: (str(r.covered_day), r.days_late) for r in dj.late_dump_files(files).collect()}
    assert got == {1: ("2013-01-10", 4), 2: ("2013-01-11", 0), 3: ("None", None)}
