"""A small hand-written dump with known answers, read both from a lines table and from text
files split into many small input blocks."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reviewlake.plans import dump_jobs as dj
from reviewlake.sources.dump import (
    LOOSE_END,
    assemble_records,
    ingest_lines,
    read_lines,
    table_lines,
)

# Made-up records for the test: a header, five businesses, nine reviews and two users, with a
# blank line, line breaks inside fields, padded and upper-case types.
GOLDEN = """c0::text::business_id::full_address::c4::c5::c6::c7::user_id::c9::categories::c11::city::c13::c14::c15::c16::c17::c18::c19::stars::c21::type::c23
::::b1::1 Main St
Palo Alto, CA 94301::::::::::::::['Food', 'Cafes']::::Palo Alto::::::::::::::::::::business::x
:::: b2 ::2 Quad Way
Stanford, CA 94305::::::::::::::['Education']::::Stanford::::::::::::::::::::Business::x
::::b3::3 Palo Alto Ave
Stanford, CA 94305::::::::::::::["Men's Clothing"]::::Stanford University::::::::::::::::::::business::x
::::b4::4 Elm St
palo alto, CA 94301::::::::::::::[]::::stanford::::::::::::::::::::business::x
::::b5::5 Oak St, Palo
Alto, CA 94301::::::::::::::['Parks']::::Palo Alto::::::::::::::::::::business::x
::Great::b1::::::::::::u1::::::::::::::::::::::::5::::review::x
::Good::b1::::::::::::u2::::::::::::::::::::::::4::::review::x
::Better::b1::::::::::::u2::::::::::::::::::::::::5::::review::x
::Line one

Line two::b2::::::::::::u1:::::::::::::::::::::::: 5 ::::review::x
::Fine::b3::::::::::::u2::::::::::::::::::::::::3::::review::x
::Fine::b3::::::::::::u2::::::::::::::::::::::::3::::review::x
::Meh::b3::::::::::::u1::::::::::::::::::::::::2::::REVIEW::x
::Nice::b4::::::::::::u1::::::::::::::::::::::::4::::review::x
::Padded::b4::::::::::::u2::::::::::::::::::::::::1:::: review ::x
::::::::::::::::u1::::::::::::::::::::::::::::user::x
::::::::::::::::u2::::::::::::::::::::::::::::user::x
"""

ADDRESS_ROWS = [
    ("b1", "1 Main StPalo Alto, CA 94301", "['Food', 'Cafes']", 4.0),
    ("b2", "2 Quad WayStanford, CA 94305", "['Education']", 5.0),
    ("b3", "3 Palo Alto AveStanford, CA 94305", '["Men\'s Clothing"]', 2.0),
    ("b4", "4 Elm Stpalo alto, CA 94301", "[]", 4.0),
]


def _lines(spark, text: str, file_id: int = 1):
    rows = [(file_id, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, line string")


def test_golden_answers(spark):
    recs = ingest_lines(table_lines(_lines(spark, GOLDEN))).records
    counts = [tuple(r) for r in dj.dump_entity_counts(recs).collect()]
    assert counts == [("Business", 1), ("REVIEW", 1), ("business", 4), ("review", 8),
                      ("user", 2)]
    assert sorted(r[0] for r in dj.dump_businesses_at_address(recs).collect()) == ["b1", "b3"]
    top = [tuple(r) for r in dj.dump_top_rated(recs).collect()]
    assert top == [("b2", 5.0), ("b1", 4.0), ("b4", 4.0), ("b3", 2.0)]
    details = [tuple(r) for r in dj.dump_top_rated_details(recs).collect()]
    assert details == ADDRESS_ROWS
    city = sorted(tuple(r) for r in dj.dump_reviews_in_city(recs).collect())
    assert city == sorted([("u1", "Line oneLine two"), ("u2", "Fine"), ("u2", "Fine"),
                           ("u1", "Meh")])


def test_crlf_repeated_header_and_cut_off_tail(spark):
    body = GOLDEN.rstrip("\n").split("\n")
    header = body[0]
    # Made-up damage: CRLF line ends, a header repeated mid-file, and a record cut off.
    damaged = [x + "\r" for x in body[:11]] + [header] + body[11:] + ["", "::Cut::b9::"]
    recs = assemble_records(table_lines(_lines(spark, "\n".join(damaged))))
    status = {r.status: r.n for r in recs.groupBy("status").agg(F.count("*").alias("n")).collect()}
    assert status == {"good": 18, "unfinished": 1}
    good = ingest_lines(table_lines(_lines(spark, "\n".join(damaged)))).records
    assert [tuple(r) for r in dj.dump_top_rated(good).collect()] == [
        ("b2", 5.0), ("b1", 4.0), ("b4", 4.0), ("b3", 2.0)]


def test_stray_separator_rejects_one_record(spark):
    # Made-up damage: a review text containing the field separator.
    text = GOLDEN.replace("::Great::", "::Gre::at::")
    ing = ingest_lines(table_lines(_lines(spark, text)))
    rejects = ing.rejects.collect()
    assert [(r.reason, r.n_fields) for r in rejects] == [("field_count", 25)]
    assert ing.records.count() == 15


def test_text_files_split_in_small_blocks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(3):
        with open(os.path.join(folder, f"dump-{i}.txt"), "w") as f:
            f.write(GOLDEN)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        lines = read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 3
        recs = assemble_records(lines).where(F.col("status") == "good")
        got = sorted((r.record_no, r.record) for r in recs.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = sorted((r.record_no, r.record) for r in assemble_records(
        table_lines(_lines(spark, GOLDEN))).where(F.col("status") == "good").collect())
    assert got == sorted(want * 3)


def test_non_integer_review_stars_fail_the_ratings(spark):
    import pytest

    # Made-up damage: a review with half a star.
    text = GOLDEN.replace("::4::::review::x", "::4.5::::review::x")
    recs = ingest_lines(table_lines(_lines(spark, text))).records
    with pytest.raises(Exception, match="not an integer"):
        dj.dump_top_rated(recs).collect()
    assert dj.dump_reviews_in_city(recs).count() == 4


def test_separator_counting_agrees_on_clean_dumps(spark):
    from reviewlake.sources.dump import require_complete

    lines = table_lines(_lines(spark, GOLDEN))
    by_end = sorted(map(tuple, assemble_records(lines).select("record_no", "record").collect()))
    counted = require_complete(assemble_records(lines, mode="count"))
    assert sorted(map(tuple, counted.select("record_no", "record").collect())) == by_end


def test_separator_counting_refuses_a_stray_separator(spark):
    import pytest

    from reviewlake.sources.dump import require_complete

    # Made-up damage: a review text containing the field separator.
    text = GOLDEN.replace("::Great::", "::Gre::at::")
    with pytest.raises(ValueError):
        require_complete(assemble_records(table_lines(_lines(spark, text)), mode="count"))


QUESTIONS = [dj.dump_entity_counts, dj.dump_businesses_at_address, dj.dump_top_rated,
             dj.dump_top_rated_details, dj.dump_reviews_in_city]


def _text_file(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "dump.txt")
    with open(path, "w") as f:
        f.write(text)
    return path


def test_questions_answer_text_files(spark):
    records = ingest_lines(table_lines(_lines(spark, GOLDEN))).records
    # The same made-up dump with one more separator at the end of every record.
    ended = GOLDEN.replace("::x\n", "::x::\n").replace("::c23\n", "::c23::\n")
    for question in QUESTIONS:
        want = sorted(map(tuple, question(records).collect()))
        got = dj.answer_text_files(spark, _text_file(GOLDEN), question)
        assert sorted(map(tuple, got.collect())) == want
    got = dj.answer_text_files(spark, _text_file(ended), dj.dump_top_rated, n_fields=25)
    assert list(map(tuple, got.collect())) == list(
        map(tuple, dj.dump_top_rated(records).collect()))


def test_rejects_of_text_files_carry_line_numbers(spark):
    # Made-up damage: a review text containing the field separator.
    text = GOLDEN.replace("::Meh::", "::M::eh::")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        rejects = dj.ingest_text(spark, _text_file(text)).rejects.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    number = 1 + next(i for i, x in enumerate(text.split("\n")) if "M::eh" in x)
    assert [(r.first_line, r.reason) for r in rejects] == [(number, "field_count")]


def test_text_files_with_some_surplus_separators(spark):
    # Made-up damage: surplus separators on some records, a stray one in a text, a tail cut off.
    text = GOLDEN.replace("::5::::review::x", "::5::::review::x::::").replace("type::c23", "type::c23::")
    text = "\n \n" + text.replace("::Meh::", "::M::eh::") + "\n\n::Cut::b9::\nmore\n"
    path, lines = _text_file(text), text.split("\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        loaded = dj.load_text_files(spark, path)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = ingest_lines(table_lines(_lines(spark, GOLDEN))).records.where("text <> 'Meh'")
    records = loaded.records.drop("first_line", "last_line", "file_name")
    assert sorted(map(tuple, records.collect())) == sorted(map(tuple, want.drop("file_id", "record_no").collect()))
    for r in loaded.records.collect():
        part = "".join(lines[r.first_line - 1:r.last_line])
        assert r.file_name == "dump.txt" and part.rstrip(":") == "::".join(r[3:])
    rejects = sorted((r.reason, lines[r.first_line - 1], r.last_line - r.first_line) for r in loaded.rejects.collect())
    assert [(a, b[:7], c) for a, b, c in rejects] == [("field_count", "::M::eh", 0), ("unfinished", "::Cut::", 1)]


def test_loose_ends_follow_the_parts_of_a_line(spark):
    import itertools

    # All made-up lines of up to five pieces, judged by their parts.
    pieces = ["::", ":", "review", " Type ", "x", ""]
    lines = sorted({"".join(c) for c in itertools.product(pieces, repeat=5)})

    def ends(line):
        p = line.split("::")
        return any(p[i].strip().lower() in ("review", "type") and ":" not in p[i + 1] and not "".join(p[i + 2:])
                   for i in range(len(p) - 1))

    found = spark.createDataFrame([(x,) for x in lines], "line string").select(
        "line", F.col("line").rlike(LOOSE_END).alias("ends")).collect()
    assert [r.line for r in found if r.ends != ends(r.line)] == []


def test_file_without_record_ends_is_named(spark):
    import pytest

    lines = table_lines(_lines(spark, "made-up line without an end\n" * 9, file_id=77))
    assert assemble_records(lines).count() == 1
    with pytest.raises(Exception, match="dump file 77"):
        assemble_records(lines, longest=100).collect()
