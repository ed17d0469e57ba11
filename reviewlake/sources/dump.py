"""Raw dump files: physical lines to validated 24-field records, in parallel.

A dump record is 24 fields joined by `::` with no quoting, and it may span several physical
lines because addresses and review texts contain line breaks. Lines are glued, without a
separator, until a line that ends a record: its last `::`-separated part has no `:` and its
second-last part, trimmed, is an entity type (business, review, user) or the header word `type`.

Assembly never reads a file in one task. Each line gets a record number equal to the number of
end lines before it in its file, computed in two levels: per block of lines a count of end
lines (a small table) and its running total over the file's blocks, then a running count inside
each block. Lines are then grouped by (file, record number) and joined in line order. The result
does not depend on how the lines are split across tasks or files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.functions import strip
from reviewlake.schema import FIELDS, HEADER_TYPE, KINDS, N_FIELDS, SEP

# Lines per block for the first level of record numbering. A block's lines are counted in one
# window partition, so this bounds the work any one task does for one file.
BLOCK_LINES = 1 << 16

# The most characters one record may have; a file without record ends is refused beyond it, since
# a record is one value of one row.
LONGEST_RECORD = 1 << 30

END_WORDS = (*KINDS, HEADER_TYPE)

GOOD = "good"
FIELD_COUNT = "field_count"
UNFINISHED = "unfinished"


def _sep_regex(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan text files into (file_id, block, pos, line), one row per physical line.

    `file_id` is the file's path; within a file, (block, pos) is line order: `block` is the
    start of the input split the line was read in and `pos` grows along the split. Only line
    feeds end a line, and blank lines are kept. Positions only order the lines: assemble the
    records with `count_lines` to get line numbers.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.col("value").alias("line"),
    )


def table_lines(dump_lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Lines of the `dump_lines` table as (file_id, block, pos, line) with pos = line_no."""
    return dump_lines.select(
        "file_id",
        F.floor(F.col("line_no") / F.lit(block_lines)).alias("block"),
        F.col("line_no").alias("pos"),
        "line",
    )


def ends_record(line: Column, sep: str = SEP, words=END_WORDS, surplus: int = 0) -> Column:
    """True when the line ends a record (see module doc), after `surplus` trailing separators."""
    if surplus:
        tail = sep * surplus
        line = F.when(line.endswith(tail), F.left(line, F.length(line) - len(tail))).otherwise("")
    parts = F.split(line, _sep_regex(sep), -1)
    last = F.element_at(parts, -1)
    second = F.when(F.size(parts) >= 2, F.element_at(parts, -2))
    return (
        (F.size(parts) >= 2)
        & ~last.contains(":")
        & F.lower(strip(second)).isin(*[w.lower() for w in words])
    )


# A line that ends a record and may have surplus separators: a type word as one whole part (before it an
# even run of colons, as separators are cut off from the left), a part without a colon, then empty parts.
LOOSE_END = (r"(?i)(?:^(?:::)*|[^:](?:::)+)[\x00-\x20]*(?:" + "|".join(END_WORDS)
             + r")[\x00-\x20]*::[^:]*(?:::)*\z")


def is_complete(record: Column, sep: str = SEP) -> Column:
    """True for a record of 24 fields with any number of surplus separators behind them."""
    parts = F.split(record, _sep_regex(sep), -1)
    return (F.coalesce(F.lower(strip(F.get(parts, N_FIELDS - 2))).isin(*END_WORDS), F.lit(False))
            & ~F.coalesce(F.get(parts, N_FIELDS - 1), F.lit(":")).contains(":")
            & (F.array_join(F.slice(parts, N_FIELDS + 1, F.size(parts)), "") == ""))


def assemble_records(lines: DataFrame, sep: str = SEP, n_fields: int = N_FIELDS,
                     mode: str = "end", count_lines: bool = False,
                     longest: int = LONGEST_RECORD) -> DataFrame:
    """Glue lines into records and classify them.

    Input: (file_id, block, pos, line) from `table_lines` or `read_lines`. One trailing
    carriage return is removed from each line. Output, one row per record that is not made
    only of blank lines: file_id, record_no (from 1 in line order), first_line (the first
    line's pos, or with `count_lines` its number in the file, from 1), n_fields, status ('good',
    'field_count' or 'unfinished') and record.

    `n_fields` above 24 expects that many separators less one, the surplus ones at the end of the
    record. A file with more than `longest` characters in blocks without a record end fails the job.

    `mode` 'end' closes a record at a line that ends one (see module doc). `mode` 'count'
    closes it once `n_fields - 1` separators have been seen; it cannot recover from a stray
    separator, so callers should refuse the load when it yields any reject (see
    `require_complete`). `mode` 'loose' is 'end' for dumps in which some records have surplus
    separators behind their 24 fields (always separated by `::`); it leaves out blank lines before a
    record, so that first_line is the first line with text, and adds last_line.
    """
    if mode not in ("end", "count", "loose"):
        raise ValueError("mode must be 'end', 'count' or 'loose'")
    clean = F.when(F.col("line").endswith("\r"),
                   F.expr("substring(line, 1, length(line) - 1)")).otherwise(F.col("line"))
    lined = lines.select("file_id", "block", "pos", clean.alias("line"))
    if mode == "end":
        surplus = max(0, n_fields - N_FIELDS)
        weight = ends_record(F.col("line"), sep, surplus=surplus).cast("long")
        period = 1
    elif mode == "loose":
        weight, period = F.col("line").rlike(LOOSE_END).cast("long"), 1
    else:
        weight = (F.size(F.split(F.col("line"), _sep_regex(sep), -1)) - 1).cast("long")
        period = n_fields - 1
    lined = lined.withColumn("w", weight)

    per_block = lined.groupBy("file_id", "block").agg(
        F.sum("w").alias("block_w"), F.count(F.lit(1)).alias("block_n"),
        F.sum(F.length("line")).alias("block_chars"))
    before = Window.partitionBy("file_id").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_block.select(
        "*", F.coalesce(F.sum("block_w").over(before), F.lit(0)).alias("offset"),
        F.coalesce(F.sum("block_n").over(before), F.lit(0)).alias("lines_before"))
    endless = F.sum(F.when(F.col("block_w") == 0, F.col("block_chars"))).over(
        Window.partitionBy("file_id", "offset"))
    offsets = offsets.select("file_id", "block", "lines_before", F.when(
        endless > longest, F.raise_error(F.concat(
            F.lit("no record end within the allowed length in dump file "), F.col("file_id")))
        .cast("long")).otherwise(F.col("offset")).alias("offset"))

    in_order = Window.partitionBy("file_id", "block").orderBy("pos")
    in_block = in_order.rowsBetween(Window.unboundedPreceding, -1)
    number = F.col("lines_before") + F.row_number().over(in_order) if count_lines else F.col("pos")
    numbered = (
        lined.join(offsets, ["file_id", "block"])
        .withColumn("cum", F.col("offset") + F.coalesce(F.sum("w").over(in_block), F.lit(0)))
        .withColumn("rec", F.floor(F.col("cum") / F.lit(period)))
        .withColumn("number", number)
    )

    has_text = F.length(strip(F.col("line"))) > 0
    extra = [] if mode != "loose" else [
        F.min(F.when(has_text, F.struct("pos", "number"))).alias("start"),
        F.max(F.when(has_text, F.col("number"))).cast("long").alias("last_line")]
    grouped = numbered.groupBy("file_id", "rec").agg(
        F.array_sort(F.collect_list(F.struct("pos", "line"))).alias("parts"),
        (F.max(F.col("cum") + F.col("w")) >= (F.col("rec") + 1) * period).alias("has_end"),
        F.min("number").alias("first_line"),
        F.max(F.length(strip(F.col("line")))).alias("widest"), *extra,
    )
    if mode == "loose":
        grouped = grouped.withColumn("parts", F.filter("parts", lambda p: p["pos"] >= F.col("start.pos"))
                                     ).withColumn("first_line", F.col("start.number"))
    record = F.array_join(F.transform("parts", lambda p: p["line"]), "")
    n_parts = F.size(F.split(F.col("record"), _sep_regex(sep), -1))
    return (
        grouped.where(F.col("has_end") | (F.col("widest") > 0))
        .select(
            "file_id",
            (F.col("rec") + 1).cast("long").alias("record_no"),
            F.col("first_line").cast("long").alias("first_line"),
            record.alias("record"),
            F.col("has_end"),
            *["last_line"] * (mode == "loose"),
        )
        .withColumn("n_fields", n_parts.cast("int"))
        .withColumn(
            "status",
            F.when(~F.col("has_end"), F.lit(UNFINISHED))
            .when(is_complete(F.col("record")) if mode == "loose" else F.col("n_fields") == n_fields,
                  F.lit(GOOD))
            .otherwise(F.lit(FIELD_COUNT)),
        )
        .drop("has_end")
    )


def require_complete(records: DataFrame) -> DataFrame:
    """Raise if any assembled record was rejected; otherwise return the records unchanged.

    Used with separator counting, where one stray separator misaligns every later record of
    the file, so a partial load would be wrong rather than merely incomplete.
    """
    bad = records.where(F.col("status") != GOOD).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValueError(f"dump record {r['record_no']} of file {r['file_id']} is "
                         f"{r['status']} ({r['n_fields']} fields)")
    return records


def is_header(type_col: str = "type"):
    return F.lower(strip(F.coalesce(F.col(type_col), F.lit("")))) == F.lit(HEADER_TYPE)


@dataclass
class Ingested:
    """Outcome of loading dump lines: the typed good records and the quarantine."""

    records: DataFrame
    rejects: DataFrame


def by_outcome(assembled: DataFrame, sep: str = SEP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good and rejected records in one table, so that one write can store both.

    `outcome` is 'good', 'type' for good header records, or why a record was rejected. Good
    records carry the 24 fields and no `record`, rejected ones the other way round. Columns:
    file_id, record_no, first_line, n_fields, those named in `keep`, record, the fields, outcome.
    """
    good = F.col("status") == GOOD
    parts = assembled.withColumn("parts", F.when(good, F.split("record", _sep_regex(sep), -1)))
    fields = parts.select(
        "file_id", "record_no", "first_line", "n_fields", "status", *keep,
        F.when(~good, F.col("record")).alias("record"),
        *[F.get("parts", i).alias(n) for i, n in enumerate(FIELDS)])
    return fields.withColumn("outcome", F.when(good & is_header(), F.lit(HEADER_TYPE)).otherwise(
        F.col("status"))).drop("status")


def good_records(outcomes: DataFrame) -> DataFrame:
    """The good records other than headers: file_id, record_no and the 24 fields."""
    return outcomes.where(F.col("outcome") == GOOD).select("file_id", "record_no", *FIELDS)


def rejected_records(outcomes: DataFrame) -> DataFrame:
    """The quarantine: file_id, record_no, first_line, n_fields, reason and record."""
    return outcomes.where(F.col("outcome").isin(FIELD_COUNT, UNFINISHED)).select(
        "file_id", "record_no", "first_line", "n_fields", F.col("outcome").alias("reason"),
        "record")


def ingest_lines(lines: DataFrame, sep: str = SEP) -> Ingested:
    """Assemble and validate dump lines without writing them."""
    outcomes = by_outcome(assemble_records(lines, sep), sep)
    return Ingested(good_records(outcomes), rejected_records(outcomes))
