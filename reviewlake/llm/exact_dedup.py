"""Exact deduplication of incoming texts against immutable snapshots of accepted ones.

A snapshot holds the digest of each distinct text, in buckets of the digest's first bits, and one
static binary-fuse filter per bucket. Incoming digests are first grouped among themselves, then
screened by the filter of their bucket. Only those that pass are joined with the bucket, where
all 32 bytes of the SHA-256 digest and the length in bytes must agree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from reviewlake.llm.common import SPACE, stored
from reviewlake.llm.fuse_filter import FuseFilter
from reviewlake.sources.tables import read_table

#: Digests that one filter covers, on average: about 2 MB of digests and 0.2 MB of filter.
BUCKET_DIGESTS = 1 << 16
FILTER = "bucket int, seed long, segment long, segments long, prints binary"


def normal_text(text: str = "text") -> Column:
    """The text with every run of white space as one space; a null reads as ''."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE, " ")


def digests(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: id, digest (SHA-256) and n_bytes of the normalised text."""
    normal = normal_text(text)
    return docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(normal, 256)).alias("digest"),
                       F.octet_length(normal).cast("long").alias("n_bytes"))


def _groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text, with its least id and its number of rows."""
    return rows.groupBy("digest", "n_bytes").agg(
        F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def _key(digest: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[8:16] for d in digest), np.uint64)


@dataclass(frozen=True)
class Snapshot:
    """Accepted texts: `texts` (bucket, digest, n_bytes, keep_id, group_size) and `filters`."""

    buckets: int
    texts: DataFrame
    filters: DataFrame

    def bucket(self) -> Column:
        """A digest's bucket, from its first four bytes."""
        first = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
        return F.pmod(first, F.lit(self.buckets)).cast("int").alias("bucket")


def take_snapshot(texts: DataFrame) -> Snapshot:
    """Freeze a table of distinct texts and build the filter of each of its buckets."""
    texts = stored(texts, "snapshot")
    made = Snapshot(texts.count() // BUCKET_DIGESTS + 1, texts, texts)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        f = FuseFilter.build(_key(rows["digest"]))
        return pd.DataFrame({"bucket": rows["bucket"][:1], "seed": f.seed, "segment": f.segment,
                             "segments": f.segments, "prints": f.prints.tobytes()})

    texts = texts.select(made.bucket(), "*")
    filters = texts.select("bucket", "digest").groupBy("bucket").applyInPandas(build, FILTER)
    return Snapshot(made.buckets, texts, stored(filters, "snapshot"))


def screened(incoming: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The distinct incoming texts that pass their bucket's filter; few of them are new."""
    def screen(key: tuple, rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(filters):
            return rows[:0]
        f = filters.iloc[0]
        kept = FuseFilter(int(f.seed), int(f.segment), int(f.segments),
                          np.frombuffer(f.prints, np.uint16))
        return rows[kept.has(_key(rows["digest"]))]

    # A batch may be much larger than the snapshot; then each filter serves several tasks.
    tasks = incoming.count() // (snapshot.buckets * BUCKET_DIGESTS) + 1
    share = F.pmod(F.xxhash64("digest"), F.lit(tasks)).cast("int").alias("share")
    incoming = incoming.select(snapshot.bucket(), share, "digest", "n_bytes")
    filters = snapshot.filters.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return (incoming.groupBy("bucket", "share").cogroup(filters.groupBy("bucket", "share"))
            .applyInPandas(screen, incoming.schema))


def add_batch(incoming: DataFrame, snapshot: Snapshot | None) -> DataFrame:
    """Distinct texts (digest, n_bytes, keep_id, group_size) after a batch of digests arrived.

    A text of the snapshot keeps the least id of both sides.
    """
    new = _groups(incoming)
    if snapshot is None:
        return new
    new = stored(new, "batch")
    known = snapshot.texts.select("digest", "n_bytes", F.col("keep_id").alias("_id"),
                                  F.col("group_size").alias("_n"))
    found = screened(new, snapshot).drop("bucket", "share").join(known, ["digest", "n_bytes"])
    merged = new.join(found, ["digest", "n_bytes"], "left").select(
        "digest", "n_bytes", F.least("keep_id", "_id").alias("keep_id"),
        (F.col("group_size") + F.coalesce("_n", F.lit(0))).alias("group_size"))
    rest = snapshot.texts.drop("bucket").join(found, ["digest", "n_bytes"], "left_anti")
    return merged.unionByName(rest)


def duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the copies in a table whose rows arrived in the order of their ids.

    The rows up to the median id are taken as the snapshot and the others as a new batch. Returns
    per row: id, digest, keep_id (the least id of its group), group_size and kept, which is true
    for one row of each group, also where rows repeat an id. Null ids come after all others; a
    group with null ids only has a null keep_id. Null texts count as empty, and all empty texts
    are equal. An empty table gives an empty result.
    """
    rows = stored(digests(docs, id_col, text), "digests")
    if isinstance(rows.schema["id"].dataType, NumericType):
        middle = rows.agg(F.percentile_approx("id", 0.5, 1000)).first()[0]
    else:
        halves = rows.where("id is not null").select("id").repartitionByRange(2, "id")
        middle = halves.where(F.spark_partition_id() == 0).agg(F.max("id")).first()[0]
    early = F.coalesce(F.col("id") <= F.lit(middle), F.lit(False))
    snapshot = take_snapshot(add_batch(rows.where(early), None))
    texts = stored(add_batch(rows.where(~early), snapshot), "texts")
    same_row = Window.partitionBy("digest", "id").orderBy("n_bytes")
    return (rows.withColumn("_copy", F.row_number().over(same_row))
            .join(texts.drop("n_bytes"), "digest")
            .select("id", "digest", "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1))
                    .alias("kept")))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with all its columns: that of the least id."""
    kept = duplicates(docs).where("kept").select(F.struct("id", "digest").alias("row"))
    digest = F.unhex(F.sha2(normal_text(), 256))
    rows = docs.select(F.struct("*").alias("doc"),
                       F.struct(F.col("doc_id").alias("id"), digest.alias("digest")).alias("row"))
    return rows.dropDuplicates(["row"]).join(kept, "row", "left_semi").select("doc.*")


def duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group the documents by their text and mark the one that stays.

    Returns (doc_id, keep_id, group_size, kept, text_sha256), one row per document.
    """
    found = duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


#: The same groups for DuckDB.
DUPLICATE_DOCUMENTS_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS h
  FROM documents)
SELECT doc_id, min(doc_id) OVER (PARTITION BY h) AS keep_id,
       count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM d
"""
