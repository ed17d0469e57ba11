"""Packing tokenised documents into training sequences of one length with little padding.

Each document is cut into full sequences and a rest. The pieces' lengths form a histogram for which a
cutting-stock program finds patterns. Only where there are very many different lengths, near ones share a
class. The pieces of a class are ranked, and a piece's rank says which use of which pattern it fills.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlake.llm.common import stored
from reviewlake.llm.cutting_stock import patterns_for
from reviewlake.sources.tables import read_table

#: Byte-level pre-tokenisation pattern that belongs to the vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = {"<|endoftext|>": 50256}
#: The id put after each document.
END_ID = 1
#: Most length classes that patterns are sought for.
MOST_CLASSES = 128


class TextEncoder:
    """Token ids of whole texts by the byte-level BPE vocabulary in a folder.

    The vocabulary is read once, where the encoder is made, and travels with it. Its file of ranks
    (a base64 token and its id per line) serves the fast encoder, whose pattern matcher gives up on
    runs of very many spaces; such texts go to the slower one that the JSON file describes.
    """

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
        with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as description:
            self.description = description.read()
        self.id_type = "<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4"
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks,
                                      special_tokens=SPECIAL)

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer

            slow = Tokenizer.from_str(self.description)
            return slow.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, id_col: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenise whole texts and cut them: id, start, length, ids_crc32, doc_tokens and, if asked
    for, the token ids themselves, as bytes (two for each id if the vocabulary allows it).

    Also numbers the pieces of each length within the task: `part` and `rank`.
    """
    encoder = TextEncoder(tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part, rows = batch.slice(first, 256), []
                for i, body in enumerate(part["text"].to_pylist()):
                    ids = np.array(encoder.ids(body or "") + [END_ID], "<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        rows.append((i, start, len(piece), zlib.crc32(piece.tobytes()), len(ids), task,
                                     seen[len(piece)], piece.astype(encoder.id_type).tobytes()
                                     if keep_ids else None))
                        seen[len(piece)] += 1
                at, *counts, pieces = zip(*rows)
                columns = [part["id"].take(pa.array(at)), *(pa.array(c, pa.int64()) for c in counts)]
                if keep_ids:
                    columns.append(pa.array(pieces, pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    numbers = ["start", "length", "ids_crc32", "doc_tokens", "part", "rank"]
    names = ["id", *numbers, *["ids"] * keep_ids]
    columns = [f"id {rows.schema['id'].dataType.simpleString()}", *(f"{n} long" for n in numbers),
               *["ids binary"] * keep_ids]
    return rows.mapInArrow(cut, ", ".join(columns))


def length_classes(counts: np.ndarray, most: int = MOST_CLASSES) -> np.ndarray:
    """Merge near lengths into classes; returns the greatest length of each class, ascending.

    `counts[k]` is the number of pieces of length k. With at most `most` different lengths, each is a class.
    Otherwise the padding that a class may cause is raised until few enough are left.
    """
    lengths, allowed = np.flatnonzero(counts), 0.0
    while True:
        ends: list[int] = []
        pieces = padding = 0
        for length, n in zip(lengths.tolist(), counts[lengths].tolist()):
            more = padding + pieces * (length - ends[-1]) if ends else 0
            if ends and more <= allowed:
                ends[-1], pieces, padding = length, pieces + n, more
            else:
                ends.append(length)
                pieces, padding = n, 0
        if len(ends) <= most:
            return np.array(ends, np.int64)
        allowed = max(1.15 * allowed, 1e-6 * float(counts @ np.arange(len(counts))))


@dataclass(frozen=True)
class Slots:
    """Says which sequence each piece goes to, by its length and its rank among the pieces of that length.

    `patterns` has a row for each pattern and a column for each class of lengths up to `ends`; `uses` says
    how often each pattern occurs, and `earlier` how many pieces of a class are shorter than a length.
    """

    ends: np.ndarray
    earlier: np.ndarray
    patterns: np.ndarray
    uses: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Slots:
        capacity, ends = len(counts) - 1, length_classes(counts)
        before = np.cumsum(counts) - counts
        kind = np.searchsorted(ends, np.arange(capacity + 1))
        first = np.append(0, np.cumsum(counts)[ends])[np.minimum(kind, len(ends))]
        demand = np.zeros(capacity, np.int64)
        demand[ends - 1] = np.diff(np.cumsum(counts)[ends], prepend=0)
        patterns, uses = patterns_for(demand, capacity)
        return cls(ends, before - first, patterns[:, ends - 1], uses)

    def assign(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The uses of all patterns are numbered in a row; a class fills its places in that order."""
        classes, ranks = np.searchsorted(self.ends, lengths), ranks + self.earlier[lengths]
        first, out = np.cumsum(self.uses) - self.uses, np.empty(len(ranks), np.int64)
        for c in np.unique(classes):
            own, holds = classes == c, self.patterns[:, c]
            ends = np.cumsum(holds * self.uses)
            p = np.searchsorted(ends, ranks[own], "right")
            out[own] = first[p] + (ranks[own] - ends[p] + holds[p] * self.uses[p]) // holds[p]
        return out


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 2048, id_col: str = "doc_id",
         text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens.

    Returns per piece: id, start (the document's tokens before it), length, ids_crc32, doc_tokens
    (with the end id), sequence_id, offset (its place in the sequence) and, with `keep_ids`, ids (see
    `token_pieces`). Every token is in exactly one piece. Null and empty texts are an end id alone;
    repeated rows are packed as often as they occur. Only the number of pieces of each length and the
    patterns for them pass through the driver.
    """
    pieces = stored(token_pieces(docs, tokenizer_dir, capacity, id_col, text, keep_ids), "pieces")
    counts = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))),
                    "counts")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    slots = Slots.of(histogram)

    @F.pandas_udf("long")
    def sequence(lengths: pd.Series, ranks: pd.Series) -> pd.Series:
        return pd.Series(slots.assign(lengths.to_numpy(), ranks.to_numpy()))

    ranked = pieces.join(counts.drop("_n"), ["length", "part"]).withColumn(
        "sequence_id", sequence("length", F.col("rank") + F.col("_before")))
    in_order = Window.partitionBy("sequence_id").orderBy("length", "part", "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    return ranked.withColumn("offset", F.coalesce(F.sum("length").over(in_order), F.lit(0))).select(
        "id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * keep_ids)


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """Join packed pieces with ids into sequences: sequence_id, doc_ids and input_ids."""
    rows = pieces.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "id", "length", "ids"))).alias("_p")).select(
        "sequence_id", F.col("_p.id").alias("doc_ids"), F.col("_p.length").alias("lengths"),
        F.col("_p.ids").alias("ids"))
    result = f"sequence_id long, doc_ids {rows.schema['doc_ids'].dataType.simpleString()}, input_ids array<int>"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for lengths, parts in zip(batch["lengths"].to_pylist(), batch["ids"].to_pylist()):
                data = b"".join(parts)
                ids.append(np.frombuffer(data, f"<u{len(data) // sum(lengths)}").astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["sequence_id"], batch["doc_ids"], pa.array(ids, pa.list_(pa.int32()))],
                ["sequence_id", "doc_ids", "input_ids"])

    return rows.mapInArrow(decode, result)


def packed_documents_job(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
                         ) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens: one row per piece.

    `tokenizer_dir` holds the vocabulary and defaults to the environment's TOKENIZER_DIR.
    """
    found = pack(read_table(spark, tables_dir, "documents"),
                 tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return found.withColumnRenamed("id", "doc_id")
