"""Shared steps: written intermediate tables, and hashes of words and shingles in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlake.sources.tables import new_output_dir

SPACE = r"[\x20\x09-\x0D]+"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back, which ends its lineage.

    The shuffle files behind it are no longer needed then, and Spark removes them at once.
    """
    spark, path = df.sparkSession, new_output_dir(df.sparkSession, job)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(column: pa.Array, most: int = 1 << 20
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about `most` bytes, however long a row is.

    Yields the first row's number, the run's UTF-8 bytes and the offset of each row's first
    byte (one more offset than rows). A null reads as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield row, data[at[row]:at[end]], at[row:end + 1] - at[row]
        row = end


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finishing step of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """64-bit hashes of a text's words and word shingles, ignoring the case of A to Z.

    A word's hash is a polynomial over random 64-bit values of its bytes, so that all words of
    a run of texts are hashed by a few array operations. Equal words always have equal hashes;
    two different ones share a hash with a chance of about 2**-60.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(self.BASE))
        values[65:91] = values[97:123]
        self.space = np.zeros(256, bool)
        self.space[[32, *range(9, 14)]] = True
        values[self.space] = 0
        self.values = values
        self.up = self.down = np.ones(1, np.uint64)

    def words(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words, and for each row (and the end) the number of words before it."""
        if not len(data):
            return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
        if len(self.up) < len(data):
            self.up = _powers(self.BASE, len(data) + (1 << 20))
            self.down = _powers(pow(self.BASE, -1, 1 << 64), len(self.up))
        blank = self.space[data]
        first = ~blank
        first[1:] &= blank[:-1]
        begins = rows[:-1][rows[:-1] < rows[1:]]
        first[begins] = ~blank[begins]
        at = np.flatnonzero(first)
        if not len(at):
            return np.zeros(0, np.uint64), np.zeros(len(rows), np.int64)
        sums = np.add.reduceat(self.values[data] * self.up[:len(data)], at)
        return mixed(sums * self.down[at]), np.searchsorted(at, rows)

    def shingles(self, data: np.ndarray, rows: np.ndarray, k: int) -> list[np.ndarray]:
        """Each row's distinct shingles of k words, sorted; all its words as one if fewer."""
        words, at = self.words(data, rows)
        step = _powers(self.BASE ^ 0x5555555555555554, k + 1)
        runs = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for j in range(k):
            runs += words[j:j + len(runs)] * step[j + 1]
        runs = mixed(runs)
        out = []
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= k:
                s = np.sort(runs[a:b - k + 1])
                new = np.ones(len(s), bool)
                np.not_equal(s[1:], s[:-1], out=new[1:])
                out.append(s[new])
            else:
                few = words[a:b]
                out.append(mixed((few * step[1:b - a + 1]).sum(keepdims=True)
                                 + np.uint64(b - a)) if b > a else few)
        return out
