"""Linear models over hashed character n-grams: features, a bounded training sample, fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.common import mixed, text_slices

#: Length of an n-gram in bytes, and the number of weights (a power of two).
GRAM, WEIGHTS = 5, 1 << 18

_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[65:91] += 32
_FOLDED[9:14] = 32


def gram_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct hashed n-grams of each whole text; A to Z in lower case, white space alike.

    A null, an empty text or one shorter than an n-gram has none.
    """
    for _, data, rows in text_slices(column):
        folded, codes = _FOLDED[data], np.zeros(len(data), np.uint64)
        for j in range(min(GRAM, len(data))):
            codes[:len(data) - j] |= folded[j:] << np.uint64(8 * j)
        slots = (mixed(codes + np.uint64(GRAM)) % np.uint64(WEIGHTS)).astype(np.int32)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist()):
            yield np.unique(slots[a:max(a, b - GRAM + 1)])


@dataclass(frozen=True)
class Sample:
    """Training rows: all n-gram slots in one array, where each row's begin, and the grades."""

    slots: np.ndarray
    starts: np.ndarray
    grades: np.ndarray

    def chunks(self, most: int = 1 << 21) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Runs of rows with about `most` slots: the rows, their slots, their starts therein."""
        ends, row = np.append(self.starts, len(self.slots)), 0
        while row < len(self.grades):
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + most, "right")) - 1)
            yield slice(row, last), self.slots[ends[row]:ends[last]], ends[row:last] - ends[row]
            row = last


def training_sample(docs: DataFrame, grades: DataFrame, per_grade: int, kinds: int,
                    id_col: str = "doc_id", text: str = "text") -> Sample:
    """Up to `per_grade` documents of each grade 0 to kinds - 1, chosen by a hash of the id.

    `grades` has columns id and grade. Only the chosen ids, at most per_grade * kinds of them,
    are broadcast, and only their n-grams come to the driver. Texts without n-grams are left out.
    """
    chosen = None
    for grade in range(kinds):
        part = (grades.where(F.col("grade") == grade).select("id", "grade")
                .orderBy(F.xxhash64("id"), "id").limit(per_grade))
        chosen = part if chosen is None else chosen.unionByName(part)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in gram_sets(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["grade"].cast(pa.int32()), pa.array(sets, pa.binary())], ["grade", "slots"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "id").select("grade", "text")
            .mapInArrow(grams, "grade int, slots binary").where("length(slots) > 0").toArrow())
    counts = np.array([len(x) // 4 for x in rows["slots"].to_pylist()], np.int64)
    return Sample(np.frombuffer(b"".join(rows["slots"].to_pylist()), np.int32),
                  np.cumsum(counts) - counts, rows["grade"].to_numpy())


def descend(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, rounds: int = 80,
            rate: float = 0.02) -> np.ndarray:
    """Minimise by Adam (Kingma and Ba, 2015) over full-sample gradients."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for k in range(1, rounds + 1):
        g = gradient(at)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        at -= rate * (mean / (1 - 0.9 ** k)) / (np.sqrt(square / (1 - 0.99 ** k)) + 1e-10)
    return at


def scored(docs: DataFrame, score: Callable[[np.ndarray], tuple[float, ...]], names: list[str],
           id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply `score` to each row's n-grams; returns id and the named double columns."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.array([score(s) for s in gram_sets(batch["text"])], float)
            out = out.reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(np.ascontiguousarray(c)) for c in out.T)], ["id", *names])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(apply, f"id {kind}, " + ", ".join(f"{n} double" for n in names))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))
