"""Toxicity scores: a logistic regression over character n-grams scaled by naive Bayes ratios.

Each n-gram's presence counts as much as the logarithm of how much more often toxic texts have it
than others (Wang and Manning, "Baselines and Bigrams", 2012).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.common import mixed
from reviewlake.llm.linear import (
    WEIGHTS,
    Sample,
    descend,
    gram_sets,
    scored,
    sigmoid,
    training_sample,
)
from reviewlake.sources.tables import read_table

#: Most labelled documents of either label that the model is fitted on, and that a penalty is tried on.
PER_LABEL, PER_TRIAL = 6000, 500
#: Penalties on large weights to choose from.
PENALTIES = (1e-3, 1e-2, 1e-1)
#: Documents without news that are added to an n-gram's counts, so that rare n-grams weigh little.
SMOOTHING = 10


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, grams: np.ndarray) -> tuple[float]:
        return (float(sigmoid(self.weights[grams].sum() + self.bias)),)


def _part(sample: Sample, rows: np.ndarray) -> Sample:
    """Some rows of a sample, at least one."""
    ends = np.append(sample.starts, len(sample.slots))
    sizes = ends[rows + 1] - ends[rows]
    slots = np.concatenate([sample.slots[ends[r]:ends[r + 1]] for r in rows])
    return Sample(slots, np.cumsum(sizes) - sizes, sample.grades[rows])


def best_penalty(sample: Sample) -> float:
    """The penalty with which one half of some rows best predicts the other.

    Rows are chosen and halved by their n-grams, so that copies of a text stay together. Both labels weigh
    the same in the loss.
    """
    key = mixed(np.add.reduceat(sample.slots.astype(np.uint64), sample.starts))
    order = np.argsort(key, kind="stable")
    rows = np.concatenate([order[sample.grades[order] == label][:PER_TRIAL] for label in (0, 1)])
    halves = [_part(sample, r) for r in (rows[key[rows] % 2 == 0], rows[key[rows] % 2 == 1]) if len(r)]
    if any(len(np.unique(half.grades)) < 2 for half in halves) or len(halves) < 2:
        return PENALTIES[1]

    def loss(penalty: float) -> float:
        total = 0.0
        for known, asked in (halves, halves[::-1]):
            model = fit(known, penalty)
            score = sigmoid(np.add.reduceat(model.weights[asked.slots], asked.starts) + model.bias)
            right = np.where(asked.grades == 1, score, 1 - score)
            total -= sum(np.log(right[asked.grades == label] + 1e-9).mean() for label in (0, 1))
        return total

    return min(PENALTIES, key=loss)


def fit(sample: Sample, penalty: float | None = None) -> ToxicityModel:
    """Fit the model, by default with the `best_penalty`; both labels weigh the same in total.

    With rows of one label only, or none, every score is that label, or 0.
    """
    toxic = sample.grades == 1
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(WEIGHTS), 40.0 if toxic.any() else -40.0)
    if penalty is None:
        penalty = best_penalty(sample)
    n = np.array([(~toxic).sum(), toxic.sum()])
    counts = np.repeat(SMOOTHING * n[:, None] / n.sum(), WEIGHTS, axis=1)
    for rows, slots, starts in sample.chunks():
        label = np.repeat(toxic[rows], np.diff(np.append(starts, len(slots))))
        counts[1] += np.bincount(slots[label], minlength=WEIGHTS)
        counts[0] += np.bincount(slots[~label], minlength=WEIGHTS)
    ratio = np.log(counts[1] / n[1]) - np.log(counts[0] / n[0])
    share = 0.5 / n[toxic.astype(int)]

    def gradient(at: np.ndarray) -> np.ndarray:
        out, scaled = penalty * at, at[:-1] * ratio
        out[-1] = 0
        for rows, slots, starts in sample.chunks():
            miss = (sigmoid(np.add.reduceat(scaled[slots], starts) + at[-1]) - toxic[rows]) \
                * share[rows]
            each = np.repeat(miss, np.diff(np.append(starts, len(slots))))
            out[:-1] += np.bincount(slots, weights=each, minlength=WEIGHTS) * ratio
            out[-1] += miss.sum()
        return out

    at = descend(gradient, np.zeros(WEIGHTS + 1))
    return ToxicityModel(at[:-1] * ratio, float(at[-1]))


def held_out(id_col: str = "id") -> Column:
    """Whether a document is kept for testing: a fifth of all, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL,
             id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text from 0 to 1; higher means that the label toxic = 1 is likelier.

    The model learns from `labels` (the id column, toxic 0 or 1) of rows that aren't held out.
    Scores depend on the text alone. Null, empty and very short texts get the score of a text
    without n-grams. Returns (id, score), one row per document, repeated ones included.
    """
    grades = labels.where(~held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("grade"))
    model = fit(training_sample(docs, grades, per_label, 2, id_col, text))
    return scored(docs, model.score, ["score"], id_col, text)


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5,
                  per_label: int = PER_LABEL) -> DataFrame:
    """The documents, with all their columns, that score below `threshold`; in one scan."""
    grades = labels.where(~held_out("doc_id")).select(
        F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("grade"))
    model = fit(training_sample(docs, grades, per_label, 2))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(s)[0] < threshold
                                         for s in gram_sets(batch["text"])], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def toxic_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents: (doc_id, held_out, score, predicted), one row per document."""
    found = toxicity(*(read_table(spark, tables_dir, t) for t in ("documents", "labels")))
    return found.select(F.col("id").alias("doc_id"), held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"))
