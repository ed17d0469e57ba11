"""Document quality by ordinal regression on graded ratings.

A cumulative-link model (McCullagh, 1980): one weight per hashed n-gram gives a text a position on
a line, and ordered thresholds cut the line into grades. The chance of a grade above k is the
logistic function of position minus threshold k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.linear import WEIGHTS, Sample, descend, scored, sigmoid, training_sample
from reviewlake.sources.tables import read_table

#: Most rated documents of each grade that the model is fitted on.
PER_GRADE = 4000


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    thresholds: np.ndarray
    tail: int

    def score(self, grams: np.ndarray) -> tuple[float, float]:
        """The expected grade, and the chance of grade `tail` or better."""
        at = self.weights[grams].sum() / np.sqrt(max(len(grams), 1))
        above = sigmoid(at - self.thresholds)
        return float(above.sum()), float(above[self.tail - 1])


def _thresholds(raw: np.ndarray) -> np.ndarray:
    """Increasing thresholds from free numbers: the first, then the logarithms of the steps."""
    return raw[0] + np.concatenate([[0], np.cumsum(np.exp(raw[1:]))])


def fit(sample: Sample, grades: int, tail: int, penalty: float = 1e-6) -> QualityModel:
    """Fit weights and thresholds by likelihood; all grades that occur weigh the same in total."""
    n = np.bincount(sample.grades, minlength=grades)
    share = 1 / np.maximum(n, 1)[sample.grades] / max(1, (n > 0).sum())

    def gradient(at: np.ndarray) -> np.ndarray:
        raw, out = at[WEIGHTS:], penalty * at
        out[WEIGHTS:] = 0
        cuts = np.concatenate([[-np.inf], _thresholds(raw), [np.inf]])
        d_cuts = np.zeros(grades - 1)
        for rows, slots, starts in sample.chunks():
            size = np.diff(np.append(starts, len(slots)))
            z = np.add.reduceat(at[slots], starts) / np.sqrt(size)
            grade = sample.grades[rows]
            upper, lower = sigmoid(cuts[grade + 1] - z), sigmoid(cuts[grade] - z)
            chance = np.maximum(upper - lower, 1e-12)
            d_upper = upper * (1 - upper) / chance * share[rows]
            d_lower = lower * (1 - lower) / chance * share[rows]
            each = np.repeat((d_upper - d_lower) / np.sqrt(size), size)
            out[:WEIGHTS] += np.bincount(slots, weights=each, minlength=WEIGHTS)
            d_cuts -= np.bincount(grade, d_upper, grades)[:-1]
            d_cuts += np.bincount(grade, d_lower, grades)[1:]
        later = np.cumsum(d_cuts[::-1])[::-1]
        out[WEIGHTS] = later[0]
        out[WEIGHTS + 1:] = later[1:] * np.exp(raw[1:])
        return out

    at = descend(gradient, np.zeros(WEIGHTS + grades - 1), rate=0.1)
    return QualityModel(at[:WEIGHTS], _thresholds(at[WEIGHTS:]), tail)


def quality(docs: DataFrame, ratings: DataFrame, grades: int, tail: int,
            per_grade: int = PER_GRADE, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Expected grade and tail probability of every text.

    `ratings` has the id column and `grade`, an integer from 0 (worst) to grades - 1; other grades
    and nulls are left out. Returns (id, expected_grade, tail_probability), one row per document.
    Null and empty texts are placed in the middle of the model's line. Without ratings every
    document gets the same result.
    """
    rated = ratings.select(F.col(id_col).alias("id"), "grade")
    model = fit(training_sample(docs, rated, per_grade, grades, id_col, text), grades, tail)
    return scored(docs, model.score, ["expected_grade", "tail_probability"], id_col, text)


def label_grade() -> Column:
    """Grades from two yes-or-no labels: 0 poor, 1 readable but toxic, 2 good."""
    return (F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
            .when((F.col("quality") == 1) & (F.col("toxic") == 0), 2))


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade all documents as 0 poor, 1 readable but toxic, 2 good, learned from the labels.

    Returns (doc_id, expected_grade, readable_probability, selected): the chance of grade 1 or
    better, and whether it is at least a half.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    found = quality(docs, labels.select("doc_id", label_grade().alias("grade")), 3, 1)
    chance = F.col("tail_probability")
    return found.select(F.col("id").alias("doc_id"), "expected_grade",
                        chance.alias("readable_probability"), (chance >= 0.5).alias("selected"))
