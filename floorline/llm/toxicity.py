"""Toxicity severity by cumulative-link ordinal regression over words."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.common import labelled_texts, read_table
from floorline.llm.decontamination import words

#: Documents of each class that the regression is fitted on.
SAMPLE_PER_CLASS = 5000
#: Least chi-squared statistic, between holding a term and being toxic, of the terms that get a weight.
MIN_CHI_SQUARED = 12.0
#: Length of the beginnings of words that are terms of their own.
STEM_BYTES = 5
#: A term marks toxicity when its share among toxic documents is this many times its share among clean ones.
MARKER_RATIO = 8.0


def terms(text: str | None) -> set[bytes]:
    """The distinct words of a text and their first bytes, which inflected and compound forms share."""
    found = set(words(text))
    return found | {word[:STEM_BYTES] + b"*" for word in found}


class OrdinalRegression:
    """One weight per term, shared by ordered thresholds between severity grades 0, 1, ..."""

    def __init__(self, weights: dict[bytes, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def severity(self, text: str | None) -> tuple[float, float]:
        """Expected grade, and the probability of any grade above 0."""
        value = sum(w for w in map(self.weights.get, terms(text)) if w is not None)
        above = 1 / (1 + np.exp(np.clip(self.thresholds - value, -40, 40)))
        return float(above.sum()), float(above[0])


def grade_by_markers(toxic: np.ndarray, held: list[np.ndarray], size: int) -> np.ndarray:
    """Severity grades where labels only say toxic or not.

    Clean documents are grade 0. A toxic one is grade 2 if it holds more different
    marker words than the median toxic document, else grade 1.
    """
    share = [(np.bincount(np.concatenate([h for h, t in zip(held, toxic) if t == c]), minlength=size) + 0.5) / ((toxic == c).sum() + 1) for c in (1, 0)]
    marks = np.array([(share[0][h] > MARKER_RATIO * share[1][h]).sum() for h in held])
    return np.where(toxic == 1, 1 + (marks > np.median(marks[toxic == 1])), 0)


def fit(rows: Iterable[tuple[int, str]], penalty: float = 0.5, steps: int = 400) -> OrdinalRegression:
    """Fit on (toxic, text) rows by accelerated gradient descent on the penalised likelihood.

    Without rows of both classes every text has severity near 0.
    """
    numbers: dict[bytes, int] = {}
    held, toxic = [], []
    for label, text in rows:
        held.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in terms(text)), np.int64))
        toxic.append(label)
    toxic = np.array(toxic, int)
    if len(set(toxic.tolist())) < 2:
        return OrdinalRegression({}, np.array([20.0, 21.0]))
    all_counts = np.bincount(np.concatenate(held), minlength=len(numbers))
    in_toxic = np.bincount(np.concatenate([h for h, t in zip(held, toxic) if t]), minlength=len(numbers))
    n, expected = len(toxic), all_counts * toxic.mean()
    chi_squared = (in_toxic - expected) ** 2 / np.maximum(expected * (1 - toxic.mean()) * (1 - all_counts / (n + 1)), 1e-9)
    names = [w for w, number in numbers.items() if chi_squared[number] >= MIN_CHI_SQUARED]
    if not names:
        return OrdinalRegression({}, np.array([20.0, 21.0]))
    place = np.full(len(numbers), -1)
    place[[numbers[w] for w in names]] = np.arange(len(names))
    held = [place[h][place[h] >= 0] for h in held]
    grades = grade_by_markers(toxic, held, len(names))
    columns, rows_of = np.concatenate(held), np.repeat(np.arange(len(held)), [len(h) for h in held])
    n_thresholds = grades.max()
    above = (grades[:, None] > np.arange(n_thresholds)).astype(float)
    # Each coordinate's step comes from a bound on the curvature, so every step descends.
    sizes = np.bincount(rows_of, minlength=len(grades)) + 1.0
    curve = n_thresholds * np.bincount(columns, sizes[rows_of], len(names)) / 4 + penalty
    weights, thresholds = np.zeros(len(names)), np.arange(1.0, n_thresholds + 1)
    ahead, ahead_thresholds, rate = weights, thresholds, 1.0
    for _ in range(steps):
        value = np.bincount(rows_of, ahead[columns], len(grades))
        error = 1 / (1 + np.exp(np.clip(ahead_thresholds - value[:, None], -40, 40))) - above
        new = ahead - (np.bincount(columns, error.sum(axis=1)[rows_of], len(names)) + penalty * ahead) / curve
        new_thresholds = np.maximum.accumulate(ahead_thresholds + 4 * error.sum(axis=0) / sizes.sum())
        next_rate = (1 + np.sqrt(1 + 4 * rate * rate)) / 2
        momentum, rate = (rate - 1) / next_rate, next_rate
        ahead, ahead_thresholds = new + momentum * (new - weights), new_thresholds + momentum * (new_thresholds - thresholds)
        weights, thresholds = new, new_thresholds
    return OrdinalRegression(dict(zip(names, weights.tolist())), thresholds)


def severity(spark: SparkSession, model: OrdinalRegression, text: Column) -> Column:
    """Struct column of ``model``: expected grade and probability of being toxic at all; null counts as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected double, toxic double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([sent.value.severity(t) for t in texts], columns=["expected", "toxic"], dtype="float64")

    return score(text)


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's expected severity (0 clean, 2 severe), its probability of being toxic, and the decision."""
    docs = read_table(spark, folder, "documents")
    model = fit(labelled_texts(docs, read_table(spark, folder, "labels"), "toxic", SAMPLE_PER_CLASS))
    scored = docs.select("doc_id", severity(spark, model, F.col("text")).alias("severity"))
    return scored.select(
        "doc_id", F.col("severity.expected").alias("severity"), F.col("severity.toxic").alias("p_toxic"), (F.col("severity.toxic") >= 0.5).alias("toxic")
    )
