"""Text quality by a linear support vector machine over naive-Bayes-scaled n-grams of word shapes."""

from __future__ import annotations

from collections.abc import Iterable
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from floorline.llm.common import labelled_texts, read_table

#: Documents of each class that the classifier is fitted on.
SAMPLE_PER_CLASS = 4000
#: n-grams that fewer sampled documents hold are left out.
MIN_DOCUMENTS = 5
#: Letters, digits and white space become one character each, so that n-grams show form and not vocabulary.
SHAPE_BYTES = bytes(
    0x41 if 0x41 <= c <= 0x5A else 0x61 if 0x61 <= c <= 0x7A or c >= 0x80 else 0x30 if 0x30 <= c <= 0x39 else 0x20 if c <= 0x20 else c
    for c in range(256)
)


def shape_ngrams(text: str | None) -> set:
    """The n-grams (up to three words) of word shapes, and runs of up to four equal words, that a text holds."""
    data = np.frombuffer((text or "").encode().translate(SHAPE_BYTES), np.uint8)
    if not len(data):
        return {"empty"}
    shapes = data[np.append(True, data[1:] != data[:-1])].tobytes().split()
    words = (text or "").split()
    equal = bytes(map(eq, words, words[1:]))
    runs = {("equal", n) for n in (1, 2, 3) if b"\1" * n in equal}
    return {*shapes, *zip(shapes, shapes[1:]), *zip(shapes, shapes[1:], shapes[2:]), *runs}


class NaiveBayesSvm:
    """Weights of n-gram indicators and a bias; a positive margin means label 1."""

    def __init__(self, weights: dict, bias: float, scale: float):
        self.weights, self.bias, self.scale = weights, bias, scale

    def score(self, text: str | None) -> float:
        """Between 0 and 1; 0.5 on the separating plane."""
        ngrams = shape_ngrams(text)
        known = [w for w in map(self.weights.get, ngrams) if w is not None]
        margin = self.bias + sum(known) / max(1, len(known)) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.scale * margin, -40, 40))))


def fit(rows: Iterable[tuple[int, str]], cost: float = 1.0, epochs: int = 20, seed: int = 1) -> NaiveBayesSvm:
    """Fit on (label, text) rows.

    Each indicator is scaled by the log ratio of its smoothed share in the two
    classes; the hinge loss is then minimised by dual coordinate descent. Without
    rows of both classes every text scores the same.
    """
    numbers: dict = {}
    found, labels = [], []
    for label, text in rows:
        found.append(np.fromiter((numbers.setdefault(g, len(numbers)) for g in shape_ngrams(text)), np.int64))
        labels.append(label)
    y = np.where(np.array(labels, int) == 1, 1.0, -1.0)
    if len(set(labels)) < 2:
        return NaiveBayesSvm({}, float(np.sign(y.sum())), 1.0)
    held = [np.bincount(np.concatenate([f for f, s in zip(found, y) if s == sign]), minlength=len(numbers)) for sign in (1, -1)]
    common = held[0] + held[1] >= min(MIN_DOCUMENTS, len(found) // 2)
    shares = [(1 + h) / (1 + h)[common].sum() for h in held]
    ratio = np.append(np.log(shares[0] / shares[1]), 1.0)
    rows_of = [f[common[f]] for f in found]
    rows_of = [np.append(f, len(numbers)) for f in rows_of]
    values = [ratio[f] * np.append(np.full(len(f) - 1, max(1, len(f) - 1) ** -0.5), 1.0) for f in rows_of]
    norms = [float(v @ v) for v in values]
    weights, alpha, rng = np.zeros(len(numbers) + 1), np.zeros(len(y)), np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(y)).tolist():
            gradient = y[i] * (weights[rows_of[i]] @ values[i]) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if new != alpha[i]:
                weights[rows_of[i]] += (new - alpha[i]) * y[i] * values[i]
                alpha[i] = new
    final = weights[:-1] * ratio[:-1]
    return NaiveBayesSvm({g: final[n] for g, n in numbers.items() if common[n]}, float(weights[-1]), 2.0)


def quality_score(spark: SparkSession, model: NaiveBayesSvm, text: Column) -> Column:
    """Score column of ``model``; a null text scores as an empty one."""
    sent = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by the CRC-32 of their id; never used for fitting."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> NaiveBayesSvm:
    """Fit on a bounded sample of the labelled documents that are not held out."""
    return fit(labelled_texts(docs, labels.where(~held_out(F.col("doc_id"))), "quality", per_class))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from its text alone."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
