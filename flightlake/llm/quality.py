"""Text quality by regularised quadratic discriminant analysis.

Each text is reduced to a few statistics of its words and signs. Spark sums them per class
over all labelled documents; from those sums come a mean and a shrunken covariance for each
class. A text's score is the probability of the good class, from the difference of the two
Mahalanobis log-densities, which use Cholesky factors computed once.

Null and empty texts have statistics like any other text and get a score. Texts of any length are
read whole; repeated rows count as often as they occur. Without labelled documents of both classes
every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATISTICS = (
    "words", "word_length", "distinct_words", "repeated_neighbours",
    "signs", "capitals", "digits", "lines", "stops", "longest_word",
)
#: Weight of the spherical part of each class covariance.
SHRINKAGE = 0.05
#: A document is kept from this score on.
KEEP_FROM = 0.3

_LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100))
_CAPITALS = bytes(range(0x41, 0x5B))
_DIGITS = b"0123456789"
_BLANKS = b" \t\n\r\x0b\x0c"
_STOPS = b".,;:!?"


def statistics(text: str | None) -> list[float]:
    """Shares enter by their logarithm, so that rare signs tell as much as frequent ones."""
    raw = (text or "").encode()
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)

    def share(chars: bytes) -> float:
        return np.log(0.002 + (len(raw) - len(raw.translate(None, chars))) / size)

    repeated = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log1p(len(words)),
        np.log1p(len(raw.translate(None, _BLANKS)) / n),
        np.log(0.02 + len(set(words)) / n),
        np.log((repeated + 1) / (n + 15)),  # one repeat in a short text says little
        np.log(0.002 + len(raw.translate(None, _LETTERS + _DIGITS + _BLANKS + _STOPS)) / size),
        share(_CAPITALS),
        share(_DIGITS),
        np.log(0.01 + raw.count(b"\n") / n),
        share(_STOPS),
        np.log1p(max(map(len, words), default=0)),
    ]


def text_statistics(text: Column) -> Column:
    """The statistics of each text, in the order of ``STATISTICS``."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((statistics(t.as_py()) for t in texts), pa.list_(pa.float64()))

    return F.arrow_udf(of_batch, "array<double>")(text)


@dataclass(frozen=True)
class QualityModel:
    """Mean, inverse Cholesky factor of the covariance and log weight of the bad and good class."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        logs = [
            w - 0.5 * np.square((rows - mean) @ factor.T).sum(axis=1)
            for mean, factor, w in zip(self.means, self.factors, self.weights, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))

    def score(self, text: Column) -> Column:
        """Probability that each text is good."""

        def of_batch(texts: pa.Array) -> pa.Array:
            rows = np.array([statistics(t.as_py()) for t in texts]).reshape(-1, len(STATISTICS))
            return pa.array(self.scores(rows), pa.float64())

        return F.arrow_udf(of_batch, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on the documents whose ``labels`` row has quality 0 or 1; only class sums reach the driver.

    If a class has no labelled document, the model is neutral: every text scores 0.5.
    """
    d = len(STATISTICS)
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    rows = docs.select("doc_id", text_statistics(F.col("text")).alias("x")).join(known, "doc_id")
    firsts = [F.sum(F.col("x")[i]) for i in range(d)]
    seconds = [F.sum(F.col("x")[i] * F.col("x")[j]) for i in range(d) for j in range(i, d)]
    sums = rows.groupBy("quality").agg(F.count(F.lit(1)), *firsts, *seconds).orderBy("quality").collect()
    if len(sums) < 2:
        return QualityModel(np.zeros((2, d)), np.zeros((2, d, d)), np.zeros(2))
    means, factors, weights = [], [], []
    for _, n, *values in sums:
        mean = np.array(values[:d]) / n
        square = np.zeros((d, d))
        square[np.triu_indices(d)] = np.array(values[d:]) / n
        covariance = square + np.triu(square, 1).T - np.outer(mean, mean)
        covariance = (1 - shrinkage) * covariance + shrinkage * max(np.trace(covariance) / d, 1e-6) * np.eye(d)
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        means.append(mean)
        factors.append(factor)
        weights.append(np.log(n) + np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(factors), np.array(weights))


def held_out_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every document by a model that has not seen the labels of one fold of ids.

    ``held_out`` marks that fold, so that accuracy can be measured on it. Documents without an id
    belong to it, as they have no label.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
    model = fit(docs.where(fold != 0), labels)
    scored = docs.select("doc_id", (fold == 0).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labels table."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return held_out_scores(docs, labels)
