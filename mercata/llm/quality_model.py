"""Quality scores from a factorisation machine.

Features are hashed words and a few statistics of a text's structure and
size. Besides a weight, every feature has a short vector; the product of two
vectors is the weight of that pair of features. The sum over all pairs is half
the difference between the squared sum and the sum of squares, so a score
takes time in proportion to the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.labelled import held_out, training_texts
from mercata.llm.text_arrays import SPACES, Texts, owners, span_hashes, sums_between, texts_of
from mercata.sources.tables import read_table

BUCKETS = 4096
TRAINING_ROWS = 4000
RANK = 8

_CLASSES = np.zeros((6, 256), np.uint8)
_CLASSES[0, 65:91] = 1  # capitals
_CLASSES[1, 48:58] = 1  # digits
_CLASSES[2, [ord(c) for c in ".,;:!?"]] = 1
_CLASSES[3, [ord(c) for c in "#*$%&|<>{}[]\\^~=_@/"]] = 1
_CLASSES[4, [ord("!"), ord("?")]] = 1
_CLASSES[5, 10] = 1
STATISTICS = len(_CLASSES) + 4


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word features as (text, bucket, value) triples in text order, and a row of statistics per text.

    The squares of a text's word values add up to 1.
    """
    low = texts.lowered()
    starts, ends, bounds = texts.spans(SPACES)
    words = span_hashes(low.data, starts, ends)
    buckets = (words % np.uint64(BUCKETS)).astype(np.int64)
    pairs, counts = np.unique(owners(bounds) * BUCKETS + buckets, return_counts=True)
    text, bucket = pairs // BUCKETS, pairs % BUCKETS
    totals = np.maximum(np.diff(bounds), 1)
    squares = np.bincount(text, counts.astype(float) ** 2, len(texts))
    values = counts / np.sqrt(squares)[text]

    size = np.maximum(np.diff(texts.bounds), 1)
    repeated = np.append(words[1:] == words[:-1], False)[:len(words)]
    shares = [np.sqrt(texts.sums(kind[texts.data]) / size) for kind in _CLASSES]
    distinct = np.bincount(text, minlength=len(texts)) / totals
    statistics = np.stack([*shares, distinct, sums_between(repeated, bounds) / totals,
                           np.log1p(size) / 10, size / totals / 20], axis=1)
    return text, bucket, values, statistics


@dataclass(frozen=True)
class FactorisationMachine:
    """Fitted weights; the first ``BUCKETS`` features are words, the rest statistics."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def scores(self, texts: Texts) -> np.ndarray:
        text, bucket, values, statistics = text_features(texts)
        extra = (statistics - self.centre) / self.spread
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        linear = sums_between(values * self.weights[bucket], ends) + extra @ self.weights[BUCKETS:]
        pairs = np.zeros(len(texts))
        for vector in self.vectors.T:
            terms = values * vector[bucket]
            total = sums_between(terms, ends) + extra @ vector[BUCKETS:]
            pairs += total ** 2 - sums_between(terms ** 2, ends) - extra ** 2 @ vector[BUCKETS:] ** 2
        return _chance(self.bias + linear + pairs / 2)


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_machine(texts: list[str], labels: np.ndarray, rounds: int = 120, rate: float = 0.03,
                penalty: float = 1e-4) -> FactorisationMachine:
    """Fit by gradient steps over all rows at once; without rows every score is 0.5."""
    count = len(texts)
    features = np.zeros((count, BUCKETS + STATISTICS), np.float32)
    for part in texts_of(pa.array(texts, pa.large_string())):
        text, bucket, values, statistics = text_features(part)
        features[part.first + text, bucket] = values
        features[part.first:part.first + len(part), BUCKETS:] = statistics
    centre = features[:, BUCKETS:].mean(axis=0) if count else np.zeros(STATISTICS)
    spread = features[:, BUCKETS:].std(axis=0) + 1e-3 if count else np.ones(STATISTICS)
    features[:, BUCKETS:] = (features[:, BUCKETS:] - centre) / spread
    squares = features ** 2

    draws = np.random.RandomState(3)
    weights = [np.zeros(1, np.float32), np.zeros(features.shape[1], np.float32),
               draws.normal(0, 0.02, (features.shape[1], RANK)).astype(np.float32)]
    means, variances = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1 if count else 1):
        bias, linear, vectors = weights
        sums = features @ vectors
        logit = bias + features @ linear + (sums ** 2 - squares @ vectors ** 2).sum(axis=1) / 2
        error = ((_chance(logit) - labels) / count).astype(np.float32)
        slopes = [error.sum(keepdims=True), features.T @ error + penalty * linear,
                  features.T @ (error[:, None] * sums) - vectors * (squares.T @ error)[:, None] + penalty * vectors]
        for i, slope in enumerate(slopes):  # Adam
            means[i] = 0.9 * means[i] + 0.1 * slope
            variances[i] = 0.99 * variances[i] + 0.01 * slope ** 2
            weights[i] = weights[i] - rate * (means[i] / (1 - 0.9 ** step)) / (
                np.sqrt(variances[i] / (1 - 0.99 ** step)) + 1e-7)
    return FactorisationMachine(float(weights[0][0]), weights[1].astype(float), weights[2].astype(float), centre, spread)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5, fold: int = 0,
                  threshold: float = 0.3, training_rows: int = TRAINING_ROWS, text: str = "text",
                  key: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, held_out, score and predicted.

    The model is fitted on at most ``training_rows`` labelled documents
    outside the held-out fold and then scores every whole text. Null and empty
    texts get the score of a text without words; equal texts score alike.
    Other columns of ``docs`` are not read.
    """
    rows = training_texts(docs, labels, label, folds, fold, training_rows, text, key).orderBy("draw", "text").toPandas()
    machine = fit_machine(rows["text"].tolist(), rows["label"].to_numpy(float))
    shared = docs.sparkSession.sparkContext.broadcast(machine)
    chosen = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in texts_of(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), pa.array(shared.value.scores(texts))],
                    ["doc_id", "score"])

    key_type = chosen.schema["doc_id"].dataType.simpleString()
    return (chosen.mapInArrow(score, f"doc_id {key_type}, score double")
            .select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, fitted on the labels beside them."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
