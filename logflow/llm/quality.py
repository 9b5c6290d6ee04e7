"""Text quality as a logistic regression over hashed word n-grams.

A text's features are its words and its pairs of neighbouring words, hashed
into a fixed number of buckets.  The pair feature is a hash of the difference
between the two words' codes, so a word that follows itself always gives the
same feature, whatever the word: stuttering text is recognised by words never
seen in training.  Weights are learned with the follow-the-regularised-leader
update, which keeps unhelpful weights at exactly zero, and a score is the dot
product of a sparse feature vector with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.columns import mixed, text_bytes, word_codes

BUCKET_BITS = 18


def text_features(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values) of one text: n-gram counts scaled to unit length.
    A text without words has no features."""
    words = word_codes(data).astype(np.uint64)
    pairs = (words[1:] - words[:-1]) | np.uint64(1 << 40)
    buckets, counts = np.unique(
        mixed(np.concatenate([words, pairs])) & np.uint64((1 << BUCKET_BITS) - 1), return_counts=True
    )
    values = np.sqrt(counts)
    return buckets.astype(np.int32), (values / max(np.sqrt(counts.sum()), 1)).astype(np.float32)


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float

    def score(self, data: bytes) -> float:
        """Probability of label 1; an empty text gets that of the bias."""
        buckets, values = text_features(data)
        return float(1 / (1 + np.exp(-(self.weights[buckets] @ values + self.bias))))


def fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    epochs: int = 4,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
    seed: int = 7,
) -> LinearModel:
    """Fit by per-coordinate follow-the-regularised-leader steps, one text at
    a time.  The two labels weigh the same in total.  Without rows, or with
    one label only, the model scores every text by the bias alone."""
    size = 1 << BUCKET_BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)  # the last one is the bias
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    if len(labels) == 0 or labels.min() == labels.max():
        return LinearModel(np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))

    def current(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = np.append(rows[i][0], size)
            values = np.append(rows[i][1], 1.0)
            weights = current(at)
            guess = 1 / (1 + np.exp(-np.clip(weights @ values, -30, 30)))
            slope = (guess - labels[i]) * importance[i] * values
            grown = n[at] + slope * slope
            z[at] += slope - (np.sqrt(grown) - np.sqrt(n[at])) / rate * weights
            n[at] = grown
    weights = current(np.arange(size + 1))
    return LinearModel(weights[:size].astype(np.float32), float(weights[size]))


def fit_quality(training: DataFrame) -> LinearModel:
    """Fit on ``training`` (text, label), whose size the caller bounds.

    Texts are turned into features in the tasks; only those reach the driver.
    """

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(data) for data in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0].tobytes() for r in rows], pa.binary()),
                    pa.array([r[1].tobytes() for r in rows], pa.binary()),
                    batch.column("label").cast(pa.int32()),
                ],
                names=["buckets", "values", "label"],
            )

    table = training.select("text", "label").mapInArrow(features, "buckets binary, values binary, label int").toArrow()
    found = sorted(zip(*(table.column(c).to_pylist() for c in ("buckets", "values", "label")), strict=True))
    rows = [(np.frombuffer(b, np.int32), np.frombuffer(v, np.float32)) for b, v, _ in found]
    return fit_ftrl(rows, np.array([label for _, _, label in found], dtype=float))


def quality_score(model: LinearModel, text: Column) -> Column:
    """The model's score of each text, 0 to 1; null and empty texts too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(data) for data in text_bytes(texts)], pa.float64())

    return score(text)
