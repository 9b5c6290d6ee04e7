"""Toxic texts, found by a small convolutional network over hashed words.

Every word is hashed into two rows of an embedding table, one for the whole
word and one for its beginning, so that unseen forms of a known stem are
recognised; the two are added.  Filters of one, two and
three words slide over a text, the strongest response of each filter anywhere
in it is kept, and a logistic layer weighs those.  One bad phrase in a very
long text therefore counts as much as in a short one.  Training is plain
numpy, and only the winning windows pass gradients back.

Decision thresholds are calibrated per language, which is guessed from the
text's own function words, and moved to 0.5 in the score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.columns import mixed, text_bytes, word_codes

BUCKETS = 1 << 18
PAD = BUCKETS  # the row of zeros around a text
DIMENSIONS = 8
FILTERS = 6
STEM_BYTES = 4
WIDTHS = (1, 2, 3)
BLOCK = 1 << 16  # words that are looked at together

# ASCII capitals become small letters and ASCII punctuation becomes space.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256)
)
# Frequent function words that few other languages share.
FUNCTION_WORDS = {
    "en": "the and of to is that was for with this are from",
    "de": "der die und das ist den von mit dem zu ein auf",
    "fr": "le les des et est une dans qui pour du au sur",
    "es": "el los las y una por con para del se lo como",
}
LANGUAGES = list(FUNCTION_WORDS)


def word_rows(data: bytes) -> tuple[np.ndarray, int]:
    """(the two table rows of each word, position of the guessed language in
    LANGUAGES or -1 when no function word occurs)."""
    words = data.translate(PLAIN).split()
    codes = np.fromiter(map(zlib.crc32, words), np.uint64)
    stems = np.fromiter((zlib.crc32(w[:STEM_BYTES]) for w in words), np.uint64) + np.uint64(1 << 32)
    hits = [int(np.isin(codes, known).sum()) for known in LANGUAGE_CODES]
    rows = (mixed(np.stack([codes, stems], axis=1)) % np.uint64(BUCKETS)).astype(np.int32)
    return rows, int(np.argmax(hits)) if max(hits) else -1


LANGUAGE_CODES = [word_codes(words.encode()) for words in FUNCTION_WORDS.values()]


@dataclass
class ToxicityModel:
    table: np.ndarray  # (BUCKETS + 1, DIMENSIONS)
    filters: list[np.ndarray]  # per width: (width, DIMENSIONS, FILTERS)
    offsets: np.ndarray  # one per filter of all widths
    weights: np.ndarray
    bias: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(strongest response, where its window starts) of every filter.
        Long texts are read in blocks that overlap by the widest filter."""
        reach = max(WIDTHS) - 1
        rows = padded(rows, reach if len(rows) else reach + 1)
        best = np.full(len(self.offsets), -np.inf)
        at = np.zeros(len(self.offsets), np.int64)
        for start in range(0, len(rows) - reach, BLOCK):
            words = self.table[rows[start : start + BLOCK + reach]].sum(axis=1)
            n = len(words) - reach
            found = np.concatenate(
                [sum(words[j : j + n] @ f[j] for j in range(len(f))) for f in self.filters], axis=1
            )
            top = found.argmax(axis=0)
            values = found[top, np.arange(found.shape[1])]
            at = np.where(values > best, top + start, at)
            best = np.maximum(values, best)
        return best + self.offsets, at

    def logit(self, rows: np.ndarray) -> float:
        return float(np.maximum(self.pooled(rows)[0], 0) @ self.weights + self.bias)

    def score(self, data: bytes) -> float:
        """Probability of toxicity, 0.5 at the threshold of the text's language."""
        rows, language = word_rows(data)
        return float(1 / (1 + np.exp(-np.clip(self.logit(rows) - self.thresholds[language], -30, 30))))


def padded(rows: np.ndarray, more: int) -> np.ndarray:
    """``rows`` followed by ``more`` words of zeros."""
    return np.concatenate([rows, np.full((more, 2), PAD, np.int32)])


def first_table(texts: list[np.ndarray], labels: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Small random embeddings whose first dimension says how much oftener a
    word's row occurs in toxic training texts than in others, in standard
    errors."""
    counts = np.zeros((2, BUCKETS + 1))
    for rows, label in zip(texts, labels, strict=True):
        counts[int(label), np.unique(rows)] += 1
    n = np.maximum(np.bincount(labels.astype(int), minlength=2), 1)
    share = (counts.sum(axis=0) + 0.5) / (n.sum() + 1)
    table = draw.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS))
    table[:, 0] = np.clip((counts[1] / n[1] - counts[0] / n[0]) / np.sqrt(share * (1 / n).sum()) / 4, -3, 3)
    table[PAD] = 0
    return table


def fit_network(
    texts: list[np.ndarray], languages: np.ndarray, labels: np.ndarray, epochs: int = 5, rate: float = 0.05, seed: int = 3
) -> ToxicityModel:
    """Train on word rows and labels.  Every fifth text is kept aside to set
    the thresholds.  With one label only, all texts score by its share."""
    draw = np.random.default_rng(seed)
    total = FILTERS * len(WIDTHS)
    share = float(np.clip(labels.mean() if len(labels) else 0.0, 0.01, 0.99))
    filters = [draw.normal(0, 0.1, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[0, 0, :] += 0.5
    aside = np.arange(len(texts)) % 5 == 4
    known = [i for i in range(len(texts)) if not aside[i]]
    table = first_table([texts[i] for i in known], labels[known], draw)
    model = ToxicityModel(table, filters, np.zeros(total), np.full(total, 0.2), float(np.log(share / (1 - share))))
    if len(labels) == 0 or labels.min() == labels.max():
        model.weights = np.zeros(total)
        return model
    parts = {"table": table, **{f"f{i}": f for i, f in enumerate(filters)}, "o": model.offsets, "w": model.weights}
    squares = {name: np.full(part.shape, 1e-2) for name, part in parts.items()}

    def step(name: str, slope: np.ndarray, at=...) -> None:
        """One adaptive gradient step on a part or some of its rows."""
        squares[name][at] += slope * slope
        parts[name][at] -= rate * slope / np.sqrt(squares[name][at])

    for _ in range(epochs):
        for i in draw.permutation(known):
            rows = padded(texts[i], max(WIDTHS))
            strongest, at = model.pooled(texts[i])
            active = np.maximum(strongest, 0)
            guess = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.bias, -30, 30)))
            error = (guess - labels[i]) * (0.5 / share if labels[i] else 0.5 / (1 - share))
            back = error * model.weights * (strongest > 0)
            step("w", error * active)
            model.bias -= rate * 0.2 * error
            step("o", back)
            for k, f in enumerate(filters):
                mine = slice(k * FILTERS, (k + 1) * FILTERS)
                windows = rows[at[mine][:, None] + np.arange(len(f))]  # (filter, word, row)
                words = table[windows].sum(axis=2)
                slope = np.einsum("fjd,f->jdf", words, back[mine])
                to_words = np.einsum("jdf,f->fjd", f, back[mine])
                step(f"f{k}", slope)
                touched, where = np.unique(windows, return_inverse=True)
                sums = np.zeros((len(touched), DIMENSIONS))
                np.add.at(sums, where.reshape(-1), np.repeat(to_words.reshape(-1, DIMENSIONS), 2, axis=0))
                step("table", np.where(touched[:, None] == PAD, 0, sums), touched)
    calibrate(model, [texts[i] for i in np.flatnonzero(aside)], languages[aside], labels[aside])
    model.table = table.astype(np.float32)
    model.filters = [f.astype(np.float32) for f in filters]
    return model


def calibrate(model: ToxicityModel, texts: list[np.ndarray], languages: np.ndarray, labels: np.ndarray, least: int = 10) -> None:
    """Set, per language, the threshold with the fewest mistakes, both labels
    weighing as they occur.  Languages with fewer than ``least`` texts of
    either label take the threshold of all texts."""
    logits = np.array([model.logit(t) for t in texts])

    def best(chosen: np.ndarray) -> float:
        order = np.argsort(logits[chosen])
        values, truth = logits[chosen][order], labels[chosen][order]
        mistakes = np.concatenate([[0], np.cumsum(truth)]) + np.concatenate([np.cumsum((1 - truth)[::-1])[::-1], [0]])
        cuts = np.concatenate([[values[0] - 1], (values[1:] + values[:-1]) / 2, [values[-1] + 1]])
        good = cuts[mistakes == mistakes.min()]
        return float(good[len(good) // 2])

    every = np.ones(len(labels), bool)
    common = best(every) if 0 < labels.sum() < len(labels) else 0.0
    model.thresholds[:] = common
    for i in range(len(LANGUAGES)):
        mine = languages == i
        if min(labels[mine].sum(), (1 - labels[mine]).sum()) >= least:
            model.thresholds[i] = best(mine)


def fit_toxicity(training: DataFrame) -> ToxicityModel:
    """Fit on ``training`` (text, label), whose size the caller bounds.  Only
    the word rows of its texts reach the driver."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_rows(data) for data in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([rows.tobytes() for rows, _ in found], pa.binary()),
                    pa.array([language for _, language in found], pa.int32()),
                    batch.column("label").cast(pa.int32()),
                ],
                names=["words", "language", "label"],
            )

    table = training.select("text", "label").mapInArrow(features, "words binary, language int, label int").toArrow()
    rows = sorted(zip(*(table.column(c).to_pylist() for c in ("words", "language", "label")), strict=True))
    order = np.random.default_rng(0).permutation(len(rows))
    rows = [rows[i] for i in order]
    return fit_network(
        [np.frombuffer(words, np.int32).reshape(-1, 2) for words, _, _ in rows],
        np.array([language for _, language, _ in rows], int),
        np.array([label for _, _, label in rows], float),
    )


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The model's score of each text, 0 to 1; null and empty texts too."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(data) for data in text_bytes(texts)], pa.float64())

    return score(text)
