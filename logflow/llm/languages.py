"""The language of a text, from averaged embeddings of hashed letter groups.

Every run of three and of four bytes, word edges included, has a hashed
bucket, and every bucket an embedding.  A text is the mean of its embeddings;
a linear softmax over it gives the languages' probabilities.  Both are learned
together by stochastic gradient descent.  Training sees texts at random
lengths, so one word can be judged as well as a book, and it sees groups drawn
at random, as a language never met would look, for which every language shall
be equally likely.  A softness and a least probability, both set on texts kept
out of the descent, make the probabilities honest and tell which answers to
reject.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.columns import LETTERS, even_draw, text_bytes

BUCKET_BITS = 16
DIMENSIONS = 16
# Letter groups that training takes of one text, evenly spread over it.
SAMPLE = 1024
# Bytes scored at a time, which bounds the memory of one very long text.
BLOCK = 1 << 20

UNKNOWN = "und"
NO_ASCII_LETTERS = bytes(b for b in range(256) if not bytes([b]).isalpha())


def letter_groups(data: bytes) -> np.ndarray:
    """Buckets of all letter groups of a text; none if it has no word."""
    words = data.translate(LETTERS).split()
    if not words:
        return np.zeros(0, np.int64)
    letters = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    three = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    four = three[:-1] | letters[3:] << 24
    codes = np.concatenate([three, four]) * np.uint32(0x9E3779B1)
    return (codes >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def has_letter(data: bytes) -> bool:
    """Does the text hold a letter of any script?"""
    return bool(data.translate(None, NO_ASCII_LETTERS)) or any(map(str.isalpha, set(data.decode("utf-8", "replace"))))


def chances(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(-1, keepdims=True))
    return grown / grown.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    names: list[str]
    # What each bucket adds to each language: embeddings times the softmax weights.
    weights: np.ndarray
    bias: np.ndarray
    softness: float = 1.0
    least_score: float = 0.0

    def logits(self, data: bytes) -> np.ndarray:
        total, count = np.zeros(len(self.names)), 0
        low = 0
        while low < len(data):
            # Very long texts are cut at spaces, where no word is lost.
            high = data.find(b" ", low + BLOCK) if len(data) > low + BLOCK else -1
            high = len(data) if high < 0 else high
            groups = letter_groups(data[low:high])
            total += np.ones(len(groups), np.float32) @ self.weights.take(groups, 0)
            count += len(groups)
            low = high
        return total / max(count, 1) + self.bias

    def guess(self, data: bytes) -> tuple[str, float, bool]:
        """(language, probability, is the answer to be rejected)."""
        if not self.names or not has_letter(data):
            return UNKNOWN, 0.0, True
        found = chances(self.logits(data) / self.softness)
        best = int(found.argmax())
        return self.names[best], float(found[best]), bool(found[best] < self.least_score)


def random_length(draw: np.random.Generator) -> int:
    """From a short word to a paragraph, in letter groups."""
    return int(2 ** draw.uniform(2, 8.5))


def fit_languages(
    groups: list[np.ndarray], names: list[str], steps: int = 1000, batch: int = 64, rate: float = 0.5, seed: int = 5
) -> LanguageModel:
    """Fit on texts given as samples of their letter groups.

    Every tenth text is kept for calibration.  Languages count the same,
    however many texts they have.  Without texts the model knows no language.
    """
    known = sorted(set(names))
    if not known:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros(0))
    draw = np.random.default_rng(seed)
    label = np.searchsorted(known, names)
    order = draw.permutation(len(groups))
    tests, learned = order[: len(order) // 10], order[len(order) // 10 :]
    per_language = [rows for i in range(len(known)) if len(rows := learned[label[learned] == i])]
    embeddings = draw.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    softmax = np.zeros((DIMENSIONS, len(known)))
    bias = np.zeros(len(known))
    noise = batch // 8
    for step in range(steps):
        size = random_length(draw)
        rows = [draw.choice(per_language[i]) for i in draw.integers(len(per_language), size=batch)]
        seen = np.stack([draw.choice(groups[r], size) for r in rows])
        goal = np.eye(len(known))[label[rows]]
        seen[:noise] = draw.integers(1 << BUCKET_BITS, size=(noise, size))
        goal[:noise] = 1 / len(known)
        means = embeddings.take(seen, 0).mean(1)
        slope = (chances(means @ softmax + bias) - goal) / batch
        pace = rate * (1 - step / steps)
        back = slope @ softmax.T * (pace * batch / size)
        softmax -= pace * 10 * means.T @ slope
        bias -= pace * slope.sum(0)
        np.subtract.at(embeddings, seen.ravel(), np.repeat(back, size, 0))
    model = LanguageModel(known, (embeddings @ softmax).astype(np.float32), bias)
    tests = np.repeat(tests, 5)
    return calibrated(model, [draw.choice(groups[i], random_length(draw)) for i in tests], label[tests])


# The share of right answers that the least probability may reject.
REJECTED_SHARE = 0.005


def calibrated(model: LanguageModel, groups: list[np.ndarray], label: np.ndarray) -> LanguageModel:
    """Set the softness under which the true languages are likeliest, then the
    probability that nearly all right answers reach."""
    if not groups:
        return model
    logits = np.stack([model.weights[g].mean(0) + model.bias for g in groups])

    def surprise(softness: float) -> float:
        return -np.log(chances(logits / softness)[np.arange(len(label)), label] + 1e-12).mean()

    model.softness = float(min(np.geomspace(0.05, 20, 61), key=surprise))
    found = chances(logits / model.softness)
    right = found.max(1)[found.argmax(1) == label]
    model.least_score = float(np.quantile(right, REJECTED_SHARE)) if len(right) else 0.0
    return model


def language_model(docs: DataFrame, max_rows: int) -> LanguageModel:
    """Fit on the texts of ``docs`` (doc_id, text, lang) whose language is
    known, at most ``max_rows`` of them.

    Languages are served in turn, so a rare one is learned from as many texts
    as a common one while it lasts.  Rows are taken in the order of a draw by
    their id.  At most ``SAMPLE`` letter groups of each text reach the driver.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    drawn = labelled.select("doc_id", "lang", even_draw(5, F.col("doc_id")).alias("draw"))
    # Twice the rows that could be taken of a language are enough to rank.
    # The sample has room for ``max_rows`` languages at most, which bounds what is
    # sent to every task; the rest are left out before rows are dealt by language.
    rows = drawn.groupBy("lang").agg(F.count("draw").alias("rows")).orderBy(F.desc("rows"), "lang").limit(max_rows)
    likely = drawn.join(F.broadcast(rows), "lang").where(F.col("draw") * F.col("rows") < 2 * max_rows)
    in_turn = Window.partitionBy("lang").orderBy("draw", "doc_id")
    ranked = likely.select("doc_id", "lang", F.row_number().over(in_turn).alias("turn"))
    chosen = ranked.orderBy("turn", "lang").limit(max_rows).select("doc_id", "lang").distinct()

    def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data in text_bytes(batch.column("text")):
                groups = letter_groups(data)
                places = np.linspace(0, len(groups) - 1, min(SAMPLE, len(groups))).astype(int)
                found.append(groups[places].astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("lang")], names=["groups", "lang"])

    # ``max_rows`` bounds what is sent to every task.
    texts = labelled.select("doc_id", "lang", "text").join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang")
    table = texts.mapInArrow(samples, "groups binary, lang string").orderBy("lang", "groups").limit(max_rows).toArrow()
    rows = [(g, n) for g, n in zip(*(table.column(c).to_pylist() for c in ("groups", "lang")), strict=True) if g]
    return fit_languages([np.frombuffer(g, np.uint16).astype(np.int64) for g, _ in rows], [n for _, n in rows])


def language_guess(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for each text.
    Texts that are null or have no letter are ``und`` with the score 0."""

    @F.arrow_udf("lang string, score double, rejected boolean")
    def guess(texts: pa.Array) -> pa.Array:
        found = [model.guess(data) for data in text_bytes(texts)]
        columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, names=["lang", "score", "rejected"])

    return guess(text)
