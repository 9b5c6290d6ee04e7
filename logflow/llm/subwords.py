"""Encode texts as SentencePiece ids, and decode them.

A text is cut into the pieces of a vocabulary so that the sum of their log
probabilities is as high as possible.  Characters without a piece are spelled
as bytes, so decoding returns the exact text; nothing is normalised.  No piece
reaches over the end of a word, and scores are rounded so that the SentencePiece
library adds them up exactly, so a word has the same ids wherever it stands.

A giant text would keep one task busy, so it is split into chunks that are
solved side by side.  Chunks begin where words do; only a word longer than a
chunk is cut itself, at fixed distances from its start.  There a piece may
reach over a chunk's end, so a chunk's result is a matrix: for every number of
characters that a piece of the chunk before may take from its start, and every
number that its own last piece may take from the next one, the best sum in
between.  Such matrices are combined by (max, +) products, which are
associative, so a parallel scan finds the best state at every boundary; each
chunk is then traced back on its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from logflow.llm.columns import free_name, stored

CHUNK = 1 << 16  # code points of a chunk; longer texts are split
WORD = re.compile(r" *[^ ]+| +")
# Scores are multiples of 1 / GRAIN, and the library is given stretches of so
# many characters (or single longer words).  With at most 30 a character, their
# sums stay exact in its 24 bits.
GRAIN, STRETCH = 1 << 10, 512
TOGETHER = 64  # texts whose ids a task holds before it hands them on
NEVER = -np.inf


@dataclass
class Vocabulary:
    """Pieces with a space for the word mark, their ids and log probabilities.
    ``pieces`` also has every beginning of a piece, which scores NEVER unless
    it is a piece itself, so that a search knows when to stop."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]  # empty if the vocabulary has no bytes
    unknown: int
    unknown_score: float
    reach: int  # characters of the longest piece
    model: bytes  # the same as a unigram model for the library

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("library", "scores")}

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def scores(self) -> np.ndarray:
        """What each id adds to a sum.  A character spelled as bytes counts with
        its first one."""
        found = dict(self.pieces.values()) | {self.unknown: self.unknown_score}
        found |= {i: self.unknown_score if b & 0xC0 != 0x80 else 0.0 for b, i in enumerate(self.byte_ids)}
        return np.array([found.get(i, 0.0) for i in range(max(found) + 1)])

    def has(self, char: str) -> bool:
        return self.pieces.get(char, (0, NEVER))[1] > NEVER

    def spelled(self, char: str) -> tuple[int, ...]:
        """Ids for a character that no piece covers."""
        if not self.byte_ids:
            return (self.unknown,)
        return tuple(self.byte_ids[b] for b in char.encode())

    def best(self, text: str) -> tuple[int, ...]:
        """The best cut of a word or of a part of one."""
        get, size, reach = self.pieces.get, len(text), self.reach
        sums, begins, ids = [0.0] + [NEVER] * size, [0] * (size + 1), [0] * (size + 1)
        for i in range(size):
            here = sums[i]
            for j in range(i + 1, min(size, i + reach) + 1):
                found = get(text[i:j])
                if found is None:
                    break
                total = here + found[1]
                if total > sums[j]:
                    sums[j], begins[j], ids[j] = total, i, found[0]
            if sums[i + 1] < here + self.unknown_score and not self.has(text[i]):
                sums[i + 1], begins[i + 1], ids[i + 1] = here + self.unknown_score, i, -1
        at, parts = size, []
        while at:
            if ids[at] < 0:
                parts.extend(reversed(self.spelled(text[at - 1])))
            else:
                parts.append(ids[at])
            at = begins[at]
        return tuple(reversed(parts))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, which starts as if a space stood before it; none for
        an empty one."""
        return self.cut(" " + text if text else "")

    def cut(self, text: str) -> np.ndarray:
        """Ids of a stretch that starts and ends between two pieces.

        The library puts a space before what it is given and takes the word
        mark itself for one, so parts of words, words with that mark and a
        single space are solved here."""
        if not text:
            return np.zeros(0, np.int32)
        starts = word_starts(text, STRETCH, whole=True)
        parts = [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)], strict=True)]
        if text[0] != " " or "▁" in text or parts[-1] == " ":
            parts = [w for part in parts for w in (WORD.findall(part) if part[0] != " " or "▁" in part else [part])]
            own = {i for i, part in enumerate(parts) if part[0] != " " or "▁" in part or part == " "}
        else:
            own = set()
        found = iter(self.library.encode([p[1:] for i, p in enumerate(parts) if i not in own], num_threads=1))
        ids = [self.best(part) if i in own else next(found) for i, part in enumerate(parts)]
        return np.concatenate([np.array(part, np.int32) for part in ids])


def word_starts(text: str, most: int, whole: bool = False) -> list[int]:
    """Where to cut a text into parts of at most ``most`` characters that begin
    where words do.  A longer word is a part of its own if ``whole``, else it is
    cut after every ``most`` characters."""
    starts, at = [0], 0
    while len(text) - at > most:
        # A word starts at the first space after another character.
        space = text.rfind(" ", at + 1, at + most + 1)
        while space > at and text[space - 1] == " ":
            space -= 1
        at = space if space > at else WORD.match(text, at).end() if whole else at + most
        if at < len(text):
            starts.append(at)
    return starts


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model.

    The scores of a unigram model are log probabilities.  Those of a merge
    model are whole numbers that only give an order, from which probabilities
    follow by Zipf's law.  All are rounded to a thousandth.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [
        i for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    scores = np.array([model.get_score(i) for i in ids])
    if (scores == np.round(scores)).all():
        scores = -np.log(np.arange(len(ids)) + 2.0) - np.log(np.log(len(ids) + 2.0))
    scores = np.round(scores * GRAIN) / GRAIN
    pieces = {model.id_to_piece(i).replace("▁", " "): (i, float(s)) for i, s in zip(ids, scores, strict=True)}
    if any(" " in p.lstrip(" ") for p in pieces):
        raise ValueError("a piece of this vocabulary reaches over the end of a word")
    unigram = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
    unigram.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    unigram.normalizer_spec.precompiled_charsmap = b""
    unigram.normalizer_spec.add_dummy_prefix = True
    unigram.normalizer_spec.remove_extra_whitespaces = False
    for i, score in zip(ids, scores, strict=True):
        unigram.pieces[i].score = score
    beginnings = {p[:n]: (-1, NEVER) for p in pieces for n in range(1, len(p))}
    return Vocabulary(
        beginnings | pieces,
        [i for i in range(model.get_piece_size()) if model.is_byte(i)],
        model.unk_id(),
        float(scores.min()) - 10,
        max(map(len, pieces)),
        unigram.SerializeToString(),
    )


def chunk_paths(vocabulary: Vocabulary, text: str, size: int) -> np.ndarray:
    """The matrix of a chunk: entry (s, t) is the best sum of pieces that start
    in the chunk and cover it from its character s to t characters past its
    end.  ``text`` is the chunk's ``size`` characters and up to ``reach`` - 1
    that follow."""
    reach = vocabulary.reach
    sums: dict[int, np.ndarray] = {}

    def offer(at: int, values: np.ndarray) -> None:
        sums[at] = np.maximum(sums[at], values) if at in sums else values

    for s in range(reach):
        offer(s, np.where(np.arange(reach) == s, 0.0, NEVER))
    # Past the first ``reach`` characters, whole words are added as they are.
    for word in WORD.finditer(text):
        begin, end = word.span()
        if begin >= reach and end <= size:
            offer(end, sums.pop(begin) + vocabulary.scores[vocabulary.cut(word[0])].sum())
            continue
        for i in range(begin, min(end, size)):
            if i not in sums:
                continue
            here = sums.pop(i) if i >= reach else sums[i]
            for j in range(i + 1, min(end, i + reach) + 1):
                found = vocabulary.pieces.get(text[i:j])
                if found:
                    offer(j, here + found[1])
            if not vocabulary.has(text[i]):
                offer(i + 1, here + vocabulary.unknown_score)
    return np.stack([sums.get(size + t, np.full(reach, NEVER)) for t in range(reach)], axis=1)


def boundary_states(matrices: np.ndarray) -> np.ndarray:
    """For each chunk, how many characters the piece before takes from it on
    the best path; one more entry for the end of the text.

    ``matrices`` is (chunk, s, t).  The products of all first chunks come from
    a scan that doubles its reach, and the path is read off them backwards.
    """
    products, step = matrices.copy(), 1
    while step < len(products):
        later = products[step:].copy()
        products[step:] = np.max(products[:-step, :, :, None] + later[:, None, :, :], axis=2)
        step *= 2
    states = np.zeros(len(matrices) + 1, np.int64)
    for k in range(len(matrices) - 1, 0, -1):
        states[k] = np.argmax(products[k - 1, 0] + matrices[k, :, states[k + 1]])
    return states


def id_lists(found: Iterator[np.ndarray], total: int) -> Iterator[pa.Array]:
    """``total`` id arrays as Arrow lists, a few at a time."""
    for begin in range(0, total, TOGETHER):
        part = list(islice(found, min(TOGETHER, total - begin)))
        ends = np.cumsum([0, *map(len, part)], dtype=np.int32)
        yield pa.ListArray.from_arrays(ends, np.concatenate(part))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with the column ``pieces``, the ids of each text.

    A word gets the same ids in texts of any length.  Null and empty texts have
    none.  Repeated rows stay.  A column named ``pieces`` is replaced.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() == "pieces"])
    reach, text = vocabulary.reach, F.coalesce("text", F.lit(""))
    # Spark sends the vocabulary to each executor once.
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from id_lists((shared.value.encode(t.as_py()) for t in texts), len(texts))

    short = F.length(text) < CHUNK
    encoded = docs.where(short).withColumn("pieces", whole(text))

    # Each giant text is encoded once, however often it occurs.
    key = free_name(docs, "_key")
    giant = docs.where(~short).withColumn(key, F.sha2("text", 256))
    texts = giant.select(F.col(key).alias("key"), F.concat(F.lit(" "), "text").alias("text")).dropDuplicates(["key"])
    most = CHUNK

    @F.arrow_udf("array<int>")
    def starts(texts: pa.Array) -> pa.Array:
        return pa.array([word_starts(t.as_py(), most) for t in texts], pa.list_(pa.int32()))

    following = F.get("starts", F.col("chunk") + 1)
    chunks = stored(
        texts.select("key", "text", starts("text").alias("starts"))
        .select("key", "text", "starts", F.posexplode("starts").alias("chunk", "start"))
        .withColumn("size", F.coalesce(following, F.length("text")) - F.col("start"))
        .select("key", "chunk", "size", F.substring("text", F.col("start") + 1, F.col("size") + reach - 1).alias("text")),
        "text-chunks",
    )

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("text"), batch.column("size"), strict=True)
            found = [chunk_paths(shared.value, text.as_py(), size.as_py()).tobytes() for text, size in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("chunk"), pa.array(found, pa.binary())], names=["key", "chunk", "paths"]
            )

    def scan(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("chunk")
        matrices = np.stack([np.frombuffer(m).reshape(reach, reach) for m in chunks.column("paths").to_pylist()])
        states = boundary_states(matrices)
        return pa.table({
            "key": chunks.column("key"), "chunk": chunks.column("chunk"), "enter": states[:-1], "leave": states[1:],
        })

    states = (
        chunks.mapInArrow(paths, "key string, chunk int, paths binary")
        .groupBy("key")
        .applyInArrow(scan, "key string, chunk int, enter long, leave long")
    )

    @F.arrow_udf("array<int>")
    def traced(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, begins, ends in batches:
            cuts = zip(texts, begins, ends, strict=True)
            yield from id_lists((shared.value.cut(t.as_py()[a.as_py() : b.as_py()]) for t, a, b in cuts), len(texts))

    parts = chunks.join(states, ["key", "chunk"]).select(
        "key", "chunk", traced("text", "enter", F.col("size") + F.col("leave")).alias("ids")
    )
    joined = parts.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("ids"))
    joined = joined.select(F.col("key").alias(key), F.flatten("ids.ids").alias("pieces"))
    return encoded.unionByName(giant.join(joined, key).drop(key))


def decoder(model_file: str):
    """A column function that turns ids back into text."""
    vocabulary = load_vocabulary(model_file)
    spelled = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    data = spelled | {i: piece.encode() for piece, (i, _) in vocabulary.pieces.items()}

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([b"".join(map(data.__getitem__, row.as_py()))[1:].decode(errors="replace") for row in ids], pa.string())

    return decode
