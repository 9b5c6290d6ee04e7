"""Remove passages that occur more than once in a corpus, to the byte.

A passage repeats when a string of LENGTH bytes starts at two places.  All such
strings are compared without ever sorting the corpus as a whole:

1. Each string is assigned to its anchor, the run of ANCHOR bytes in it with
   the least hash.  Neighbouring strings mostly share one, so a text falls
   into overlapping fragments, each with one anchor.  Equal strings have equal
   anchors, hence fragments need to be compared only within an anchor.
2. Fragments that are equal as a whole repeat as a whole.  That settles exact
   copies and the inside of shared passages from hashes alone.
3. Different fragments with one anchor, as at the edges of a shared passage,
   are compared by a suffix array of their bytes.  Where the suffix order has
   a smaller position before or after it within a run of equal strings, the
   string has an earlier match (its longest previous factor is long enough).

Periodic stretches, such as long runs of spaces, repeat within a fragment's reach.
There a string equals the one a period before it, so only those of the first period
take part in the steps above.

Either later copies go and the first one stays, or all of them go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.columns import mixed, stored, text_bytes

LENGTH = 200
ANCHOR = 32  # a power of two
PIECE_BITS = 18  # long texts are read in pieces of that many positions
SORTED_TOGETHER = 500  # fragments; their suffix order fits the processor's cache
BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 64, 256, np.uint64)
FACTOR = 0x9E3779B97F4A7C15


def stretches(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(chosen, prepend=False, append=False))
    return edges[::2], edges[1::2] - edges[::2]


def periodic_strings(codes: np.ndarray, periods: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every string of LENGTH bytes whether it equals the one a period
    before it, and whether it equals the one a period after it."""
    strings = len(codes) - LENGTH + 1
    like_before, like_after = np.zeros((2, strings), bool)
    for period in periods[periods < strings]:
        starts, sizes = stretches(codes[period:] == codes[:-period])
        for start, size in zip(starts[sizes >= LENGTH], sizes[sizes >= LENGTH], strict=True):
            equal = slice(start, start + size - LENGTH + 1)
            like_after[equal] = True
            like_before[equal.start + period : equal.stop + period] = True
    return like_before, like_after


def fragments(data: bytes, keep_first: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(start, number of strings, anchor hash, settled) of each fragment, piece
    by piece.  Settled ones are periodic, and all of their strings go.  Texts
    shorter than LENGTH have no fragment."""
    strings = len(data) - LENGTH + 1
    step = (1 << PIECE_BITS) - LENGTH
    codes = np.frombuffer(data, np.uint8)
    for first in range(0, strings, step):
        count = min(step, strings - first)
        rolling = BYTE_CODES[codes[first : first + count + LENGTH - 1]]
        width = 1
        while width < ANCHOR:
            rolling = rolling[:-width] * np.uint64(pow(FACTOR, width, 1 << 64)) + rolling[width:]
            width *= 2
        hashes = mixed(rolling)
        # The hash's high bits with the position below them: the least value in
        # reach of a string names its first least anchor.
        low = np.uint64((1 << PIECE_BITS) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        reach, width = LENGTH - ANCHOR + 1, 1
        while 2 * width <= reach:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < reach:
            least = np.minimum(least[: width - reach], least[reach - width :])
        place, moved = (least & low).astype(np.int64), least[1:] != least[:-1]
        # An anchor that gives way to an equal one hints at a period.
        again = moved & ((least[1:] ^ least[:-1]) <= low)
        if not again.any():
            starts = np.flatnonzero(np.concatenate([[True], moved]))
            yield starts + first, np.diff(np.append(starts, count)), hashes[place[starts]], np.zeros(len(starts), bool)
            continue
        like_before, like_after = periodic_strings(codes[first : first + count + LENGTH - 1], np.unique(np.diff(place)[again]))
        breaks = moved | (like_before[1:] != like_before[:-1])
        starts = np.flatnonzero(np.concatenate([[True], breaks]))
        sizes = np.diff(np.append(starts, count))
        open_ones = ~like_before[starts]
        starts, sizes = starts[open_ones], sizes[open_ones]
        gone, lengths = stretches(like_before if keep_first else like_before | like_after)
        yield (
            np.concatenate([starts, gone]) + first,
            np.concatenate([sizes, lengths]),
            np.concatenate([hashes[place[starts]], np.zeros(len(gone), np.uint64)]),
            np.arange(len(starts) + len(gone)) >= len(starts),
        )


def fragment_table(docs: DataFrame, keep_first: bool) -> DataFrame:
    """(doc_id, start, strings, anchor, digest, copies) of all fragments.

    Among equal fragments of one batch only the first goes on to be compared,
    with the number of them in ``copies``.  The others and settled ones have 0
    there and get an anchor of their own, so a passage that very many texts
    share does not crowd one place.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, parts, digests = [], [], []
            for row, data in enumerate(text_bytes(batch.column("text"))):
                for starts, sizes, anchors, settled in fragments(data, keep_first):
                    at.append(np.full(len(starts), row))
                    parts.append((starts, sizes, anchors, settled))
                    ends = (starts + sizes + LENGTH - 1).tolist()
                    digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends, strict=True)]
            if not at:
                continue
            rows = np.concatenate(at)
            starts, sizes, anchors, settled = (np.concatenate(p) for p in zip(*parts, strict=True))
            digest = np.array(digests, np.uint64)
            ids = batch.column("doc_id").take(pa.array(rows))
            # Earlier documents come first, so the one that goes on is the
            # first of the batch.
            by_id = np.lexsort((starts, pa.compute.rank(ids, "ascending", tiebreaker="dense").to_numpy()))
            by_id = by_id[~settled[by_id]]
            _, first, counts = np.unique(digest[by_id], return_index=True, return_counts=True)
            copies = np.zeros(len(rows), np.int32)
            copies[by_id[first]] = counts
            spread = mixed(np.arange(len(rows), dtype=np.uint64) + digest)
            yield pa.RecordBatch.from_arrays(
                [
                    ids, pa.array(starts), pa.array(sizes.astype(np.int32)),
                    pa.array(np.where(copies > 0, anchors, spread).view(np.int64)), pa.array(digest.view(np.int64)), pa.array(copies),
                ],
                names=["doc_id", "start", "strings", "anchor", "digest", "copies"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {id_type}, start long, strings int, anchor long, digest long, copies int"
    )


def string_ranks(text: np.ndarray, length: int) -> np.ndarray:
    """Suffix order cut off at ``length`` bytes: equal ranks for equal strings
    of that length, greater ranks for greater strings.  ``text`` ends in at
    least ``length`` zeros.  Ranks of longer strings are made from pairs of
    ranks of shorter ones, beginning with eight bytes, which are one number."""
    words, width = text.astype(np.uint64), 1
    while width < 8:
        words, width = words[:-width] << np.uint64(8 * width) | words[width:], 2 * width
    ranks = np.unique(words, return_inverse=True)[1]
    while width < length:
        shift = min(width, length - width)
        pairs = ranks[:-shift] * (int(ranks.max()) + 1) + ranks[shift:]
        ranks, width = np.unique(pairs, return_inverse=True)[1], width + shift
    return ranks


def earlier_match(order: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether each position of ``order`` (positions in suffix order, with the
    run of equal strings that each belongs to) has a smaller one in its run,
    before or after it in the order."""
    size = int(order.max(initial=0)) + 1
    forward = np.minimum.accumulate(order - runs * size) < order - runs * size
    back, back_runs = order[::-1], (runs.max(initial=0) - runs)[::-1]
    backward = np.minimum.accumulate(back - back_runs * size) < back - back_runs * size
    return forward | backward[::-1]


def repeated_strings(pieces: list[bytes], groups: np.ndarray, keep_first: bool) -> list[np.ndarray]:
    """For each fragment the positions whose string of LENGTH bytes occurs in
    another fragment of its group; with ``keep_first``, in an earlier one."""
    sizes = np.array([len(p) for p in pieces])
    begins = np.cumsum(sizes) - sizes
    text = np.frombuffer(b"".join(pieces) + bytes(LENGTH), np.uint8)
    ranks = string_ranks(text, LENGTH)
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    places = begins[owner] + inside
    by_suffix = np.lexsort((places, ranks[places], groups[owner]))
    found, group = ranks[places][by_suffix], groups[owner][by_suffix]
    runs = np.cumsum(np.concatenate([[0], (found[1:] != found[:-1]) | (group[1:] != group[:-1])]))
    order = places[by_suffix]
    hit = earlier_match(order, runs)
    if not keep_first:  # a match at a later position counts as well
        hit |= earlier_match(len(text) - order, runs)
    marked = np.zeros(len(owner), bool)
    marked[by_suffix] = hit
    return np.split(inside[marked], np.cumsum(np.bincount(owner[marked], minlength=len(pieces)))[:-1])


def whole_anchors(table: pa.Table) -> Iterator[pa.Table]:
    """``table``, sorted by anchor, in parts of about SORTED_TOGETHER rows that
    begin where an anchor begins."""
    anchors = table.column("anchor").to_numpy()
    begins = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    cuts = begins[np.unique(begins // SORTED_TOGETHER, return_index=True)[1]].tolist()
    for begin, end in zip(cuts, [*cuts[1:], len(anchors)], strict=True):
        yield table.slice(begin, end - begin)


def compare(contested: DataFrame, keep_first: bool) -> DataFrame:
    """(doc_id, start, end) of the repeated bytes of fragments (doc_id, start,
    anchor, bytes) that share an anchor.

    Rows arrive sorted by anchor.  All fragments of an anchor are compared
    together, also where they fill several batches.
    """
    id_type = contested.schema["doc_id"].dataType.simpleString()

    def spans(table: pa.Table) -> pa.RecordBatch:
        anchors = table.column("anchor").to_numpy()
        groups = np.cumsum(np.concatenate([[0], anchors[1:] != anchors[:-1]]))
        hits = repeated_strings(table.column("bytes").to_pylist(), groups, keep_first)
        starts = table.column("start").to_numpy()
        rows, begins, ends = [], [], []
        for i in np.flatnonzero([len(h) for h in hits]):
            breaks = np.flatnonzero(np.diff(hits[i]) > 1)
            begins.append(starts[i] + hits[i][np.concatenate([[0], breaks + 1])])
            ends.append(starts[i] + hits[i][np.append(breaks, -1)] + LENGTH)
            rows.append(np.full(len(begins[-1]), i))
        joined = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, begins, ends)]
        ids = table.column("doc_id").combine_chunks().take(pa.array(joined[0]))
        return pa.RecordBatch.from_arrays([ids, pa.array(joined[1]), pa.array(joined[2])], names=["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            anchors = batch.column("anchor").to_numpy()
            if not len(anchors):
                continue
            cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
            if cut or (waiting and waiting[-1].column("anchor")[-1].as_py() != anchors[0]):
                yield from map(spans, whole_anchors(pa.Table.from_batches([*waiting, batch.slice(0, cut)])))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from map(spans, whole_anchors(pa.Table.from_batches(waiting)))

    return (
        contested.repartition("anchor")
        .sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(run, f"doc_id {id_type}, start long, end long")
    )


def repeated_passages(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """(doc_id, n_bytes, removed, kept_sha256) for every document.

    ``removed`` lists the stretches of the text's UTF-8 bytes that are covered
    by repeated strings of LENGTH bytes, as structs (start, end) without
    overlaps; ``kept_sha256`` is the digest of the rest.  ``keep_first`` spares
    the first occurrence, in the order of doc_id and position.  Otherwise all
    copies go.  Matches may overlap and may lie in one document, never across
    two.  Null texts are empty.  ``doc_id`` tells documents apart; a row that
    occurs twice is a copy of itself.
    """
    docs = docs.select("doc_id", "text")
    same = Window.partitionBy("anchor", "digest")
    anchor = Window.partitionBy("anchor")
    compared = (
        fragment_table(docs, keep_first)
        .repartition("anchor")
        .withColumn("copy", F.row_number().over(same.orderBy("doc_id", "start")))
        .withColumn("total", F.sum("copies").over(same))
        .withColumn("contested", F.min("digest").over(anchor) < F.max("digest").over(anchor))
    )
    whole = (F.col("copies") == 0) | (F.col("copy") > 1 if keep_first else F.col("total") > 1)
    marks = stored(
        compared.select(
            "doc_id", "start", "strings", whole.alias("whole"),
            F.when(F.col("contested") & (F.col("copy") == 1), F.col("anchor")).alias("anchor"),
        ).where("whole or anchor is not null"),
        "repeat-marks",
    ).withColumnRenamed("doc_id", "id")
    same_text = F.col("doc_id").eqNullSafe(F.col("id"))
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # Both joins take the same columns of all texts, so that Spark shuffles the
    # texts once for the two of them.
    partial = compare(
        docs.join(marks.where("anchor is not null").drop("whole"), same_text).select(
            "doc_id", "start", "anchor",
            F.substring(data, (F.col("start") + 1).cast("int"), F.col("strings") + LENGTH - 1).alias("bytes"),
        ),
        keep_first,
    )
    full = marks.where("whole").select("id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("end"))
    spans = full.union(partial).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))
    return cut_out(
        docs.join(spans, same_text, "left").select(
            "doc_id",
            F.octet_length(data).cast("long").alias("n_bytes"),
            F.when(F.col("spans").isNull(), F.sha2(data, 256)).alias("kept_sha256"),
            F.when(F.col("spans").isNotNull(), data).alias("data"),
            "spans",
        )
    )


def cut_out(rows: DataFrame) -> DataFrame:
    """Merges each row's spans and digests the bytes outside them."""
    id_type = rows.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, digests = [], batch.column("kept_sha256").to_pylist()
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                joined: list[dict] = []
                if digests[i] is None:
                    for s in spans:
                        if joined and s["start"] <= joined[-1]["end"]:
                            joined[-1]["end"] = max(joined[-1]["end"], s["end"])
                        else:
                            joined.append(s)
                    data, digest, at = batch.column("data")[i].as_py(), hashlib.sha256(), 0
                    for s in joined:
                        digest.update(data[at : s["start"]])
                        at = s["end"]
                    digest.update(data[at:])
                    digests[i] = digest.hexdigest()
                merged.append(joined)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(merged, span), pa.array(digests, pa.string())],
                names=["doc_id", "n_bytes", "removed", "kept_sha256"],
            )

    return rows.mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept_sha256 string"
    )
