"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut twice at random, and its prefix and suffix are put before its
middle, each part behind a marker.  All texts of a batch lie in one run of
bytes, and every part of a text moves by one distance.  The changes of that
distance are noted where parts begin, so their running sum tells each byte
where to go.  ``restored_text`` finds the markers and fetches every byte back
by the same kind of sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.columns import free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER_SIZE = 3

# Bytes moved at a time, which bounds the memory that their positions take.
BLOCK = 1 << 20


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts in a row, where each begins, and the end)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def unflat(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The texts that ``flat`` gave these bytes and bounds for."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers).cast(pa.string())


def moves(begins: np.ndarray, targets: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``size`` bytes goes, block by block, if the part that
    begins at ``begins[i]`` (ascending, from 0) moves to ``targets[i]``."""
    changes = np.diff(targets - begins, prepend=0)
    shift = 0
    for low in range(0, size, BLOCK):
        high = min(low + BLOCK, size)
        first, last = np.searchsorted(begins, [low, high])
        steps = np.zeros(high - low, np.int64)
        np.add.at(steps, begins[first:last] - low, changes[first:last])
        steps[0] += shift
        shifts = np.cumsum(steps)
        shift = shifts[-1]
        yield slice(low, high), shifts + np.arange(low, high)


def char_places(data: np.ndarray, chars: np.ndarray) -> np.ndarray:
    """Where the characters with the numbers ``chars`` (ascending) begin."""
    places = np.full(len(chars), len(data))
    seen = 0
    for low in range(0, len(data), BLOCK):
        starts = np.flatnonzero((data[low : low + BLOCK] & 0xC0) != 0x80)
        first, last = np.searchsorted(chars, [seen, seen + len(starts)])
        places[first:last] = low + starts[chars[first:last] - seen]
        seen += len(starts)
    return places


def layout(forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(is the text rearranged, does its suffix come first)."""
    kinds = [pc.equal(forms, form).to_numpy(zero_copy_only=False) for form in ("plain", "spm")]
    return ~kinds[0].astype(bool), kinds[1].astype(bool)


def rearrange(texts: pa.Array, forms: pa.Array, chars: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Each text, ``chars`` characters long and cut after the ``first`` and the
    ``second`` one, in its form."""
    data, bounds = flat(texts)
    changed, suffix_first = layout(forms)
    lengths = chars.to_numpy().astype(np.int64)
    before = np.cumsum(lengths) - lengths
    cuts = np.stack([before + pc.fill_null(c, 0).to_numpy() for c in (first, second)], 1)
    places = char_places(data, cuts.ravel()).reshape(-1, 2)
    begins = np.column_stack([bounds[:-1], np.clip(places, bounds[:-1, None], bounds[1:, None])])
    prefix, middle, suffix = np.diff(np.column_stack([begins, bounds[1:]]), axis=1).T
    ends = np.concatenate([[0], np.cumsum(np.diff(bounds) + 3 * MARKER_SIZE * changed)])
    # The three markers of a text, in the order of the output.
    marks = ends[:-1, None] + np.column_stack([0 * prefix, np.where(suffix_first, suffix, prefix), prefix + suffix])
    marks += np.arange(3) * MARKER_SIZE
    after = marks + MARKER_SIZE
    targets = np.column_stack(
        [np.where(suffix_first, after[:, 1], after[:, 0]), after[:, 2], np.where(suffix_first, after[:, 0], after[:, 1])]
    )
    # A plain text is all suffix and stays in one piece.
    targets[~changed] = ends[:-1][~changed, None]
    out = np.empty(ends[-1], np.uint8)
    for block, to in moves(begins.ravel(), targets.ravel(), len(data)):
        out[to] = data[block]
    for order, rows in ((PREFIX + SUFFIX + MIDDLE, ~suffix_first), (SUFFIX + PREFIX + MIDDLE, suffix_first)):
        at = marks[changed & rows][:, :, None] + np.arange(MARKER_SIZE)
        out[at.reshape(len(at), -1)] = np.frombuffer(order.encode(), np.uint8)
    return unflat(out, ends)


def marker_places(data: np.ndarray) -> np.ndarray:
    """Where markers begin."""
    opening, closing = b"<>"
    names = np.frombuffer((PREFIX + SUFFIX + MIDDLE).encode(), np.uint8)[1::MARKER_SIZE]
    found = [np.zeros(0, np.int64)]
    for low in range(0, len(data) - 2, BLOCK):
        part = data[low : low + BLOCK + 2]
        found.append(low + np.flatnonzero((part[:-2] == opening) & np.isin(part[1:-1], names) & (part[2:] == closing)))
    return np.concatenate(found)


def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that ``rearrange`` was given."""
    data, bounds = flat(outputs)
    changed, suffix_first = layout(forms)
    marks = marker_places(data)
    marks = marks[changed[np.searchsorted(bounds, marks, "right") - 1]].reshape(-1, 3)
    begins = np.repeat(bounds[:-1, None], 3, 1)
    begins[changed] = marks + MARKER_SIZE
    ends = np.column_stack([bounds[:-1], bounds[:-1], bounds[1:]])
    ends[changed] = np.column_stack([marks[:, 1:], bounds[1:][changed]])
    # From the order of the output to prefix, middle and suffix.
    order = np.where(suffix_first[:, None], [1, 2, 0], [0, 2, 1])
    order[~changed] = [0, 1, 2]
    sources = np.take_along_axis(begins, order, 1).ravel()
    sizes = np.take_along_axis(ends - begins, order, 1)
    targets = np.cumsum(sizes) - sizes.ravel()
    out = np.empty(sizes.sum(), np.uint8)
    for block, origin in moves(targets, sources, len(out)):
        out[block] = data[origin]
    return unflat(out, np.concatenate([[0], np.cumsum(sizes.sum(1))]))


def restored_text(output: Column, form: Column) -> Column:
    """The original text, exactly, from a rearranged one and its form."""
    return F.arrow_udf(restore, "string")(output, form)


def fill_in_middle(
    docs: DataFrame, text: str = "text", seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20
) -> DataFrame:
    """``docs`` with the struct column ``infilling``.

    Fields: ``chars`` (characters of the text), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``.  The form ``psm`` puts the
    prefix first and ``spm`` the suffix; the middle is last in both.  Texts
    stay ``plain`` if they are empty or null, if they hold a marker already, or
    by chance, ``plain_percent`` of them.  Cuts and forms depend on the seed
    and ``doc_id`` alone: rows that share an id draw the same numbers, and a
    null id draws as an empty one.  A column named ``infilling`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "infilling"]
    whole = F.coalesce(docs[text], F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    drawn, cut = free_name(docs, "_drawn"), free_name(docs, "_cut")

    def draw(i: int) -> Column:
        return F.conv(F.substring(F.col(drawn)["digest"], 8 * i + 1, 8), 16, 10).cast("long")

    chars = F.col(drawn)["chars"]
    marked = F.greatest(*[F.contains(F.col(drawn)["text"], F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = (
        F.when((chars == 0) | marked | (draw(2) % 100 >= 100 - plain_percent), "plain")
        .when(draw(3) % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cuts = [draw(i) % (chars + 1) for i in (0, 1)]
    planned = docs.select(
        *columns,
        F.struct(whole.alias("text"), F.length(whole).cast("long").alias("chars"), digest.alias("digest")).alias(drawn),
    ).withColumn(cut, F.struct(form.alias("form"), F.least(*cuts).alias("first"), F.greatest(*cuts).alias("second")))
    first, second = (F.when(F.col(cut)["form"] != "plain", F.col(cut)[c]) for c in ("first", "second"))
    output = F.arrow_udf(rearrange, "string")(F.col(drawn)["text"], F.col(cut)["form"], chars, first, second)
    return planned.select(
        *columns,
        F.struct(
            chars.alias("chars"), F.col(cut)["form"].alias("form"), first.alias("prefix_chars"),
            (second - first).alias("middle_chars"), output.alias("output"),
        ).alias("infilling"),
    )
