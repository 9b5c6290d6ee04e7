"""Exact search for the vectors with the highest inner product, on bit slices.

Components are whole numbers.  A block of vectors is stored as bitmaps, one
for every component and bit, with one bit per vector.  For a query, the
components times the query's weights are added up for all vectors of the block
at once, by adders made of bitmap operations.  The best rows are then read off
the sum's bitmaps from the most significant one down, and only among the rows
that are equal to the last bit does the id decide.

Queries and vectors are dealt to cells of bounded size, so that every query
meets every vector once; each cell passes on its best rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Vectors and queries that meet in one cell, about.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 4096


def whole_components(vector: Column, scale: float) -> Column:
    """floor(``scale`` * x) of every component, or null for a vector that is
    null or has a null, infinite or undefined component."""
    values = vector.cast("array<double>")
    usable = F.forall(
        values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return F.when(usable, F.transform(values, lambda x: F.floor(x * scale)))


class BitSlices:
    """A block of vectors as bitmaps; row i is bit i % 64 of word i // 64."""

    def __init__(self, vectors: np.ndarray):
        self.rows = len(vectors)
        self.low = int(vectors.min(initial=0))
        self.bits = max(1, int(vectors.max(initial=0) - self.low).bit_length())
        words = -(-self.rows // 64)
        shifted = (vectors - self.low).astype(np.uint64).T  # none is negative
        self.slices = np.zeros((shifted.shape[0], self.bits, words), np.uint64)
        for bit in range(self.bits):
            flags = np.zeros((shifted.shape[0], words * 64), np.uint8)
            flags[:, : self.rows] = (shifted >> np.uint64(bit)) & np.uint64(1)
            self.slices[:, bit] = np.packbits(flags, axis=1, bitorder="little").view(np.uint64)
        self.all = np.packbits(np.arange(words * 64) < self.rows, bitorder="little").view(np.uint64)

    def weighted_sum(self, weights: np.ndarray) -> list[np.ndarray]:
        """Bitmaps, least significant first, of each row's inner product with
        ``weights`` plus a number that is the same for all rows.

        A negative weight is its absolute value times the inverted bits.  The
        numbers to add are kept per power of two of the weights; three of them
        become a sum and a carry by one full adder on all their bits at once.
        """
        sizes = np.abs(weights)
        total: list[np.ndarray] = []
        carried: list[np.ndarray] = []
        power = 0
        while (sizes >> power).any() or carried:
            chosen = np.flatnonzero((sizes >> power) & 1)
            waiting = [self.slices[d] if weights[d] > 0 else ~self.slices[d] for d in chosen] + carried
            carried = []
            while len(waiting) > 2:
                a, b, c = same_height(waiting.pop(), waiting.pop(), waiting.pop())
                half = a ^ b
                waiting.insert(0, half ^ c)
                carried.append((a & b) | (half & c))
            if waiting:
                # The last two leave their lowest bit here; the rest moves on.
                last = waiting[0] if len(waiting) == 1 else ripple_add(*same_height(*waiting))
                total.append(last[0])
                if len(last) > 1:
                    carried.append(last[1:])
            else:
                total.append(np.zeros_like(self.all))
            power += 1
        return total

    def best(self, weights: np.ndarray, count: int, without: int = -1) -> np.ndarray:
        """Rows with the ``count`` highest inner products, ties to the first
        rows, in no order.  Row ``without`` takes no part."""
        open_rows = self.all.copy()
        if without >= 0:
            open_rows[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        taken = np.zeros_like(open_rows)
        if np.bitwise_count(open_rows).sum() > count:
            for bitmap in reversed(self.weighted_sum(weights)):
                with_bit = taken | (open_rows & bitmap)
                found = int(np.bitwise_count(with_bit).sum())
                if found > count:
                    open_rows &= bitmap
                else:
                    taken = with_bit
                    open_rows &= ~bitmap
                if found == count:
                    return rows_of(taken)
        sure = rows_of(taken)
        return np.concatenate([sure, rows_of(open_rows)[: count - len(sure)]])


def same_height(*numbers: np.ndarray) -> list[np.ndarray]:
    """Bitmap stacks with zeros added above the shorter ones."""
    height = max(len(n) for n in numbers)
    return [
        n if len(n) == height else np.concatenate([n, np.zeros((height - len(n), n.shape[1]), np.uint64)])
        for n in numbers
    ]


def ripple_add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of two bitmap stacks of one height, one bit higher."""
    out = np.zeros((len(a) + 1, a.shape[1]), np.uint64)
    carry = out[0].copy()
    for i in range(len(a)):
        half = a[i] ^ b[i]
        out[i] = half ^ carry
        carry = (a[i] & b[i]) | (half & carry)
    out[-1] = carry
    return out


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def stacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as one array; missing components at the end count as 0."""
    out = np.zeros((len(column), width), np.int64)
    for i, value in enumerate(column):
        row = value.values.to_numpy(zero_copy_only=False)
        out[i, : len(row)] = row
    return out


def top_matches(vectors: DataFrame, is_query: Column, count: int = 5, scale: float = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``count`` best other
    vectors by the inner product of whole components, ties to the least id.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on it.  Vectors that are null or have null or non-finite components take
    no part on either side, and neither do null ids.  A shorter vector counts
    as if it ended in zeros.  Rows that share an id stay separate: each is a
    candidate for the others, and each query among them has a list of its own.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        whole_components(F.col("embedding"), scale).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query"),
    ).where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull())
    rows, queries = usable.agg(F.count(F.lit(1)), F.count_if("query")).first()
    row_blocks, query_blocks = -(-rows // BLOCK_ROWS) or 1, -(-queries // BLOCK_QUERIES) or 1

    def block(seed: int, blocks: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    as_rows = usable.select("vec_id", "vector", F.lit(False).alias("query"), block(1, row_blocks).alias("r"), every(query_blocks).alias("q"))
    as_queries = usable.where("query").select("vec_id", "vector", "query", every(row_blocks).alias("r"), block(2, query_blocks).alias("q"))

    def search(cell: pa.Table) -> pa.Table:
        width = max((len(v) for v in cell.column("vector")), default=0)
        values = stacked(cell.column("vector"), width)
        ids, asks = cell.column("vec_id").to_numpy(), cell.column("query").to_numpy()
        # Rows with one id are ordered by a code of their vector, the same in every cell.
        codes = values @ np.random.default_rng(5).integers(-(1 << 63), 1 << 63, width, np.int64)
        order = np.lexsort((codes, ids))
        values, ids, asks, codes = values[order], ids[order], asks[order], codes[order]
        mine, known, known_codes = values[~asks], ids[~asks], codes[~asks]
        turns = np.arange(asks.sum()) - np.searchsorted(ids[asks], ids[asks])
        found = []
        if len(mine):
            slices = BitSlices(mine)
            for query, code, turn, weights in zip(ids[asks], codes[asks], turns, values[asks], strict=True):
                first, end = np.searchsorted(known, query), np.searchsorted(known, query, "right")
                own = first + np.flatnonzero(known_codes[first:end] == code)
                best = slices.best(weights, count, int(own[0]) if len(own) else -1)
                found.append((np.full(len(best), query), np.full(len(best), turn), known[best], mine[best] @ weights))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("query_id", "turn", "vec_id", "score"), columns, strict=True)))

    found = (
        as_rows.unionByName(as_queries)
        .groupBy("r", "q")
        .applyInArrow(search, "query_id long, turn long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "turn").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= count)
        .select("query_id", "rank", "vec_id", "score")
    )
