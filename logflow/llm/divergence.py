"""How the word use of a corpus's sources differs within each language.

Every (language, source) group, and every language as a whole, gives each term
a share.  Groups are compared with one another over all terms, and the terms
that set a group apart most from its language are listed.

A term's distance grows with its count in the group and falls with its count
in the language, and equal distances are ranked by name.  A term is dominated
by those that are at least as frequent in the group, at most as frequent in
the language, and earlier by name; with ``top`` of them it can't be among the
first ``top``.  Each partition keeps only the other terms (its skyband), the
skybands are merged, and what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.columns import LETTERS, stored, text_bytes

# Bytes of a text that are split into terms at a time, and counts that a task
# holds before it hands them on.
BLOCK, HELD = 1 << 20, 1 << 19
# Counts compared in one task, sources that it compares with all others, and
# shares that it holds at a time.
SLICE, SOURCES, CELLS = 1 << 18, 256, 1 << 20
# Parts that each group's skybands are merged in.
MERGES = 16


def share(count, total, divide: Callable):
    """1 + 10^9 * count / total, rounded down, for columns or arrays.  Long
    division in three steps is exact for totals up to 9 * 10^15."""
    quotient, rest = 1, count
    for unit in (10**6, 10**3, 1):
        rest = rest * 1000
        quotient = quotient + divide(rest, total) * unit
        rest = rest % total
    return quotient


def whole(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every term, and documents with it, per language and
    source; a term may come in several rows."""
    held: dict[tuple, tuple[Counter, Counter]] = {}

    def rows() -> pa.RecordBatch:
        columns: list[list] = [[], [], [], [], []]
        for (lang, source), (counts, documents) in held.items():
            found = [[lang] * len(counts), [source] * len(counts), counts, counts.values(), map(documents.get, counts)]
            for column, values in zip(columns, found, strict=True):
                column.extend(values)
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["lang", "source", "term", "n", "documents"]
        )

    size = 0
    for batch in batches:
        groups = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        for group, data in zip(groups, text_bytes(batch.column("text")), strict=True):
            counts, documents = held.setdefault(group, (Counter(), Counter()))
            size -= len(counts)
            terms, seen, low = data.translate(LETTERS), set(), 0
            while low < len(terms):
                high = terms.find(b" ", low + BLOCK) if len(terms) > low + BLOCK else -1
                high = len(terms) if high < 0 else high
                found = terms[low:high].split()
                counts.update(found)
                seen.update(found)
                low = high
            documents.update(seen)
            size += len(counts)
            if size > HELD:
                yield rows()
                held, size = {}, 0
    yield rows()


def skyband(top: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Drops the terms that ``top`` others of their group dominate.  Rows come
    ordered by lang, source and term, so only earlier ones can dominate."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, n, total = None, np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            keys = [batch.column("lang"), batch.column("source")]
            changes = [pc.not_equal(k.slice(1), k.slice(0, len(k) - 1)).to_numpy(zero_copy_only=False) for k in keys]
            starts = [0, *(np.flatnonzero(changes[0] | changes[1]) + 1), len(batch)] if len(batch) else [0]
            counts, totals = batch.column("n").to_numpy(), batch.column("total").to_numpy()
            keep = np.zeros(len(batch), bool)
            for start, end in zip(starts, starts[1:]):
                if group != (group := tuple(k[start].as_py() for k in keys)):
                    n, total = n[:0], total[:0]
                for low in range(start, end, 512):
                    part = slice(low, min(low + 512, end))
                    a, b = counts[part, None], totals[part, None]
                    beaten = ((n >= a) & (total <= b)).sum(1)
                    # Pairs inside the part: the lower triangle holds the earlier ones.
                    beaten += np.tril((a.T >= a) & (b.T <= b), -1).sum(1)
                    keep[part] = beaten < top
                    n = np.append(n, counts[part][keep[part]])
                    total = np.append(total, totals[part][keep[part]])
            yield batch.filter(pa.array(keep))

    return kept


def compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """The summed distances of the sources marked ``own`` from all others, over
    one slice of a language's terms."""
    names, own = sources["source"].combine_chunks(), np.flatnonzero(sources["own"].to_numpy())
    sums = np.zeros((len(own), len(names)), np.int64)
    if len(terms):
        lists = terms["sources"].combine_chunks()
        entries, ends = lists.flatten(), np.cumsum(pc.list_value_length(lists).to_numpy())
        column = pc.index_in(entries.field("source"), names).to_numpy()
        counts = entries.field("n").to_numpy()
        totals = (sources["size"].to_numpy() + sources["terms"].to_numpy())[None, :]
        step = max(1, CELLS // len(names))
        for low in range(0, len(terms), step):
            high = min(low + step, len(terms))
            first, last = ends[low - 1] if low else 0, ends[high - 1]
            grown = np.ones((high - low, len(names)), np.int64)
            grown[np.searchsorted(ends, np.arange(first, last), "right") - low, column[first:last]] += counts[first:last]
            shares = share(grown, totals, np.floor_divide)
            for i, source in enumerate(own):
                gap = shares[:, source, None] - shares
                sums[i] += (gap * gap // shares).sum(0)
    pairs = np.stack(np.nonzero(own[:, None] != np.arange(len(names))))
    return pa.table(
        {
            "lang": sources["lang"].combine_chunks().take(pa.array(pairs[1])),
            "source": names.take(pa.array(own[pairs[0]])),
            "item": names.take(pa.array(pairs[1])),
            "value": sums[pairs[0], pairs[1]],
        }
    )


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """How each source's word use differs (lang, source, part, item, value,
    rank), for every language and source in ``docs`` (text, lang, source).

    Terms are runs of ASCII letters and characters beyond ASCII, in lower case
    as far as they are ASCII.  Those in at least ``least_documents`` documents
    of a language count.  With one added to every count, a term's share p is
    1 + 10^9 * count / total, rounded down, and the distance between shares p
    and q is (p - q)^2 / q, rounded down.

    Part ``pair`` gives the summed distance of a source from each other source
    of the language.  Part ``term`` gives the ``top`` terms that are more
    frequent in the source than in its language, by distance.  Ranks start
    at 1; equal values are ordered by item.  Nulls count as empty texts and
    names; a source without terms takes part with zero counts.
    """
    docs = docs.select(*[F.coalesce(docs[c], F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counted = docs.mapInArrow(count_terms, "lang string, source string, term binary, n long, documents long")
    per_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    # A term's list has one entry for each source of the language.
    terms = stored(
        per_source.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources"))
        .where(F.col("documents") >= least_documents),
        "divergence-terms",
    )
    entries = terms.select("lang", "term", "total", F.inline("sources"))
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("size"))
    langs = terms.groupBy("lang").agg(
        F.count("term").alias("terms"), F.sum("total").alias("lang_size"), F.sum(F.size("sources")).alias("entries")
    )
    groups = docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    in_lang = Window.partitionBy("lang")
    groups = stored(
        groups.na.fill(0).select(
            "*",
            whole(F.col("entries"), F.lit(SLICE)).alias("last_slice"),
            whole(F.row_number().over(in_lang.orderBy("source")) - 1, F.lit(SOURCES)).alias("own_block"),
            whole(F.count("source").over(in_lang) - 1, F.lit(SOURCES)).alias("last_block"),
        ),
        "divergence-groups",
    )

    blocks = F.explode(F.sequence(F.lit(0).cast("long"), "last_block")).alias("block")
    cut = groups.select("lang", "last_slice", "last_block").distinct()
    sliced = terms.join(cut, "lang").select(
        "lang", "sources", F.pmod(F.xxhash64("term"), F.col("last_slice") + 1).alias("slice"), blocks
    )
    compared = (
        groups.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), "last_slice")))
        .select("lang", "slice", "source", "size", "terms", "own_block", blocks)
        .withColumn("own", F.col("own_block") == F.col("block"))
    )
    keys = ["lang", "slice", "block"]
    pairs = (
        sliced.groupBy(*keys)
        .cogroup(compared.groupBy(*keys))
        .applyInArrow(compare_sources, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("part", F.lit("pair"))
    )

    order = ["lang", "source", "term"]
    columns = "lang string, term binary, total long, source string, n long"
    band = entries.sortWithinPartitions(*order).mapInArrow(skyband(top), columns)
    merged = band.repartition("lang", "source", F.crc32("term") % MERGES).sortWithinPartitions(*order)
    p = share(F.col("n") + 1, F.col("size") + F.col("terms"), whole)
    q = share(F.col("total") + 1, F.col("lang_size") + F.col("terms"), whole)
    apart = (
        merged.mapInArrow(skyband(top), columns)
        .join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").cast("string").alias("item"), p.alias("p"), q.alias("q"))
        .where("p > q")
        .selectExpr("lang", "source", "'term' AS part", "item", "(p - q) * (p - q) div q AS value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", rank).select(*columns)
        .unionByName(apart.withColumn("rank", rank).where(F.col("rank") <= top).select(*columns))
    )
