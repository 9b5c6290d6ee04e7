"""Near-duplicate texts by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: it is set where more
than half of the text's word shingles have it set.  Texts are linked when
their fingerprints differ in few bits.

To find those pairs, fingerprints are split into blocks of bits.  Two of them
that differ in ``bits`` places or fewer leave at least ``BLOCKS - bits``
blocks alike, so they meet in a join on some choice of that many blocks, and
the distance is then verified.  Fingerprints are made distinct first, so
exact copies cost one row.  Near copies can still crowd one bucket; the
members of a crowded bucket are linked through their neighbours instead: two
fingerprints at distance two or less have a common neighbour at distance one
or less, and such a neighbour has at most 65 fingerprints around it.  Both
ways are exact, and neither makes all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.llm.columns import stored, text_bytes
from logflow.operators.components import linked_groups

BLOCKS = 5
# Distinct fingerprints that a bucket may hold to be joined pair by pair.
CROWDED = 32
LANES = np.uint64(0x0101010101010101)


def shingle_hashes(data: bytes, length: int) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``length`` words, joined by spaces and
    in ASCII lower case.  A shorter text is one shingle; no words, no hash."""
    words = data.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    runs = max(1, len(words) - length + 1)
    last = ends[min(length, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:runs].tolist(), last.tolist(), strict=True)
    return np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, runs)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have set.

    Bits are counted eight at a time, one per byte of a 64-bit word, in
    stretches short enough for a byte to hold the count.
    """
    counts = np.zeros(64, np.int64)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & LANES
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255)) if len(lanes) else lanes
        counts[shift::8] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) with the 64 bits as a signed long; 0 for null
    texts and texts without words."""
    id_type = docs.select("doc_id").schema["doc_id"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(data, shingle)) for data in text_bytes(batch.column("text"))]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {id_type}, fingerprint long")


def close_pairs(marks: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) between ids of ``marks`` (distinct fingerprints ``f``,
    each with an ``id``).  They connect exactly those ids whose fingerprints
    are within ``bits`` (0 to 2) of each other, or within such steps."""
    width = -(-64 // BLOCKS)
    masks = [((1 << width) - 1) << (width * i) & (1 << 64) - 1 for i in range(BLOCKS)]
    choices = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("f").bitwiseAND(F.lit(signed(sum(chosen)))).alias("part"))
        for i, chosen in enumerate(combinations(masks, BLOCKS - bits))
    ])
    buckets = marks.select("f", "id", F.explode(choices).alias("bucket")).select("f", "id", "bucket.*")
    sizes = buckets.groupBy("choice", "part").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(buckets.join(stored(sizes, "bucket-sizes"), ["choice", "part"]), "buckets")
    small = shared.where(F.col("n") <= CROWDED).drop("n")
    pairs = (
        small.toDF("choice", "part", "f", "a")
        .join(small.toDF("choice", "part", "g", "b"), ["choice", "part"])
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= bits))
        .select("a", "b")
    )
    # Fingerprints around a common neighbour, at one flipped bit or none, are
    # within two bits.  Within one bit, one of the two is that neighbour.
    flips = F.array(*[F.lit(signed(flip)) for flip in (0, *(1 << i for i in range(64)))])
    around = (
        shared.where(F.col("n") > CROWDED)
        .select("f", "id")
        .distinct()
        .select("f", "id", F.explode(flips).alias("flip"))
        .groupBy(F.col("f").bitwiseXOR(F.col("flip")).alias("near"))
        .agg(
            F.min("id").alias("least"),
            F.max(F.when(F.col("flip") == 0, F.col("id"))).alias("itself"),
            F.collect_set("id").alias("all"),
        )
        .where(F.size("all") > 1)
    )
    hub = F.col("least" if bits == 2 else "itself")
    stars = around.where(hub.isNotNull()).select(hub.alias("a"), F.explode("all").alias("b")).where("a <> b")
    return pairs.unionByName(stars) if bits else pairs


def signed(bits: int) -> int:
    """64 bits as the signed long that Spark stores."""
    return bits - (1 << 64) if bits >> 63 else bits


def near_duplicates(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the least doc_id that can be reached over links
    between fingerprints at most ``bits`` (0 to 2) apart.  Texts without words
    share the fingerprint zero and are linked like any other.  Repeated rows
    come back repeated.  A row without an id joins the group of the rows that
    have its fingerprint and an id; if there are none, it has no group (null).
    """
    if not 0 <= bits <= 2:
        raise ValueError("bits must be 0, 1 or 2")
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(
        marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("id")), "distinct-fingerprints"
    )
    groups = linked_groups(close_pairs(distinct, bits), "a", "b")
    named = stored(
        distinct.join(groups, distinct["id"] == groups["node"], "left").select(
            "f", F.coalesce("group", "id").alias("component_id")
        ),
        "fingerprint-groups",
    )
    return marked.join(named, marked["fingerprint"] == named["f"]).select("doc_id", "fingerprint", "component_id")
