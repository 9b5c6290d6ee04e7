"""Mix documents of several sources to target weights.

Each source gets a target number of words.  A document's expected number of
copies is its source's target over the source's size, scaled by the document's
own weight.  The whole part of it is certain.  The fraction is an inclusion
probability, and Pareto order sampling decides on it: every document draws a
random number, its rank is the odds of the draw divided by the odds of its
inclusion, and each source takes documents in rank order until its target is
filled.  The sample size is therefore fixed, whatever the draws are.

The words of all documents before a given rank are found from totals over
fine rank intervals, so no source is ever sorted as a whole, and what is
decided per source is one row: the rank at which it stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.columns import even_draw, free_name, stored

# Rank intervals per source.
INTERVALS = 1 << 12


def source_targets(
    sizes: DataFrame, weights: list[float], total_share: float, most_copies: float
) -> DataFrame:
    """(source, source_size, target) from (source, source_size).

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` times all words by them.  A target stops at
    ``most_copies`` times its source's size and the excess goes to the other
    sources by weight, until none is above.  That is the same as one level
    for all: a source gets its weight times the level, or its limit if that is
    less.  The table has one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    limited = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1).alias("w"),
        (F.col("source_size") * float(most_copies)).alias("limit"),
        (F.sum("source_size").over(Window.partitionBy()) * float(total_share)).alias("total"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("w"), F.asc_nulls_last("source"))
    before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("w").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = limited.withColumn("level", (F.col("total") - before) / weight_left)
    return levels.select(
        "source",
        "source_size",
        F.least("limit", F.col("w") * F.max("level").over(Window.partitionBy())).alias("target"),
    )


def mix(
    docs: DataFrame,
    size: Column,
    weights: list[float],
    total_share: float = 1.0,
    most_copies: int = 2,
    document_weight: Column | None = None,
    seed: int = 1,
    row: Column | None = None,
) -> DataFrame:
    """``docs`` with the struct column ``mixed``: ``size``, ``source_size``,
    ``target`` and ``copies``, the number of times the mix takes the document.

    ``docs`` needs ``doc_id`` and ``source``; null sources form one source.
    ``size`` is a document's words.  ``document_weight`` (above 0; null counts
    as 1) makes some documents of a source likelier than others; no document
    gets more than ``most_copies`` copies.  Rows that share a doc_id, or have
    none, draw the same number, and a source may then miss its target; ``row``
    (a long that stays the same whenever ``docs`` is read) tells them apart.
    A source without words has the target 0 and its documents get no copy.
    Each source ends within one small document of its target: after the last
    document that fits whole, the one whose size is nearest to the gap closes it.
    """
    weight = F.lit(1.0) if document_weight is None else F.coalesce(document_weight.cast("double"), F.lit(1.0))
    key = F.struct(F.col("doc_id"), (F.lit(None) if row is None else row).cast("long").alias("row"))
    name = free_name(docs, "mixed")

    def ranked(df: DataFrame) -> DataFrame:
        """Adds the certain copies and the rank, scaled into 0 to 1."""
        m = F.col(name)
        expected = F.least(m["weight"] * m["rate"], F.lit(float(most_copies)))
        chance = expected - F.floor(expected)
        draw = even_draw(seed, m["key"])
        rank = draw * (1 - chance) / (draw * (1 - chance) + (1 - draw) * chance)
        return df.withColumn(
            name,
            m.withField("certain", F.floor(expected)).withField("rank", F.when(chance > 0, rank)),
        )

    sized = docs.withColumn(name, F.struct(size.cast("long").alias("size"), weight.alias("weight"), key.alias("key")))
    # Saved, since texts are costly to measure: they are read once here and once
    # for the result.
    small = stored(sized.select("source", F.col(name)), "mix-sizes")
    totals = small.groupBy("source").agg(
        F.sum(f"{name}.size").alias("source_size"),
        F.sum(F.col(f"{name}.size") * F.col(f"{name}.weight")).alias("weighted_size"),
    )
    targets = source_targets(totals.drop("weighted_size"), weights, total_share, most_copies)
    plan = stored(
        totals.alias("a")
        .join(targets.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
        .select("a.source", "a.source_size", "target", F.coalesce(F.try_divide("target", "weighted_size"), F.lit(0.0)).alias("rate")),
        "mix-targets",
    )

    def with_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
        """Joins the one row of each document's source into the struct."""
        fields = [c for c in plan.columns if c != "source"]
        right = plan.select(F.col("source").alias(f"{name}_s"), F.struct(*fields).alias(f"{name}_p"))
        joined = df.join(right, F.col("source").eqNullSafe(F.col(f"{name}_s")), "left")
        out = F.col(name)
        for field in fields:
            out = out.withField(field, F.col(f"{name}_p")[field])
        return joined.withColumn(name, out).drop(f"{name}_s", f"{name}_p")

    drawn = stored(ranked(with_plan(small, plan)).select("source", f"{name}.*"), "mix-ranks")
    interval = F.floor(F.col("rank") * INTERVALS)
    by_source = Window.partitionBy("source")
    # What each source still wants after the certain copies, and the interval
    # in which the running total reaches it.
    steps = drawn.groupBy("source", interval.alias("step")).agg(
        F.sum(F.when(F.col("rank").isNotNull(), F.col("size")).otherwise(0)).alias("words"),
        F.sum(F.col("certain") * F.col("size")).alias("sure"),
        F.first("target").alias("target"),
    )
    running = steps.select(
        "source",
        "step",
        (F.col("target") - F.sum("sure").over(by_source)).alias("wanted"),
        (F.sum("words").over(by_source.orderBy(F.asc_nulls_first("step"))) - F.col("words")).alias("before"),
        "words",
    )
    edge = running.where(
        F.col("step").isNotNull() & (F.col("before") <= F.col("wanted")) & (F.col("before") + F.col("words") > F.col("wanted"))
    )
    # Inside that one interval rows are taken singly.
    inside = (
        drawn.select("key", "source", "size", "rank", interval.alias("step"))
        .alias("d")
        .join(
            edge.alias("e"),
            F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.step") == F.col("e.step")),
        )
        .select("d.*", "wanted", "before")
        .withColumn("total", F.col("before") + F.sum("size").over(by_source.orderBy("rank", "key")))
    )
    stops = inside.groupBy("source").agg(
        F.min(F.when(F.col("total") > F.col("wanted"), F.struct("rank", "key"))).alias("stop"),
        F.first("wanted").alias("wanted"),
        F.coalesce(F.max(F.when(F.col("total") <= F.col("wanted"), F.col("total"))), F.first("before")).alias("filled"),
    )
    stops = stored(
        stops.select("source", "stop", (F.col("wanted") - F.col("filled")).alias("gap")), "mix-stops"
    )
    left_over = (
        drawn.alias("d")
        .join(stops.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        .where((F.struct("d.rank", "d.key") >= F.col("stop")) & (F.abs(F.col("size") - F.col("gap")) < F.col("gap")))
        .groupBy("d.source")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")), F.col("rank"), F.col("key"))).alias("best"))
    )
    final = stored(
        plan.alias("p")
        .join(stops.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")), "left")
        .join(left_over.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
        .select("p.*", "stop", F.col("best.key").alias("closing")),
        "mix-plan",
    )
    out = ranked(with_plan(sized, final))
    m = F.col(name)
    extra = m["rank"].isNotNull() & (
        m["stop"].isNull() | (F.struct(m["rank"], m["key"]) < m["stop"]) | m["key"].eqNullSafe(m["closing"])
    )
    copies = F.when(m["source_size"] > 0, m["certain"] + extra.cast("long")).otherwise(0)
    return out.withColumn(
        name, F.struct(m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"), copies.cast("int").alias("copies"))
    )
