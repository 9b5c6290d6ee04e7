"""Deal rows to shards as a uniform random shuffle with exact shard sizes.

If all rows were shuffled and cut into shards, the number of rows that go from
each input part to each shard would follow a hypergeometric law.  So those
numbers are drawn first, as one small matrix of parts by shards whose column
totals are the exact shard sizes.  Each part then permutes its own rows and
deals them by its line of the matrix, the rows are exchanged, and each shard
permutes what it has received.  Every order of the rows is equally likely, and
shard sizes differ by one row at most.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.columns import even_draw, stored

# Parts that the rows are split into for the first permutation, at most, and
# the rows that a part or a stretch of a shard is meant to hold.
MOST_PARTS = 4096
ROWS_TOGETHER = 50_000


def exchange_counts(part_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that go from each part (line) to each shard (column).

    Lines are drawn one after another from what the shards still have room
    for; the shards with one row more are drawn too.
    """
    draw = np.random.default_rng(seed)
    total = sum(part_sizes)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[draw.permutation(shards)[: total % shards]] += 1
    lines = np.zeros((len(part_sizes), shards), dtype=np.int64)
    for i, size in enumerate(part_sizes):
        left, need = int(room.sum()), size
        for j in range(shards):  # one shard against all that follow it
            left -= int(room[j])
            lines[i, j] = hypergeometric(draw, int(room[j]), left, need)
            need -= lines[i, j]
        room -= lines[i]
    return lines


def hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    """Good ones among ``taken`` of ``good + bad``, for counts of any size.

    The ratio of neighbouring chances is a plain fraction, so the chances around
    the mean follow from each other.  What lies over 12 standard deviations
    away is rarer than the draw can tell.
    """
    least, most = max(0, taken - bad), min(good, taken)
    if least == most:
        return least
    every = good + bad
    mean = taken * good / every
    reach = 12 * (mean * (bad / every) * ((every - taken) / max(every - 1, 1))) ** 0.5 + 60
    low, high = max(least, int(mean - reach)), min(most, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=float)
    steps = np.log(good - k) + np.log(taken - k) - np.log(k + 1) - np.log(bad - taken + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(sums, draw.random() * sums[-1], "right"))


def deal_to_shards(rows: DataFrame, keys: list[str], shards: int, seed: int = 1) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the position
    in the shard, gapless from 0.

    ``keys`` tell rows apart; rows equal in all keys are interchangeable.
    Columns named ``shard`` or ``slot`` are replaced.  All draws depend on the
    keys and the seed, so lost tasks deal the same rows to the same places.
    With fewer rows than shards, some shards stay empty; an empty table gives
    an empty one.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    row = F.struct(*columns).alias("row")
    key = [F.col(f"row.`{c}`") for c in keys]
    total = rows.count()
    parts = int(min(MOST_PARTS, max(1, total // ROWS_TOGETHER + 1)))
    stretches = int(max(1, total // shards // ROWS_TOGETHER + 1))
    # A row's part depends on its keys, so a repeated scan finds the same parts.
    placed = rows.select(
        row, F.pmod(F.xxhash64(F.lit(seed), *[rows[k] for k in keys]), F.lit(parts)).cast("int").alias("part")
    )
    sizes = {r["part"]: r["n"] for r in placed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    numbered = sorted(sizes)
    matrix = exchange_counts([sizes[p] for p in numbered], shards, seed)
    # One line per part: where each shard's share of its permuted rows ends.
    ends = rows.sparkSession.createDataFrame(
        [(p, np.cumsum(matrix[i]).tolist()) for i, p in enumerate(numbered)], "part int, ends array<long>"
    )
    first = Window.partitionBy("part").orderBy(even_draw(seed + 1, *key), *key)
    dealt = (
        placed.withColumn("at", F.row_number().over(first))
        .join(ends, "part")
        .select("row", F.size(F.filter("ends", lambda end: end < F.col("at"))).alias("shard"))
    )
    # The second permutation goes by another draw.  A shard is cut at even
    # values of it, so that no task has to order a whole shard.
    second = dealt.withColumn("draw", even_draw(seed + 2, *key)).withColumn(
        "stretch", F.floor(F.col("draw") * stretches).cast("int")
    )
    second = stored(second, "shards")
    offsets = (
        second.groupBy("shard", "stretch")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("shard").orderBy("stretch")) - F.col("n"))
        .drop("n")
    )
    order = Window.partitionBy("shard", "stretch").orderBy("draw", *key)
    return (
        second.withColumn("at", F.row_number().over(order) - 1)
        .join(offsets, ["shard", "stretch"])
        .select("row.*", "shard", (F.col("before") + F.col("at")).alias("slot"))
    )

