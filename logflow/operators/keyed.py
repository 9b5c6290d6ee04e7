"""Keyed operations: lookups, joins, per-key sums and lists, global sorts and
ranked top-k.

Joins are left to Spark's planner, which sends a side to every task when its
measured size is small, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.plans.common import work_root

def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Column | str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large table to a lookup table."""
    return facts.join(lookup, on, how)


def join_chain(tables: list[DataFrame], key: str, null_safe: bool = False) -> DataFrame:
    """Inner-join several tables on one key column, left to right.

    Duplicate keys multiply and unmatched keys drop.  Null keys never match
    unless ``null_safe``.
    """
    out = tables[0]
    for t in tables[1:]:
        if null_safe:
            out = out.join(t, out[key].eqNullSafe(t[key])).drop(t[key])
        else:
            out = out.join(t, key, "inner")
    return out


def sum_by_key(df: DataFrame, key: str | list[str], value: str, alias: str = "total") -> DataFrame:
    """Sum of ``value`` per key (64-bit for integer inputs); nulls are ignored
    and an all-null group sums to null."""
    return df.groupBy(key).agg(F.sum(value).alias(alias))


def sorted_list_by_key(df: DataFrame, key: str | list[str], value: str, alias: str) -> DataFrame:
    """Every value of each key in one ascending list, repeats and nulls kept
    (nulls first).

    Values are first counted per (key, value), combined inside each task, so
    the shuffle carries one entry per distinct value of a key rather than
    one per row; the repeats are expanded only in the final list.  The list
    itself is one row, so it must fit in a task's memory.
    """
    keys = [key] if isinstance(key, str) else list(key)
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    entries = F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("_c").alias("c"))))
    return counted.groupBy(*keys).agg(
        F.flatten(F.transform(entries, lambda e: F.array_repeat(e["v"], e["c"].cast("int")))).alias(alias)
    )


def ranked_top(df: DataFrame, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by one
    merge of at most ``n`` rows per partition, never a global sort; numbering
    then runs over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def sorted_with_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Sort globally and number rows 1, 2, ... in that order.

    The rows are range-partitioned and each partition is sorted and numbered
    on its own.  That result is saved, so the partition sizes counted from it
    belong to exactly these rows; a row's position is its number in the
    partition plus the rows of the partitions before.
    """
    work_root(df.sparkSession)
    # monotonically_increasing_id is (partition index << 33) + row index.
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
        .withColumn("_part", F.shiftright("_id", 33))
    )
    # One row per partition, whatever the size of the table.
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_offset", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
        .select("_part", "_offset")
    )
    local = F.col("_id") - F.shiftleft("_part", 33)
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + local + 1)
        .drop("_part", "_offset", "_id")
    )


def evaluate_once(df: DataFrame, cols: list[Column | str]) -> DataFrame:
    """Only ``cols``, each computed once per row before any later filter.

    Catalyst pushes a filter below the projection that derives a column and
    substitutes the column's whole expression into it, once per reference;
    generated filter code does not share those copies.  Passing the columns
    through a one-row ``inline`` stops that push, so a filter on an
    expensive derived column (a parsed time, say) reads the computed value.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))
