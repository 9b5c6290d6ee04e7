"""Cell-table writer with put semantics.

Each ``put`` adds one segment folder to the table.  A cell is identified by
(row_key, family, qualifier, ts); when two segments hold the same cell, the
newer segment wins, as a second put of the same cell overwrites the first.
So rewriting the same cells never duplicates them.  ``read_cells`` resolves
the segments with one grouped aggregation.

``compact`` folds all segments into one base without outdated versions, sorted
by row key.  From then on reads combine the base with newer segments only, and a
read of some row keys skips the rest of the base by the key ranges that its
files note.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logflow.sinks.marks import add_marks, read_marks
from logflow.sources.widecolumn import CELL_SCHEMA

CELL_KEY = ["row_key", "family", "qualifier", "ts"]


def put(cells: DataFrame, table: str, segment: int | None = None) -> str:
    """Write ``cells`` (row_key, family, qualifier, value[, ts]) as a new
    segment; a missing ``ts`` is the write time in epoch milliseconds."""
    segment = segment if segment is not None else time.time_ns()
    if "ts" not in cells.columns:
        cells = cells.withColumn("ts", F.lit(segment // 1_000_000).cast("long"))
    path = f"{table}/segment={segment}"
    cells.select("row_key", "family", "qualifier", "ts", "value").write.mode("errorifexists").parquet(path)
    return path


def _folded(spark: SparkSession, table: str) -> tuple[str | None, list[int]]:
    """The newest base and the segments that it holds."""
    marks = [m.split("/") for m in read_marks(spark, f"{table}/_folded")]
    newest = max((base for base, _ in marks), default=None)
    return newest, [int(segment) for base, segment in marks if base == newest]


def _live(spark: SparkSession, table: str) -> DataFrame:
    """All live cells with the segment that each comes from."""
    schema = f"{CELL_SCHEMA}, segment long"
    base, held = _folded(spark, table)
    rows = spark.read.schema(schema).parquet(table)
    if base is not None:
        # The segment is a folder name, so the files of held segments are not opened.
        rows = rows.where(~F.col("segment").isin(held)).unionByName(spark.read.schema(schema).parquet(f"{table}/_bases/{base}"))
    newest = F.max_by(F.col("value"), F.col("segment")).alias("value")
    return rows.groupBy(*CELL_KEY).agg(newest, F.max("segment").alias("segment"))


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """All live cells of the table: one row per cell, newest segment wins.
    Filters on the row key reach the files."""
    return _live(spark, table).drop("segment")


def read_key_range(spark: SparkSession, table: str, low: bytes, high: bytes) -> DataFrame:
    """Live cells of the row keys from ``low`` up to but without ``high``."""
    return read_cells(spark, table).where((F.col("row_key") >= F.lit(low)) & (F.col("row_key") < F.lit(high)))


def compact(spark: SparkSession, table: str, versions: int = 2) -> None:
    """Keep the ``versions`` newest versions of each cell, and fold all segments
    into one base sorted by row key.

    Readers go over to the new base in one step, once it is complete; a
    compaction that stops before changes nothing.  Cells put in meanwhile stay
    in their own segments.  Folders of segments and bases that are no longer
    read are left to the table's owner to delete.
    """
    _, held = _folded(spark, table)
    segments = spark.read.schema("segment long").parquet(table).distinct().collect()
    folding = sorted({*held, *(r["segment"] for r in segments)})
    if folding == sorted(held):
        return
    by_age = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.desc("ts"))
    kept = _live(spark, table).withColumn("_age", F.row_number().over(by_age)).where(F.col("_age") <= versions).drop("_age")
    base = str(time.time_ns())
    kept.repartitionByRange(*CELL_KEY).sortWithinPartitions(*CELL_KEY).write.parquet(f"{table}/_bases/{base}")
    add_marks(spark, f"{table}/_folded", [f"{base}/{segment}" for segment in folding])


def stable_row_key(c: Column) -> Column:
    """A deterministic 32-byte row key for a nullable text value: SHA-256 of
    a null-safe encoding, so reruns write the same keys."""
    encoded = F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit("value:"), c))
    return F.unhex(F.sha2(encoded, 256))
