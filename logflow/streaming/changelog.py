"""Idempotent per-batch outputs for ``foreachBatch`` sinks.

A micro-batch that is replayed after a failure has the same id and the same
rows, so writing it to its own folder ``batch_id=<id>`` with overwrite gives
exactly-once output.  A small commit log lists the batches whose output is
complete; readers only look at committed batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.plans.common import remove_own


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def commit(spark: SparkSession, root: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "batch_id long").coalesce(1).write.mode("append").json(
        f"{root}/_commits"
    )


def committed(spark: SparkSession, root: str) -> list[int]:
    """Ids of committed batches, ascending (at most one row per batch)."""
    try:
        rows = spark.read.schema("batch_id long").json(f"{root}/_commits").distinct().collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise
    return sorted(r["batch_id"] for r in rows)


def changelog_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows to the
    changelog under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            batch_path(root, batch_id)
        )
        commit(batch.sparkSession, root, batch_id)

    return write


def _latest_base(spark: SparkSession, root: str) -> int | None:
    try:
        rows = spark.read.schema("upto long").json(f"{root}/_bases").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return max((r["upto"] for r in rows), default=None)


def read_latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The newest row of every key over the compacted base and all later
    committed batches.

    The batch id is the newest-wins order; ``max_by`` is combined partially
    inside tasks, so no key gathers its history in one place.
    """
    upto = _latest_base(spark, root)
    ids = [i for i in committed(spark, root) if upto is None or i > upto]
    paths = [batch_path(root, i) for i in ids] + ([f"{root}/base/upto={upto}"] if upto is not None else [])
    if not paths:
        return spark.createDataFrame([], schema)
    log = spark.read.schema(f"{schema}, _batch long").parquet(*paths)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = F.max_by(F.struct(*values), F.col("_batch")).alias("_v")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: list[str], schema: str) -> int | None:
    """Fold every committed batch into a base holding one row per key, so
    reads combine the base with newer batches only.  Returns the last batch
    id folded in.  Safe to run while the stream keeps appending."""
    ids = committed(spark, root)
    if not ids:
        return None
    upto = ids[-1]
    base = _latest_base(spark, root)
    if base is not None and base >= upto:
        return base
    paths = [batch_path(root, i) for i in ids if base is None or i > base]
    if base is not None:
        paths.append(f"{root}/base/upto={base}")
    log = spark.read.schema(f"{schema}, _batch long").parquet(*paths)
    values = [c for c in log.columns if c not in keys and c != "_batch"]
    latest = F.max_by(F.struct(*values, "_batch"), F.col("_batch")).alias("_v")
    folded = log.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in values], F.col("_v._batch").alias("_batch")
    )
    folded.write.mode("overwrite").parquet(f"{root}/base/upto={upto}")
    spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").json(f"{root}/_bases")
    return upto


def snapshot_writer(root: str, sample_rows: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function publishing each batch's full result as
    the new snapshot (optionally printing ``sample_rows`` of it first).

    The snapshot before it, written by the same run, is deleted once the new
    one is committed, so ``root`` reads as one plain table."""
    earlier: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if sample_rows:
            batch.show(sample_rows, truncate=False)
        batch.write.mode("overwrite").parquet(batch_path(root, batch_id))
        commit(batch.sparkSession, root, batch_id)
        while earlier:
            if (old := earlier.pop()) != batch_id:
                remove_own(batch.sparkSession, batch_path(root, old))
        earlier.append(batch_id)

    return write


def read_snapshot(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The most recently published snapshot."""
    ids = committed(spark, root)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(root, ids[-1]))
