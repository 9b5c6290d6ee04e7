"""Running totals kept on disk and read from a stream's saved state.

Totals over all time are never dropped, so they outgrow memory.  Streams
started inside ``disk_state`` keep them in RocksDB on the executors' disks, with
every change saved in the checkpoint.  The readers here take totals from that
checkpoint, of the latest batch or an earlier one; nothing is counted again and
the stream need not publish them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def disk_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside the block keep their state on disk.  A stream
    that is resumed keeps the kind of store that it began with."""
    before = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(PROVIDER, before)


def last_batch(spark: SparkSession, checkpoint: str) -> int:
    """The latest batch whose state is saved."""
    return spark.read.format("state-metadata").load(checkpoint).agg(F.max("maxBatchId")).first()[0]


def saved_word_totals(spark: SparkSession, checkpoint: str, batch: int | None = None) -> DataFrame:
    """(word, n) as they stood after ``batch``, by default the latest one.  The
    checkpoint holds about the last hundred batches."""
    reader = spark.read.format("statestore")
    if batch is not None:
        reader = reader.option("batchId", batch)
    return reader.load(checkpoint).select("key.word", F.col("value.count").alias("n"))


def word_growth(spark: SparkSession, checkpoint: str, since: int) -> DataFrame:
    """Every word with its total after batch ``since`` (0 if it had not
    occurred) and its latest total (word, n_before, n_now)."""
    before = saved_word_totals(spark, checkpoint, since).withColumnRenamed("n", "n_before")
    now = saved_word_totals(spark, checkpoint).withColumnRenamed("n", "n_now")
    return now.join(before, "word", "left").select("word", F.coalesce("n_before", F.lit(0)).alias("n_before"), "n_now")
