"""Bounded training samples for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id written as text, modulo ``parts``: a fold number that
    depends on the id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def training_rows(
    docs: DataFrame, labels: DataFrame, label: str, held_out: Column, max_rows: int
) -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents.

    ``held_out`` is a condition on ``labels``; rows that meet it are never
    used.  Rows are taken in the order of a hash of their id, so the choice is
    even and the same in every run.  The sample of ids and labels is bounded
    by ``max_rows``, which is why it is sent to every task and the texts need
    no shuffle.
    """
    chosen = (
        labels.where(~held_out & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    return docs.select(F.col("doc_id").alias("_id"), "text").join(F.broadcast(chosen), "_id").drop("_id")
