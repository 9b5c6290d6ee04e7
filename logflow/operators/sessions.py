"""Sessionisation of per-user event times without one task per user.

A plain ``lag`` over ``Window.partitionBy(user)`` sends all events of a user
to a single task, which breaks when one user holds a large share of the log.
Here events are first summed up by user and time bucket.  A bucket is no longer
than the gap that ends a session, so its events always share one, and only the
buckets of a user are put in order: their number follows the time that the log
spans, not its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.operators.keyed import evaluate_once


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def sessions(
    events: DataFrame,
    gap_seconds: int = 1800,
    user: str = "user_name",
    time: str = "event_time",
    event_id: str = "id",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """One row per session: ``user``, session_start, session_end, n_events.

    Events are (user, time, id) rows; repeats count once, and rows without a
    user or time are left out.  A new session starts at an event more than
    ``gap_seconds`` after the user's previous event; a gap of exactly
    ``gap_seconds`` continues the session and equal times share one.
    ``n_events`` counts distinct ids in the session.  Buckets are at most
    ``bucket_seconds`` long.
    """
    gap_us = gap_seconds * 1_000_000
    bucket_us = max(1, min(gap_us, bucket_seconds * 1_000_000))
    us = F.timestamp_diff("MICROSECOND", _epoch(), F.col(time))
    # An id may come back later.  Each of its buckets notes the one before, so
    # that the id counts once in a session that holds both.
    ids = (
        evaluate_once(events, [user, time, event_id])
        .where(F.col(user).isNotNull() & F.col(time).isNotNull())
        .withColumn("_bucket", us - F.pmod(us, F.lit(bucket_us)))
        .groupBy(user, event_id, "_bucket")
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
        .withColumn("_seen", F.lag("_bucket").over(Window.partitionBy(user, event_id).orderBy("_bucket")))
    )
    buckets = ids.groupBy(user, "_bucket", "_seen").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"), F.count(event_id).alias("_n")
    )
    in_order = Window.partitionBy(user).orderBy("_first")
    last_before = F.max("_last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    goes_on = F.timestamp_diff("MICROSECOND", last_before, F.col("_first")) <= gap_us
    # A session is named by its first bucket; the user's first one goes on from nothing.
    starts = buckets.withColumn("_start", F.when(goes_on, None).otherwise(F.col("_bucket")))
    named = starts.withColumn("_session", F.max("_start").over(in_order))
    is_new = F.col("_seen").isNull() | (F.col("_seen") < F.col("_session"))
    return named.groupBy(user, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum(F.when(is_new, F.col("_n")).otherwise(0)).alias("n_events"),
    ).drop("_session")


def with_neighbour(
    rows: DataFrame, user: str, time: str, value: str, name: str, following: bool = False, bucket_seconds: int = 3600
) -> DataFrame:
    """``rows`` with the column ``name``: ``value`` of the user's row just
    before, or with ``following`` just after; null where there is none.

    Times must be distinct within a user, and values not null.  Rows are ordered
    within (user, bucket) only, and the first row of a bucket takes its neighbour
    from a summary of the user's buckets.
    """
    seconds = F.timestamp_diff("SECOND", _epoch(), F.col(time))
    bucketed = rows.withColumn("_b", F.floor(seconds / bucket_seconds))
    nearest = F.min_by(value, time) if following else F.max_by(value, time)

    def order(column: str) -> Column:
        return F.col(column).desc() if following else F.col(column).asc()

    edges = (
        bucketed.groupBy(user, "_b")
        .agg(nearest.alias("_edge"))
        .withColumn("_edge", F.lag("_edge").over(Window.partitionBy(user).orderBy(order("_b"))))
    )
    beside = F.lag(value).over(Window.partitionBy(user, "_b").orderBy(order(time)))
    return bucketed.join(edges, [user, "_b"]).withColumn(name, F.coalesce(beside, "_edge")).drop("_b", "_edge")
