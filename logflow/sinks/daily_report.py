"""A published daily login report that follows the log.

Log files arrive in batches, one for each date in their names.  ``refresh``
parses the batches that are new into a stored table, partitioned by day and
batch, and renews the report for the days on their lines.  Only these days of
the table are read, and only these days of the report are written, so a
refresh costs as much as the days it touches, however long the log is.

Every step replaces whole partitions, and a batch is noted as applied last.  A
refresh that stops midway is thus simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logflow.sinks.marks import add_marks, read_marks
from logflow.sources.loginlog import file_day, parse_login_lines

EVENT_SCHEMA = "id string, user_name string, day date, batch date"
REPORT_SCHEMA = "n_events long, n_users long, last_batch date, n_refreshes long, day date"


def day_rows(events: DataFrame) -> DataFrame:
    """One report row for each day of ``events``.

    Distinct ids and names are counted exactly and in two steps, so a user
    with a large share of the lines is spread over tasks."""
    return events.groupBy("day").agg(
        F.count_distinct("id").alias("n_events"),
        F.count_distinct("user_name").alias("n_users"),
        F.max("batch").alias("last_batch"),
        F.count_distinct("batch").alias("n_refreshes"),
    )


def events_of_days(spark: SparkSession, folder: str, days: list) -> DataFrame:
    """The stored lines of some days; the other days' files are not opened."""
    return spark.read.schema(EVENT_SCHEMA).parquet(f"{folder}/events").where(F.col("day").isin(days))


def refresh(spark: SparkSession, lines: DataFrame, folder: str) -> list:
    """Bring the report under ``folder`` up to date with the log ``lines``
    (file_name, value), and return the days that were renewed.

    Every call may pass the whole log: batches applied before are left out by
    their date.  All files of a date belong to one batch, so they are passed
    when the date is complete.  Files without a date and lines without a day
    are ignored.
    """
    applied = read_marks(spark, f"{folder}/batches")
    batch = file_day("file_name")
    is_new = ~batch.isin([dt.date.fromisoformat(name) for name in applied]) if applied else batch.isNotNull()
    parsed = parse_login_lines(lines.select("file_name", "value").where(is_new), keep_short=True)
    events = parsed.select("id", "user_name", "day", batch.alias("batch"))

    def spread(rows: DataFrame, *partitions: str) -> DataFrame:
        return rows.hint("rebalance", *partitions)

    def replace(rows: DataFrame, name: str, *partitions: str) -> None:
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partitions).parquet(f"{folder}/{name}")

    # The write itself notes which batches and days it has met, so the log is read
    # once.  Lines without a day count for their batch and are dropped after that;
    # dropped before the shuffle, they could leave nothing to note them.
    met = Observation()
    noted = spread(events, "day", "batch").observe(
        met, F.collect_set("batch").alias("batches"), F.collect_set("day").alias("days")
    )
    replace(noted.where(F.col("day").isNotNull()), "events", "day", "batch")
    batches, touched = sorted(met.get["batches"]), sorted(met.get["days"])
    if touched:
        replace(spread(day_rows(events_of_days(spark, folder, touched)), "day"), "report", "day")
    if batches:
        add_marks(spark, f"{folder}/batches", [b.isoformat() for b in batches])
    return touched


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """The published report, one row for each day."""
    report = spark.read.schema(REPORT_SCHEMA).parquet(f"{folder}/report")
    return report.select("day", "n_events", "n_users", "last_batch", "n_refreshes")
