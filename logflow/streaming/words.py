"""Streaming jobs over message records (see ``sources.messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.functions import decode_utf8, hour_floor_utc, space_tokens
from logflow.operators.words import tokens
from logflow.streaming.changelog import changelog_writer, snapshot_writer
from logflow.streaming.state import disk_state

WORD_TOTALS_SCHEMA = "word string, n long"
HOURLY_SCHEMA = "hour_start timestamp, word string, n long"


def _trigger(writer, trigger: dict):
    return writer.trigger(**trigger)


def _start_totals(records: DataFrame, writer, trigger: dict | None) -> StreamingQuery:
    """Start a stream whose totals only ever grow."""
    with disk_state(records.sparkSession):
        return _trigger(writer, trigger or {"processingTime": "5 seconds"}).start()


def message_words(records: DataFrame) -> DataFrame:
    """One ``word`` row per token of every non-null message value."""
    return records.select(F.explode(space_tokens(decode_utf8("value"))).alias("word"))


def running_word_totals(records: DataFrame) -> DataFrame:
    """Streaming (word, n): all-time token totals, every record counted."""
    return message_words(records).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def start_word_totals(
    records: DataFrame,
    checkpoint: str,
    changelog: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep running word totals, checkpointed; each trigger appends the
    changed totals to ``changelog`` (read them with
    ``changelog.read_latest_per_key``).  Default trigger: every 5 seconds."""
    writer = (
        running_word_totals(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(changelog))
    )
    return _start_totals(records, writer, trigger)


def start_word_state(records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep running word totals in the checkpoint alone, where
    ``state.saved_word_totals`` reads them.  Batches write no output."""
    writer = running_word_totals(records).writeStream.outputMode("update").option("checkpointLocation", checkpoint).format("noop")
    return _start_totals(records, writer, trigger)


def start_word_snapshot(
    records: DataFrame,
    checkpoint: str,
    published: str,
    trigger: dict | None = None,
    sample_rows: int | None = None,
) -> StreamingQuery:
    """Keep running word totals and, after every batch with data, publish
    all current totals as the new snapshot under ``published``; with
    ``sample_rows`` also print that many entries of it."""
    writer = (
        running_word_totals(records)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_writer(published, sample_rows))
    )
    return _start_totals(records, writer, trigger)


def start_console_sample(records: DataFrame, checkpoint: str, rows: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Print ``rows`` entries of the running totals after every batch."""
    writer = (
        running_word_totals(records)
        .writeStream.outputMode("complete")
        .format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
    )
    return _start_totals(records, writer, trigger)


def start_text_archive(records: DataFrame, checkpoint: str, archive: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode records to text and append them to a Parquet archive.  The
    file sink's commit log makes the archive exactly-once across restarts."""
    from logflow.sources.messages import decode_records

    writer = (
        decode_records(records)
        .writeStream.format("parquet")
        .option("path", archive)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger or {"processingTime": "5 seconds"}).start()


def message_tokens(records: DataFrame) -> DataFrame:
    """One row per token: topic, partition, offset, pos, word (key dropped)."""
    decoded = records.select("topic", "partition", "offset", decode_utf8("value").alias("value"))
    return tokens(decoded, "value", ["topic", "partition", "offset"])


def start_token_stream(records: DataFrame, checkpoint: str, path: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each record's tokens to a Parquet folder, exactly once."""
    writer = (
        message_tokens(records)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, trigger or {"processingTime": "5 seconds"}).start()


def hourly_word_counts(records: DataFrame) -> DataFrame:
    """Streaming (hour_start, word, n) by record time truncated to the UTC
    hour.  No watermark: a late record, however late, updates its hour."""
    words = records.select(
        hour_floor_utc("timestamp").alias("hour_start"),
        F.explode(space_tokens(decode_utf8("value"))).alias("word"),
    )
    return words.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("n"))


def start_hourly_counts(records: DataFrame, checkpoint: str, changelog: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (
        hourly_word_counts(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(changelog))
    )
    return _start_totals(records, writer, trigger)


def dedup_word_totals(records: DataFrame) -> DataFrame:
    """Streaming (word, n) counting each message once: records equal in
    topic, key, value and timestamp (null equal to null) are one message.

    The state store remembers every message seen, across batches and
    restarts, by its topic, time and SHA-256 digests of key and value, so
    the state per message is a few dozen bytes however long the message.
    """
    digested = records.withColumn("_key_sha", F.sha2(F.col("key"), 256)).withColumn(
        "_value_sha", F.sha2(F.col("value"), 256)
    )
    unique = digested.dropDuplicates(["topic", "timestamp", "_key_sha", "_value_sha"])
    return running_word_totals(unique)


def start_dedup_word_totals(records: DataFrame, checkpoint: str, changelog: str, trigger: dict | None = None) -> StreamingQuery:
    writer = (
        dedup_word_totals(records)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(changelog))
    )
    return _start_totals(records, writer, trigger)
