"""Jobs over text lines and chat messages (tables ``note_lines``,
``word_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions import decode_utf8, space_tokens
from logflow.operators import words
from logflow.plans.common import read_table, run_dir
from logflow.sinks.text import write_lines
from logflow.sources.messages import record_stream
from logflow.sources.text import read_lines
from logflow.streaming import words as stream_words
from logflow.streaming.changelog import read_latest_per_key, read_snapshot

# DuckDB: tokens of note_lines.value, split at single spaces (see
# functions.space_tokens).
NOTE_TOKENS_SQL = r"""
WITH toks AS (
  SELECT file_name, value,
    CASE WHEN value = '' THEN ['']
         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM note_lines
), words AS (
  SELECT file_name, unnest(t) AS word, generate_subscripts(t, 1) AS pos FROM toks
)
"""


def _notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "note_lines")


def file_word_count_of(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of a folder of text files."""
    return words.word_counts(read_lines(spark, folder))


def file_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts over all note lines, repeated lines included."""
    return words.word_counts(_notes(spark, tables_dir))


FILE_WORD_COUNT_SQL = NOTE_TOKENS_SQL + "SELECT word, count(*) AS n FROM words GROUP BY word"


def note_line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence with its line's file and position."""
    return words.tokens(_notes(spark, tables_dir), "value", ["file_name"]).select("file_name", "pos", "word")


NOTE_LINE_TOKENS_SQL = NOTE_TOKENS_SQL + "SELECT file_name, CAST(pos AS INT) AS pos, word FROM words"


def top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty most frequent tokens of the note lines, ranked."""
    return words.top_words(words.word_counts(_notes(spark, tables_dir)), n)


TOP_WORDS_SQL = NOTE_TOKENS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INT) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM words GROUP BY word) ORDER BY rank LIMIT 20
"""


def word_count_pair_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts written as a folder of ``(word,n)`` lines, read back."""
    out = f"{run_dir(spark, 'word_count_pair_text')}/pairs"
    write_lines(words.pair_lines(words.word_counts(_notes(spark, tables_dir))), out)
    return read_lines(spark, out).select(F.col("value").alias("line"))


WORD_COUNT_PAIR_TEXT_SQL = NOTE_TOKENS_SQL + (
    "SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM words GROUP BY word"
)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_messages")


def sender_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender key: records, tokens, first and last record time."""
    m = _messages(spark, tables_dir)
    return m.groupBy(decode_utf8("key").alias("sender")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.size(space_tokens(decode_utf8("value"))))), F.lit(0)).cast("long").alias("n_tokens"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The twenty most frequent chat tokens with their counts.

    The counts are exact: a grouped count combined inside each task before
    the shuffle, then a per-task top-20 merged once, which is already a
    single bounded pass over the tokens."""
    m = _messages(spark, tables_dir).select(decode_utf8("value").alias("value"))
    return words.top_words(words.word_counts(m), n).select(
        "word", F.col("n").cast("double").alias("n_approx")
    )


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct chat tokens (HyperLogLog++)."""
    m = _messages(spark, tables_dir).select(decode_utf8("value").alias("value"))
    return words.approx_distinct_words(m)


def _run_stream(start, records_fn, **kw):
    query = start(records_fn(), **kw)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def _message_stream(spark: SparkSession, tables_dir: str):
    # As a pattern, the name stands for a single file as well as for a folder
    # of part files; a stream takes a plain path for a folder only.
    return lambda: record_stream(spark, f"{tables_dir.rstrip('/')}/word_messages.parque[t]")


def message_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running word totals over the topic; the stream is run, stopped and
    restarted from its checkpoint, then the totals are read."""
    out = run_dir(spark, "message_word_totals")
    once = {"availableNow": True}
    for _ in range(2):
        _run_stream(
            stream_words.start_word_totals,
            _message_stream(spark, tables_dir),
            checkpoint=f"{out}/checkpoint",
            changelog=f"{out}/totals",
            trigger=once,
        )
    return read_latest_per_key(spark, f"{out}/totals", ["word"], stream_words.WORD_TOTALS_SCHEMA)


def word_totals_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published snapshot of all running totals after the last batch."""
    out = run_dir(spark, "word_totals_snapshot")
    _run_stream(
        stream_words.start_word_snapshot,
        _message_stream(spark, tables_dir),
        checkpoint=f"{out}/checkpoint",
        published=f"{out}/published",
        trigger={"availableNow": True},
    )
    return read_snapshot(spark, f"{out}/published", stream_words.WORD_TOTALS_SCHEMA)


def stream_state_console_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten entries of the running totals printed after each batch; returns
    the last printed sample."""
    out = run_dir(spark, "stream_state_console_sample")
    _run_stream(
        stream_words.start_word_snapshot,
        _message_stream(spark, tables_dir),
        checkpoint=f"{out}/checkpoint",
        published=f"{out}/published",
        trigger={"availableNow": True},
        sample_rows=10,
    )
    return read_snapshot(spark, f"{out}/published", stream_words.WORD_TOTALS_SCHEMA).limit(10)


def message_text_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records archived exactly once (run twice over the same
    checkpoint), read back from the archive."""
    out = run_dir(spark, "message_text_stream")
    for _ in range(2):
        _run_stream(
            stream_words.start_text_archive,
            _message_stream(spark, tables_dir),
            checkpoint=f"{out}/checkpoint",
            archive=f"{out}/archive",
            trigger={"availableNow": True},
        )
    return spark.read.parquet(f"{out}/archive")


def message_token_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message token, streamed to a folder and read back."""
    out = run_dir(spark, "message_token_stream")
    _run_stream(
        stream_words.start_token_stream,
        _message_stream(spark, tables_dir),
        checkpoint=f"{out}/checkpoint",
        path=f"{out}/tokens",
        trigger={"availableNow": True},
    )
    return spark.read.parquet(f"{out}/tokens")


def hourly_chat_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per UTC hour of record time; late records included."""
    out = run_dir(spark, "hourly_chat_word_counts")
    _run_stream(
        stream_words.start_hourly_counts,
        _message_stream(spark, tables_dir),
        checkpoint=f"{out}/checkpoint",
        changelog=f"{out}/counts",
        trigger={"availableNow": True},
    )
    return read_latest_per_key(spark, f"{out}/counts", ["hour_start", "word"], stream_words.HOURLY_SCHEMA)


def message_dedup_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals counting each producer-retried message once."""
    out = run_dir(spark, "message_dedup_word_totals")
    for _ in range(2):
        _run_stream(
            stream_words.start_dedup_word_totals,
            _message_stream(spark, tables_dir),
            checkpoint=f"{out}/checkpoint",
            changelog=f"{out}/totals",
            trigger={"availableNow": True},
        )
    return read_latest_per_key(spark, f"{out}/totals", ["word"], stream_words.WORD_TOTALS_SCHEMA)
