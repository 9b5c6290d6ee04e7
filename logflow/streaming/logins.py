"""Running per-day login counts over a folder where log files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logflow.sources.loginlog import parse_login_lines
from logflow.streaming.changelog import changelog_writer

DAY_COUNTS_SCHEMA = "day date, n_lines long"


def log_line_stream(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    """New text files under ``folder`` as a stream of lines (``value``),
    oldest file first, ``max_files`` files per micro-batch."""
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.text(folder)


def day_counts(lines: DataFrame) -> DataFrame:
    """Streaming (day, n_lines) of well-formed lines with a day.  No
    watermark: late lines add to their own day whenever they arrive."""
    parsed = parse_login_lines(lines.select("value"))
    return parsed.where(F.col("day").isNotNull()).groupBy("day").agg(F.count(F.lit(1)).alias("n_lines"))


def start_day_counts(
    lines: DataFrame, checkpoint: str, changelog: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the running counts, checkpointed, appending changed days to
    ``changelog`` after every trigger (default every 5 seconds)."""
    writer = (
        day_counts(lines)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(changelog))
    )
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
