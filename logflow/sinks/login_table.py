"""The typed login table: one row per event id, partitioned by day.

``ingest`` writes it in one pass.  ``merge_batches`` builds the same table
batch by batch: each batch becomes a delta folder (typed rows and quarantined
lines together), a commit marker records it, and the table is the per-id least
row over all committed deltas.  The least row (by file name, then line text) is an
associative choice, so applying batches in any grouping, twice, or after a
restart gives the same table as one ingest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from logflow.sources.loginlog import LOGIN_FIELDS, classified_lines, file_day, split_login_lines

TABLE_COLUMNS = LOGIN_FIELDS + ["day", "event_time", "file_name"]
TABLE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in LOGIN_FIELDS]
    + [
        StructField("event_time", TimestampNTZType()),
        StructField("file_name", StringType()),
        StructField("value", StringType()),
        StructField("day", DateType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [StructField(c, StringType()) for c in ("file_name", "value", "reason")]
)


# Bloom filters on user names, as large as a row group's names need.
NAME_FILTER = {"parquet.bloom.filter.enabled#user_name": "true", "parquet.bloom.filter.adaptive.enabled": "true"}


def least_row_per_id(rows: DataFrame) -> DataFrame:
    """Keep, per id, the row of the least (file_name, value).

    ``min`` over a struct led by file name and line text is combined
    partially inside every task, so repeated ids never gather in one place.
    """
    rest = [c for c in TABLE_SCHEMA.fieldNames() if c not in ("id", "file_name", "value")]
    best = F.min(F.struct("file_name", "value", *rest)).alias("_r")
    return rows.groupBy("id").agg(best).select(
        "id", *[F.col(f"_r.{c}").alias(c) for c in ("file_name", "value", *rest)]
    )


def ingest(lines: DataFrame, table_path: str, quarantine_path: str) -> None:
    """Parse raw lines (``file_name``, ``value``) into the typed table at
    ``table_path`` (Parquet, partitioned by day) and the rejected lines into
    ``quarantine_path``.  Rerunning replaces both with the same content.

    Only ids and raw lines are shuffled; the one line that stays per id is
    parsed after that."""
    good = classified_lines(lines, ["file_name", "value", "id", "reason"]).where(F.col("reason").isNull())
    kept = good.groupBy("id").agg(F.min(F.struct("file_name", "value")).alias("_r")).select("_r.*")
    # Rebalancing by day lets adaptive execution cut each day into
    # advisory-sized tasks, so every day gets a few full files instead of one
    # small file per shuffle partition.
    rows = classified_lines(kept, TABLE_COLUMNS).hint("rebalance", "day")
    # A search for one user skips the row groups whose filter lacks the name.
    rows.write.mode("overwrite").options(**NAME_FILTER).partitionBy("day").parquet(table_path)
    split_login_lines(lines)[1].write.mode("overwrite").parquet(quarantine_path)


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed login table in its column order."""
    schema = StructType([f for f in TABLE_SCHEMA.fields if f.name in TABLE_COLUMNS])
    return spark.read.schema(schema).parquet(table_path).select(*TABLE_COLUMNS)


def _committed(spark: SparkSession, commits_path: str) -> set[str]:
    try:
        rows = spark.read.schema("batch string").json(commits_path).distinct().collect()
    except Exception as exc:  # no commit yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return set()
        raise
    return {r["batch"] for r in rows}


def _commit(spark: SparkSession, commits_path: str, batches: list[str]) -> None:
    """Record batches; one file takes all of them or none."""
    spark.createDataFrame([(b,) for b in batches], "batch string").coalesce(1).write.mode("append").json(commits_path)


UNDATED = "undated"


def _applied_files(spark: SparkSession, table_dir: str, done: set[str]) -> DataFrame:
    """The log files that committed batches have taken in, with the number of
    lines they had (file_name, applied; 0 where it was not noted)."""
    paths = [f"{table_dir}/_files/batch={batch}" for batch in sorted(done)]
    if not paths:
        return spark.createDataFrame([], "file_name string, applied long")
    files = spark.read.schema("file_name string, n_lines long").parquet(*paths)
    return files.groupBy("file_name").agg(F.coalesce(F.max("n_lines"), F.lit(0)).alias("applied"))


def merge_batches(
    spark: SparkSession,
    lines: DataFrame,
    table_dir: str,
    stop_after: int | None = None,
) -> int:
    """Apply the lines of new log files batch by batch, in ascending order of
    the date in their file names, to the table under ``table_dir``.

    A log file is new until a batch that holds it is committed, so every call
    may pass the whole log: later days and files that arrive late for an
    earlier date are taken in, and files already applied are not read into a
    batch again.  A file that has more lines than when it was applied is taken
    in again as a whole; this changes nothing for its earlier lines.  Files may
    thus be passed while they are written, if only with complete lines.  Files
    without a date in their name form the last batch.

    All batches of a call are parsed and written in one job, as one delta folder
    each, and committed together.  What a call that stops before that has
    written is never read, and the next call takes the same files in again.
    ``stop_after`` applies at most that many batches in this call.  Returns the
    number applied.
    """
    commits = f"{table_dir}/_commits"
    call = uuid.uuid4().hex[:12]
    known = _applied_files(spark, table_dir, _committed(spark, commits))
    # What to take in is settled by file, not by line.  Lines that are added to
    # a file from here on make it a grown one for the next call.
    date = F.coalesce(F.date_format(file_day("file_name"), "yyyy-MM-dd"), F.lit(UNDATED))
    sizes = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    files = sizes.join(known, "file_name", "left").where("applied IS NULL OR n_lines > applied")
    files = files.withColumn("date", date).checkpoint()
    dates = sorted(r["date"] for r in files.select("date").distinct().collect())[:stop_after]
    if not dates:
        return 0
    taken = files.where(F.col("date").isin(dates)).withColumn("batch", F.concat("date", F.lit(f"-{call}")))
    batch = F.broadcast(taken.select(F.col("file_name").alias("_file"), "batch"))
    part = lines.select("file_name", "value").join(batch, F.col("file_name").eqNullSafe(F.col("_file")))
    delta = classified_lines(part, [*TABLE_SCHEMA.fieldNames(), "reason", "batch"])
    grown = taken.where("applied IS NOT NULL").select("file_name")
    if not grown.isEmpty():
        # Lines of grown files that are in quarantine already.
        held = read_quarantine(spark, table_dir).join(grown, "file_name", "left_semi").join(taken, "file_name")
        bad = delta.where("reason IS NOT NULL").select("file_name", "value", "reason", "batch")
        bad = bad.exceptAll(held.select(*bad.columns))
        delta = delta.where("reason IS NULL").unionByName(bad, allowMissingColumns=True)
    for rows, folder in ((delta, "deltas"), (taken.select("file_name", "n_lines", "batch"), "_files")):
        # Each batch gets a few full files.
        rows.hint("rebalance", "batch").write.mode("append").partitionBy("batch").parquet(f"{table_dir}/{folder}")
    _commit(spark, commits, [f"{d}-{call}" for d in dates])
    return len(dates)


def _bases(spark: SparkSession, table_dir: str) -> tuple[str | None, set[str]]:
    """The newest compacted base and the batches it holds."""
    try:
        rows = spark.read.schema("base string, batch string").json(f"{table_dir}/_bases").collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None, set()
        raise
    if not rows:
        return None, set()
    newest = max(r["base"] for r in rows)
    return newest, {r["batch"] for r in rows if r["base"] == newest}


def _rows(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Typed rows and quarantined lines of the newest base plus every
    committed batch it does not hold."""
    schema = StructType(TABLE_SCHEMA.fields + [StructField("reason", StringType())])
    base, held = _bases(spark, table_dir)
    committed = sorted(b for b in _committed(spark, f"{table_dir}/_commits") if b not in held)
    paths = [f"{table_dir}/deltas/batch={b}" for b in committed]
    if base is not None:
        paths.append(f"{table_dir}/base/base={base}")
    if not paths:
        return None
    return spark.read.schema(schema).parquet(*paths)


def read_merged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table after every committed batch: the least row per id over the
    compacted base and the later deltas."""
    rows = _rows(spark, table_dir)
    if rows is None:
        return spark.createDataFrame([], TABLE_SCHEMA).select(*TABLE_COLUMNS)
    return least_row_per_id(rows.where(F.col("reason").isNull()).drop("reason")).select(*TABLE_COLUMNS)


def read_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """The quarantined lines of every committed batch."""
    rows = _rows(spark, table_dir)
    if rows is None:
        return spark.createDataFrame([], QUARANTINE_SCHEMA)
    return rows.where(F.col("reason").isNotNull()).select("file_name", "value", "reason")


def compact(spark: SparkSession, table_dir: str, base_id: str) -> None:
    """Fold every committed batch into a new base (one row per id plus the
    quarantine), so later reads combine the base with newer deltas only.
    ``base_id`` orders bases: a later compaction uses a greater id."""
    committed = sorted(_committed(spark, f"{table_dir}/_commits"))
    rows = _rows(spark, table_dir)
    if rows is None:
        return
    merged = least_row_per_id(rows.where(F.col("reason").isNull()).drop("reason")).select(
        *TABLE_SCHEMA.fieldNames()
    ).withColumn("reason", F.lit(None).cast("string"))
    quarantine = rows.where(F.col("reason").isNotNull()).select("file_name", "value", "reason")
    merged.unionByName(quarantine, allowMissingColumns=True).write.mode("overwrite").parquet(
        f"{table_dir}/base/base={base_id}"
    )
    marker = spark.createDataFrame([(base_id, b) for b in committed], "base string, batch string")
    marker.coalesce(1).write.mode("append").json(f"{table_dir}/_bases")
