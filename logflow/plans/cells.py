"""Jobs over the wide-column user table (table ``user_cells``) and the
profession cells derived from the login log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions import epoch_millis
from logflow.operators.keyed import evaluate_once
from logflow.plans.common import read_table, run_dir
from logflow.plans.logs import LOGIN_LINES_SQL
from logflow.sinks import cells as cell_sink
from logflow.sources import widecolumn
from logflow.sources.loginlog import parse_login_lines
from logflow.sources.widecolumn import CELL_SCHEMA

SCANNED = {
    "user_001": "t_user_info:user_001",
    "user_type": "t_user_info:type",
    "apos_type": "apos:type",
}

# DuckDB: latest version of each scanned column per row key.
LATEST_CELLS_SQL = """
WITH latest AS (
  SELECT decode(row_key) AS row_key,
    decode(arg_max(value, ts) FILTER (WHERE family = 't_user_info' AND qualifier = 'user_001')) AS user_001,
    decode(arg_max(value, ts) FILTER (WHERE family = 't_user_info' AND qualifier = 'type')) AS user_type,
    decode(arg_max(value, ts) FILTER (WHERE family = 'apos' AND qualifier = 'type')) AS apos_type
  FROM user_cells
  WHERE (family = 't_user_info' AND qualifier IN ('user_001', 'type')) OR (family = 'apos' AND qualifier = 'type')
  GROUP BY row_key
)
"""


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_cells")


def cell_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per row key with the latest value of each scanned column."""
    return widecolumn.latest_values(_cells(spark, tables_dir), SCANNED)


CELL_LATEST_VALUES_SQL = LATEST_CELLS_SQL + "SELECT row_key, user_001, user_type, apos_type FROM latest"


def cell_user_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys with their latest ``t_user_info:type``."""
    latest = widecolumn.latest_values(_cells(spark, tables_dir), {"user_type": "t_user_info:type"})
    return latest.where(F.col("user_type").isNotNull())


CELL_USER_TYPES_SQL = LATEST_CELLS_SQL.replace("FILTER (WHERE family = 't_user_info' AND qualifier = 'user_001')", "FILTER (WHERE false)") + (
    "SELECT row_key, user_type FROM latest WHERE user_type IS NOT NULL"
)


def apos_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per latest ``apos:type`` (null group for rows without it)."""
    latest = widecolumn.latest_values(_cells(spark, tables_dir), SCANNED)
    return latest.groupBy("apos_type").agg(F.count(F.lit(1)).alias("n"))


APOS_TYPE_COUNTS_SQL = LATEST_CELLS_SQL + "SELECT apos_type, count(*) AS n FROM latest GROUP BY apos_type"


def cell_scan_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and cell versions of a scan of the three user columns."""
    return widecolumn.scan_counts(_cells(spark, tables_dir), list(SCANNED.values()))


CELL_SCAN_ROW_COUNT_SQL = """
SELECT count(DISTINCT row_key) AS n_rows, count(*) AS n_cells FROM user_cells
WHERE (family = 't_user_info' AND qualifier IN ('user_001', 'type')) OR (family = 'apos' AND qualifier = 'type')
"""


def type_count_cells(latest: DataFrame) -> DataFrame:
    """Counts per ``apos_type`` as result cells: ``result:type`` (omitted
    for the null group) and ``result:count`` as decimal text, under a stable
    row key per group."""
    counts = latest.groupBy("apos_type").agg(F.count(F.lit(1)).alias("n"))
    key = cell_sink.stable_row_key(F.col("apos_type"))
    type_cells = counts.where(F.col("apos_type").isNotNull()).select(
        key.alias("row_key"), F.lit("result").alias("family"), F.lit("type").alias("qualifier"),
        F.encode("apos_type", "UTF-8").alias("value"),
    )
    count_cells = counts.select(
        key.alias("row_key"), F.lit("result").alias("family"), F.lit("count").alias("qualifier"),
        F.encode(F.col("n").cast("string"), "UTF-8").alias("value"),
    )
    return type_cells.unionByName(count_cells)


def cell_type_counts_writeback(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """The wide-column job: scan the three user columns, count the rows,
    show row keys with their user type, count rows per position type and
    write the counts back as cells (twice, to show a rerun overwrites)."""
    cells = _cells(spark, tables_dir)
    latest = widecolumn.latest_values(cells, SCANNED)
    if show:
        print("rows scanned:", widecolumn.scan_counts(cells, list(SCANNED.values())).first()["n_rows"])
        latest.where(F.col("user_type").isNotNull()).select("row_key", "user_type").show(10, truncate=False)
    table = f"{run_dir(spark, 'cell_type_counts_writeback')}/count_result"
    out = type_count_cells(latest)
    for segment in (1, 2):
        cell_sink.put(out.withColumn("ts", F.lit(0).cast("long")), table, segment)
    return cell_sink.read_cells(spark, table).select("row_key", "family", "qualifier", "value")


def user_profession_cells(parsed: DataFrame) -> DataFrame:
    """Each user's profession at its latest event time (ties: greatest
    zhiye) as a ``profile:zhiye`` cell stamped with that time (UTC ms)."""
    latest = (
        evaluate_once(parsed, ["user_name", "event_time", "zhiye"])
        .where(F.col("event_time").isNotNull())
        .groupBy("user_name")
        .agg(F.max(F.struct("event_time", "zhiye")).alias("_l"))
    )
    return latest.select(
        F.encode("user_name", "UTF-8").alias("row_key"),
        F.lit("profile").alias("family"),
        F.lit("zhiye").alias("qualifier"),
        epoch_millis(F.col("_l.event_time"), "UTC").alias("ts"),
        F.encode(F.col("_l.zhiye"), "UTF-8").alias("value"),
    )


def user_profession_cells_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every user's latest profession as cells, twice; the table
    keeps one version per user."""
    parsed = parse_login_lines(read_table(spark, tables_dir, "login_log"))
    table = f"{run_dir(spark, 'user_profession_cells_upsert')}/profiles"
    first = cell_sink.put(user_profession_cells(parsed), table, 1)
    # Writing the same cells again, as a rerun would, replaces them.
    cell_sink.put(spark.read.schema(CELL_SCHEMA).parquet(first), table, 2)
    return cell_sink.read_cells(spark, table).select("row_key", "family", "qualifier", "ts", "value")


USER_PROFESSION_CELLS_UPSERT_SQL = LOGIN_LINES_SQL + """
, latest AS (
  SELECT user_name, max(event_time) AS t
  FROM lines WHERE event_time IS NOT NULL GROUP BY user_name
)
SELECT encode(l.user_name) AS row_key, 'profile' AS family, 'zhiye' AS qualifier, epoch_ms(l.t) AS ts,
       encode(max(x.zhiye)) AS value
FROM latest l JOIN lines x ON x.user_name = l.user_name AND x.event_time = l.t
GROUP BY l.user_name, l.t
"""

CELL_TYPE_COUNTS_WRITEBACK_SQL = LATEST_CELLS_SQL + """
, counts AS (SELECT apos_type, count(*) AS n FROM latest GROUP BY apos_type)
, keyed AS (
  SELECT apos_type, n,
         unhex(sha256(CASE WHEN apos_type IS NULL THEN 'null' ELSE 'value:' || apos_type END)) AS row_key
  FROM counts
)
SELECT row_key, 'result' AS family, 'type' AS qualifier, encode(apos_type) AS value FROM keyed
WHERE apos_type IS NOT NULL
UNION ALL
SELECT row_key, 'result', 'count', encode(CAST(n AS VARCHAR)) FROM keyed
"""


def cell_store_compaction(spark: SparkSession, tables_dir: str, versions: int = 2) -> DataFrame:
    """Cells put into a store column by column, then compacted to the newest
    ``versions`` of each; returns the store."""
    store = f"{run_dir(spark, 'cell_store_compaction')}/cells"
    stored = _cells(spark, tables_dir)
    for condition in ("family = 't_user_info' AND qualifier = 'user_001'", "family = 't_user_info' AND qualifier <> 'user_001'", "family <> 't_user_info'"):
        cell_sink.put(stored.where(condition), store)
    cell_sink.compact(spark, store, versions)
    return cell_sink.read_cells(spark, store).select("row_key", "family", "qualifier", "ts", "value")


CELL_STORE_COMPACTION_SQL = """
SELECT row_key, family, qualifier, ts, value FROM user_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC) <= 2
"""
