"""Jobs over the game-server login log (tables ``login_log``, ``profession``).

Every job parses ``login_log.value`` with ``sources.loginlog`` and runs one
operator of ``operators.logins`` (or sessions / components).  Dates in the
defaults fall inside the log's span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions import epoch_millis
from logflow.functions.pseudonyms import pseudonym
from logflow.functions.sql import register_log_day
from logflow.operators import logins
from logflow.operators.components import component_groups
from logflow.operators.sessions import sessions
from logflow.plans.common import read_table, run_dir
from logflow.sinks import daily_report, login_table
from logflow.sinks.text import write_lines
from logflow.sources.gzip_audit import audit_files, lines_of_whole_files
from logflow.sources.loginlog import LOGIN_FIELDS, daily_file, file_day, parse_login_lines, quarantine_reason
from logflow.sources.text import read_lines

REPORT_DAY = "2024-03-05"
RANGE_START_MS = 1709337600000  # 2024-03-02 00:00 UTC
RANGE_END_MS = 1709942400000  # 2024-03-09 00:00 UTC
BUSY_USER = "nightowl_0007"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "login_log")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_login_lines(_lines(spark, tables_dir))


# DuckDB: well-formed login lines with their day and event time.
LOGIN_LINES_SQL = r"""
WITH raw AS (
  SELECT file_name, value, string_split(rtrim(value, '|'), '|') AS f FROM login_log
), lines0 AS (
  SELECT file_name, value, f[1] AS id, f[2] AS app_date, f[3] AS ip, f[4] AS user_name,
         f[5] AS zhiye, f[6] AS sex, split_part(f[2], ',', 1) AS day_text,
         split_part(f[2], ',', 3) AS clock
  FROM raw WHERE len(f) >= 6
), lines1 AS (
  SELECT *,
    CASE WHEN regexp_matches(day_text, '^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日$')
         THEN CAST(try_strptime(day_text, '%Y年%m月%d日') AS DATE) END AS day,
    len(string_split(app_date, ',')) = 3
      AND regexp_matches(clock, '^[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$') AS clock_shape
  FROM lines0
), lines AS (
  SELECT *,
    CASE WHEN day IS NOT NULL AND clock_shape
          AND CAST(split_part(clock, ':', 1) AS INT) < 24
          AND CAST(split_part(clock, ':', 2) AS INT) < 60
          AND CAST(split_part(clock, ':', 3) AS INT) < 60
         THEN make_timestamp(year(day), month(day), day(day),
                             CAST(split_part(clock, ':', 1) AS INT),
                             CAST(split_part(clock, ':', 2) AS INT),
                             CAST(split_part(clock, ':', 3) AS DOUBLE)) END AS event_time
  FROM lines1
)
"""


def logins_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Number of well-formed login lines on one calendar day."""
    return logins.count_on_day(_parsed(spark, tables_dir), day)


LOGINS_ON_DAY_SQL = LOGIN_LINES_SQL + f"SELECT count(*) AS n FROM lines WHERE day = DATE '{REPORT_DAY}'"


def login_log_report(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY, view: str = "t_login_log", show: bool = True
) -> DataFrame:
    """The log job: parsed lines as a named view, ten of them shown, then all
    lines and the lines on ``day`` counted through a registered SQL function."""
    parse_login_lines(_lines(spark, tables_dir), with_times=False).select(
        *LOGIN_FIELDS
    ).createOrReplaceTempView(view)
    fn = register_log_day(spark)
    if show:
        spark.sql(f"SELECT * FROM {view} LIMIT 10").show(truncate=False)
    return spark.sql(
        f"SELECT count(1) AS n_lines, count_if({fn}(app_date) = DATE '{dt.date.fromisoformat(day)}') AS n_on_day "
        f"FROM {view}"
    )


LOGIN_LOG_REPORT_SQL = LOGIN_LINES_SQL + (
    f"SELECT count(*) AS n_lines, count(*) FILTER (WHERE day = DATE '{REPORT_DAY}') AS n_on_day FROM lines"
)


def login_log_sample(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten parsed login records, in no particular order."""
    return parse_login_lines(_lines(spark, tables_dir), with_times=False).select(
        "id", "app_date", "ip", "user_name", "zhiye", "sex"
    ).limit(n)


def login_log_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed line with its ISO day as text."""
    return _parsed(spark, tables_dir).select(
        "id", "app_date", F.date_format("day", "yyyy-MM-dd").alias("day_text")
    )


LOGIN_LOG_DAYS_SQL = LOGIN_LINES_SQL + "SELECT id, app_date, strftime(day, '%Y-%m-%d') AS day_text FROM lines"


def login_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed line with its full event time."""
    return _parsed(spark, tables_dir).select("id", "app_date", "event_time")


LOGIN_EVENT_TIMES_SQL = LOGIN_LINES_SQL + "SELECT id, app_date, event_time FROM lines"


def login_epoch_millis(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Every well-formed line's event time as epoch milliseconds in ``zone``."""
    return _parsed(spark, tables_dir).select(
        "id", "event_time", epoch_millis("event_time", zone).alias("epoch_ms")
    )


LOGIN_EPOCH_MILLIS_SQL = LOGIN_LINES_SQL + (
    "SELECT id, event_time, epoch_ms(event_time) AS epoch_ms FROM lines"
)


def logins_in_time_range(
    spark: SparkSession,
    tables_dir: str,
    start_ms: int = RANGE_START_MS,
    end_ms: int = RANGE_END_MS,
    zone: str = "UTC",
) -> DataFrame:
    """Lines with start_ms <= event time < end_ms (epoch ms, wall clock in
    ``zone``)."""
    parsed = _parsed(spark, tables_dir).select("id", "user_name", "event_time")
    return logins.in_time_range(parsed, start_ms, end_ms, zone)


LOGINS_IN_TIME_RANGE_SQL = LOGIN_LINES_SQL + (
    f"SELECT id, user_name, event_time FROM lines "
    f"WHERE epoch_ms(event_time) >= {RANGE_START_MS} AND epoch_ms(event_time) < {RANGE_END_MS}"
)


def user_lines_filter(spark: SparkSession, tables_dir: str, user: str = BUSY_USER) -> DataFrame:
    """Lines of one user name, matched exactly."""
    return (
        parse_login_lines(_lines(spark, tables_dir), with_times=False)
        .where(F.col("user_name") == user)
        .select("id", "app_date", "ip")
    )


USER_LINES_FILTER_SQL = LOGIN_LINES_SQL + f"SELECT id, app_date, ip FROM lines WHERE user_name = '{BUSY_USER}'"


def profession_lookup_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with their profession label and category; unknown codes drop."""
    parsed = parse_login_lines(_lines(spark, tables_dir), with_times=False)
    return logins.with_profession(parsed, read_table(spark, tables_dir, "profession")).select(
        "id", "zhiye", "label", "category"
    )


PROFESSION_LOOKUP_JOIN_SQL = LOGIN_LINES_SQL + (
    "SELECT id, zhiye, label, category FROM lines JOIN profession ON zhiye = code"
)


def login_log_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparseable lines per reason, with the number of files affected."""
    return (
        _lines(spark, tables_dir)
        .withColumn("reason", quarantine_reason("value"))
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("file_name").alias("n_files"))
    )


LOGIN_LOG_QUARANTINE_REPORT_SQL = r"""
WITH r AS (
  SELECT file_name, value, string_split(rtrim(value, '|'), '|') AS f FROM login_log
), t AS (
  SELECT file_name,
    CASE WHEN regexp_matches(value, '^[\x00-\x20]*$') THEN 'blank'
         WHEN len(f) < 6 THEN 'short'
         WHEN NOT regexp_matches(split_part(f[2], ',', 1), '^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日$')
              OR try_strptime(split_part(f[2], ',', 1), '%Y年%m月%d日') IS NULL THEN 'bad_date'
    END AS reason
  FROM r
)
SELECT reason, count(*) AS n_lines, count(DISTINCT file_name) AS n_files
FROM t WHERE reason IS NOT NULL GROUP BY reason
"""


def login_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the log into a typed table partitioned by day (one row per id)
    with a quarantine beside it, and return the table."""
    out = run_dir(spark, "login_log_ingest")
    login_table.ingest(_lines(spark, tables_dir), f"{out}/table", f"{out}/quarantine")
    return login_table.read_table(spark, f"{out}/table")


LOGIN_LOG_INGEST_SQL = LOGIN_LINES_SQL + """
SELECT id, arg_min(app_date, (file_name, value)) AS app_date, arg_min(ip, (file_name, value)) AS ip,
       arg_min(user_name, (file_name, value)) AS user_name, arg_min(zhiye, (file_name, value)) AS zhiye,
       arg_min(sex, (file_name, value)) AS sex, arg_min(day, (file_name, value)) AS day,
       arg_min(event_time, (file_name, value)) AS event_time, min(file_name) AS file_name
FROM lines WHERE day IS NOT NULL GROUP BY id
"""


def ingested_logins_on_day(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Number of logged events on one calendar day, counted in the ingested
    table.  Repeated lines of an event count once, and only that day's files are
    opened."""
    out = run_dir(spark, "ingested_logins_on_day")
    login_table.ingest(_lines(spark, tables_dir), f"{out}/table", f"{out}/quarantine")
    return logins.count_on_day(login_table.read_table(spark, f"{out}/table"), day)


INGESTED_LOGINS_ON_DAY_SQL = f"SELECT count(*) AS n FROM ({LOGIN_LOG_INGEST_SQL}) WHERE day = DATE '{REPORT_DAY}'"


RARE_USER = "吴秀"


def ingested_user_logins(spark: SparkSession, tables_dir: str, user: str = RARE_USER) -> DataFrame:
    """The logged events of one user, found in the ingested table, whose files
    note which names they hold."""
    out = run_dir(spark, "ingested_user_logins")
    login_table.ingest(_lines(spark, tables_dir), f"{out}/table", f"{out}/quarantine")
    found = login_table.read_table(spark, f"{out}/table").where(F.col("user_name") == user)
    return found.select("id", "event_time", "ip")


INGESTED_USER_LOGINS_SQL = f"SELECT id, event_time, ip FROM ({LOGIN_LOG_INGEST_SQL}) WHERE user_name = '{RARE_USER}'"


def audit_log_files(spark: SparkSession, folder: str, lines_path: str) -> DataFrame:
    """Check the gzip log files under ``folder`` (one sub-folder for each
    ``file_name``), pass the lines of the whole ones on to ``lines_path``, and
    return one row per file (file_name, status, n_lines)."""
    found = f"{run_dir(spark, 'audit_log_files')}/found"
    audit_files(spark, folder).write.parquet(found)
    audit = spark.read.parquet(found)
    lines_of_whole_files(spark, folder, audit).write.parquet(lines_path)
    return audit.select("file_name", "status", "n_lines")


def daily_report_refresh(spark: SparkSession, tables_dir: str, backlog: int = 28) -> DataFrame:
    """The published daily report after every batch of log files.

    The files of the first ``backlog`` dates are there at the start and are
    taken in together; then one date arrives at a time."""
    out = run_dir(spark, "daily_report_refresh")
    lines = _lines(spark, tables_dir)
    date = file_day("file_name")
    dates = sorted(r[0] for r in lines.select(date).distinct().collect() if r[0])
    for last in dates[backlog - 1 :] or dates[-1:]:
        daily_report.refresh(spark, lines.where(date <= F.lit(last)), out)
    return daily_report.read_report(spark, out)


# A batch renews the rows of the days on its lines, so a day's refreshes are
# the batches that hold it.
DAILY_REPORT_REFRESH_SQL = LOGIN_LINES_SQL + """
, dated AS (
  SELECT *, CAST(try_strptime(string_split(file_name, '/')[2], '%Y-%m-%d') AS DATE) AS batch FROM lines
)
SELECT day, count(DISTINCT id) AS n_events, count(DISTINCT user_name) AS n_users, max(batch) AS last_batch,
       count(DISTINCT batch) AS n_refreshes
FROM dated WHERE day IS NOT NULL AND batch IS NOT NULL GROUP BY day
"""


def login_log_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the log batch by batch (one batch per file date) with a stop, a
    compaction and a resume midway, then return the merged table."""
    out = run_dir(spark, "login_log_incremental_merge")
    lines = _lines(spark, tables_dir)
    login_table.merge_batches(spark, lines, out, stop_after=3)
    login_table.compact(spark, out, "0001")
    login_table.merge_batches(spark, lines, out)
    return login_table.read_merged(spark, out)


LOGIN_LOG_INCREMENTAL_MERGE_SQL = LOGIN_LOG_INGEST_SQL


def daily_login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: lines, distinct events, distinct users."""
    return logins.daily_counts(_parsed(spark, tables_dir))


DAILY_LOGIN_COUNTS_SQL = LOGIN_LINES_SQL + """
SELECT day, count(*) AS n_lines, count(DISTINCT id) AS n_events, count(DISTINCT user_name) AS n_users
FROM lines WHERE day IS NOT NULL GROUP BY day
"""


def approx_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: estimated distinct users (HyperLogLog++, 1% standard error)."""
    return logins.approx_daily_users(_parsed(spark, tables_dir))


def hourly_login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per wall-clock hour of day over the whole log."""
    return logins.hourly_counts(_parsed(spark, tables_dir))


HOURLY_LOGIN_COUNTS_SQL = LOGIN_LINES_SQL + """
SELECT CAST(hour(event_time) AS INT) AS hour, count(*) AS n_lines
FROM lines WHERE event_time IS NOT NULL GROUP BY 1
"""


def login_counts_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and trimmed sex: lines and distinct users."""
    return logins.counts_by_sex(_parsed(spark, tables_dir))


LOGIN_COUNTS_BY_SEX_SQL = LOGIN_LINES_SQL + r"""
SELECT day, nullif(regexp_replace(sex, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS sex,
       count(*) AS n_lines, count(DISTINCT user_name) AS n_users
FROM lines WHERE day IS NOT NULL GROUP BY 1, 2
"""


def user_login_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: lines, distinct ids, active days, first and last login."""
    return logins.user_summary(_parsed(spark, tables_dir))


USER_LOGIN_SUMMARY_SQL = LOGIN_LINES_SQL + """
SELECT user_name, count(*) AS n_lines, count(DISTINCT id) AS n_events, count(DISTINCT day) AS n_days,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM lines GROUP BY user_name
"""


def top_users_by_logins(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The hundred users with the most lines, ranked."""
    return logins.top_users(parse_login_lines(_lines(spark, tables_dir), with_times=False), n)


TOP_USERS_BY_LOGINS_SQL = LOGIN_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_lines DESC, user_name) AS INT) AS rank, user_name, n_lines
FROM (SELECT user_name, count(*) AS n_lines FROM lines GROUP BY user_name)
ORDER BY rank LIMIT 100
"""


def ip_login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ip as written: lines and distinct users."""
    return logins.ip_counts(parse_login_lines(_lines(spark, tables_dir), with_times=False))


IP_LOGIN_COUNTS_SQL = LOGIN_LINES_SQL + """
SELECT ip, count(*) AS n_lines, count(DISTINCT user_name) AS n_users FROM lines GROUP BY ip
"""


def ip_subnet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per IPv4 /24 network: lines, users and addresses."""
    return logins.subnet_counts(parse_login_lines(_lines(spark, tables_dir), with_times=False))


IP_SUBNET_COUNTS_SQL = LOGIN_LINES_SQL + r"""
, v4 AS (
  SELECT *, regexp_extract(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$',
                           ['a', 'b', 'c', 'd']) AS o
  FROM lines WHERE regexp_matches(ip, '^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})$')
)
SELECT o.a || '.' || o.b || '.' || o.c AS subnet, count(*) AS n_lines,
       count(DISTINCT user_name) AS n_users, count(DISTINCT ip) AS n_ips
FROM v4
WHERE CAST(o.a AS INT) <= 255 AND CAST(o.b AS INT) <= 255 AND CAST(o.c AS INT) <= 255 AND CAST(o.d AS INT) <= 255
GROUP BY 1
"""


def multi_ip_users(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Users seen from at least ``k`` distinct non-empty addresses."""
    return logins.multi_ip_users(parse_login_lines(_lines(spark, tables_dir), with_times=False), k)


MULTI_IP_USERS_SQL = LOGIN_LINES_SQL + """
SELECT user_name, count(DISTINCT ip) AS n_ips FROM lines WHERE ip <> ''
GROUP BY user_name HAVING count(DISTINCT ip) >= 3
"""


def user_login_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of events separated by gaps over ``gap_minutes``."""
    return sessions(_parsed(spark, tables_dir), gap_seconds=gap_minutes * 60)


USER_LOGIN_SESSIONS_SQL = LOGIN_LINES_SQL + """
, ev AS (SELECT DISTINCT user_name, event_time, id FROM lines WHERE event_time IS NOT NULL)
, marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM ev WINDOW w AS (PARTITION BY user_name ORDER BY event_time, id)
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_name ORDER BY event_time, id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
  FROM marked
)
SELECT user_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(DISTINCT id) AS n_events
FROM numbered GROUP BY user_name, k
"""


def daily_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: distinct users and first-time users."""
    return logins.daily_new_users(_parsed(spark, tables_dir))


DAILY_NEW_USERS_SQL = LOGIN_LINES_SQL + """
, ud AS (SELECT DISTINCT day, user_name FROM lines WHERE day IS NOT NULL)
, f AS (SELECT user_name, min(day) AS first_day FROM ud GROUP BY user_name)
SELECT day, count(*) AS n_users, count(*) FILTER (WHERE day = first_day) AS n_new
FROM ud JOIN f USING (user_name) GROUP BY day
"""


def next_day_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: users, those back the next day, and the share."""
    return logins.next_day_retention(_parsed(spark, tables_dir))


NEXT_DAY_RETENTION_SQL = LOGIN_LINES_SQL + """
, ud AS (SELECT DISTINCT day, user_name FROM lines WHERE day IS NOT NULL)
SELECT a.day, count(*) AS n_users, count(b.user_name) AS n_retained,
       count(b.user_name) / count(*) AS retention
FROM ud a LEFT JOIN ud b ON a.user_name = b.user_name AND b.day = a.day + 1
GROUP BY a.day
"""


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file day: lines, late lines and the most days late."""
    parsed = _parsed(spark, tables_dir).withColumn("file_day", file_day("file_name"))
    return logins.late_lines(parsed).select("file_day", "n_lines", "n_late", "max_days_late")


LATE_LOG_LINES_SQL = LOGIN_LINES_SQL + """
, fl AS (SELECT *, CAST(try_strptime(split_part(file_name, '/', 2), '%Y-%m-%d') AS DATE) AS file_day
         FROM lines WHERE day IS NOT NULL)
SELECT file_day, count(*) AS n_lines, count(*) FILTER (WHERE day < file_day) AS n_late,
       CAST(coalesce(max(file_day - day) FILTER (WHERE day < file_day), 0) AS INT) AS max_days_late
FROM fl WHERE file_day IS NOT NULL GROUP BY file_day
"""


def duplicate_log_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on two or more lines, with line, file and text counts."""
    return logins.duplicate_ids(parse_login_lines(_lines(spark, tables_dir), with_times=False))


DUPLICATE_LOG_IDS_SQL = LOGIN_LINES_SQL + """
SELECT id, count(*) AS n_lines, count(DISTINCT file_name) AS n_files, count(DISTINCT value) AS n_texts
FROM lines GROUP BY id HAVING count(*) >= 2
"""


def shared_ip_account_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users grouped by shared addresses, followed transitively."""
    parsed = parse_login_lines(_lines(spark, tables_dir), with_times=False)
    return component_groups(parsed.select("user_name", "ip"), "user_name", "ip")


def approx_top_users(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Users with at least ``min_share`` of all lines, with their share."""
    return logins.heavy_users(parse_login_lines(_lines(spark, tables_dir), with_times=False), min_share)


def login_user_profession_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per profession category: lines, users and codes."""
    parsed = parse_login_lines(_lines(spark, tables_dir), with_times=False)
    return logins.profession_mix(parsed, read_table(spark, tables_dir, "profession"))


LOGIN_USER_PROFESSION_MIX_SQL = LOGIN_LINES_SQL + """
SELECT category, count(*) AS n_lines, count(DISTINCT user_name) AS n_users, count(DISTINCT zhiye) AS n_codes
FROM lines LEFT JOIN profession ON zhiye = code GROUP BY category
"""


def daily_profession_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and profession code: lines, with the code's label."""
    return logins.daily_profession_counts(
        _parsed(spark, tables_dir), read_table(spark, tables_dir, "profession")
    )


DAILY_PROFESSION_COUNTS_SQL = LOGIN_LINES_SQL + """
SELECT day, zhiye, label, count(*) AS n_lines
FROM lines LEFT JOIN profession ON zhiye = code WHERE day IS NOT NULL GROUP BY day, zhiye, label
"""


def weekday_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: lines with a written weekday, and those where it is wrong."""
    return logins.weekday_mismatches(_parsed(spark, tables_dir))


WEEKDAY_MISMATCH_LINES_SQL = LOGIN_LINES_SQL + """
, w AS (
  SELECT day, split_part(app_date, ',', 2) AS written,
         ['星期日', '星期一', '星期二', '星期三', '星期四', '星期五', '星期六'][dayofweek(day) + 1] AS expected
  FROM lines WHERE day IS NOT NULL AND len(string_split(app_date, ',')) = 3
)
SELECT day, count(*) AS n_lines,
       count(*) FILTER (WHERE written <> expected AND NOT (expected = '星期日' AND written = '星期天')) AS n_wrong_weekday
FROM w GROUP BY day
"""


def server_daily_login_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game server (from the log file name) and day: lines and users."""
    return logins.server_daily_counts(_parsed(spark, tables_dir))


SERVER_DAILY_LOGIN_COUNTS_SQL = LOGIN_LINES_SQL + """
SELECT split_part(file_name, '/', 1) AS server, day, count(*) AS n_lines, count(DISTINCT user_name) AS n_users
FROM lines WHERE day IS NOT NULL GROUP BY 1, 2
"""


def login_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users of each first day log in again after how many days."""
    return logins.cohort_retention(_parsed(spark, tables_dir))


LOGIN_COHORT_RETENTION_SQL = LOGIN_LINES_SQL + """
, seen AS (SELECT DISTINCT user_name, day FROM lines WHERE day IS NOT NULL)
, firsts AS (SELECT user_name, min(day) AS first_day FROM seen GROUP BY user_name)
, sizes AS (SELECT first_day, count(*) AS size FROM firsts GROUP BY first_day)
SELECT first_day, CAST(date_diff('day', first_day, day) AS INTEGER) AS days_after, count(*) AS n_users,
       count(*) / any_value(size) AS share
FROM seen JOIN firsts USING (user_name) JOIN sizes USING (first_day) GROUP BY 1, 2
"""


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users on every day of the log."""
    return logins.rolling_users(_parsed(spark, tables_dir))


ROLLING_ACTIVE_USERS_SQL = LOGIN_LINES_SQL + """
, seen AS (SELECT DISTINCT user_name, day FROM lines WHERE day IS NOT NULL)
, days AS (SELECT DISTINCT day FROM seen)
SELECT d.day, count(DISTINCT user_name) FILTER (s.day = d.day) AS n_1_day,
       count(DISTINCT user_name) FILTER (s.day > d.day - 7) AS n_7_days,
       count(DISTINCT user_name) FILTER (s.day > d.day - 30) AS n_30_days
FROM days d JOIN seen s ON s.day <= d.day GROUP BY d.day
"""


# DuckDB: the country of every address in a range, after LOGIN_LINES_SQL.
ADDRESS_COUNTRIES_SQL = r"""
, ips AS (
  SELECT DISTINCT ip, string_split(ip, '.') AS p FROM lines WHERE regexp_full_match(ip, '[0-9]{1,3}([.][0-9]{1,3}){3}')
), numbers AS (
  SELECT ip, ((p[1]::BIGINT * 256 + p[2]::BIGINT) * 256 + p[3]::BIGINT) * 256 + p[4]::BIGINT AS n FROM ips
  WHERE greatest(p[1]::INT, p[2]::INT, p[3]::INT, p[4]::INT) <= 255
), found AS (
  SELECT ip, (array_agg(country ORDER BY ip_from DESC))[1] AS country
  FROM numbers JOIN ip_country ON n BETWEEN ip_from AND ip_to GROUP BY ip
)
"""


def login_ip_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login lines and distinct users per country of the IP address."""
    return logins.counts_by_country(_parsed(spark, tables_dir), read_table(spark, tables_dir, "ip_country"))


LOGIN_IP_COUNTRY_COUNTS_SQL = LOGIN_LINES_SQL + ADDRESS_COUNTRIES_SQL + """
SELECT country, count(*) AS n_lines, count(DISTINCT user_name) AS n_users
FROM lines LEFT JOIN found USING (ip) GROUP BY country
"""


def country_change_logins(spark: SparkSession, tables_dir: str, within_minutes: int = 60) -> DataFrame:
    """Users who log in from two countries within an hour: a sign of a shared
    or stolen account."""
    ranges = read_table(spark, tables_dir, "ip_country")
    return logins.country_changes(_parsed(spark, tables_dir), ranges, within_minutes)


COUNTRY_CHANGE_LOGINS_SQL = LOGIN_LINES_SQL + ADDRESS_COUNTRIES_SQL + """
, events AS (
  SELECT DISTINCT user_name, event_time, country FROM lines JOIN found USING (ip)
  WHERE event_time IS NOT NULL AND country IS NOT NULL
)
SELECT user_name, count(*) AS n_suspect, min(event_time) AS first_time, max(event_time) AS last_time
FROM events e
WHERE EXISTS (
  SELECT 1 FROM events p WHERE p.user_name = e.user_name AND p.country <> e.country
  AND p.event_time <= e.event_time AND p.event_time >= e.event_time - INTERVAL 60 MINUTE
)
GROUP BY user_name
"""


def user_profession_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's professions with the period in which each held, for reports
    as of a past time."""
    return logins.profession_periods(_parsed(spark, tables_dir))


USER_PROFESSION_HISTORY_SQL = LOGIN_LINES_SQL + """
, moments AS (
  SELECT user_name, event_time, max(zhiye) AS zhiye FROM lines WHERE event_time IS NOT NULL GROUP BY ALL
), changes AS (
  SELECT *, lag(zhiye) OVER (PARTITION BY user_name ORDER BY event_time) AS before FROM moments
)
SELECT user_name, zhiye, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY user_name ORDER BY event_time) AS valid_to
FROM changes WHERE before IS DISTINCT FROM zhiye
"""


def login_log_daily_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly log files merged into one text file per server and day, every
    line kept as it is; returns the lines of the merged files."""
    out = f"{run_dir(spark, 'login_log_daily_compaction')}/logs"
    lines = _lines(spark, tables_dir).select(daily_file("file_name").alias("file_name"), "value")
    write_lines(lines, out, single_file=True, partition_by="file_name")
    return read_lines(spark, out, partitioned_by="file_name").select("file_name", "value")


LOGIN_LOG_DAILY_COMPACTION_SQL = r"""
SELECT regexp_replace(file_name, '^([^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2})/[0-9]{2}[.]log$', '\1.log') AS file_name, value
FROM login_log
"""


def login_log_pseudonymised_export(spark: SparkSession, tables_dir: str, secret: str) -> DataFrame:
    """The login log for outside analysts: every well-formed line, with user
    names and addresses replaced by pseudonyms that stay the same as long as
    ``secret`` does.  Returns the exported rows."""
    out = f"{run_dir(spark, 'login_log_pseudonymised_export')}/logins"
    hidden = {name: pseudonym(name, secret, name) for name in ("ip", "user_name")}
    parse_login_lines(_lines(spark, tables_dir), with_times=False).select(*LOGIN_FIELDS).withColumns(hidden).write.parquet(out)
    return spark.read.parquet(out)
