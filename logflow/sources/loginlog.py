"""Login-log lines: ``id|appDate|ip|userName|zhiye|sex`` plus optional extra
fields.

A line is well-formed when splitting on ``|`` (trailing empty fields dropped)
gives six or more fields.  Fields are kept exactly as written; extra fields
are ignored.  ``day`` and ``event_time`` are derived columns: Catalyst prunes
them away from plans that do not use them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions import chinese_day, event_time, java_trim, split_fields
from logflow.operators.keyed import evaluate_once

LOGIN_FIELDS = ["id", "app_date", "ip", "user_name", "zhiye", "sex"]
MIN_FIELDS = len(LOGIN_FIELDS)


def login_fields(value: Column | str = "value") -> Column:
    """The pipe-split fields of a login line."""
    return split_fields(value, "|")


def parse_login_lines(lines: DataFrame, with_times: bool = True, keep_short: bool = False) -> DataFrame:
    """Well-formed login lines as typed rows.

    ``lines`` has ``value`` (one line of text) and optionally ``file_name``.
    Output: the six fields as strings, ``file_name`` when present, and with
    ``with_times`` the derived ``day`` (date) and ``event_time``
    (timestamp without zone).  Repeated lines stay repeated.  With ``keep_short``
    lines of fewer fields stay too; their fields, day and time are null.
    """
    f = login_fields("value")
    keep = [c for c in ("file_name",) if c in lines.columns]
    if keep_short:
        parsed = lines.select(*keep, "value", F.when(F.size(f) >= MIN_FIELDS, f).alias("_f"))
    else:
        parsed = lines.select(*keep, "value", f.alias("_f")).where(F.size("_f") >= MIN_FIELDS)
    out = parsed.select(
        *keep,
        "value",
        *[F.get("_f", i).alias(name) for i, name in enumerate(LOGIN_FIELDS)],
    )
    if with_times:
        day = chinese_day("app_date")
        out = out.withColumn("day", day).withColumn(
            "event_time", event_time("app_date", F.col("day"))
        )
    return out


def _reason(value: Column, fields: Column, day: Column) -> Column:
    # A blank line has no separator, so only short lines can be blank.
    return F.when(F.size(fields) < MIN_FIELDS, F.when(java_trim(value) == "", F.lit("blank")).otherwise(F.lit("short"))).when(
        day.isNull(), F.lit("bad_date")
    )


def quarantine_reason(value: Column | str = "value") -> Column:
    """Why a raw login line cannot be parsed, or null when it can:
    ``blank`` (only characters up to U+0020), ``short`` (fewer than six
    fields) or ``bad_date`` (the appDate's day is not a real Y年M月D日 date)."""
    v = F.col(value) if isinstance(value, str) else value
    f = login_fields(v)
    return _reason(v, f, chinese_day(F.get(f, 1)))


def classified_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Every line with ``columns`` out of the input's own, the six fields,
    ``day``, ``event_time`` and ``reason`` (see ``quarantine_reason``; null for
    a well-formed line with a day).  Rejected lines have no fields or times.

    Each line is split and its date read once, whatever is filtered or
    grouped afterwards.
    """
    split = lines.withColumn("_f", login_fields("value"))
    dated = split.withColumn("_day", chinese_day(F.get("_f", 1)))
    tagged = dated.withColumn("reason", _reason(F.col("value"), F.col("_f"), F.col("_day")))
    good = F.col("reason").isNull()
    derived = {name: F.get("_f", i) for i, name in enumerate(LOGIN_FIELDS)}
    derived |= {"day": F.col("_day"), "event_time": event_time(F.get("_f", 1), F.col("_day"))}
    return evaluate_once(tagged, [F.when(good, derived[c]).alias(c) if c in derived else c for c in columns])


def split_login_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with a day, quarantined lines with a reason).

    Both sides come from one expression, so every input line lands on exactly
    one side.  The typed side carries the six fields, ``day``, ``event_time``
    and ``file_name``; the quarantine carries ``file_name``, ``value`` and
    ``reason``.
    """
    typed = ["file_name", "value", *LOGIN_FIELDS, "day", "event_time", "reason"]
    good = classified_lines(lines, typed).where(F.col("reason").isNull()).drop("reason")
    bad = classified_lines(lines, ["file_name", "value", "reason"]).where(F.col("reason").isNotNull())
    return good, bad


def daily_file(file_name: Column | str = "file_name") -> Column:
    """The daily log that an hourly one belongs to: ``gs001/2024-03-05/13.log``
    gives ``gs001/2024-03-05.log``.  Other names stay as they are."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, r"^([^/]+/[0-9]{4}-[0-9]{2}-[0-9]{2})/[0-9]{2}\.log\z", "$1.log")


def file_day(file_name: Column | str = "file_name") -> Column:
    """The date in the second ``/``-separated part of a log file name
    (``gs001/2024-03-05/13.log`` gives 2024-03-05); null when absent."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_date(F.get(F.split(c, "/", -1), 1), "yyyy-MM-dd")
