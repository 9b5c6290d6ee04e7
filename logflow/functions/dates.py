"""Date and time expressions for the login log's Chinese timestamps.

An ``appDate`` looks like ``2024年3月5日,星期二,13:01:37``: a date with one or
two digit month and day, a weekday (ignored; it may be wrong), and a clock
time.  Nonexistent dates such as 30 February are malformed; nothing rolls over.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SHAPE = r"^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日\z"
_CLOCK = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def chinese_day(app_date: Column | str) -> Column:
    """The calendar day of an appDate: its text before the first comma read as
    ``Y年M月D日``, month and day of one or two digits.  Anything else (ISO text,
    empty, 2月30日) gives null.

    The text is read as an ISO date, which costs a fraction of reading it by a
    date pattern."""
    text = F.substring_index(_col(app_date), ",", 1)
    return F.when(text.rlike(DAY_SHAPE), F.translate(text, "年月日", "--").try_cast("date"))


def event_time(app_date: Column | str, day: Column | None = None) -> Column:
    """Full wall-clock event time (timestamp without zone) of an appDate with
    exactly three comma parts: a real date, an ignored weekday and H:M:S
    (one or two digits each, a valid clock time).

    The clock is checked by shape and then read together with the ISO day by
    a cast, which rejects out-of-range hours, minutes and seconds.  Each part
    is referenced once or twice, so the expression stays small wherever the
    optimizer copies it (filters are not de-duplicated by code generation).
    """
    c = _col(app_date)
    day = chinese_day(c) if day is None else day
    parts = F.split(c, ",", -1)
    clock = F.get(parts, 2)
    shaped = (F.size(parts) == 3) & clock.rlike(_CLOCK)
    return F.when(shaped, F.concat(day.cast("string"), F.lit(" "), clock).try_cast("timestamp_ntz"))


def epoch_millis(wall_clock: Column | str, zone: str = "UTC") -> Column:
    """Epoch milliseconds of a timestamp without zone read as wall-clock time
    in ``zone``.  Independent of the session time zone.

    The input is referenced once (shifted to UTC wall-clock time, then
    measured from the epoch), so a filter on the result stays cheap even when
    the optimizer inlines the input's own expression into it.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(wall_clock))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MILLISECOND", epoch, utc)


def utc_wall_clock(ts: Column | str) -> Column:
    """A zoned timestamp as its UTC wall-clock time (timestamp without zone),
    whatever the session time zone is."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch)


def hour_floor_utc(ts: Column | str) -> Column:
    """A zoned timestamp truncated to its hour in UTC."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))
