"""Login analytics over parsed login lines (see ``sources.loginlog``).

Every report is a grouped aggregation; Spark aggregates partially inside each
task before the shuffle, so a user or address holding a large share of all
lines costs one partial row per task, not one task of all its lines.
Distinct counts are planned as a two-level aggregation keyed by the group and
the counted value, which spreads a hot group over many tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.functions import java_trim
from logflow.operators.keyed import evaluate_once, lookup_join, ranked_top
from logflow.operators.sessions import with_neighbour


def _iso_day(day: str | dt.date) -> Column:
    return F.lit(day if isinstance(day, dt.date) else dt.date.fromisoformat(day))


def count_on_day(parsed: DataFrame, day: str | dt.date) -> DataFrame:
    """One row: ``n``, the number of lines whose day equals ``day``."""
    return parsed.where(F.col("day") == _iso_day(day)).agg(F.count(F.lit(1)).alias("n"))


def lines_and_day_counts(parsed: DataFrame, day: str | dt.date) -> DataFrame:
    """One row: all lines and the lines on ``day``, in a single pass."""
    return parsed.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("day") == _iso_day(day)).alias("n_on_day"),
    )


def in_time_range(parsed: DataFrame, start_ms: int, end_ms: int, zone: str = "UTC") -> DataFrame:
    """Lines whose event time, read as wall-clock time in ``zone``, lies in
    ``[start_ms, end_ms)`` (epoch milliseconds); null times are dropped.

    The event time is computed once before the filter, and the half-open
    test refers to it once: ``floor((ms - start) / (end - start)) == 0``.
    """
    from logflow.functions import epoch_millis
    from logflow.operators.keyed import evaluate_once

    if end_ms <= start_ms:
        return parsed.where(F.lit(False))
    ms = epoch_millis("event_time", zone)
    rows = evaluate_once(parsed, parsed.columns)
    return rows.where(F.floor((ms - F.lit(start_ms)) / F.lit(end_ms - start_ms)) == 0)


def daily_counts(parsed: DataFrame) -> DataFrame:
    """Per day: lines, distinct event ids and distinct user names."""
    return (
        parsed.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("id").alias("n_events"),
            F.count_distinct("user_name").alias("n_users"),
        )
    )


def approx_daily_users(parsed: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Per day: HyperLogLog estimate of distinct user names.

    Each task keeps one fixed-size sketch per day, so memory does not grow
    with the number of users.  The relative standard deviation is 0.8% with
    2**14 buckets and halves with every two bits more.  A sketch leaves out empty
    texts, so every name gets a character in front.
    """
    name = F.concat(F.lit("="), "user_name")
    return (
        parsed.where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(name, log_buckets)).cast("double").alias("n_users_approx"))
    )


def hourly_counts(parsed: DataFrame) -> DataFrame:
    """Lines per wall-clock hour of the day, over all days."""
    return (
        evaluate_once(parsed, ["event_time"])
        .where(F.col("event_time").isNotNull())
        .groupBy(F.hour("event_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def counts_by_sex(parsed: DataFrame) -> DataFrame:
    """Per day and trimmed sex (empty becomes null): lines and distinct users."""
    sex = java_trim("sex")
    return (
        parsed.where(F.col("day").isNotNull())
        .groupBy("day", F.when(sex != "", sex).alias("sex"))
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("user_name").alias("n_users"))
    )


def user_summary(parsed: DataFrame) -> DataFrame:
    """Per user name: lines, distinct ids, active days, first and last time."""
    return parsed.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("id").alias("n_events"),
        F.count_distinct("day").alias("n_days"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def top_users(parsed: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most lines; ties by name in code-point order."""
    counts = parsed.groupBy("user_name").agg(F.count(F.lit(1)).alias("n_lines"))
    order = [F.col("n_lines").desc(), F.col("user_name").asc()]
    return ranked_top(counts, order, n).select("rank", "user_name", "n_lines")


def heavy_users(parsed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of all lines, with their share.

    The per-user counts are combined inside each task before the shuffle;
    the total is a scalar subquery over the same lines, so no row is joined
    against a one-row table and nothing passes through the driver.
    """
    total = parsed.select(F.count(F.lit(1))).scalar()
    counts = parsed.groupBy("user_name").agg(F.count(F.lit(1)).alias("n"))
    shares = counts.select("user_name", (F.col("n") / total).cast("double").alias("share_approx"))
    return shares.where(F.col("share_approx") >= min_share)


def ip_counts(parsed: DataFrame) -> DataFrame:
    """Per ip as written: lines and distinct users."""
    return parsed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("user_name").alias("n_users")
    )


_IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def ipv4_subnet(ip: Column | str) -> Column:
    """The /24 network (first three numbers as written) of a dotted IPv4
    address with every number in 0..255; null for anything else."""
    c = F.col(ip) if isinstance(ip, str) else ip
    octets = F.split(c, r"\.", -1).try_cast("array<int>")
    return F.when(c.rlike(_IPV4_SHAPE) & (F.array_max(octets) <= 255), F.substring_index(c, ".", 3))


def subnet_counts(parsed: DataFrame) -> DataFrame:
    """Per IPv4 /24: lines, distinct users and distinct addresses."""
    return (
        parsed.withColumn("subnet", ipv4_subnet("ip"))
        .where(F.col("subnet").isNotNull())
        .groupBy("subnet")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("user_name").alias("n_users"),
            F.count_distinct("ip").alias("n_ips"),
        )
    )


def multi_ip_users(parsed: DataFrame, k: int = 3) -> DataFrame:
    """Users seen from at least ``k`` distinct non-empty addresses."""
    return (
        parsed.where(F.col("ip") != "")
        .select("user_name", "ip")
        .distinct()
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("n_ips"))
        .where(F.col("n_ips") >= k)
    )


def _user_days(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("day").isNotNull()).select("day", "user_name").distinct()


def daily_new_users(parsed: DataFrame) -> DataFrame:
    """Per day: distinct users, and users whose first day it is."""
    first = F.min("day").over(Window.partitionBy("user_name"))
    return (
        _user_days(parsed)
        .withColumn("_first", first)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_users"), F.count_if(F.col("day") == F.col("_first")).alias("n_new"))
    )


def next_day_retention(parsed: DataFrame) -> DataFrame:
    """Per day: users, those back on the next calendar day, and their share.

    Each user's days are looked through in order; a user has one row per day
    at most, however many lines they write.
    """
    following = F.lead("day").over(Window.partitionBy("user_name").orderBy("day"))
    return (
        _user_days(parsed)
        .withColumn("_back", following == F.date_add("day", 1))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_users"), F.count_if("_back").alias("n_retained"))
        .withColumn("retention", (F.col("n_retained") / F.col("n_users")).cast("double"))
    )


def late_lines(parsed: DataFrame, file_day_col: str = "file_day") -> DataFrame:
    """Per file day: lines, lines whose event day is earlier, and the most
    days late."""
    late_by = F.datediff(F.col(file_day_col), F.col("day"))
    return (
        parsed.where(F.col("day").isNotNull() & F.col(file_day_col).isNotNull())
        .groupBy(file_day_col)
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("day") < F.col(file_day_col)).alias("n_late"),
            F.coalesce(F.max(F.when(late_by > 0, late_by)), F.lit(0)).cast("int").alias("max_days_late"),
        )
    )


def duplicate_ids(parsed: DataFrame) -> DataFrame:
    """Ids on two or more lines, with their line, file and distinct-text
    counts.  Lines are first combined per (id, file, digest of the text)."""
    texts = parsed.select("id", "file_name", F.sha2("value", 256).alias("value"))
    per_copy = texts.groupBy("id", "file_name", "value").agg(F.count(F.lit(1)).alias("c"))
    return (
        per_copy.groupBy("id")
        .agg(
            F.sum("c").alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct("value").alias("n_texts"),
        )
        .where(F.col("n_lines") >= 2)
    )


def with_profession(parsed: DataFrame, profession: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``label`` and ``category`` by exact code match on ``zhiye``."""
    lookup = profession.select(F.col("code").alias("zhiye"), "label", "category")
    return lookup_join(parsed, lookup, "zhiye", how)


def daily_profession_counts(parsed: DataFrame, profession: DataFrame) -> DataFrame:
    """Per day and zhiye as written: lines, with the lookup's label."""
    counts = (
        parsed.where(F.col("day").isNotNull())
        .groupBy("day", "zhiye")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )
    return with_profession(counts, profession, "left").select("day", "zhiye", "label", "n_lines")


def profession_mix(parsed: DataFrame, profession: DataFrame) -> DataFrame:
    """Per profession category (null for unknown codes): lines, distinct
    users and distinct codes."""
    return (
        with_profession(parsed, profession, "left")
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct("user_name").alias("n_users"),
            F.count_distinct("zhiye").alias("n_codes"),
        )
    )


# Chinese weekday names, Sunday first (the order of Spark's dayofweek).
WEEKDAY_NAMES = ["星期日", "星期一", "星期二", "星期三", "星期四", "星期五", "星期六"]


def weekday_mismatches(parsed: DataFrame) -> DataFrame:
    """Per day: lines whose appDate has three parts, and those whose written
    weekday is not the weekday of the date (星期天 also counts as Sunday).
    A wrong weekday points at a server clock or locale fault."""
    parts = F.split("app_date", ",", -1)
    written = F.get(parts, 1)
    expected = F.element_at(F.array(*[F.lit(w) for w in WEEKDAY_NAMES]), F.dayofweek("day"))
    sunday_alias = (F.dayofweek("day") == 1) & (written == "星期天")
    checked = parsed.where(F.col("day").isNotNull() & (F.size(parts) == 3))
    return checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if((written != expected) & ~sunday_alias).alias("n_wrong_weekday"),
    )


def server_of(file_name: Column | str = "file_name") -> Column:
    """The game server of a log file name: its first ``/``-separated part."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def server_daily_counts(parsed: DataFrame) -> DataFrame:
    """Per game server and event day: lines and distinct users."""
    return (
        parsed.where(F.col("day").isNotNull())
        .groupBy(server_of("file_name").alias("server"), "day")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("user_name").alias("n_users"))
    )


def cohort_retention(parsed: DataFrame) -> DataFrame:
    """Per first day of users and number of days after it: the users of that
    cohort with a line on that day, and their share of the cohort."""
    first = F.min("day").over(Window.partitionBy("user_name"))
    cohort = F.max(F.when(F.col("days_after") == 0, F.col("n_users"))).over(Window.partitionBy("first_day"))
    return (
        _user_days(parsed)
        .withColumn("first_day", first)
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_after"))
        .agg(F.count(F.lit(1)).alias("n_users"))
        .withColumn("share", (F.col("n_users") / cohort).cast("double"))
    )


def rolling_users(parsed: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per day with lines: the distinct users of the last 1, 7 and 30 days.

    A user counts from a day of theirs until the span has passed or their next
    day takes over.  Each (user, day) pair therefore adds one and takes one away
    again, and running totals over the days give exact counts without repeating
    a pair for every day of a span.
    """
    following = F.lead("day").over(Window.partitionBy("user_name").orderBy("day"))
    pairs = _user_days(parsed).withColumn("_next", following)
    changes = F.array(
        F.struct(F.col("day"), *[F.lit(1).alias(f"n{n}") for n in spans], F.lit(True).alias("seen")),
        *[
            F.struct(
                F.least(F.date_add("day", span), "_next").alias("day"),
                *[F.lit(-1 if n == span else 0).alias(f"n{n}") for n in spans],
                F.lit(False).alias("seen"),
            )
            for span in spans
        ],
    )
    # One row per calendar day.
    daily = (
        pairs.select(F.explode(changes).alias("_c"))
        .select("_c.*")
        .groupBy("day")
        .agg(*[F.sum(f"n{n}").alias(f"n{n}") for n in spans], F.max("seen").alias("seen"))
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.select("day", "seen", *[F.sum(f"n{n}").over(so_far).alias(f"n_{n}_day" + "s" * (n > 1)) for n in spans])
        .where("seen")
        .drop("seen")
    )


IPV4_PART = "(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Ranges are looked up among those that touch the same block of addresses.
RANGE_BLOCK = 4096
# Logins of one user are put in order within a week.
SPAN_SECONDS = 7 * 86400


def address_countries(addresses: DataFrame, ranges: DataFrame) -> DataFrame:
    """(ip, country) of the distinct IPv4 addresses in ``addresses.ip`` that
    lie in a range.

    ``ranges`` has ``ip_from``, ``ip_to`` and ``country``; of several ranges
    that hold an address the one with the greatest start counts, also where
    its country is null.
    """
    parts = F.split("ip", "[.]")
    number = sum((F.get(parts, i).cast("long") * 256 ** (3 - i) for i in range(4)), F.lit(0).cast("long"))
    well_formed = F.col("ip").rlike(rf"^{IPV4_PART}(\.{IPV4_PART}){{3}}\z")
    # Numbers are worked out for the distinct addresses, not for every line.
    distinct = evaluate_once(addresses.select("ip").distinct(), ["ip"]).where(well_formed).withColumn("number", number)
    numbered = evaluate_once(distinct, ["ip", "number", F.floor(F.col("number") / RANGE_BLOCK).alias("block")])
    blocks = F.sequence(F.floor(F.col("ip_from") / RANGE_BLOCK), F.floor(F.col("ip_to") / RANGE_BLOCK))
    return (
        numbered.join(ranges.where("ip_from <= ip_to").withColumn("block", F.explode(blocks)), "block")
        .where(F.col("number").between(F.col("ip_from"), F.col("ip_to")))
        .groupBy("ip")
        .agg(F.max(F.struct("ip_from", "country"))["country"].alias("country"))
    )


def counts_by_country(parsed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per country of the IPv4 address (see ``address_countries``): lines and
    distinct users.  Addresses that are malformed or in no range have a null
    country."""
    per_user = parsed.groupBy("ip", "user_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.join(address_countries(per_user, ranges), "ip", "left")
        .groupBy("country", "user_name")
        .agg(F.sum("n").alias("n"))
        .groupBy("country")
        .agg(F.sum("n").alias("n_lines"), F.count("user_name").alias("n_users"))
    )


def country_changes(parsed: DataFrame, ranges: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Users with a login from one country at most ``within_minutes`` after,
    or at the time of, a login from another: the number of such logins and
    their first and last time.

    A login is a distinct (user, time, country).  Each one is held against the
    latest login before it from another country, which is carried along in the
    order of time, so the work per login does not depend on how busy the user
    is.  Times are cut into spans of at least a week, so that no user's logins
    all gather in one place; the last ``within_minutes`` of a span are also read
    with the next one, where they only serve as the past of others.
    """
    gap = 60 * within_minutes
    length = max(gap, SPAN_SECONDS)
    known = address_countries(parsed, ranges).where(F.col("country").isNotNull())
    events = evaluate_once(parsed, ["user_name", "event_time", "ip"]).where(F.col("event_time").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("event_time"))
    found = events.join(known, "ip").select("user_name", "event_time", "country").distinct().withColumn("second", seconds)
    own, next_read = F.floor(F.col("second") / length), F.floor((F.col("second") + gap) / length)
    in_order = Window.partitionBy("user_name", "span").orderBy("event_time", "country")
    # The time of the login before, where that is from another country.
    other = F.when(F.lag("country").over(in_order) != F.col("country"), F.lag("second").over(in_order))
    at_once = F.lead("event_time").over(in_order) == F.col("event_time")
    return (
        found.withColumn("own", own)
        .withColumn("span", F.explode(F.array_distinct(F.array(own, next_read))))
        .select("*", other.alias("other"), at_once.alias("at_once"))
        .withColumn("latest_other", F.max("other").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("span") == F.col("own")) & (F.col("at_once") | (F.col("second") - F.col("latest_other") <= gap)))
        .groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("n_suspect"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))
    )


def profession_periods(parsed: DataFrame) -> DataFrame:
    """Each user's professions over time: one row per period in which the
    user's logins show the same ``zhiye``, from its first login
    (``valid_from``) to the first login of the next period (``valid_to``, null
    for the last).  Of several values at one time the greatest counts."""
    timed = evaluate_once(parsed, ["user_name", "event_time", "zhiye"]).where(F.col("event_time").isNotNull())
    values = timed.groupBy("user_name", "event_time").agg(F.max("zhiye").alias("zhiye"))
    starts = with_neighbour(values, "user_name", "event_time", "zhiye", "before").where(
        ~F.col("before").eqNullSafe(F.col("zhiye"))
    )
    return with_neighbour(starts, "user_name", "event_time", "event_time", "valid_to", following=True).select(
        "user_name", "zhiye", F.col("event_time").alias("valid_from"), "valid_to"
    )
