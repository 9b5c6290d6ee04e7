"""User histories, pseudonyms and the table sync on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import random
import tempfile

import pytest

from logflow.functions.pseudonyms import pseudonym
from logflow.operators.logins import country_changes, profession_periods
from logflow.sources.loginlog import daily_file

NOON = dt.datetime(2024, 3, 1, 12)


def after(**span) -> dt.datetime:
    return NOON + dt.timedelta(**span)


def test_logins_from_two_countries(spark):
    # Made-up ranges: 1.x.x.x is in AA, but for a block without a country.
    ranges = spark.createDataFrame(
        [(16777216, 16781311, "AA"), (16777472, 16777727, None), (33554432, 33554687, "BB")],
        "ip_from long, ip_to long, country string",
    )
    a, b, unknown = "1.0.0.1", "2.0.0.1", "1.0.1.1"
    logins = [
        ("exactly", NOON, a), ("exactly", after(minutes=60), b),
        ("too late", NOON, a), ("too late", after(minutes=60, seconds=1), b),
        ("at once", NOON, a), ("at once", NOON, b), ("at once", NOON, b),
        ("no country", NOON, a), ("no country", NOON, unknown),
        ("back", NOON, a), ("back", after(minutes=10), b), ("back", after(minutes=20), b), ("back", after(minutes=30), a),
        ("no time", None, a), ("no time", NOON, b),
    ]
    parsed = spark.createDataFrame(logins, "user_name string, event_time timestamp_ntz, ip string")
    assert {tuple(r) for r in country_changes(parsed, ranges).collect()} == {
        ("exactly", 1, after(minutes=60), after(minutes=60)),
        ("at once", 2, NOON, NOON),
        ("back", 3, after(minutes=10), after(minutes=30)),
    }
    assert country_changes(parsed.limit(0), ranges).count() == 0


def test_country_changes_of_a_busy_user(spark):
    # Made-up logins: many, some at one time, around the borders of weeks.
    ranges = spark.createDataFrame([(1 << 24, (1 << 24) + 9, "AA"), (2 << 24, (2 << 24) + 9, "BB")], "ip_from long, ip_to long, country string")
    border = dt.datetime(1970, 1, 1) + dt.timedelta(weeks=2826)
    draw = random.Random(5)
    logins = [
        (f"u{draw.randrange(3)}", border + dt.timedelta(weeks=draw.randrange(3), minutes=draw.randrange(-90, 90)), f"{draw.choice([1, 1, 1, 2])}.0.0.1")
        for _ in range(300)
    ]
    parsed = spark.createDataFrame(logins, "user_name string, event_time timestamp_ntz, ip string")
    for minutes in (0, 7, 60, 20000):
        gap, want = dt.timedelta(minutes=minutes), {}
        for user, time, ip in set(logins):
            if any(u == user and i != ip and time - gap <= t <= time for u, t, i in logins):
                want.setdefault(user, []).append(time)
        found = country_changes(parsed, ranges, minutes)
        assert {tuple(r) for r in found.collect()} == {(u, len(t), min(t), max(t)) for u, t in want.items()}
    # No window goes through the logins of an hour again for each login, and
    # addresses are taken apart after repeats are gone.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "RangeFrame, -" not in plan
    assert "[.]" not in plan[plan.rindex("Aggregate [ip"):]


def test_profession_periods(spark):
    logins = [
        ("u", NOON, "法师"), ("u", after(hours=5), "法师"), ("u", after(hours=5), "战士"), ("u", after(hours=5, seconds=1), "战士"),
        ("u", after(days=3), ""), ("u", after(days=3), ""), ("u", after(days=3, seconds=1), "战士"),
        ("v", NOON, "x"), ("v", None, "y"),
    ]
    parsed = spark.createDataFrame(logins, "user_name string, event_time timestamp_ntz, zhiye string")
    # 法师 is the greater of the two values at 17:00.
    want = [
        ("u", "法师", NOON, after(hours=5, seconds=1)), ("u", "战士", after(hours=5, seconds=1), after(days=3)),
        ("u", "", after(days=3), after(days=3, seconds=1)), ("u", "战士", after(days=3, seconds=1), None),
        ("v", "x", NOON, None),
    ]
    got = [tuple(r) for r in profession_periods(parsed).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_pseudonyms_are_keyed_digests(spark):
    # A made-up secret and made-up names.
    secret, names = "for this test only", ["李雷", "a", "A", "a ", "", None]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r[0]: r[1] for r in df.select("name", pseudonym("name", secret, "user")).collect()}
    key = hmac.digest(secret.encode(), b"user", hashlib.sha256)
    want = {n: hmac.new(key, n.encode(), hashlib.sha256).hexdigest() if n else n for n in names}
    assert got == want
    with pytest.raises(ValueError):
        pseudonym("name", "", "user")


def test_daily_log_names(spark):
    names = {"gs001/2024-03-05/13.log": "gs001/2024-03-05.log", "gs001/13.log": "gs001/13.log", "x": "x"}
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    assert {r[0]: r[1] for r in df.select("file_name", daily_file()).collect()} == names
