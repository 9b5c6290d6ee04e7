"""Operators checked against plain-Python versions and hand-derived results."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from logflow.operators.components import component_groups, linked_groups
from logflow.operators.keyed import join_chain, ranked_top, sorted_list_by_key, sorted_with_position, sum_by_key
from logflow.operators.logins import approx_daily_users
from logflow.operators.sessions import sessions
from logflow.operators.words import approx_distinct_words, pair_lines, tokens, word_counts
from logflow.plans import logs, words
from tests import brute


def test_word_count_keeps_case_tabs_and_empty_tokens(spark):
    lines = spark.createDataFrame([("gg GG  gg",), ("a\tb gg ",), ("",), ("   ",), (None,)], "value string")
    got = {r["word"]: r["n"] for r in word_counts(lines).collect()}
    assert got == {"gg": 3, "GG": 1, "": 2, "a\tb": 1}
    assert tokens(lines).count() == 7
    assert "(gg,3)" in {r["line"] for r in pair_lines(word_counts(lines)).collect()}


def test_keyed_sums_and_lists_with_ties_and_nulls(spark):
    scores = spark.createDataFrame(
        [("class_01", 7), ("class_01", 7), ("class_02", None), ("class_01", 0), (None, 5)], "k string, v int"
    )
    assert {r["k"]: r["total"] for r in sum_by_key(scores, "k", "v").collect()} == {"class_01": 14, "class_02": None, None: 5}
    lists = {r["k"]: r["l"] for r in sorted_list_by_key(scores, "k", "v", "l").collect()}
    assert lists == {"class_01": [0, 7, 7], "class_02": [None], None: [5]}


def test_join_chain_multiplies_repeated_keys(spark):
    names = spark.createDataFrame([(11, "欧阳"), (11, "O'Neil"), (12, None), (14, "x")], "id int, name string")
    marks = spark.createDataFrame([(11, 0), (11, 55), (12, 55), (13, 1)], "id int, score int")
    sexes = spark.createDataFrame([(11, "女"), (12, ""), (14, "男")], "id int, sex string")
    got = {tuple(r) for r in join_chain([names, marks, sexes], "id").collect()}
    assert got == {
        (11, "欧阳", 0, "女"), (11, "欧阳", 55, "女"), (11, "O'Neil", 0, "女"), (11, "O'Neil", 55, "女"), (12, None, 55, ""),
    }
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    b = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k int")
    assert join_chain([a, b], "k").count() == 4
    assert join_chain([a, b], "k", null_safe=True).count() == 5


def test_sorted_positions_and_top_with_ties(spark):
    df = spark.createDataFrame([(40, "d"), (40, "b"), (None, "n"), (99, "z")], "score int, tag string")
    order = [F.col("score").desc_nulls_last(), F.col("tag").asc()]
    ranked = sorted_with_position(df.repartition(3), order)
    assert [(r["pos"], r["tag"]) for r in ranked.orderBy("pos").collect()] == [(1, "z"), (2, "b"), (3, "d"), (4, "n")]
    assert [(r["rank"], r["tag"]) for r in ranked_top(df, order, 2).orderBy("rank").collect()] == [(1, "z"), (2, "b")]


def test_positions_with_a_column_outside_the_sort_key(spark):
    df = spark.range(0, 2_000_000, 1, 12).select((F.col("id") * 7919 % 500_000).alias("k"), F.uuid().alias("other"))
    found = sorted_with_position(df, [F.col("k").asc()]).agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).first()
    assert tuple(found) == (2_000_000, 1, 2_000_000)


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    hub = spark.range(1001, 1500).select(F.col("id").alias("a"), F.lit(1500).cast("long").alias("b"))
    groups = linked_groups(chain.union(hub), "a", "b").groupBy("group").count().collect()
    assert {(r["group"], r["count"]) for r in groups} == {(1, 400), (1001, 500)}
    assert linked_groups(chain.limit(0), "a", "b").count() == 0


def test_sessions_match_plain_python(spark):
    # Made-up events: a busy user spanning many hour buckets, gaps of exactly
    # and just over 30 minutes, equal times, a repeat.
    t0 = dt.datetime(2024, 3, 1, 0, 0, 0)
    ev = []
    for i in range(200):
        ev.append(("busy", t0 + dt.timedelta(minutes=29 * i + (i // 7) * 2), str(i)))
    ev += [("a", t0, "x1"), ("a", t0 + dt.timedelta(minutes=30), "x2"), ("a", t0 + dt.timedelta(minutes=60, seconds=1), "x3")]
    ev += [("a", t0 + dt.timedelta(minutes=60, seconds=1), "x4"), ("a", t0, "x1")]
    df = spark.createDataFrame(ev, "user_name string, event_time timestamp_ntz, id string")
    got = {tuple(r) for r in sessions(df, 1800).select("user_name", "session_start", "session_end", "n_events").collect()}
    assert got == brute.sessions(ev, dt.timedelta(minutes=30))


@pytest.mark.parametrize("gap", [0, 60, 1800, 7200])
def test_sessions_count_ids_that_come_back_once(spark, gap):
    # Made-up events: few ids, so that most return in the same and in later sessions.
    pick = random.Random(gap)
    t0, span = dt.datetime(1969, 12, 31, 12, 0, 0), 40 * max(gap, 1)
    ev = [(pick.choice("ab"), t0 + dt.timedelta(seconds=pick.randrange(span)), str(pick.randrange(9))) for _ in range(150)]
    df = spark.createDataFrame(ev, "user_name string, event_time timestamp_ntz, id string")
    assert sorted(tuple(r) for r in sessions(df, gap).collect()) == sorted(brute.sessions(ev, dt.timedelta(seconds=gap)))


def test_sessions_of_incomplete_events(spark):
    # Made-up events without a user, a time or an id.
    t = dt.datetime(2024, 3, 1)
    ev = [(None, t, "1"), ("a", None, "2"), ("a", t, None), ("b", t, None), ("b", t, ""), ("", t, "3")]
    df = spark.createDataFrame(ev, "user_name string, event_time timestamp_ntz, id string")
    assert sorted(tuple(r) for r in sessions(df).collect()) == [("", t, t, 1), ("a", t, t, 0), ("b", t, t, 1)]
    assert sessions(df.limit(0)).count() == 0


def test_components_match_union_find(spark):
    # Made-up users and addresses for the test.
    pairs = [("u1", "ip1"), ("u2", "ip1"), ("u2", "ip2"), ("u3", "ip2"), ("u4", ""), ("u5", "ip9"), ("u0", "ip9"), ("u6", "ipx")]
    df = spark.createDataFrame(pairs, "user_name string, ip string")
    got = {r["user_name"]: (r["group_id"], r["group_size"]) for r in component_groups(df, "user_name", "ip").collect()}
    assert got == brute.components(pairs)


def test_shared_ip_groups_on_tables(spark, sf_small):
    from tests.oracle import duck_rows

    pairs = duck_rows(sf_small, logs.LOGIN_LINES_SQL + "SELECT user_name, ip FROM lines")
    got = {r["user_name"]: (r["group_id"], r["group_size"]) for r in logs.shared_ip_account_groups(spark, sf_small).collect()}
    assert got == brute.components(pairs)


def test_approximate_jobs_within_bounds(spark, sf_small):
    from tests.oracle import duck_rows

    exact = dict(duck_rows(sf_small, logs.LOGIN_LINES_SQL + "SELECT day, count(DISTINCT user_name) FROM lines WHERE day IS NOT NULL GROUP BY day"))
    approx = {r["day"]: r["n_users_approx"] for r in logs.approx_daily_active_users(spark, sf_small).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    shares = dict(duck_rows(sf_small, logs.LOGIN_LINES_SQL + "SELECT user_name, count(*) / sum(count(*)) OVER () FROM lines GROUP BY user_name"))
    heavy = {r["user_name"]: r["share_approx"] for r in logs.approx_top_users(spark, sf_small).collect()}
    assert {u for u, s in shares.items() if s >= 0.01} <= set(heavy)
    assert all(shares[u] >= 0.009 and abs(s - shares[u]) <= 0.05 * shares[u] for u, s in heavy.items())

    rows = brute.message_rows(os.path.join(sf_small, "word_messages.parquet"))
    totals = brute.word_totals(rows)
    est = words.approx_distinct_words(spark, sf_small).first()["n_words_approx"]
    assert abs(est - len(totals)) <= 0.02 * len(totals)
    t20 = sorted(totals.values(), reverse=True)[19]
    top = {r["word"]: r["n_approx"] for r in words.approx_top_words(spark, sf_small).collect()}
    assert len(top) == 20
    assert all(totals[w] >= 0.98 * t20 and abs(n - totals[w]) <= 0.01 * totals[w] for w, n in top.items())
    assert {w for w, n in totals.items() if n > 1.02 * t20} <= set(top)


def test_sender_counts_match_plain_python(spark, sf_small):
    rows = brute.message_rows(os.path.join(sf_small, "word_messages.parquet"))
    want = {}
    for r in rows:
        k = brute.decode(r["key"])
        m, t, lo, hi = want.get(k, (0, 0, r["timestamp"], r["timestamp"]))
        want[k] = (m + 1, t + len(brute.tokens(brute.decode(r["value"]))), min(lo, r["timestamp"]), max(hi, r["timestamp"]))
    got = words.sender_message_counts(spark, sf_small).collect()
    assert len(got) == len(want)
    for r in got:
        m, t, lo, hi = want[r["sender"]]
        assert (r["n_messages"], r["n_tokens"]) == (m, t)
        assert r["first_ts"].timestamp() == lo.timestamp() and r["last_ts"].timestamp() == hi.timestamp()


def test_positions_are_a_gapless_ordering(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 997).alias("k"), F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id") % 101).alias("v")
    )
    out = sorted_with_position(df, [F.col("v").desc_nulls_last(), F.col("k").asc()]).collect()
    ranked = sorted(out, key=lambda r: r["pos"])
    assert [r["pos"] for r in ranked] == list(range(1, len(out) + 1))
    keys = [((-r["v"]) if r["v"] is not None else float("inf"), r["k"]) for r in ranked]
    assert keys == sorted(keys)


def test_estimates_count_empty_names_and_tokens(spark):
    day = dt.date(2024, 3, 1)
    logins = spark.createDataFrame([(day, ""), (day, ""), (day, "a"), (None, "b")], "day date, user_name string")
    assert [tuple(r) for r in approx_daily_users(logins).collect()] == [(day, 2.0)]
    texts = spark.createDataFrame([("",), ("a b",), ("   ",)], "value string")
    assert approx_distinct_words(texts).first()[0] == 3.0
