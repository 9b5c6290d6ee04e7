"""Edge cases of the column expressions and readers, on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logflow.functions import (
    chinese_day,
    decimal_double,
    decode_utf8,
    epoch_millis,
    event_time,
    java_trim,
    join_fields,
    space_tokens,
    split_fields,
    strict_int,
    utf16_length,
)
from logflow.sources.loginlog import parse_login_lines, quarantine_reason
from logflow.sources.text import parse_people, parse_person


def _one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_space_tokens_follow_single_space_rule(spark):
    rows = [(" a  b  ",), ("",), ("  ",), ("a\tb",), ("x",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(space_tokens("s").alias("t"))
    assert [r["t"] for r in df.collect()] == [["", "a", "", "b"], [""], [], ["a\tb"], ["x"], None]


def test_split_fields_drops_only_trailing_empties(spark):
    cases = {"a||b||": ["a", "", "b"], "": [""], "|||": [], "|a": ["", "a"], "a,1,extra": ["a,1,extra"]}
    for text, want in cases.items():
        assert _one(spark, split_fields("s", "|"), text) == want


def test_java_trim_removes_tabs_and_controls(spark):
    assert _one(spark, java_trim("s"), " \t30 \r") == "30"
    assert _one(spark, java_trim("s"), " Ann ") == "Ann"


def test_strict_int_rejects_non_integers(spark):
    got = {t: _one(spark, strict_int("s"), t) for t in ["42", "-7", "42岁", "23.5", "", "99999999999", "14\r", " 4"]}
    assert got == {"42": 42, "-7": -7, "42岁": None, "23.5": None, "": None, "99999999999": None, "14\r": None, " 4": None}


def test_decimal_double(spark):
    got = {t: _one(spark, decimal_double("s"), t) for t in ["17", "17.0", "id17", "1e5", ""]}
    assert got == {"17": 17.0, "17.0": 17.0, "id17": None, "1e5": None, "": None}


def test_chinese_day_widths_and_invalid_dates(spark):
    cases = {
        "2016年2月1日,星期一,10:01:37": dt.date(2016, 2, 1),
        "2016年02月01日": dt.date(2016, 2, 1),
        "2016年2月30日,星期二,10:00:00": None,
        "2016-02-01 10:01:37": None,
        "": None,
    }
    for text, want in cases.items():
        assert _one(spark, chinese_day("s"), text) == want


def test_event_time_needs_three_parts_and_valid_clock(spark):
    cases = {
        "2016年2月1日,星期一,10:01:37": dt.datetime(2016, 2, 1, 10, 1, 37),
        "2016年2月1日,星期日,1:2:3": dt.datetime(2016, 2, 1, 1, 2, 3),
        "2016年2月1日,10:01:37": None,
        "2016年2月1日,星期一,24:00:00": None,
        "2016年2月30日,星期一,10:01:37": None,
    }
    for text, want in cases.items():
        assert _one(spark, event_time("s"), text) == want


def test_epoch_millis_in_zones(spark):
    t = spark.createDataFrame([(dt.datetime(2016, 2, 1, 10, 1, 37),)], "t timestamp_ntz")
    row = t.select(epoch_millis("t").alias("u"), epoch_millis("t", "Asia/Shanghai").alias("s")).first()
    assert (row["u"], row["s"]) == (1454320897000, 1454292097000)


def test_utf16_length(spark):
    assert _one(spark, utf16_length("s"), "a😀") == 3
    assert _one(spark, utf16_length("s"), None) is None
    assert _one(spark, utf16_length("s"), "Marry") == 5


def test_join_fields_renders_null(spark):
    df = spark.createDataFrame([("a", None, "b")], "x string, y string, z string")
    assert df.select(join_fields(["x", "y", "z"]).alias("r")).first()["r"] == "a,null,b"


def test_login_parsing_keeps_inner_empty_fields(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame(
        [
            ("f", "1|2024年3月5日,星期二,13:01:37|1.2.3.4|u|战士||x|y"),
            ("f", "2|2024年3月5日,星期二,13:01:37|1.2.3.4|u|战士|"),
            ("f", "   "),
            ("f", "3|2024年2月30日,星期五,00:00:00|ip|u|z|男"),
        ],
        "file_name string, value string",
    )
    parsed = parse_login_lines(lines).collect()
    assert [(r["id"], r["sex"]) for r in parsed] == [("1", ""), ("3", "男")]
    reasons = [r["r"] for r in lines.select(quarantine_reason("value").alias("r")).collect()]
    assert reasons == [None, "short", "blank", "bad_date"]


def test_people_and_person_parsing(spark):
    # Made-up people and person lines for the test.
    people = spark.createDataFrame(
        [(" Ann ,\t30 ",), ("a,1,extra",), (",2",), ("short",), ("a,",), ("",)], "value string"
    )
    assert [tuple(r) for r in parse_people(people).collect()] == [(" Ann ", "30"), ("a", "1"), ("", "2")]
    person = spark.createDataFrame(
        [("Bo,M, 42",), ("Cy,F,42岁",), ("Di,F,99999999999",), ("Ed,M",), ("Fa,,7,x",)], "value string"
    )
    assert [tuple(r) for r in parse_person(person).collect()] == [("Bo", "M", 42), ("Fa", "", 7)]


def test_fail_mode_raises_even_under_count(spark):
    import pytest

    people = spark.createDataFrame([("a,1",), ("short",)], "value string")
    with pytest.raises(Exception):
        parse_people(people, on_error="fail").count()


def test_gbk_decoding_replaces_bad_bytes(spark):
    from logflow.sources.text import parse_gbk_users

    # Made-up GBK user lines for the test, one with invalid FF FF bytes.
    rows = [
        (bytes.fromhex("312cc0eecbc42cc5ae2c2261") + b",b\"",),  # 1,李四,女,"a,b"
        (b"  17.0,x,\xc4\xd0,hi\xff\xff  ",),
        (b"id17,x,y,z",),
        (b"2,x,y",),
    ]
    df = spark.createDataFrame(rows, "value binary")
    got = [tuple(r) for r in parse_gbk_users(df).collect()]
    assert got == [(1.0, "李四", "女", '"a'), (17.0, "x", "男", "hi��")]


def test_time_range_keeps_start_and_drops_end(spark):
    import datetime as dt

    from logflow.operators.logins import in_time_range

    rows = [
        ("a", dt.datetime(2016, 2, 1, 10, 1, 37)),
        ("b", dt.datetime(2016, 2, 1, 10, 1, 38)),
        ("c", dt.datetime(2016, 2, 1, 10, 1, 36)),
        ("d", None),
    ]
    df = spark.createDataFrame(rows, "id string, event_time timestamp_ntz")
    kept = in_time_range(df, 1454320897000, 1454320898000)
    assert [r["id"] for r in kept.collect()] == ["a"]
    shanghai = in_time_range(df, 1454292097000, 1454292098000, "Asia/Shanghai")
    assert [r["id"] for r in shanghai.collect()] == ["a"]
    assert in_time_range(df, 5, 5).count() == 0


def test_split_fields_matches_classic_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    def classic(text, sep="|"):
        parts = text.split(sep)
        if text == "":
            return [""]
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.text(alphabet="ab| ", max_size=8), min_size=1, max_size=30))
    def check(texts):
        df = spark.createDataFrame([(t,) for t in texts], "s string")
        got = [r["f"] for r in df.select(split_fields("s", "|").alias("f")).collect()]
        assert got == [classic(t) for t in texts]

    check()


def test_latest_cells_and_write_back(spark):
    from logflow.plans.cells import type_count_cells
    from logflow.sources.widecolumn import latest_values

    # Made-up cells: r1 has two versions of apos:type, r4 only another
    # scanned column, r5 only an unscanned column.
    cells = spark.createDataFrame(
        [
            (b"r1", "apos", "type", 1, b"old"),
            (b"r1", "apos", "type", 2, b"A"),
            (b"r2", "apos", "type", 1, b"A"),
            (b"r3", "apos", "type", 5, b"B"),
            (b"r4", "t_user_info", "user_001", 1, b"hi"),
            (b"r5", "apos", "region", 1, b"north"),
        ],
        "row_key binary, family string, qualifier string, ts long, value binary",
    )
    latest = latest_values(cells, {"user_001": "t_user_info:user_001", "apos_type": "apos:type"})
    counts = {r["apos_type"]: r["n"] for r in latest.groupBy("apos_type").count().withColumnRenamed("count", "n").collect()}
    assert counts == {"A": 2, "B": 1, None: 1}
    out = type_count_cells(latest).collect()
    by_key = {}
    for r in out:
        by_key.setdefault(bytes(r["row_key"]), {})[r["qualifier"]] = bytes(r["value"]).decode()
    groups = {frozenset(d.items()) for d in by_key.values()}
    assert groups == {
        frozenset({"type": "A", "count": "2"}.items()),
        frozenset({"type": "B", "count": "1"}.items()),
        frozenset({"count": "1"}.items()),
    }
    again = {bytes(r["row_key"]) for r in type_count_cells(latest).collect()}
    assert again == set(by_key)


def test_registered_functions_in_sql(spark):
    from logflow.functions.sql import register_is_adult, register_log_day, register_name_length

    rows = [("a", 17), ("欧阳😀", 18), (None, None), ("", 19)]
    spark.createDataFrame(rows, "name string, age int").createOrReplaceTempView("ages_at_the_limit")
    name_len, is_adult = register_name_length(spark), register_is_adult(spark)
    got = spark.sql(f"SELECT {name_len}(name) AS l, {is_adult}(age) AS a FROM ages_at_the_limit").collect()
    assert {tuple(r) for r in got} == {(1, False), (4, True), (None, None), (0, True)}
    day = register_log_day(spark)
    dates = ["2024年3月5日,x", "2024年03月05日", "2024年003月05日", "2024年3月005日", "24年3月5日", "2024年2月30日"]
    got = [str(spark.sql(f"SELECT {day}('{d}') AS d").first()["d"]) for d in dates]
    assert got == ["2024-03-05", "2024-03-05", "None", "None", "None", "None"]


def test_days_take_one_or_two_digits(spark):
    rows = [("2024年3月5日,星期二,13:01:37",), ("2024年003月05日,星期二,13:01:37",), ("2024年3月005日,星期二,13:01:37",)]
    got = spark.createDataFrame(rows, "d string").select(chinese_day("d").cast("string"), event_time("d").cast("string"))
    assert [tuple(r) for r in got.collect()] == [("2024-03-05", "2024-03-05 13:01:37"), (None, None), (None, None)]


def test_every_invalid_byte_gives_one_mark(spark):
    # Deliberately broken bytes, with the expected texts written by hand.
    cases = [
        (b"ok \xe4\xb8\xad", "ok 中"), (b"\xe4\xb8", "\ufffd\ufffd"), (b"a\xf0\x9f\x98b", "a\ufffd\ufffd\ufffdb"),
        (b"\xff\xfe", "\ufffd\ufffd"), (b"\xc0\xaf\xe4\xb8\xad", "\ufffd\ufffd中"), (b"\xed\xa0\x80", "\ufffd" * 3), (b"", ""), (None, None),
    ]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "i int, b binary")
    got = df.select("i", decode_utf8("b").alias("t")).orderBy("i").collect()
    assert [r["t"] for r in got] == [want for _, want in cases]



def test_doubling_and_even_filter(spark):
    nums = spark.range(1, 11).select(F.col("id").cast("int").alias("n"))
    assert [r["d"] for r in nums.select((F.col("n") * 2).alias("d")).collect()] == list(range(2, 21, 2))
    assert [r["n"] for r in nums.where(F.col("n") % 2 == 0).collect()] == [2, 4, 6, 8, 10]
