"""GBK jobs against plain Python over the same bytes."""

from __future__ import annotations

import collections
import os
import re

import pyarrow.parquet as pq
from logflow.sources.text import parse_gbk_users


def _gbk_rows(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "gbk_user_lines.parquet")).to_pylist()


def _accepted(rows):
    out = []
    for r in rows:
        text = bytes(r["value"]).decode("gbk", "replace")
        text = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", text)
        fields = text.split(",")
        if text != "":
            while fields and fields[-1] == "":
                fields.pop()
        first = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", fields[0]) if fields else ""
        if len(fields) >= 4 and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", first):
            out.append((float(first), fields[1], fields[2], fields[3]))
    return out


def test_reading_gbk_leaves_the_session_as_it_was(spark):
    setting = "spark.sql.legacy.javaCharsets"
    before = spark.conf.get(setting)
    # A made-up line with a byte pair that is no character.
    lines = spark.createDataFrame([("7,李雷,男,".encode("gbk") + b"ok\xff\xff",)], "value binary")
    users = parse_gbk_users(lines)
    assert spark.conf.get(setting) == before
    assert [tuple(r) for r in users.where("id > 1").collect()] == [(7.0, "李雷", "男", "ok\ufffd\ufffd")]
