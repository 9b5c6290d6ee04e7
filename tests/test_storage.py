"""Stored tables that answer a narrow question from few of their rows: cells by
row key, logins by user name, joins by bucket; and compressed files checked to
their end."""

from __future__ import annotations

import gzip
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from logflow.plans import cells as cell_jobs
from logflow.plans import logs
from logflow.sinks import cells, login_table
from logflow.sources.gzip_audit import audit_files, judge, lines_of_whole_files
from tests.oracle import assert_same
from tests.scans import scan_figure

CELLS = "row_key binary, family string, qualifier string, ts long, value binary"


def live(spark, store):
    return {(bytes(r["row_key"]), r["family"], r["qualifier"], r["ts"]): bytes(r["value"]) for r in cells.read_cells(spark, store).collect()}


def test_compaction_keeps_the_newest_versions(spark, tmp_path, monkeypatch):
    store = str(tmp_path / "cells")

    def put(segment, *rows):
        df = spark.createDataFrame([(k, "f", q, ts, v) for k, q, ts, v in rows], CELLS)
        cells.put(df, store, segment)

    put(1, (b"a", "q", 1, b"old"), (b"a", "q", 2, b"two"), (b"b", "q", 1, b""), (b"a", "Q", 1, b"other"))
    put(2, (b"a", "q", 3, b"three"), (b"a", "q", 2, b"two again"))
    want = {(b"a", "f", "q", 3): b"three", (b"a", "f", "q", 2): b"two again", (b"b", "f", "q", 1): b"", (b"a", "f", "Q", 1): b"other"}
    everything = want | {(b"a", "f", "q", 1): b"old"}
    # A compaction that stops before its end changes nothing.
    with monkeypatch.context() as stopped:
        stopped.setattr(cells, "add_marks", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            cells.compact(spark, store)
    assert live(spark, store) == everything
    for _ in range(2):
        cells.compact(spark, store)
        assert live(spark, store) == want
    assert len(list((tmp_path / "cells" / "_bases").iterdir())) == 2
    # Later puts win over the base, and the next compaction takes them in.
    put(3, (b"b", "q", 1, b"new"), (b"a", "q", 4, b"four"))
    want |= {(b"b", "f", "q", 1): b"new", (b"a", "f", "q", 4): b"four"}
    assert live(spark, store) == want
    cells.compact(spark, store, versions=1)
    assert live(spark, store) == {k: v for k, v in want.items() if k[3] == 4 or k[:3] != (b"a", "f", "q")}


def test_a_key_range_reads_few_cells(spark, tmp_path):
    store = str(tmp_path / "cells")
    key = F.format_string("%07d", F.col("id") * 7919 % 300_000).cast("binary")
    rows = spark.range(300_000).select(key.alias("row_key"), F.lit("f").alias("family"), F.lit("q").alias("qualifier"), F.lit(b"v").alias("value"))
    cells.put(rows, store)
    cells.compact(spark, store)
    found = cells.read_key_range(spark, store, b"0100000", b"0100010")
    assert sorted(bytes(r["row_key"]) for r in found.collect()) == [b"%07d" % i for i in range(100_000, 100_010)]
    base = spark.read.parquet(str(next((tmp_path / "cells" / "_bases").iterdir())))
    assert scan_figure(base.where(F.col("row_key") == F.lit(b"0100000")), "numOutputRows") < 60_000


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_new_jobs_on_stored_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(cell_jobs.cell_store_compaction(spark, folder), folder, cell_jobs.CELL_STORE_COMPACTION_SQL)
    assert_same(logs.ingested_user_logins(spark, folder), folder, logs.INGESTED_USER_LOGINS_SQL)


def test_a_rare_user_is_found_in_few_row_groups(spark, tmp_path):
    # Made-up names, long and many, so that no list of a row group's names is kept.
    draw = random.Random(3)
    names = [f"{draw.getrandbits(512):0128x}" for _ in range(60_000)]
    # A name's place says nothing about it, so least and greatest names don't help.
    lines = [("gs1/2024-03-05/01.log", f"{i}|2024年3月5日,x,1:00:00|ip|{n}|战士|女") for i, n in enumerate(names)]
    df = spark.createDataFrame(lines, "file_name string, value string").repartition(8)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 15_000)
    try:
        login_table.ingest(df, f"{tmp_path}/table", f"{tmp_path}/bad")
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    found = login_table.read_table(spark, f"{tmp_path}/table").where(F.col("user_name") == names[77])
    assert [r["id"] for r in found.collect()] == ["77"]
    assert scan_figure(found, "numOutputRows") <= 30_000


def test_files_are_judged_by_their_bytes(spark, tmp_path):
    text = b"".join(b"line %d\n" % (i * 7919) for i in range(200_000))
    packed = gzip.compress(text)
    files = {
        "whole": packed, "open end": gzip.compress(b"a\n\nb"), "two members": packed + gzip.compress(b"c\n"), "no line": gzip.compress(b""),
        # Deliberately damaged.
        "cut": packed[: len(packed) // 2], "cut in the second": packed + packed[:20], "text": b"x" * 99, "empty": b"", "changed": packed[:5000] + b"\0" * 500 + packed[5500:],
    }
    want = {
        "whole": ("whole", 200_000), "open end": ("whole", 3), "two members": ("whole", 200_001), "no line": ("whole", 0),
        "cut": ("cut", None), "cut in the second": ("cut", None), "text": ("unreadable", None), "empty": ("unreadable", None), "changed": ("unreadable", None),
    }
    assert {name: judge(data) for name, data in files.items()} == want
    for name, data in files.items():
        (tmp_path / f"file_name={name}").mkdir()
        (tmp_path / f"file_name={name}" / "part.gz").write_bytes(data)
    del want["empty"]  # Spark leaves out files without a byte.
    audit = audit_files(spark, str(tmp_path)).cache()
    assert {r["file_name"]: (r["status"], r["n_lines"]) for r in audit.collect()} == want
    lines = lines_of_whole_files(spark, str(tmp_path), audit).groupBy("file_name").count().collect()
    assert {r["file_name"]: r["count"] for r in lines} == {n: c for n, (_, c) in want.items() if c}
