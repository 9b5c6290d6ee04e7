"""Streaming jobs equal the batch answer, however the input is divided into
micro-batches and across a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logflow.sources.messages import record_stream
from logflow.streaming import state
from logflow.streaming import words as sw
from logflow.streaming.changelog import read_latest_per_key, read_snapshot
from tests import brute

UTC = dt.timezone.utc
ARROW_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def _records():
    # Made-up chat records for the test, with a retry, a late record, a
    # tombstone, invalid bytes, blank and empty messages.
    t0 = dt.datetime(2024, 3, 1, 10, 5, tzinfo=UTC)
    values = [
        b"hello you", b"hello me", b"gg  GG gg ", b"", b"   ", None, b"bad \xff\xfe x",
        b"hello world", b"hello you", b"\tgg", b"late gg",
    ]
    rows = []
    for i, v in enumerate(values):
        ts = t0 + dt.timedelta(minutes=7 * i)
        if v == b"late gg":
            ts = t0 - dt.timedelta(days=2)
        rows.append(dict(topic="chat", partition=i % 2, offset=i, timestamp=ts, key=None if i % 3 else b"p1", value=v))
    # A producer retry: same key, value and time at a later offset.
    retry = dict(rows[0])
    retry["offset"] = 100
    rows.append(retry)
    return rows


def _write_files(folder, rows, per_file):
    os.makedirs(folder, exist_ok=True)
    for i in range(0, len(rows), per_file):
        pq.write_table(pa.Table.from_pylist(rows[i : i + per_file], ARROW_SCHEMA), f"{folder}/part-{i:05d}.parquet")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_word_totals_do_not_depend_on_batching(spark):
    rows = _records()
    want = brute.word_totals(rows)
    for per_file in (1, 5, len(rows)):
        base = tempfile.mkdtemp(prefix="stream-")
        _write_files(f"{base}/in", rows, per_file)
        _run(
            sw.start_word_totals(
                record_stream(spark, f"{base}/in", max_files=2), f"{base}/ck", f"{base}/out", {"availableNow": True}
            )
        )
        got = read_latest_per_key(spark, f"{base}/out", ["word"], sw.WORD_TOTALS_SCHEMA).collect()
        assert {r["word"]: r["n"] for r in got} == want


def test_word_totals_with_files_arriving(spark):
    rows = _records()
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    once = {"availableNow": True}
    _write_files(src, rows[:5], 2)
    _run(sw.start_word_totals(record_stream(spark, src, max_files=1), f"{base}/ck", f"{base}/out", once))
    os.makedirs(src, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows[5:], ARROW_SCHEMA), f"{src}/zz-late.parquet")
    _run(sw.start_word_totals(record_stream(spark, src, max_files=1), f"{base}/ck", f"{base}/out", once))
    got = {r["word"]: r["n"] for r in read_latest_per_key(spark, f"{base}/out", ["word"], sw.WORD_TOTALS_SCHEMA).collect()}
    assert got == brute.word_totals(rows)
    assert got["hello"] == 5


def test_snapshot_dedup_and_hourly(spark):
    rows = _records()
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    _write_files(src, rows, 4)
    once = {"availableNow": True}
    _run(sw.start_word_snapshot(record_stream(spark, src, max_files=1), f"{base}/ck1", f"{base}/snap", once))
    snap = {r["word"]: r["n"] for r in read_snapshot(spark, f"{base}/snap", sw.WORD_TOTALS_SCHEMA).collect()}
    assert snap == brute.word_totals(rows)
    _run(sw.start_dedup_word_totals(record_stream(spark, src, max_files=1), f"{base}/ck2", f"{base}/dd", once))
    dd = {r["word"]: r["n"] for r in read_latest_per_key(spark, f"{base}/dd", ["word"], sw.WORD_TOTALS_SCHEMA).collect()}
    assert dd == brute.dedup_word_totals(rows)
    _run(sw.start_hourly_counts(record_stream(spark, src, max_files=1), f"{base}/ck3", f"{base}/hr", once))
    hr = read_latest_per_key(spark, f"{base}/hr", ["hour_start", "word"], sw.HOURLY_SCHEMA)
    from logflow.functions import utc_wall_clock

    got = {(r["h"], r["word"]): r["n"] for r in hr.select(utc_wall_clock("hour_start").alias("h"), "word", "n").collect()}
    assert got == brute.hourly_totals(rows)


def test_archive_is_exactly_once(spark):
    rows = _records()
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    _write_files(src, rows, 3)
    for _ in range(2):
        _run(sw.start_text_archive(record_stream(spark, src, max_files=1), f"{base}/ck", f"{base}/arch", {"availableNow": True}))
    archived = spark.read.parquet(f"{base}/arch")
    assert archived.count() == len(rows)
    assert archived.select("topic", "partition", "offset").distinct().count() == len(rows)
    bad = archived.where(F.col("offset") == 6).first()["value"]
    assert bad == "bad �� x"


def test_message_jobs_on_tables(spark, sf_small):
    from logflow.plans import words

    rows = brute.message_rows(os.path.join(sf_small, "word_messages.parquet"))
    got = {r["word"]: r["n"] for r in words.message_word_totals(spark, sf_small).collect()}
    assert got == brute.word_totals(rows)
    got = {r["word"]: r["n"] for r in words.message_dedup_word_totals(spark, sf_small).collect()}
    assert got == brute.dedup_word_totals(rows)
    assert {r["word"]: r["n"] for r in words.word_totals_snapshot(spark, sf_small).collect()} == brute.word_totals(rows)
    tokens = words.message_token_stream(spark, sf_small)
    assert tokens.count() == sum(len(brute.tokens(brute.decode(r["value"]))) for r in rows)


def test_changelog_compaction_keeps_totals(spark):
    from logflow.streaming.changelog import compact

    rows = _records()
    base = tempfile.mkdtemp(prefix="stream-")
    src = f"{base}/in"
    once = {"availableNow": True}
    _write_files(src, rows[:6], 2)
    _run(sw.start_word_totals(record_stream(spark, src, max_files=1), f"{base}/ck", f"{base}/out", once))
    assert compact(spark, f"{base}/out", ["word"], sw.WORD_TOTALS_SCHEMA) is not None
    pq.write_table(pa.Table.from_pylist(rows[6:], ARROW_SCHEMA), f"{src}/zz-more.parquet")
    _run(sw.start_word_totals(record_stream(spark, src, max_files=1), f"{base}/ck", f"{base}/out", once))
    got = read_latest_per_key(spark, f"{base}/out", ["word"], sw.WORD_TOTALS_SCHEMA).collect()
    assert {r["word"]: r["n"] for r in got} == brute.word_totals(rows)
    compact(spark, f"{base}/out", ["word"], sw.WORD_TOTALS_SCHEMA)
    got = read_latest_per_key(spark, f"{base}/out", ["word"], sw.WORD_TOTALS_SCHEMA).collect()
    assert {r["word"]: r["n"] for r in got} == brute.word_totals(rows)


def test_message_jobs_read_a_file_and_a_folder_alike(spark):
    from logflow.plans import words

    jobs = [
        words.message_word_totals, words.word_totals_snapshot, words.message_text_stream, words.message_token_stream,
        words.hourly_chat_word_counts, words.message_dedup_word_totals,
    ]
    one, many = tempfile.mkdtemp(prefix="one-"), tempfile.mkdtemp(prefix="many-")
    pq.write_table(pa.Table.from_pylist(_records(), ARROW_SCHEMA), f"{one}/word_messages.parquet")
    _write_files(f"{many}/word_messages.parquet", _records(), 5)
    for job in jobs:
        rows = [sorted(map(str, job(spark, folder).collect())) for folder in (one, many)]
        assert rows[0] and rows[0] == rows[1], job.__name__
    totals = {tuple(r) for r in words.message_word_totals(spark, many).collect()}
    sample = [tuple(r) for r in words.stream_state_console_sample(spark, many).collect()]
    assert len(sample) == min(10, len(totals)) and set(sample) <= totals


def test_published_snapshot_is_one_table(spark):
    out = tempfile.mkdtemp(prefix="published-")
    _write_files(f"{out}/in", _records(), 3)
    _run(sw.start_word_snapshot(
        record_stream(spark, f"{out}/in", max_files=1), checkpoint=f"{out}/c", published=f"{out}/p", trigger={"availableNow": True},
    ))
    words = spark.read.parquet(f"{out}/p").select("word")
    assert words.count() == words.distinct().count() == len(brute.word_totals(_records()))


def test_broker_subscription_options():
    from logflow.sources.messages import broker_options

    assert broker_options("a:9092,b:9092", "chat", failOnDataLoss="false") == {
        "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "chat", "startingOffsets": "latest", "failOnDataLoss": "false",
    }


def test_default_trigger_takes_in_files_as_they_arrive(spark):
    rows = _records()
    base = tempfile.mkdtemp(prefix="stream-")
    _write_files(f"{base}/in", rows[:4], 4)
    query = sw.start_word_totals(record_stream(spark, f"{base}/in"), f"{base}/ck", f"{base}/out")
    try:
        query.processAllAvailable()
        pq.write_table(pa.Table.from_pylist(rows[4:], ARROW_SCHEMA), f"{base}/in/later.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_latest_per_key(spark, f"{base}/out", ["word"], sw.WORD_TOTALS_SCHEMA).collect()
    assert {r["word"]: r["n"] for r in got} == brute.word_totals(rows)


def test_totals_in_saved_state_survive_a_restart(spark):
    rows = _records()
    base = tempfile.mkdtemp(prefix="state-")
    batches = []
    for i, part in enumerate((rows[:5], rows[5:])):
        _write_files(f"{base}/in/part{i}", part, 3)
        _run(sw.start_word_state(record_stream(spark, f"{base}/in/*", max_files=1), f"{base}/ck", {"availableNow": True}))
        batches.append(state.last_batch(spark, f"{base}/ck"))
    before, now = brute.word_totals(rows[:5]), brute.word_totals(rows)
    assert {r["word"]: r["n"] for r in state.saved_word_totals(spark, f"{base}/ck").collect()} == now
    grown = {r["word"]: (r["n_before"], r["n_now"]) for r in state.word_growth(spark, f"{base}/ck", batches[0]).collect()}
    assert grown == {w: (before.get(w, 0), n) for w, n in now.items()}
    # The state is kept in files of the disk store, and the session is as before.
    assert [f for _, _, names in os.walk(f"{base}/ck/state") for f in names if f.endswith((".zip", ".changelog"))]
    assert "RocksDB" not in spark.conf.get(state.PROVIDER)
