"""The typed login table: one-shot ingest, reruns, batch-by-batch merge with
a stop and resume, and reading text folders written per source file."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from logflow.sinks import login_table
from logflow.sources.loginlog import split_login_lines

# Made-up log lines for the test: a repeated id with different texts across
# days and servers, a re-sent line, a short line, a bad date and a blank line.
LINES = [
    ("gs001/2024-03-01/10.log", "1|2024年3月1日,星期五,10:00:00|1.1.1.1|ann|战士|女"),
    ("gs000/2024-03-02/09.log", "1|2024年3月1日,星期五,10:00:05|1.1.1.1|ann|法师|女"),
    ("gs000/2024-03-02/09.log", "2|2024年3月2日,星期六,09:00:00|2.2.2.2|bob|道士|男|x"),
    ("gs002/2024-03-03/01.log", "2|2024年3月2日,星期六,09:00:00|2.2.2.2|bob|道士|男|x"),
    ("gs002/2024-03-03/01.log", "3|2024年3月3日,星期日|3.3.3.3|cy|刺客|男"),
    ("gs002/2024-03-03/01.log", "4|2024年2月30日,星期五,10:00:00|4.4.4.4|di|刺客|男"),
    ("gs002/2024-03-03/01.log", "5|x|y"),
    ("gs002/2024-03-03/01.log", "  "),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, value string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_keeps_least_row_and_quarantines(spark):
    out = tempfile.mkdtemp(prefix="ingest-")
    login_table.ingest(_lines(spark), f"{out}/t", f"{out}/q")
    table = login_table.read_table(spark, f"{out}/t")
    got = {r["id"]: (r["zhiye"], r["file_name"], r["event_time"]) for r in table.collect()}
    assert got["1"][:2] == ("法师", "gs000/2024-03-02/09.log")
    assert got["3"][2] is None and set(got) == {"1", "2", "3"}
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{out}/q").collect())
    assert reasons == ["bad_date", "blank", "short"]
    first = _rows(table)
    login_table.ingest(_lines(spark), f"{out}/t", f"{out}/q")
    assert _rows(login_table.read_table(spark, f"{out}/t")) == first


def test_merge_with_stop_and_resume_equals_ingest(spark):
    out = tempfile.mkdtemp(prefix="merge-")
    login_table.ingest(_lines(spark), f"{out}/t", f"{out}/q")
    want = _rows(login_table.read_table(spark, f"{out}/t"))
    assert login_table.merge_batches(spark, _lines(spark), f"{out}/m", stop_after=1) == 1
    assert login_table.merge_batches(spark, _lines(spark), f"{out}/m") == 2
    assert login_table.merge_batches(spark, _lines(spark), f"{out}/m") == 0
    assert _rows(login_table.read_merged(spark, f"{out}/m")) == want
    assert login_table.read_quarantine(spark, f"{out}/m").count() == 3


def test_merge_reads_the_log_once_to_count_and_once_to_write(spark):
    out, reads = tempfile.mkdtemp(prefix="reads-"), spark.sparkContext.accumulator(0)

    def noted(name):
        reads.add(1)
        return name

    name = F.udf(noted, "string").asNondeterministic()("file_name").alias("file_name")
    assert login_table.merge_batches(spark, _lines(spark).select(name, "value"), f"{out}/m") == 3
    assert reads.value == 2 * len(LINES)


def test_lines_are_split_and_dated_once(spark):
    for side in split_login_lines(_lines(spark).repartition(2)):
        plan = side._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("CASE WHEN RLIKE") == 1 and plan.count("split(") - plan.count(", ,, -1") == 1


def test_compaction_keeps_the_table(spark):
    out = tempfile.mkdtemp(prefix="compact-")
    login_table.ingest(_lines(spark), f"{out}/t", f"{out}/q")
    want = _rows(login_table.read_table(spark, f"{out}/t"))
    login_table.merge_batches(spark, _lines(spark), f"{out}/m", stop_after=2)
    login_table.compact(spark, f"{out}/m", "0001")
    assert login_table.read_quarantine(spark, f"{out}/m").count() == 0
    login_table.merge_batches(spark, _lines(spark), f"{out}/m")
    assert _rows(login_table.read_merged(spark, f"{out}/m")) == want
    login_table.compact(spark, f"{out}/m", "0002")
    assert _rows(login_table.read_merged(spark, f"{out}/m")) == want
    assert login_table.read_quarantine(spark, f"{out}/m").count() == 3


def test_merge_takes_in_new_days_late_files_and_undated_files(spark):
    # Made-up lines that arrive after the first merge: a new day, a late file
    # for a day already merged, and a file without a date in its name.
    later = [
        ("gs001/2024-03-04/10.log", "9|2024年3月4日,星期一,10:00:00|9.9.9.9|eve|战士|女"),
        ("gs000/2024-03-01/23.log", "1|2024年3月1日,星期五,10:00:09|1.1.1.1|ann|刺客|女"),
        ("upload.log", "10|2024年3月4日,星期一,11:00:00|9.9.9.9|fay|战士|女"),
        ("upload.log", "short"),
    ]
    out = tempfile.mkdtemp(prefix="later-")
    everything = _lines(spark).union(spark.createDataFrame(later, "file_name string, value string"))
    login_table.ingest(everything, f"{out}/t", f"{out}/q")
    assert login_table.merge_batches(spark, _lines(spark), f"{out}/m") == 3
    login_table.compact(spark, f"{out}/m", "0001")
    assert login_table.merge_batches(spark, everything, f"{out}/m") == 3
    assert _rows(login_table.read_merged(spark, f"{out}/m")) == _rows(login_table.read_table(spark, f"{out}/t"))
    assert _rows(login_table.read_quarantine(spark, f"{out}/m")) == _rows(spark.read.parquet(f"{out}/q"))


def test_merge_takes_in_the_later_lines_of_a_growing_file(spark):
    # Made-up lines that are added to a file after it was merged; one of them
    # repeats a line that is in quarantine.
    name = "gs002/2024-03-03/01.log"
    added = [(name, "6|2024年3月3日,星期日,01:30:00|6.6.6.6|flo|战士|女"), (name, "5|x|y"), (name, "7|x")]
    out = tempfile.mkdtemp(prefix="grown-")
    grown = _lines(spark).union(spark.createDataFrame(added, "file_name string, value string"))
    login_table.ingest(grown, f"{out}/t", f"{out}/q")
    assert login_table.merge_batches(spark, _lines(spark), f"{out}/m") == 3
    assert [login_table.merge_batches(spark, grown, f"{out}/m") for _ in range(2)] == [1, 0]
    assert _rows(login_table.read_merged(spark, f"{out}/m")) == _rows(login_table.read_table(spark, f"{out}/t"))
    assert _rows(login_table.read_quarantine(spark, f"{out}/m")) == _rows(spark.read.parquet(f"{out}/q"))
