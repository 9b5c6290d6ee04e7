"""The ingested login table read by day, and the daily report that follows the
log batch by batch."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from logflow.plans import logs
from logflow.sinks import daily_report
from logflow.sinks.marks import read_marks
from tests.oracle import assert_same
from tests.scans import scan_figure


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_asked_day_is_read(spark, sf_small):
    one_day = logs.ingested_logins_on_day(spark, sf_small)
    assert re.search(r"PartitionFilters: \[[^\]]*day[^\]]*2024-03-05", plan(one_day)), plan(one_day)
    assert 1 <= scan_figure(one_day, "numFiles") <= 2


# Made-up log lines, in files of two dates; one line is for an earlier day.
LINES = [
    ("gs1/2024-03-01/01.log", "1|2024年3月1日,x,1:00:00|ip|ann|战士|女"), ("gs1/2024-03-01/01.log", "1|2024年3月1日,x,1:00:00|ip|ann|战士|女"),
    ("gs1/2024-03-01/02.log", "2|2024年3月1日,x,2:00:00|ip|bob|战士|女"), ("gs1/2024-03-02/01.log", "3|2024年3月2日,x,1:00:00|ip|ann|战士|女"),
    ("gs1/2024-03-03/01.log", "4|2024年3月1日,x,3:00:00|ip|cat|战士|女"), ("gs1/2024-03-03/01.log", "short|line"),
    ("nowhere", "5|2024年3月9日,x,3:00:00|ip|cat|战士|女"),
]


def test_a_refresh_touches_the_days_of_its_batches_alone(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame(LINES, "file_name string, value string")
    folder, day = str(tmp_path), lambda d: dt.date(2024, 3, d)

    def report():
        return sorted(tuple(r) for r in daily_report.read_report(spark, folder).collect())

    first = lines.where("file_name < 'gs1/2024-03-03'")
    assert daily_report.refresh(spark, first, folder) == [day(1), day(2)]
    assert report() == [(day(1), 2, 2, day(1), 1), (day(2), 1, 1, day(2), 1)]
    untouched = sorted(p.name for p in (tmp_path / "report" / "day=2024-03-02").iterdir())
    # A refresh that stops before the batch is noted is repeated.
    with monkeypatch.context() as stopped:
        stopped.setattr(daily_report, "add_marks", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily_report.refresh(spark, lines, folder)
    for renewed in ([day(1)], []):
        assert daily_report.refresh(spark, lines, folder) == renewed
        assert report() == [(day(1), 3, 3, day(3), 2), (day(2), 1, 1, day(2), 1)]
    assert untouched == sorted(p.name for p in (tmp_path / "report" / "day=2024-03-02").iterdir())
    assert "2024-03-01" in plan(daily_report.events_of_days(spark, folder, [day(1)])).split("PartitionFilters")[1]


def test_a_refresh_reads_the_log_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def noted(value):
        reads.add(1)
        return value

    lines = spark.createDataFrame(LINES, "file_name string, value string")
    value = F.udf(noted, "string").asNondeterministic()("value").alias("value")
    assert len(daily_report.refresh(spark, lines.select("file_name", value), str(tmp_path))) == 2
    assert reads.value == len(LINES)


def test_batches_without_a_day_are_noted_too(spark, tmp_path):
    # Made-up files: one without a date, and one date with broken lines only.
    lines = spark.createDataFrame(
        [("nowhere", LINES[0][1]), ("gs1/2024-03-05/01.log", "short|2024年3月5日"), ("gs1/2024-03-05/01.log", "1|x|ip|ann|战士|女")],
        "file_name string, value string",
    )
    folder = str(tmp_path)
    for found, marks in ((lines.limit(0), []), (lines.where("file_name = 'nowhere'"), []), (lines, ["2024-03-05"]), (lines, ["2024-03-05"])):
        assert daily_report.refresh(spark, found, folder) == []
        assert read_marks(spark, f"{folder}/batches") == marks
    later = spark.createDataFrame(LINES, "file_name string, value string")
    assert len(daily_report.refresh(spark, later, folder)) == 2
    assert daily_report.read_report(spark, folder).count() == 2


@pytest.mark.parametrize("name", ["daily_report_refresh", "ingested_logins_on_day"])
def test_on_odd_tables(spark, odd_dir, name):
    assert_same(getattr(logs, name)(spark, odd_dir), odd_dir, getattr(logs, name.upper() + "_SQL"))
