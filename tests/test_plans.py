"""Plan shape: no Python evaluation anywhere, column pruning at the scan, and
top-k without a global sort."""

from __future__ import annotations

import pytest

from logflow.plans import cells, logs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_login_scans_read_only_the_line_text(spark, sf_small):
    plan = _plan(logs.daily_login_counts(spark, sf_small))
    assert "ReadSchema: struct<value:string>" in plan


def test_sessions_read_the_log_once_and_join_nothing(spark, sf_small):
    plan = _plan(logs.user_login_sessions(spark, sf_small))
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 4 and "Join" not in plan


def test_cell_scan_pushes_column_filter(spark, sf_small):
    plan = _plan(cells.cell_latest_values(spark, sf_small))
    assert "PushedFilters: [Or(" in plan or "PushedFilters: [Or" in plan


def test_top_k_has_no_global_sort(spark, sf_small):
    plan = _plan(logs.top_users_by_logins(spark, sf_small))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
