"""Structured Streaming jobs: running word totals, message archives, token
streams, hourly counts, de-duplicated totals and running login-day counts.

Every job keeps its state in Spark's state store under a checkpoint folder
and resumes from it.  Aggregates are emitted in update mode into a changelog
(one folder per micro-batch, written idempotently), so each trigger writes
only the keys it changed; the current totals are the latest value per key.
"""
