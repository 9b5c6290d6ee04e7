"""Warehouse tables and database appends: what exists stays, repeats append."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from logflow.plans import logs


def test_sample_has_ten_records_of_the_log(spark, sf_small):
    sample = logs.login_log_sample(spark, sf_small)
    assert sample.count() == 10
    ids = spark.read.parquet(f"{sf_small}/login_log.parquet").select(F.substring_index("value", "|", 1).alias("id"))
    assert sample.select("id").join(ids, "id", "left_anti").count() == 0
