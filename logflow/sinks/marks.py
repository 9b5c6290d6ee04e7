"""Names of finished steps, kept beside the data they belong to.

A job that works in steps adds a step's name once its output is complete, and
skips the steps it finds here after a restart.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.utils import AnalysisException


def read_marks(spark: SparkSession, path: str) -> list[str]:
    """All names added under ``path``, sorted."""
    try:
        marks = spark.read.schema("name string").json(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r["name"] for r in marks.distinct().collect())


def add_marks(spark: SparkSession, path: str, names: list[str]) -> None:
    """Add names; one file takes all of them or none."""
    spark.createDataFrame([(n,) for n in names], "name string").coalesce(1).write.mode("append").json(path)
