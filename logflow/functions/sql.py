"""Functions registered by name for use in SQL text.

They are SQL-bodied temporary functions, so Catalyst inlines their bodies
into the plan: filters through them still push down and they stay inside
generated code, unlike Python UDFs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# SQL bodies, in Spark SQL, of the registered functions.
LOG_DAY_BODY = (
    "CASE WHEN substring_index(app_date, ',', 1) RLIKE '^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日$' "
    "THEN try_to_date(substring_index(app_date, ',', 1), 'yyyy年M月d日') END"
)
NAME_LENGTH_BODY = "CAST(octet_length(encode(s, 'UTF-16BE')) DIV 2 AS INT)"
IS_ADULT_BODY = "age >= 18"


def register_log_day(spark: SparkSession, name: str = "log_day") -> str:
    """``name(app_date STRING) -> DATE``: the calendar day of a login
    appDate, null when malformed."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(app_date STRING) "
        f"RETURNS DATE RETURN {LOG_DAY_BODY}"
    )
    return name


def register_name_length(spark: SparkSession, name: str = "name_len") -> str:
    """``name(s STRING) -> INT``: length in UTF-16 code units; null for null."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
        f"RETURNS INT RETURN {NAME_LENGTH_BODY}"
    )
    return name


def register_is_adult(spark: SparkSession, name: str = "is_adult") -> str:
    """``name(age INT) -> BOOLEAN``: age of 18 or more; null for null."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age INT) "
        f"RETURNS BOOLEAN RETURN {IS_ADULT_BODY}"
    )
    return name
