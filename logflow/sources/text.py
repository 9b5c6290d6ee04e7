"""Text folders and delimited lines.

``read_lines`` gives the ``(file_name, value)`` shape every parser here
takes: one row per line, exactly as read.  Lines end at ``\\n`` only, so a
carriage return stays part of its line.  Parsing splits with
``functions.split_fields`` and indexes with ``get``, so a short row gives
nulls that the acceptance filter then rejects, never an out-of-range error.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions import decimal_double, java_trim, split_fields, strict_int


def read_lines(
    spark: SparkSession,
    path: str,
    skip_corrupt: bool = False,
    file_name: str | None = "file_name",
    recursive: bool = False,
    partitioned_by: str | None = None,
) -> DataFrame:
    """Lines of the text files under ``path`` (plain or compressed).

    ``skip_corrupt`` skips files that cannot be read (a broken gzip, for
    example) instead of failing the job.  ``partitioned_by`` names a string
    column held in ``name=value`` folder names (as ``write_lines`` with
    ``partition_by`` writes them).  Otherwise, with ``file_name``, the source
    file path is added as that column.
    """
    reader = spark.read.option("lineSep", "\n")
    if skip_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if partitioned_by:
        reader = reader.schema(f"value string, {partitioned_by} string")
    df = reader.text(path)
    if file_name and file_name not in df.columns:
        df = df.withColumn(file_name, F.col("_metadata.file_path"))
    return df


def _accept(df: DataFrame, ok: Column, on_error: str, what: str) -> DataFrame:
    if on_error == "drop":
        return df.where(ok)
    if on_error == "fail":
        # The check sits in a filter, so column pruning cannot remove it.
        return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(f"rejected {what} line"))))
    raise ValueError(f"on_error must be 'drop' or 'fail', not {on_error!r}")


def parse_named_fields(
    lines: DataFrame,
    names: str | list[str],
    sep: str = ",",
    trim: str | list[str] | None = None,
    on_error: str = "drop",
    keep: list[str] | None = None,
) -> DataFrame:
    """Split lines into string columns named by a run-time field list.

    ``names`` is a list or a space-separated string (``"name age"``).  A line
    needs at least that many fields (trailing empty fields dropped); shorter
    lines are dropped or fail the job (``on_error``).  Fields listed in
    ``trim`` lose their surrounding characters up to U+0020; the others stay
    as written; extra fields are ignored.
    """
    names = names.split() if isinstance(names, str) else list(names)
    trim = [trim] if isinstance(trim, str) else (trim or [])
    keep = keep or []
    f = split_fields("value", sep)
    staged = lines.select(*keep, f.alias("_f"))
    staged = _accept(staged, F.size("_f") >= len(names), on_error, "short")
    cols = []
    for i, name in enumerate(names):
        c = F.get(F.col("_f"), i)
        cols.append((java_trim(c) if name in trim else c).alias(name))
    return staged.select(*keep, *cols)


def parse_people(lines: DataFrame, on_error: str = "drop", keep: list[str] | None = None) -> DataFrame:
    """``name,age`` lines: name as written, age trimmed and kept as text."""
    return parse_named_fields(lines, "name age", ",", trim="age", on_error=on_error, keep=keep)


def parse_person(lines: DataFrame, on_error: str = "drop", keep: list[str] | None = None) -> DataFrame:
    """``name,sex,age`` lines: name and sex as written, age a 32-bit whole
    number after trimming; other lines are rejected."""
    keep = keep or []
    f = split_fields("value", ",")
    age = strict_int(java_trim(F.get(F.col("_f"), 2)))
    staged = lines.select(*keep, f.alias("_f")).withColumn("_age", age)
    staged = _accept(staged, (F.size("_f") >= 3) & F.col("_age").isNotNull(), on_error, "person")
    return staged.select(
        *keep,
        F.get(F.col("_f"), 0).alias("name"),
        F.get(F.col("_f"), 1).alias("sex"),
        F.col("_age").alias("age"),
    )


def person_rejects(lines: DataFrame) -> DataFrame:
    """Lines ``parse_person`` rejects, with their file name."""
    f = split_fields("value", ",")
    age = strict_int(java_trim(F.get(f, 2)))
    return lines.where(~((F.size(f) >= 3) & age.isNotNull())).select("file_name", "value")


def people_rejects(lines: DataFrame) -> DataFrame:
    """Lines ``parse_people`` rejects, with their file name."""
    return lines.where(F.size(split_fields("value", ",")) < 2).select("file_name", "value")


def decode_gbk(c: Column | str) -> Column:
    """GBK bytes to text; a byte that cannot start or complete a character
    becomes U+FFFD.  Select it inside ``legacy_charsets``."""
    return F.decode(F.col(c) if isinstance(c, str) else c, "GBK")


@contextmanager
def legacy_charsets(spark: SparkSession) -> Iterator[None]:
    """Allow Java charsets such as GBK in ``decode``, and replace malformed
    bytes instead of failing, for columns selected inside the block.  They keep
    this behaviour; the session's settings are restored."""
    names = ["spark.sql.legacy.javaCharsets", "spark.sql.legacy.codingErrorAction"]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def parse_gbk_users(lines: DataFrame, on_error: str = "drop") -> DataFrame:
    """GBK ``id,name,sex,content`` lines: decoded before splitting, the line
    trimmed, four comma fields, no quoting; ``id`` a decimal read as double.
    Further fields are dropped."""
    with legacy_charsets(lines.sparkSession):
        fields = lines.select(split_fields(java_trim(decode_gbk("value")), ",").alias("_f"))
    staged = fields.withColumn("_id", decimal_double(java_trim(F.get(F.col("_f"), 0))))
    staged = _accept(staged, (F.size("_f") >= 4) & F.col("_id").isNotNull(), on_error, "user")
    return staged.select(
        F.col("_id").alias("id"),
        F.get(F.col("_f"), 1).alias("name"),
        F.get(F.col("_f"), 2).alias("sex"),
        F.get(F.col("_f"), 3).alias("content"),
    )


def parse_space_fields(lines: DataFrame, names: list[str], int_fields: tuple[str, ...] = ()) -> DataFrame:
    """Non-empty lines split at every single space, empty fields kept: the
    first ``len(names)`` fields, missing ones null, ``int_fields`` read as
    32-bit whole numbers (anything else null)."""
    f = F.split(F.col("value"), " ", -1)
    cols = []
    for i, name in enumerate(names):
        c = F.get(f, i)
        cols.append((strict_int(c) if name in int_fields else c).alias(name))
    return lines.where(F.col("value") != "").select(*cols)
