"""Which compressed log files are whole, and the lines of those that are.

A scan that skips broken files says nothing about them, and of a file that was
cut off it returns the lines before the cut.  The audit reads each file's bytes
to their end instead, so lost lines get noticed.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.sources.text import read_lines

WHOLE, CUT, UNREADABLE = "whole", "cut", "unreadable"
GZIP_START = b"\x1f\x8b"

# Decompressed bytes held at a time.
BLOCK = 1 << 20


def judge(data: bytes) -> tuple[str, int | None]:
    """(status, number of lines if whole) of a file's bytes.

    A file may consist of several gzip members in a row.  ``cut`` is a file
    that ends before a member does, ``unreadable`` one with other bytes than
    gzip's.  A last line without an end counts too."""
    lines, last = 0, b"\n"
    while True:
        if not data.startswith(GZIP_START):
            return UNREADABLE, None
        member = zlib.decompressobj(wbits=31)
        try:
            while data and not member.eof:
                text = member.decompress(data, BLOCK)
                lines, last = lines + text.count(b"\n"), text[-1:] or last
                data = member.unconsumed_tail
        except zlib.error:
            return UNREADABLE, None
        if not member.eof:
            return CUT, None
        data = member.unused_data
        if not data:
            return WHOLE, lines + (last != b"\n")


def audit_files(spark: SparkSession, folder: str, partitioned_by: str = "file_name") -> DataFrame:
    """One row for each file under ``folder`` (path, the column in the names of
    its sub-folders, status, n_lines).  Files have at most 2 GB; those without any
    byte are left out."""

    @F.arrow_udf("status string, n_lines long")
    def judged(contents: pa.Array) -> pa.Array:
        found = [judge(c.as_py()) for c in contents]
        columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.int64())]
        return pa.StructArray.from_arrays(columns, names=["status", "n_lines"])

    files = spark.read.format("binaryFile").load(folder)
    return files.select(F.col("_metadata.file_path").alias("path"), partitioned_by, judged("content").alias("found")).select(
        "path", partitioned_by, "found.*"
    )


def lines_of_whole_files(spark: SparkSession, folder: str, audit: DataFrame, partitioned_by: str = "file_name") -> DataFrame:
    """All lines (``partitioned_by``, value) of the files that ``audit`` found
    whole; none of the others."""
    lines = read_lines(spark, folder, skip_corrupt=True, partitioned_by=partitioned_by)
    located = lines.select(partitioned_by, "value", F.col("_metadata.file_path").alias("path"))
    return located.join(audit.where(F.col("status") == WHOLE), "path", "left_semi").select(partitioned_by, "value")
