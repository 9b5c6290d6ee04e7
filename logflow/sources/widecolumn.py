"""Wide-column tables held as cell DataFrames.

A cell table has one row per stored cell version:
``row_key binary, family string, qualifier string, ts long, value binary``.
Reading "the latest version of some columns per row" is one grouped
aggregation by row key over the cells of the requested columns; the column
filter reaches the Parquet scan, and the aggregation is combined inside each
task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.functions import decode_utf8

CELL_SCHEMA = "row_key binary, family string, qualifier string, ts long, value binary"


def parse_columns(columns: list[str]) -> list[tuple[str, str]]:
    """``["fam:qual", ...]`` as (family, qualifier) pairs."""
    out = []
    for c in columns:
        family, _, qualifier = c.partition(":")
        out.append((family, qualifier))
    return out


def _is(family: str, qualifier: str) -> Column:
    return (F.col("family") == family) & (F.col("qualifier") == qualifier)


def scan(cells: DataFrame, columns: list[str]) -> DataFrame:
    """Only the cells of the listed ``family:qualifier`` columns."""
    cond = F.lit(False)
    for family, qualifier in parse_columns(columns):
        cond = cond | _is(family, qualifier)
    return cells.where(cond)


def latest_values(cells: DataFrame, columns: dict[str, str], decode: bool = True) -> DataFrame:
    """One row per row key having a cell in any listed column, with the value
    of each column's greatest-``ts`` version (null when absent).

    ``columns`` maps output names to ``family:qualifier``.  With ``decode``,
    the row key and values are UTF-8 text, exactly as stored.
    """
    scanned = scan(cells, list(columns.values()))
    aggs = []
    for name, col in columns.items():
        family, qualifier = parse_columns([col])[0]
        newest = F.max(F.when(_is(family, qualifier), F.struct("ts", "value")))
        aggs.append(newest["value"].alias(name))
    out = scanned.groupBy("row_key").agg(*aggs)
    if decode:
        out = out.select(
            decode_utf8("row_key").alias("row_key"),
            *[decode_utf8(n).alias(n) for n in columns],
        )
    return out


def scan_counts(cells: DataFrame, columns: list[str]) -> DataFrame:
    """One row: distinct row keys and stored cell versions in the listed
    columns."""
    per_row = scan(cells, columns).groupBy("row_key").agg(F.count(F.lit(1)).alias("_c"))
    return per_row.agg(
        F.count(F.lit(1)).alias("n_rows"), F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("n_cells")
    )
