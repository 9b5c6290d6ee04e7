"""Tokens and token counts over text columns.

Tokens follow ``functions.space_tokens``: split at every single space after
removing trailing spaces; case, tabs and punctuation are kept.  Counting is a
grouped aggregation combined inside each task first, so a token holding a
large share of all tokens costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logflow.functions import space_tokens
from logflow.operators.keyed import ranked_top


def tokens(df: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token: the ``keep`` columns, ``pos`` (1-based) and
    ``word``.  Null texts give no rows."""
    keep = keep or []
    return df.select(
        *keep, F.posexplode(space_tokens(F.col(text))).alias("_p", "word")
    ).select(*keep, (F.col("_p") + 1).cast("int").alias("pos"), "word")


def word_counts(df: DataFrame, text: str = "value") -> DataFrame:
    """(word, n): occurrences of each distinct token, 64-bit."""
    words = df.select(F.explode(space_tokens(F.col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens, ties by word in code-point order,
    with a 1-based rank."""
    order = [F.col("n").desc(), F.col("word").asc()]
    return ranked_top(counts, order, n).select("rank", "word", "n")


def pair_lines(counts: DataFrame) -> DataFrame:
    """Counts rendered as ``(word,n)`` text lines."""
    return counts.select(
        F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")")).alias(
            "line"
        )
    )


def approx_distinct_words(df: DataFrame, text: str = "value", log_buckets: int = 16) -> DataFrame:
    """One row: HyperLogLog estimate of the number of distinct tokens.

    The sketch has a fixed size per task whatever the vocabulary; with 2**16
    buckets its relative standard deviation is 0.4%.  A sketch leaves out empty
    texts, so every token gets a character in front.
    """
    words = df.select(F.explode(space_tokens(F.col(text))).alias("word"))
    marked = F.concat(F.lit("="), "word")
    return words.agg(F.hll_sketch_estimate(F.hll_sketch_agg(marked, log_buckets)).cast("double").alias("n_words_approx"))
