"""Prepare a corpus for training: drop poor texts and near copies, mask
secrets, mix the sources and encode the result.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on, with the columns of ``documents``; the last returns subword
ids.  ``run`` saves what a stage returns before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import jobs
from logflow.llm.columns import free_name, stored, word_count
from logflow.llm.mixing import mix
from logflow.llm.quality import quality_score
from logflow.llm.secret_scan import find_secrets, masked
from logflow.llm.simhash import near_duplicates
from logflow.llm.subwords import encode_texts, load_vocabulary
from logflow.plans.common import read_table

# Texts below this score go.  It is lower than the even chance, since losing a
# good text costs more than keeping a poor one.
LEAST_QUALITY = 0.3


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score is high enough."""
    model = jobs.quality_model(spark, tables_dir)
    return docs.where(quality_score(model, F.col("text")) >= LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near copies, the one with the least id.  Ids may
    be missing or repeated: a missing one comes last, and of rows with the same
    id any one stays."""
    row = free_name(docs, "row")
    place = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.monotonically_increasing_id().alias("place"))
    # Saved, since a second reading might number the rows differently.
    placed = stored(docs.withColumn(row, place), "placed-documents")
    groups = near_duplicates(placed.select(F.col(row).alias("doc_id"), "text"), jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)
    copies = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(row)), "near-copies")
    return placed.join(copies, row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark."""
    found = find_secrets(docs).withColumn("text", masked(F.col("text"), F.col("secret_spans")))
    length = F.when(F.size("secret_spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", length).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document as many times as the mix of sources takes it."""
    name = free_name(docs, "mixed")
    # Different texts may share an id or have none.
    mixed = mix(docs, word_count(F.col("text")), jobs.MIX_WEIGHTS, jobs.MIX_SHARE, row=F.xxhash64("text"))
    copies = F.array_repeat(F.lit(0), F.col(f"{name}.copies"))
    return mixed.withColumn(name, F.explode(copies)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Subword ids of every document (doc_id, lang, source, pieces)."""
    return encode_texts(docs, load_vocabulary(jobs.tokenizer_file())).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("subword encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``tables_dir``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
