"""Jobs that run the text operators over stored tables: each takes the session
and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm.columns import stored, word_count
from logflow.llm.divergence import source_divergence
from logflow.llm.infilling import fill_in_middle, restored_text
from logflow.llm.labelled import id_remainder, training_rows
from logflow.llm.languages import language_guess, language_model
from logflow.llm.line_cleaning import clean_lines
from logflow.llm.mixing import mix
from logflow.llm.quality import LinearModel, fit_quality, quality_score
from logflow.llm.repeats import repeated_passages
from logflow.llm.secret_scan import KINDS, find_secrets
from logflow.llm.sharding import deal_to_shards
from logflow.llm.simhash import near_duplicates
from logflow.llm.subwords import decoder, encode_texts, load_vocabulary
from logflow.llm.toxicity import fit_toxicity, toxicity_score
from logflow.llm.vector_search import top_matches
from logflow.operators.keyed import evaluate_once
from logflow.plans.common import read_table

# Labelled rows that a classifier learns from, at most.
QUALITY_ROWS = 12_000


def quality_model(spark: SparkSession, tables_dir: str) -> LinearModel:
    """The quality model, fitted without every third part of the labels."""
    labels = read_table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    docs = read_table(spark, tables_dir, "documents")
    return fit_quality(training_rows(docs, labels, "quality", held_out, QUALITY_ROWS))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score (doc_id, held_out, score, predicted)."""
    score = quality_score(quality_model(spark, tables_dir), F.col("text"))
    return (
        read_table(spark, tables_dir, "documents")
        .select("doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


# Relative weights that sources take in turn, and the mix's size as a share of
# all words.
MIX_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the mix takes each document (doc_id, size, source_size,
    target, taken), where ``taken`` counts words."""
    docs = read_table(spark, tables_dir, "documents")
    # The result needs no texts, so they are measured once.
    words = word_count(F.col("text")).alias("words")
    sized = stored(docs.select("doc_id", "source", words, F.monotonically_increasing_id().alias("row")), "document-sizes")
    mixed = mix(sized, F.col("words"), MIX_WEIGHTS, MIX_SHARE, row=F.col("row"))
    return mixed.select(
        "doc_id", "mixed.size", "mixed.source_size", "mixed.target",
        (F.col("mixed.size") * F.col("mixed.copies")).alias("taken"),
    )


SHARDS = 40


def training_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and its slot there (doc_id, size, text_crc32,
    law, shard, slot, grown_shard).  ``size`` is what a record takes: the
    text's bytes and a header of 16.  Shards have equal row counts, so adding
    one re-deals all rows and ``grown_shard`` is null."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return deal_to_shards(rows, ["doc_id"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


# Near-duplicate texts: words per shingle, and bits in which two fingerprints
# may differ.
SHINGLE_WORDS = 3
FINGERPRINT_BITS = 2


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its group of near
    copies (doc_id, fingerprint, component_id)."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: counts of the known formats (n_assign,
    n_access, n_hex), a digest of their spans, and all spans as text."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "secret_spans"
    )
    found = evaluate_once(found, ["doc_id", "secret_spans"])

    def count(kind: int) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("secret_spans", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text(known), 256).alias("base_sha256"), span_text(F.col("secret_spans")).alias("spans"),
    )


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures of every document's text and whether line-by-line cleaning
    keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return clean_lines(docs).select("doc_id", *[f"cleaning.{f}" for f in fields], "cleaning.kept_share")


TOXICITY_ROWS = 8_000


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score (doc_id, held_out, score, predicted),
    by a model fitted without every fifth part of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 5) == 0
    labels = read_table(spark, tables_dir, "labels")
    model = fit_toxicity(training_rows(docs, labels, "toxic", held_out, TOXICITY_ROWS))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


QUERY_STEP = 50
MATCHES = 5


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, F.col("vec_id") % QUERY_STEP == 0, MATCHES)


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages that occur more
    than once anywhere (doc_id, n_bytes, n_removed, n_spans, kept_sha256)."""
    found = repeated_passages(read_table(spark, tables_dir, "documents"), keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256"
    )


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def subword_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text as subword ids, and the digest of the text that
    these ids decode to (doc_id, n_pieces, pieces, decoded_sha256)."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, load_vocabulary(tokenizer_file()))
    decoded = decoder(tokenizer_file())("pieces").cast("binary")
    return encoded.select("doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2(decoded, 256).alias("decoded_sha256"))


def divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each source's word use differs from the other sources of its
    language, and by which terms (lang, source, part, item, value, rank)."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


# Texts of known language that the language model learns from, at most.
LANGUAGE_ROWS = 4_000


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language (doc_id, held_out, lang_pred, score,
    rejected), by a model fitted without every third part of the documents.
    ``rejected`` marks answers below the model's least probability."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = language_model(docs.where(~held_out), LANGUAGE_ROWS)
    guessed = docs.select("doc_id", held_out.alias("held_out"), language_guess(model, F.col("text")).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.rejected")


def infilled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the
    result and of the text restored from it (doc_id, n, form, prefix_chars,
    middle_chars, output_sha256, restored_sha256)."""
    docs = fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "infilling.*")
    restored = restored_text(F.col("output"), F.col("form"))
    return docs.select(
        "doc_id", F.col("chars").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
