"""Source comparison, language identification and infilling against plain
versions, on small tables built here and on the test tables.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logflow.llm import divergence, infilling, jobs
from logflow.llm.divergence import source_divergence
from logflow.llm.infilling import fill_in_middle, restored_text
from logflow.llm.languages import language_guess, language_model

SCHEMA = "doc_id long, text string, lang string, source string"
CLASHING = ["infilling", "Chars", "_drawn", "_cut", "term", "n", "part", "rank", "slice", "block", "turn", "groups", "documents"]


def with_clashes(df):
    return df.select("*", *[F.lit(i).alias(n) for i, n in enumerate(CLASHING)])


def plain_divergence(rows, least, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = []
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= least)
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        whole = sum(groups.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return [1 + 10**9 * (c[t] + 1) // total for t in kept]

        share, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s, p in share.items():
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p, share[o])), o.encode()) for o in groups if o != s]
            terms = [(-((a - b) ** 2 // b), t.encode()) for a, b, t in zip(p, q, kept) if a > b and groups[s][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("least,top", [(3, 200), (1, 5), (500, 5)])
def test_divergence_equals_a_plain_version(spark, least, top, monkeypatch):
    draw = random.Random(4)
    words = ["The", "été", "naïve", "中文", "x", "Zz", "😀", *("w" + "abcdefghij"[i % 10] * (i // 10 + 1) for i in range(80))]
    rows = [
        (i % 90, " ,1\n".join(draw.choices(words, [3 / (j + 1) for j in range(len(words))], k=draw.randint(0, 40))),
         draw.choice(["en", "en", "fr", None]), draw.choice(["a", "b", "b", "é", None, "z"]))
        for i in range(150)
    ]
    rows += [(200, None, "en", "silent"), (201, "1 2 3", "xx", "only"), (202, "word", "", "a"), (203, "long " * 3000, "fr", "a")]
    # Small slices, so that every comparison is split and put together.
    monkeypatch.setattr(divergence, "SLICE", 7)
    monkeypatch.setattr(divergence, "SOURCES", 2)
    df = with_clashes(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, source_divergence(df, least, top).collect())) == plain_divergence(rows, least, top)


def test_small_blocks_change_no_count_and_no_distance(monkeypatch):
    draw = random.Random(2)
    texts = [" ".join(draw.choices("ab cde é fgh ij k".split(), k=n)) for n in range(60)]
    batch = pa.record_batch({"lang": ["l"] * 60, "source": ["s", "t"] * 30, "text": texts})
    terms = pa.table({"sources": [[{"source": "s", "n": i}, {"source": "t", "n": i * i}][i % 3 :] for i in range(1, 50)]})
    sources = pa.table({"lang": ["l"] * 3, "source": ["s", "t", "u"], "size": [400, 30_000, 0], "terms": [49] * 3, "own": [True, False, True]})

    def run():
        counts = Counter()
        for found in divergence.count_terms([batch]):
            for r in found.to_pylist():
                counts.update({(r["source"], r["term"], k): r[k] for k in ("n", "documents")})
        return counts, divergence.compare_sources(terms, sources).to_pylist()

    whole = run()
    assert whole[0]["s", b"ab", "n"] == sum(t.split().count("ab") for t in texts[::2])
    for name, size in {"BLOCK": 9, "HELD": 3, "CELLS": 7}.items():
        monkeypatch.setattr(divergence, name, size)
    assert run() == whole


def test_divergence_of_stored_documents(spark, odd_dir, tmp_path):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    got = sorted(map(tuple, jobs.divergence_report(spark, odd_dir).collect()))
    assert got == plain_divergence([tuple(r) for r in docs.collect()], 3, 200)
    assert source_divergence(docs.limit(0)).count() == 0


def invented(language: int, words: int, draw: random.Random) -> str:
    """Text of one of three invented languages, each with its own syllables."""
    syllables = ["ba du ki lo mer".split(), "sch ött ung ein ar".split(), "qua é ix ou tion".split()][language]
    return " ".join("".join(draw.choices(syllables, k=draw.randint(1, 4))).capitalize() for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(6)
    # One language has ten times the texts of the others.
    rows = [(i, invented(k, draw.randint(1, 60), draw), f"l{k}", "a") for i, k in enumerate([0] * 500 + [1] * 50 + [2] * 50)]
    odd = [(900, None, "l0", None), (901, "", "l1", None), (902, "12 34 !?", "l2", None), (None, "ba du", "l0", None), (904, "baduki", None, None)]
    df = with_clashes(spark.createDataFrame([*rows, *odd, rows[0]], SCHEMA))
    model = language_model(df, 150)
    assert model.names == ["l0", "l1", "l2"]
    texts = [(i, invented(i % 3, 1 + i // 3, draw), f"l{i % 3}", None) for i in range(150)]
    texts += [(i, t, "und", None) for i, t in enumerate([None, "", "12 34 !?", "😀 …"], 1000)]
    texts += [(2000, "ba du ki lo " * 300_000, "l0", None)]
    guessed = spark.createDataFrame(texts, SCHEMA).select("lang", language_guess(model, F.col("text")).alias("g")).collect()
    assert np.mean([r["g"]["lang"] == r["lang"] for r in guessed[:150]]) > 0.97
    assert [r["g"]["lang"] for r in guessed[150:]] == ["und"] * 4 + ["l0"]
    assert all(0 <= r["g"]["score"] <= 1 for r in guessed)
    assert np.mean([r["g"]["rejected"] for r in guessed[:150]]) < 0.05
    foreign = ["Москва это большой город", "北京是中国的首都", "Ελλάδα χώρα"]
    assert all(model.guess(t.encode())[2] for t in foreign)
    assert language_model(df.limit(0), 10).guess(b"word") == ("und", 0.0, True)


def test_language_job_holds_out_a_third(spark, sf_small):
    docs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    rows = jobs.language_predictions(spark, sf_small).collect()
    assert len(rows) == len(docs) and {r["lang_pred"] for r in rows} <= {*docs.values(), "und"}
    tested = [r["lang_pred"] == docs[r["doc_id"]] for r in rows if r["held_out"]]
    assert 0.25 < len(tested) / len(rows) < 0.42 and np.mean(tested) > 0.98


def plain_infilling(doc_id, text):
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    text = text or ""
    first, second = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_equals_slices_and_restores(spark, monkeypatch):
    draw = random.Random(9)
    texts = [None, "", "a", "<P>", "x<S>y", "<P", "é中😀" * 40, "word " * 300_000]
    texts += ["".join(draw.choices("ab <>PSMé中😀\n", k=draw.choice([1, 2, 5, 200]))) for _ in range(400)]
    rows = [*enumerate(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    df = with_clashes(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    out = fill_in_middle(df).withColumn("back", restored_text(F.col("infilling.output"), F.col("infilling.form")))
    assert set(out.columns) == {*df.columns, "back"}
    got = Counter((r["doc_id"], r["text"], *r["infilling"], r["back"]) for r in out.collect())
    assert got == Counter((i, t, *plain_infilling(i, t), t or "") for i, t in rows)
    assert fill_in_middle(df.limit(0)).count() == 0
    # The same in small blocks.
    monkeypatch.setattr(infilling, "BLOCK", 5)
    texts = [t for t in texts if len(t or "") < 1000]
    n, forms, first, middle, outputs = map(list, zip(*(plain_infilling(i, t) for i, t in enumerate(texts)), strict=True))
    second = [None if a is None else a + b for a, b in zip(first, middle, strict=True)]
    out = infilling.rearrange(*map(pa.array, (texts, forms, n, first, second)))
    assert out.to_pylist() == outputs
    assert infilling.restore(out, pa.array(forms)).to_pylist() == [t or "" for t in texts]


def test_infilling_job_digests(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    want = {}
    for i, text in texts.items():
        *rest, output = plain_infilling(i, text)
        want[i] = (*rest, hashlib.sha256(output.encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert {r["doc_id"]: tuple(r)[1:] for r in jobs.infilled_texts(spark, odd_dir).collect()} == want
