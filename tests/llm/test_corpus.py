"""The text operators against plain versions, on small tables built here.

All texts, credentials and labels in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import textwrap
from collections import Counter
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from logflow.llm import jobs, repeats, subwords
from logflow.llm.columns import word_count
from logflow.llm.line_cleaning import clean_lines
from logflow.llm.mixing import mix
from logflow.llm.quality import fit_quality, quality_score
from logflow.llm.repeats import repeated_passages
from logflow.llm.secret_scan import KEY_CHARACTERS, KINDS, deviation, find_secrets, masked
from logflow.llm.sharding import deal_to_shards, exchange_counts, hypergeometric
from logflow.llm.simhash import near_duplicates
from logflow.llm.toxicity import fit_toxicity, toxicity_score
from logflow.llm.vector_search import top_matches

SCHEMA = "doc_id long, text string, source string"
# Column names that an operator might use for itself.
CLASHING = ["score", "mixed", "shard", "slot", "_text", "_known", "_hashes", "secret_spans", "cleaning", "pieces", "part", "Row"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 9))) for _ in range(words))


def odd_texts() -> list[str | None]:
    base = prose(1, 120)
    near = base.replace(base.split()[60], "xyz", 1)
    return [
        base, base, near, None, "", " \n\t ", "one", "One two", base.upper(), prose(2, 3000), f"{prose(3, 50)} {base} {prose(4, 50)}",
        "ab " * 300, "é中😀 " * 30 + base[:250], prose(5, 9), base + " end",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "b", "a", "a"][i % 4]) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def with_clashes(df):
    return df.select("*", *[F.lit(i).alias(n) for i, n in enumerate(CLASHING)])


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_duplicates_match_all_pairs(spark):
    texts = odd_texts()
    base = prose(7, 400).split()
    for i in range(60):  # one crowded group of near copies
        copy = list(base)
        copy[i * 6] = f"w{i}"
        texts.append(" ".join(copy))
    prints = []
    for text in texts:
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    for bits in (0, 1, 2):
        group = list(range(len(texts)))
        for _ in texts:
            for i, a in enumerate(prints):
                for j, b in enumerate(prints):
                    if (a ^ b).bit_count() <= bits:
                        group[i] = group[j] = min(group[i], group[j])
        df = with_clashes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        got = {r["doc_id"]: (r["fingerprint"] % (1 << 64), r["component_id"]) for r in near_duplicates(df, 3, bits).collect()}
        assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert near_duplicates(df.limit(0)).count() == 0
    # Rows without an id follow the others of their fingerprint.
    rows = [(5, texts[0]), (None, texts[0]), (5, texts[0]), (None, prose(8, 90)), (3, "")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, got)) == {(5, 5): 2, (None, 5): 1, (None, None): 1, (3, 3): 1}


def test_near_duplicate_job_writes_fingerprints_in_hexadecimal(spark, tmp_path):
    spark.createDataFrame([(4, "One"), (2, "one"), (7, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {tuple(r) for r in jobs.near_duplicate_groups(spark, str(tmp_path)).collect()}
    one = f"{xxhash.xxh64_intdigest(b'one', 42):016x}"
    assert got == {(4, one, 2), (2, one, 2), (7, "0" * 16, 7)}


def test_mix_fills_targets_and_repeats(spark):
    draw = random.Random(3)
    rows = [(i, "w " * int(draw.paretovariate(1.2) * 20), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    rows += [(9999, None, "a"), (9998, "", "empty")]
    df = with_clashes(spark.createDataFrame(rows, SCHEMA)).drop("mixed")

    def run(**more):
        out = mix(df, word_count(F.col("text")), [5.0, 2.0, 1.0], 1.5, **more).select("doc_id", "source", "mixed.*")
        return sorted((tuple(r) for r in out.collect()), key=str)

    got = run()
    assert got == run() and len(got) == len(rows)
    size = Counter()
    for _, text, source in rows:
        size[source] += len(words_of(text))
    taken = Counter()
    for _, source, words, source_size, target, copies in got:
        assert source_size == size[source] and 0 <= copies <= 2 and target <= 2 * source_size
        taken[source] += words * copies
    targets = {r[1]: r[4] for r in got}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in targets.items())
    # Of two halves of a source, the one with the greater weight is taken oftener.
    weighted = run(document_weight=F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1))
    mean = [np.mean([r[5] for r in weighted if r[1] == "c" and r[0] % 2 == half]) for half in (0, 1)]
    assert mean[0] > mean[1]
    assert mix(df.limit(0), word_count(F.col("text")), [1.0]).count() == 0


def test_mix_fills_targets_without_ids(spark, tmp_path):
    rows = [(None if i % 2 else i % 4, "w " * 10, "abc"[i % 3]) for i in range(900)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    taken, targets = Counter(), {}
    for r in jobs.source_mix(spark, str(tmp_path)).collect():
        assert r["source_size"] == 3000 and r["taken"] in (0, 10, 20)
        taken[r["target"]] += r["taken"]
    assert len(taken) == 3 and all(abs(words - target) <= 10 for target, words in taken.items())


def test_line_measures_and_rules(spark, docs):
    menu = "Home | News | About | Contact | Help\n"
    more = [(100, menu * 3 + prose(8, 5), "a"), (101, menu + prose(9, 80) + ".\n" + prose(10, 40) + ".", "a"), (102, "What!! A!! Deal!! " * 9, "a")]
    df = with_clashes(docs.union(spark.createDataFrame(more, SCHEMA)))
    got = {r["doc_id"]: r["cleaning"] for r in clean_lines(df).select("doc_id", "cleaning").collect()}
    for r in docs.collect():
        words, found = words_of(r["text"]), got[r["doc_id"]]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 8)) if counts[w] > 1 else set()
        lines = [x for x in (r["text"] or "").split("\n") if words_of(x)]
        want = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (found["n_words"], found["word_chars"], found["n_dup_lines"], found["n_repeat_words"]) == want
        assert found["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert (got[100]["kept"], got[101]["kept"], got[102]["kept"]) == (False, True, False)
    assert "Home" not in got[101]["text"] and got[100]["n_symbols"] == 12
    assert clean_lines(df.limit(0)).count() == 0


def test_menus_of_one_entry_per_line(spark):
    entries = [prose(i, 1 + i % 3).title() for i in range(20, 50)]
    article = "\n".join(prose(i, 40) + "." for i in range(60, 66))
    phrases = [
        "Tous droits réservés.", "Retour en haut.", "Alle Rechte vorbehalten, auch für die Bilder.", "Datenschutzerklärung lesen.",
        "Todos los derechos reservados.", "Política de privacidad.", "Read more about it.",
    ]
    texts = {
        "menu": "\n".join(entries), "spaced menu": "\n\n".join(entries), "ended menu": "\n\n".join(f"{e}." for e in entries),
        "half": "\n".join(entries * 5) + "\n" + article, "article": "\n".join(entries[:5]) + "\n\n" + article,
        "phrases": article + "\n" + "\n".join(phrases), "talk": article + "\nYes.\nNo.\nWhy?\n" + prose(70, 12) + ".",
        "wrapped": "\n".join(prose(i, 10) for i in range(80, 90)),
    }
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r["name"]: r["cleaning"] for r in clean_lines(df).collect()}
    kept = {"article", "phrases", "talk", "wrapped"}
    assert {n for n, c in got.items() if c["kept"]} == kept
    assert got["menu"]["kept_share"] == got["spaced menu"]["kept_share"] == got["ended menu"]["kept_share"] == 0
    assert got["article"]["text"].strip("\n") == got["phrases"]["text"] == article
    assert got["talk"]["text"] == texts["talk"] and got["wrapped"]["text"] == texts["wrapped"]


def test_wrapped_prose_and_verse_are_kept(spark):
    sentences = [prose(i, 6 + 7 * (i % 4)).capitalize() + ("." if i % 3 else ", " + prose(i + 50, 5) + ".") for i in range(200, 212)]
    article = " ".join(sentences)
    texts = {str(width): textwrap.fill(article, width) for width in (30, 36, 45, 50, 60, 72, 10_000)}
    stanzas = ["\n".join(prose(i * 4 + j, 7).capitalize() + ["", ",", "", "."][j] for j in range(4)) for i in range(300, 306)]
    texts["verse"] = "\n\n".join(stanzas)
    texts["menu"] = "\n".join(prose(i, 5).title() for i in range(400, 430)) + "\n" + prose(430, 12) + "."
    df = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r["name"]: r["cleaning"] for r in clean_lines(df).collect()}
    assert {n for n, c in got.items() if not c["kept"]} == {"menu"}
    assert all(got[n]["text"] == texts[n] for n in texts if n not in ("menu", "30"))


def test_subwords_decode_to_the_text_and_chunks_change_nothing(spark, docs, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, decode = subwords.load_vocabulary(path), subwords.decoder(path)
    draw = random.Random(12)
    # Marks in a row can be cut in several ways of equal score.
    ties = ["".join(draw.choices("&&&&##**==  ab\n", k=500)) for _ in range(20)]
    texts = [*odd_texts(), *ties, " ".join(ties)[:8000], "x" * 400, " " * 200, "word▁mark <s> \x00\n", "internationalization" * 30]
    df = with_clashes(spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string"))

    def run():
        out = subwords.encode_texts(df, vocabulary).select("doc_id", "pieces", decode("pieces").alias("back"))
        return {r["doc_id"]: (r["pieces"], r["back"]) for r in out.collect()}

    whole = run()
    monkeypatch.setattr(subwords, "CHUNK", 64)
    chunked = run()
    for i, text in enumerate(texts):
        assert whole[i][1] == chunked[i][1] == (text or "")
        if max(map(len, subwords.WORD.findall(text or "")), default=0) < 64:
            assert whole[i][0] == chunked[i][0]
        else:  # a word longer than a chunk is cut itself, into parts of the same score
            sums = [vocabulary.scores[found[i][0]].sum() for found in (whole, chunked)]
            assert sums[0] == pytest.approx(sums[1], abs=1e-6)
    assert subwords.encode_texts(df.limit(0), vocabulary).count() == 0
    # Such a word has the same ids wherever it stands.
    word = " " + "&&##" * 40 + "=*" * 40
    rows = [(i, "a bc " * i + word[1:] + " end") for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    ends = {tuple(r["pieces"][-60:]) for r in subwords.encode_texts(df, vocabulary).collect()}
    assert len(ends) == 1


def test_one_row_of_each_group_of_near_copies_stays(spark):
    a, b, c = prose(91, 200), prose(92, 200), prose(93, 200)
    rows = [(7, a), (7, a), (9, a), (7, b), (None, b), (None, c), (None, c), (None, c), (3, prose(94, 200)), (None, None), (None, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_copies(spark, df, "")
    assert kept.columns == df.columns
    found = Counter((r["doc_id"], r["text"] or "") for r in kept.collect())
    assert found == Counter([(7, a), (7, b), (None, c), rows[8], (None, "")])


def test_subword_job_decodes_every_text(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r["decoded_sha256"] for r in jobs.subword_ids(spark, str(tmp_path)).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(odd_texts())}


def labelled(spark, n, mark):
    rows = [(f"{prose(i, 80)} {mark(i) if i % 3 == 0 else ''} {prose(i + n, 80)}", int(i % 3 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "text string, label int")


def test_classifiers_on_held_out_texts(spark, docs):
    junk = labelled(spark, 400, lambda i: " ".join([prose(i * 7, 1)] * 30))
    foul = labelled(spark, 600, lambda i: ["grumblesnark", "you snarkface", "Snarkish!"][i % 9 // 3])
    for table, fit, score in ((junk, fit_quality, quality_score), (foul, fit_toxicity, toxicity_score)):
        ordered = table.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(4))).cache()
        model = fit(ordered.where("fold > 0"))
        tested = ordered.where("fold = 0").select("label", score(model, F.col("text")).alias("s")).collect()
        assert np.mean([(r["s"] >= 0.5) == r["label"] for r in tested]) > 0.9
        scores = [r["s"] for r in docs.select(score(model, F.col("text")).alias("s")).collect()]
        assert len(scores) == 15 and all(0 <= s <= 1 for s in scores)
        one_label = fit(ordered.where("label = 1")), fit(ordered.limit(0))
        assert all(0 <= m.score(b"") <= 1 for m in one_label)


def test_secrets_known_and_random(spark):
    draw = random.Random(5)
    loose = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(80))
    texts = {
        1: "é Password: 'hunter2x' and token=token: abcdefgh", 2: "AKIA" + "A1" * 8 + " AKIASHORT", 3: "0123456789abcdef" * 2,
        4: f"see {loose} there", 5: "internationalizationandlocalizationteams-of-the-world", 6: None, 7: "", 8: "api_key=" + "0a" * 14,
    }
    df = with_clashes(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = find_secrets(df).select("doc_id", "secret_spans", masked(F.col("text"), F.col("secret_spans")).alias("masked"))
    got = {r["doc_id"]: ([(KINDS[s["kind"]], s["start"], s["end"]) for s in r["secret_spans"]], r["masked"]) for r in found.collect()}
    assert got[1] == ([("assign", 2, 21)], "é <secret>' and token=token: abcdefgh")
    assert got[2][0] == [("access", 0, 20)] and got[3][0] == [("hex", 0, 32)]
    assert got[4] == ([("random", 4, 84)], "see <secret> there")
    assert got[5] == ([], texts[5]) and got[6] == ([], None) and got[7] == ([], "")
    assert got[8] == ([("assign", 0, 36), ("hex", 8, 36)], "<secret>")
    assert find_secrets(df.limit(0)).count() == 0


def test_alphabets_counters_and_patterns_are_no_secrets(spark):
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    keys = [lower.upper(), lower + digits, lower.upper() + lower, (digits + "ABCDEF") * 2, "aB3x" * 8, "Z" * 40]
    df = spark.createDataFrame([(f"see {key} there",) for key in keys], "text string")
    assert [r["text"] for r in find_secrets(df).where(F.size("secret_spans") > 0).collect()] == []


def test_deviation_equals_three_separate_tests(spark):
    draw = random.Random(31)
    strings = ["".join(draw.choices(KEY_CHARACTERS[:64], k=n)) for n in (20, 25, 32, 90)] + ["abcABC123+" * 3, "a" * 20]
    for text in strings:
        x = np.array([KEY_CHARACTERS.index(c) for c in text], float)
        n, shorter = len(x), min(1, 32 / len(x))
        chi = sum((text.count(c) - n / 64) ** 2 / (n / 64) for c in KEY_CHARACTERS[:64])
        kinds = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in text]
        shares = [26 / 64, 26 / 64, 10 / 64, 2 / 64]
        change = sum(p * (1 - p) for p in shares)
        variance = (n - 1) * change * (1 - change) + 2 * (n - 2) * (sum(p * (1 - p) ** 2 for p in shares) - change**2)
        runs = (sum(a != b for a, b in zip(kinds, kinds[1:])) - (n - 1) * change) / variance**0.5
        d = x - x.mean()
        serial = (d[1:] @ d[:-1]) / (d @ d) if d.any() else 1.0
        want = ((chi - 63) * shorter) ** 2 / 126 + runs**2 * shorter + serial**2 * n * shorter
        places = F.array(*[F.lit(int(c)) for c in x])
        assert spark.range(1).select(deviation(places, (26, 26, 10, 2))).first()[0] == pytest.approx(want)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Known formats by plain search: (start, kind, end)."""
    assigned = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assigned, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secret_report_has_the_spans_of_a_plain_search(spark, tmp_path):
    draw = random.Random(17)
    parts = [
        "password", "Secret", "TOKEN", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "AKIA", "AKIA" + "Q7" * 8, "é", "😀", "\n",
        "0123456789ab", "deadbeef", "x9_", "hunter", ".", "==", "AbC",
    ]
    texts = [None, "", *("".join(draw.choices(parts, k=60)) for _ in range(300))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = jobs.secret_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_spans(texts[r["doc_id"]] or "")
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[1] == kind for s in want) for kind in range(3)]
        assert r["base_sha256"] == hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in want).encode()).hexdigest()


def test_random_keys_of_every_encoding_among_long_words(spark):
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabets = {
        "hex": digits + "ABCDEF", "base32": upper + "234567", "lower": lower + digits, "upper": upper + digits,
        "base64": lower + upper + digits + "+/", "url": lower + upper + digits + "-_",
    }
    words = (
        "international customer relationship management donaudampfschiff gesellschaft kapitän responsabilidad "
        "développement constitution user profile settings version update remove archive nachrichten anticonstitutionnellement"
    ).replace("ä", "ae").replace("é", "e").split()
    draw = random.Random(8)
    rows = [("word", draw.choice(["", "-", "_", "/"]).join(draw.choices(words, k=4))) for _ in range(3000)]
    rows += [("word", "".join(w.title() for w in draw.choices(words, k=4)) + str(draw.randint(1, 99))) for _ in range(500)]
    rows += [("word", "".join(draw.choices(digits, k=22))) for _ in range(100)]
    rows += [(name, "".join(draw.choices(a, k=n))) for name, a in alphabets.items() for n in (20, 24, 32, 40, 64) for _ in range(8)]
    df = spark.createDataFrame([(kind, f"see {key} there") for kind, key in rows], "kind string, text string")
    found = Counter(r["kind"] for r in find_secrets(df).where(F.size("secret_spans") > 0).collect())
    assert {name: found[name] >= 38 for name in alphabets} == dict.fromkeys(alphabets, True), found
    assert found["word"] <= 0.01 * sum(found.values())


def test_best_matches_equal_sorted_products(spark):
    draw = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in draw.normal(0, 0.2, (300, 12))]
    vectors[10:20] = [vectors[9]] * 10  # ties
    rows = [*enumerate(vectors), (300, None), (301, [None] * 12), (302, [float("nan")] * 12), (303, [float("inf")] * 12), (304, [1.0])]
    df = with_clashes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_matches(df, F.col("vec_id") % 10 == 0).collect()}
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in enumerate(vectors)} | {304: np.array([256] + [0] * 11)}
    want = {}
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == want
    assert top_matches(df.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    # Rows that share an id are queries and candidates of their own.
    same = spark.createDataFrame([(0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (1, [0.5, 0.25])], "vec_id long, embedding array<double>")
    got = Counter(tuple(r) for r in top_matches(same, F.col("vec_id") == 0, 2).collect())
    assert got == {(0, 1, 1, 128 * 256): 1, (0, 2, 0, 0): 1, (0, 1, 0, 65536): 2, (0, 2, 1, 64 * 256): 2}
    assert top_matches(df.limit(0), F.lit(True)).count() == 0


def test_shards_have_exact_sizes_and_every_order_is_possible(spark):
    df = spark.range(0, 1003, 1, 7).select((F.col("id") % 1000).alias("doc_id"), F.lit(None).cast("string").alias("text"))
    rows = [tuple(r) for r in deal_to_shards(df, ["doc_id"], 7).select("shard", "slot", "doc_id").collect()]
    assert sorted(r[2] for r in rows) == sorted([*range(1000), 0, 1, 2])
    sizes = Counter(r[0] for r in rows)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) == 1
    assert all(sorted(r[1] for r in rows if r[0] == s) == list(range(n)) for s, n in sizes.items())
    again = deal_to_shards(df.repartition(3), ["doc_id"], 7).select("shard", "slot", "doc_id").collect()
    assert sorted(map(tuple, again)) == sorted(rows)
    assert deal_to_shards(df.limit(0), ["doc_id"], 7).count() == 0
    # The matrix has exact totals, and its cells the expected mean.
    matrices = np.stack([exchange_counts([50, 0, 150, 300], 3, seed) for seed in range(2000)])
    assert (matrices.sum(axis=2) == [50, 0, 150, 300]).all() and set(matrices.sum(axis=1).ravel()) == {166, 167}
    assert np.abs(matrices.mean(axis=0) - np.array([[50], [0], [150], [300]]) / 3).max() < 0.5


def test_exchange_is_drawn_exactly_for_any_number_of_rows():
    draw = np.random.default_rng(4)
    # Small counts against all chances.
    found = np.bincount([hypergeometric(draw, 6, 9, 5) for _ in range(60_000)], minlength=6) / 60_000
    assert found == pytest.approx([comb(6, k) * comb(9, 5 - k) / comb(15, 5) for k in range(6)], abs=0.01)
    # Large ones against mean and spread, and the totals of a whole matrix.
    large = [hypergeometric(draw, 10**12, 3 * 10**12, 10**9) for _ in range(400)]
    assert np.mean(large) == pytest.approx(2.5e8, abs=5 * 13_700 / 20) and np.std(large) == pytest.approx(13_691, rel=0.2)
    sizes = [3 * 10**9 + 1, 0, 2 * 10**9, 5]
    matrix = exchange_counts(sizes, 7, 1)
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def periodic_texts() -> list[str]:
    unit = prose(41, 12)
    return [
        " " * 700, "abc" * 300, "x" + "abc" * 100, " " * 201, " " * 199, unit * 12, unit[5:] * 9 + prose(42, 60),
        (" " * 60 + unit[:40]) * 8, "=" * 250 + prose(43, 40) + "=" * 450, prose(44, 30) + "ab" * 150 + "abc" * 150,
    ]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("periodic", [True, False])
def test_repeated_passages_match_every_string(spark, docs, keep_first, periodic, monkeypatch):
    if periodic:
        monkeypatch.setattr(repeats, "PIECE_BITS", 9)  # several pieces a text
        docs = spark.createDataFrame(list(enumerate(periodic_texts())), "doc_id long, text string").repartition(3)
    data = {r["doc_id"]: (r["text"] or "").encode() for r in docs.collect()}
    places: dict[bytes, list] = {}
    for i in sorted(data):
        for at in range(len(data[i]) - 199):
            places.setdefault(data[i][at : at + 200], []).append((i, at))
    want = {}
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 199):
            found = places[text[at : at + 200]]
            if len(found) > 1 and not (keep_first and found[0] == (i, at)):
                gone[at : at + 200] = True
        rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want[i] = (len(text), int(gone.sum()), hashlib.sha256(rest).hexdigest())
    found = repeated_passages(with_clashes(docs), keep_first).collect()
    got = {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), r["kept_sha256"]) for r in found}
    assert got == want
    assert repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passages_shuffle_the_texts_once(spark, tmp_path):
    rows = [(i, f"{prose(44, 60)} {prose(100 + i, 60)}") for i in range(20)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = repeated_passages(spark.read.parquet(f"{tmp_path}/docs"))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert plan.count("SortMergeJoin") == 2
    assert len(re.findall(r"ReusedExchange \[doc_id#\d+L?, text#\d+\]", plan)) == 1, plan


def test_fragments_of_one_anchor_are_sorted_together(monkeypatch):
    monkeypatch.setattr(repeats, "SORTED_TOGETHER", 4)
    table = pa.table({"anchor": [1, 1, 2, 3, 3, 3, 3, 3, 3, 4, 5, 6, 7, 7]})
    parts = [part.column("anchor").to_pylist() for part in repeats.whole_anchors(table)]
    assert parts == [[1, 1, 2, 3, 3, 3, 3, 3, 3], [4, 5, 6], [7, 7]]


def test_periodic_text_makes_few_fragments():
    for unit in (b" ", b"abc", bytes(range(40, 90))):
        found = list(repeats.fragments((unit * 1_000_000)[:1_000_000], keep_first=True))
        assert sum(len(starts) for starts, *_ in found) < 1000


def test_pipeline_stages_keep_the_columns(spark, sf_small):
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    current = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = current.count()
        current = stage(spark, current, sf_small).cache()
        assert current.columns == docs.columns, name
        assert 0.5 * before < current.count() < 2 * before + 1, name
    assert corpus_pipeline.STAGES[-1][1](spark, current, sf_small).count() == current.count()
