"""Clean texts line by line, then reject what has lost too much.

Each line is judged by its punctuation, by whether it is a menu or an entry of
one, and by boilerplate phrases in English, French, German and Spanish.  Runs
of very short lines fail as well.  A line that a sentence runs through, as in
wrapped prose and verse, is no menu entry.  Lines that fail are removed.  A text is kept when
enough of it remains and when it passes the measures of the whole text (length
and repetition).  Everything is built from column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.llm.columns import WORD_GAP, free_name
from logflow.operators.keyed import evaluate_once

SYMBOLS = r"[#*$%&|<>]"
# A line fails when more than this share of its words ends in two or more
# marks that no sentence ends in, or is a separator as in a menu.
MARKED_SHARE = 0.25
MARKED_WORD = r"([!?]{2,}|[#*$%&<>~^=]{2,})(?=[\x20\x09-\x0D]|$)"
SEPARATOR = r"(?<![^\x20\x09-\x0D])[|>»•·/](?![^\x20\x09-\x0D])"
MENU_SHARE = 0.2
# Lines of this many words or fewer fail with one of these phrases.
BOILERPLATE_WORDS = 30
BOILERPLATE = (
    r"(?iu)\b(all rights reserved|accept (all )?cookies|cookie policy|privacy policy|terms of (use|service)"
    r"|enable javascript|click here|read more|sign up|log in|subscribe to our|share this|follow us"
    r"|back to top|skip to content|licensed under"
    r"|mentions légales|(accepter|refuser) (tous )?les cookies|conditions (générales )?d['’]utilisation"
    r"|activer javascript|cliquez ici|lire la suite|en savoir plus|se connecter|suivez-nous|retour en haut|aller au contenu"
    r"|alle rechte vorbehalten|(alle )?cookies (akzeptieren|ablehnen)|nutzungsbedingungen|javascript aktivieren"
    r"|hier klicken|klicken sie hier|weiterlesen|mehr erfahren|jetzt (anmelden|registrieren)|newsletter abonnieren"
    r"|folgen sie uns|zum seitenanfang|zum inhalt springen"
    r"|todos los derechos reservados|(aceptar|rechazar) (todas )?las cookies|aviso legal|condiciones de uso"
    r"|activar javascript|haga clic|leer más|saber más|suscríbete|síguenos|volver arriba|saltar al contenido)\b"
    r"|tous droits réservés|politique de confidentialité|datenschutzerklärung|política de (privacidad|cookies)|iniciar sesión"
)
# A line of this many words or fewer fails without a mark of a sentence, at its
# end or inside, unless such a line comes within the next few: then the sentence
# goes on there.
UNENDED_WORDS = 8
FLOWING = r"[.,!?…:;。，！？：；]['\"”’»)\]]*+([\x20\x09-\x0D]|$)"
CONTINUED_LINE = r"[uv](?=[uv]{0,5}[-s])"
# Lines of so few words fail when five or more follow each other, whatever
# they end in.  Up to three blank lines may lie between two of them.
SHORT_WORDS = 3
SHORT_RUN = "|".join(f"[sv](?<={'[sSv]_{0,3}' * i}[sv])(?={'_{0,3}[sSv]' * (4 - i)})" for i in range(5))
# Least share of characters that must remain, least words of a text, and the
# most percent of its words in repeated windows.  Where a third of a text is
# junk, the rest is likely to hold more that no rule knows.
KEPT_SHARE = 0.7
LEAST_WORDS = 20
REPEATED_PERCENT = 30
WINDOW = 8


def has_word(line: Column) -> Column:
    return F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))


def line_mark(line: Column) -> Column:
    """``_`` for a line without words, ``s`` for a very short one that passes
    the rules and ``S`` for one that fails, else ``-`` or ``x``.  ``v`` (very
    short) and ``u`` are lines that lack the mark of a sentence only."""

    def of(words: Column) -> Column:
        marked = F.regexp_count(line, F.lit(MARKED_WORD)) > MARKED_SHARE * words
        menu = F.regexp_count(line, F.lit(SEPARATOR)) > MENU_SHARE * words
        boilerplate = (words <= BOILERPLATE_WORDS) & F.regexp_like(line, F.lit(BOILERPLATE))
        unended = (words <= UNENDED_WORDS) & ~F.regexp_like(line, F.lit(FLOWING))
        failed = boilerplate | marked | menu
        short = words <= SHORT_WORDS

        def kind(if_short: str, otherwise: str) -> Column:
            return F.when(short, if_short).otherwise(otherwise)

        return F.when(words == 0, "_").when(failed, kind("S", "x")).when(unended, kind("v", "u")).otherwise(kind("s", "-"))

    return bound(F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")), of)


def judged(parts: Column) -> Column:
    """The lines with words (``lines``), and all lines that pass or have no
    words (``good``)."""
    marks = F.regexp_replace(F.array_join(F.transform(parts, line_mark), ""), SHORT_RUN, "x")
    # One mark for each continued line.
    marks = F.split(F.regexp_replace(marks, CONTINUED_LINE, "-"), "")
    return bound(marks, lambda m: F.struct(
        F.filter(parts, lambda line, i: F.get(m, i) != "_").alias("lines"),
        F.filter(parts, lambda line, i: F.get(m, i).isin("-", "s", "_")).alias("good"),
    ))


def words_in_repeats(hashes: Column) -> Column:
    """Words inside windows of WINDOW words that occur twice or more, the first
    occurrence included.  ``hashes`` must be a stored column of word hashes."""
    n = F.size(hashes)
    windows = F.transform(
        F.sequence(F.lit(1), n - WINDOW + 1), lambda i: F.xxhash64(F.slice(hashes, i, F.lit(WINDOW)))
    )

    def covered(w: Column) -> Column:
        """Equal windows are neighbours once sorted; their places then tell how
        many words each one adds to those before it."""
        by_hash = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bound(by_hash, lambda s: bound(
            F.sort_array(F.transform(
                F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
                lambda x: x["i"],
            )),
            lambda at: F.aggregate(
                F.zip_with(at, F.slice(at, F.lit(2), F.size(at)), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0), lambda total, step: total + step,
            ),
        ))

    return F.when(
        n > WINDOW,
        bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)),
    ).otherwise(0).cast("long")


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``cleaning``.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words``,
    ``base_failed`` (too short or too repetitive), ``text`` (the lines that
    passed), ``kept_share`` (of the characters of lines with words) and
    ``kept``.  Null texts count as empty and are not kept.  A column named
    ``cleaning`` is replaced.
    """
    columns = [c for c in docs.columns if c.lower() != "cleaning"]
    raw, hashes, found = (free_name(docs, n) for n in ("_raw", "_hashes", "_found"))
    whole = F.coalesce(docs[text], F.lit(""))
    words = F.filter(F.split(whole, WORD_GAP, -1), lambda w: w != "")
    once = evaluate_once(
        docs.select(
            *columns,
            whole.alias(raw),
            F.transform(words, lambda w: F.xxhash64(w)).alias(hashes),
            bound(F.split(whole, "\n", -1), judged).alias(found),
        ),
        [*columns, raw, hashes, found],
    )
    lines, good = F.col(found)["lines"], F.col(found)["good"]

    def chars(some: Column) -> Column:
        return F.length(F.array_join(some, "")).cast("long")

    n_words = F.size(hashes).cast("long")
    measured = once.select(
        *columns,
        F.struct(
            n_words.alias("n_words"),
            F.length(F.regexp_replace(raw, WORD_GAP, "")).cast("long").alias("word_chars"),
            F.regexp_count(F.col(raw), F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            words_in_repeats(F.col(hashes)).alias("n_repeat_words"),
            F.array_join(good, "\n").alias("text"),
            F.coalesce(F.try_divide(chars(F.filter(good, has_word)), chars(lines)), F.lit(0.0)).alias("kept_share"),
        ).alias("cleaning"),
    )
    measured = evaluate_once(measured, [*columns, "cleaning"])
    c = F.col("cleaning")
    failed = (c["n_words"] < LEAST_WORDS) | (100 * c["n_repeat_words"] > REPEATED_PERCENT * c["n_words"])
    return measured.withColumn(
        "cleaning", c.withField("base_failed", failed).withField("kept", ~failed & (c["kept_share"] >= KEPT_SHARE))
    )
