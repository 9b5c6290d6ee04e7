"""Find credentials in texts: known formats, and strings too random to be text.

Known formats are matched by pattern.  Any other long run of key characters is
tested for randomness.  Its encoding is inferred first (hexadecimal, base32,
letters of one case with digits, or base64), which fixes the alphabet.  Two
questions follow:

1. Could it be random?  Three tests ask whether the characters use the alphabet
   evenly (chi-squared), change between letters and digits as often as they
   should (runs), and don't follow from the one before (serial correlation).
   Their joint result rejects words, and also alphabets, counters and patterns.
2. Could it be ordinary text all the same?  Its likelihood as such is divided by
   its likelihood as random characters.  Ordinary text has a ratio of r or less
   with probability r at most, which makes the ratio a p-value.

The share of false finds is then controlled over the whole table, apart for
each band of lengths, since short strings can never be as certain as long ones.

Everything is built from column expressions.  Positions count code points and
the end is exclusive.
"""

from __future__ import annotations

from math import log2, log10, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logflow.llm.columns import free_name
from logflow.operators.keyed import evaluate_once

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Least length of an assigned value, an access key and a hexadecimal string.
VALUE_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEX_STRING = r"[0-9a-f]{24,}+"
KEY_STRING = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}"
KINDS = ["assign", "access", "hex", "random"]

# Per encoding: pattern, and how many characters of each class the alphabet has
# (letters and digits, or lower case, upper case, digits and separators).
ENCODINGS = [
    (r"^([0-9a-f]+|[0-9A-F]+)$", (6, 10)),
    (r"^[A-Z2-7]+$", (26, 6)),
    (r"^([0-9a-z]+|[0-9A-Z]+)$", (26, 10)),
    (r"", (26, 26, 10, 2)),
]
# The three tests' squared deviations may add up to this.  In simulations of each
# encoding and of 20 to 64 characters, one random string in 500 has more.
MOST_DEVIATION = 20.0
# A longer string is judged like an average stretch of this many characters of it,
# since keys inside a container format are never perfectly even.
TESTED_LENGTH = 32
# Ordinary text in bits (-log2 of a probability), measured on long words, names
# and paths in program sources and manuals.  Rows: the class of the character
# before (lower case, upper case, digit, separator or start); columns: the next.
CLASS_BITS = [(0.3, 6.6, 4.9, 2.7), (2.0, 0.6, 6.8, 3.4), (2.0, 9.6, 0.4, 5.9), (0.3, 4.2, 3.3, 6.0)]
ONE_CASE_BITS = [(0.0, 9.9, 6.5, 9.9), (9.9, 0.0, 6.5, 9.9), (3.0, 3.0, 0.2, 9.9), (0.1, 0.1, 5.0, 9.9)]
# Letters a to z in English, French, German and Spanish, each language counting
# the same: after no letter, after a vowel, and after a consonant.
VOWELS = "aeiouy"
LETTER_BITS = [
    (3.7, 4.9, 4.0, 3.3, 3.9, 4.7, 5.4, 5.8, 4.4, 7.5, 6.1, 4.2, 4.8, 4.4, 4.9, 4.2, 7.3, 5.0, 3.3, 4.2, 5.0, 5.4, 5.5, 7.7, 7.4, 6.8),
    (5.6, 5.3, 4.2, 4.5, 4.8, 5.7, 5.4, 7.2, 5.2, 7.6, 6.9, 3.9, 4.4, 2.5, 5.2, 5.3, 7.4, 2.9, 3.3, 3.8, 5.3, 6.1, 7.5, 6.6, 7.7, 7.4),
    (3.0, 7.0, 5.6, 5.5, 2.1, 6.9, 5.8, 4.7, 3.1, 8.4, 7.1, 5.1, 6.5, 6.4, 3.2, 5.9, 9.0, 4.8, 4.8, 3.8, 4.3, 7.8, 7.8, 9.2, 6.6, 7.7),
]
KEY_CHARACTERS = ascii_lowercase + ascii_uppercase + digits + "+/-_"
LENGTH_BANDS = [32, 64, 128]
FALSE_SHARE = 0.01
DECIBELS = 200  # p-values are counted in tenths of a power of ten, down to 1e-20


def named(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, found).

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    empty = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        hit = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(so_far["hits"], hit).alias("hits"))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = named(found, lambda f: F.zip_with(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(f)), f,
        lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("found")),
    ))
    walk = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("hits")), add, lambda end: end["hits"])
    return F.when(F.regexp_like(text, F.lit(pattern)), walk).otherwise(empty)


def known_spans(text: Column) -> Column:
    """Spans of the known formats."""
    assigned = F.filter(
        matches(text, ASSIGNMENT, 0),
        lambda hit: F.length(F.regexp_extract(hit["found"], ASSIGNMENT, 2)) >= VALUE_LENGTH,
    )
    return F.concat(assigned, matches(text, ACCESS_KEY, 1), matches(text, HEX_STRING, 2))


def character_class(c: str) -> int:
    """Row and column of ``c`` in CLASS_BITS."""
    return 0 if c in ascii_lowercase else 1 if c in ascii_uppercase else 2 if c in digits else 3


def ordinary_bits(classes: list[tuple[float, ...]]) -> list[float]:
    """Bits of each key character after each other one and, in the last row,
    at the start."""

    def bits(before: str, c: str) -> float:
        kind = character_class(c)
        changed = classes[character_class(before)][kind]
        if kind > 1:
            return changed + log2(10 if kind == 2 else 4)
        row = 0 if character_class(before) > 1 else 1 if before.lower() in VOWELS else 2
        return changed + LETTER_BITS[row][ord(c.lower()) - ord("a")]

    return [bits(before, c) for before in [*KEY_CHARACTERS, "-"] for c in KEY_CHARACTERS]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)


def deviation(places: Column, classes: tuple[int, ...]) -> Column:
    """How far a string is from random characters of its alphabet: the squared
    standard scores of three tests, added up.

    ``places`` are positions in KEY_CHARACTERS.  Each score has mean 0 and
    variance 1 for random strings of any length up to TESTED_LENGTH.
    """
    size, n = sum(classes), F.size(places)
    shorter = F.least(F.lit(1.0), TESTED_LENGTH / n)

    # Chi-squared: the squared counts of all characters.  In sorted order, the
    # k-th of equal ones adds 2k - 1.
    def count(so_far: Column, c: Column) -> Column:
        equal = F.when(c == so_far["last"], so_far["equal"] + 1).otherwise(F.lit(1.0))
        return F.struct(c.alias("last"), equal.alias("equal"), (so_far["squares"] + 2 * equal - 1).alias("squares"))

    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("equal"), F.lit(0.0).alias("squares"))
    squares = F.aggregate(F.array_sort(places), start, count, lambda end: end["squares"])
    uneven = (squares * size / n - n - (size - 1)) * shorter / sqrt(2 * (size - 1))

    # Runs: neighbours of different classes.
    def kind(c: Column) -> Column:
        return sum(((c >= first).cast("int") for first in (26, 52, 62)), F.lit(0))

    shares = [c / size for c in classes]
    change = 1 - sum(q * q for q in shares)
    joint = sum(q * (1 - q) ** 2 for q in shares) - change**2
    changes = F.size(F.filter(places, lambda c, i: (i > 0) & (kind(c) != kind(F.get(places, i - 1)))))
    spread = F.sqrt((n - 1) * (change * (1 - change)) + (n - 2) * (2 * joint))
    runs = (changes - (n - 1) * change) / spread * F.sqrt(shorter)

    # Serial correlation of neighbours; a string of one character has the most.
    centred = named(total(places) / n, lambda mean: F.transform(places, lambda c: c - mean))
    correlation = named(centred, lambda d: F.try_divide(
        total(F.transform(d, lambda x, i: x * F.coalesce(F.get(d, i - 1), F.lit(0.0)))), total(F.transform(d, lambda x: x * x))
    ))
    serial = F.coalesce(correlation, F.lit(1.0)) * F.sqrt(n * shorter)
    return uneven * uneven + runs * runs + serial * serial


def certainty(found: Column) -> Column:
    """Bits by which a string is likelier as random characters of its encoding
    than as ordinary text; 0 if the tests tell it from random characters."""
    n = len(KEY_CHARACTERS)

    def surplus(classes: tuple[int, ...]):
        size = sum(classes)
        bits = ordinary_bits(ONE_CASE_BITS if len(classes) == 2 else CLASS_BITS)
        # One text, since thousands of literals would slow down planning.
        table = F.split(F.lit(" ".join(f"{b:.4f}" for b in bits)), " ").cast("array<double>")

        def of(places: Column) -> Column:
            each = F.transform(places, lambda c, i: F.get(table, F.coalesce(F.get(places, i - 1), F.lit(n)) * n + c))
            ratio = total(F.transform(each, lambda bits: bits - log2(size)))
            return named(ratio, lambda r: F.when((r > 0) & (deviation(places, classes) <= MOST_DEVIATION), r).otherwise(0.0))

        return of

    bare = F.rtrim(found, F.lit("="))
    places = F.transform(F.split(bare, ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c) - 1)
    result = None
    for pattern, classes in ENCODINGS:
        value = named(places, surplus(classes))
        condition = F.regexp_like(bare, F.lit(pattern))
        result = F.when(condition, value) if result is None else result.when(condition, value)
    return result


def band(found: Column) -> Column:
    """0 for the shortest strings, one more from each length in LENGTH_BANDS."""
    return sum(((F.length(found) >= n).cast("int") for n in LENGTH_BANDS), F.lit(0))


def random_strings(text: Column, known: Column) -> Column:
    """Key-like strings outside the ``known`` spans, each with its p-value in
    decibels (more is more certain) and its band of lengths."""
    loose = F.filter(
        matches(text, KEY_STRING, 3),
        lambda hit: ~F.exists(known, lambda k: (k["start"] < hit["end"]) & (hit["start"] < k["end"])),
    )
    return F.transform(loose, lambda hit: F.struct(
        hit.alias("hit"),
        F.greatest(F.lit(0), F.least(F.floor(certainty(hit["found"]) * 10 * log10(2)), F.lit(DECIBELS))).cast("int").alias("decibels"),
        band(hit["found"]).alias("band"),
    ))


def least_decibels(tested: DataFrame) -> list[int]:
    """Per band, the least certainty at which no more than FALSE_SHARE of the
    strings at or above it are expected to be ordinary text.

    ``tested`` has one row per string (band, decibels).  The counts have a
    fixed size: bands times DECIBELS.
    """
    counts = tested.groupBy("band", "decibels").agg(F.count(F.lit(1)).alias("n"))
    by_band = Window.partitionBy("band")
    certain = F.sum("n").over(by_band.orderBy(F.desc("decibels")))
    false = F.sum("n").over(by_band) * F.pow(F.lit(10.0), -F.col("decibels") / 10)
    passing = counts.select("band", "decibels", (false <= FALSE_SHARE * certain).alias("passes")).where("passes")
    found = {r["band"]: r["least"] for r in passing.groupBy("band").agg(F.min("decibels").alias("least")).collect()}
    return [found.get(i, DECIBELS + 1) for i in range(len(LENGTH_BANDS) + 1)]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``secret_spans``: structs (start, kind, end) in
    the order of start and kind, ``kind`` being a position in KINDS.

    Null and empty texts have no spans.  A column of that name is replaced.
    The table is read twice: once to count p-values, once to apply the limits.
    """
    columns = [c for c in docs.columns if c.lower() != "secret_spans"]
    found, known, loose = (free_name(docs, n) for n in ("_text", "_known", "_loose"))
    source = F.coalesce(docs[text], F.lit(""))

    def scanned(df: DataFrame, keep: list[str]) -> DataFrame:
        once = evaluate_once(df.select(*keep, source.alias(found), known_spans(source).alias(known)), [*keep, found, known])
        return once.select(*keep, known, random_strings(F.col(found), F.col(known)).alias(loose))

    tested = scanned(docs, []).select(F.explode(loose).alias("one")).select("one.band", "one.decibels")
    limits = F.array(*[F.lit(n) for n in least_decibels(tested)])
    every = F.concat(
        F.col(known),
        F.transform(F.filter(loose, lambda s: s["decibels"] >= F.get(limits, s["band"])), lambda s: s["hit"]),
    )
    spans = F.array_sort(F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return scanned(docs, columns).select(*columns, spans.alias("secret_spans"))


def masked(text: Column, spans: Column, mask: str = "<secret>") -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``mask``."""

    def cut(so_far: Column, span: Column) -> Column:
        fresh = span["start"] >= so_far["at"]
        piece = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(so_far["out"], piece, F.lit(mask))).otherwise(so_far["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, cut, lambda end: F.concat(end["out"], F.substring(text, end["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
