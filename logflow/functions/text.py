"""String expressions with the exact splitting and trimming rules of the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters from U+0000 to U+0020: what a classic trim() removes, tabs and
# carriage returns included (Spark's own trim only removes spaces).
_CONTROL_AND_SPACE = r"[\x00-\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str, sep: str) -> Column:
    """Split on a one-character separator, keeping leading and inner empty
    fields and dropping trailing ones.

    ``"a||b||"`` gives ``["a", "", "b"]``; an empty text gives ``[""]``; a text
    made only of separators gives ``[]``.  Only a plain trim and one split run
    per row (no regular-expression matching), so the expression stays cheap
    when the optimizer copies it into pushed-down filters.
    """
    c = _col(c)
    stripped = F.rtrim(c, F.lit(sep))
    return F.when((stripped == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )


def java_trim(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs included)."""
    return F.regexp_replace(
        _col(c), f"\\A{_CONTROL_AND_SPACE}+|{_CONTROL_AND_SPACE}+\\z", ""
    )


def strict_int(c: Column | str) -> Column:
    """Read a base-10 whole number in 32-bit range; anything else is null.

    ``"42"``, ``"-7"`` and ``"+3"`` are numbers; ``"42岁"``, ``"23.5"``, ``""``
    and ``"99999999999"`` are not.  The input is used as it stands, so trim
    first when surrounding blanks are allowed.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("int"))


def decimal_double(c: Column | str) -> Column:
    """Read a plain decimal number (``17``, ``17.0``, ``-3.5``) as a double;
    anything else, such as ``id17`` or ``1e5``, is null."""
    c = _col(c)
    return F.when(
        c.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), c.try_cast("double")
    )


def space_tokens(c: Column | str) -> Column:
    """Tokens of a text split at every single space.

    An empty text gives one empty token, a text of spaces only gives none;
    otherwise trailing spaces are removed and the rest is split at each space,
    so leading and double spaces give empty tokens.  Tabs stay inside tokens.
    """
    c = _col(c)
    trimmed = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters outside the Basic Multilingual
    Plane count two.  Null stays null."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def join_fields(cols: list[Column], sep: str = ",", null_text: str = "null") -> Column:
    """Render values as one delimited text; null renders as ``null_text`` and
    nothing is quoted or escaped, so columns never shift."""
    return F.array_join(
        F.array(*[_col(c).cast("string") for c in cols]), sep, null_text
    )


# One well-formed UTF-8 character of two to four bytes, a run of ASCII, or any
# other single byte; each byte written as the character of the same number.
_UTF8_PART = (
    r"[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}|[\x00-\x7F]+|[\x80-\xFF]"
)


def decode_utf8(c: Column | str) -> Column:
    """Decode UTF-8 bytes; every invalid byte becomes one U+FFFD, null stays
    null."""
    data = _col(c).cast("binary")
    parts = F.regexp_extract_all(F.decode(data, "ISO-8859-1"), F.lit(_UTF8_PART), F.lit(0))
    # U+FFFD is the bytes EF BF BD.
    mended = F.transform(parts, lambda p: F.when((F.length(p) == 1) & (p >= "\x80"), "\xef\xbf\xbd").otherwise(p))
    text = data.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(F.array_join(mended, ""), "ISO-8859-1").cast("string")
    )
