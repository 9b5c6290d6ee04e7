"""Stable pseudonyms for texts that must not be published."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes that SHA-256 takes at a time


def pseudonym(text: Column | str, secret: str, purpose: str) -> Column:
    """HMAC-SHA256 of ``text`` in hexadecimal; empty texts stay empty and null
    stays null.

    Equal texts get equal pseudonyms wherever ``secret`` and ``purpose`` are the
    same.  Each purpose has a key of its own, so a text that occurs as two kinds
    of data cannot be matched between them.  Nobody can test guesses without
    the secret.  The keys derived from it are part of the query plan: where
    plans or event logs are shared, hide them with
    ``spark.sql.redaction.string.regex``.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    c = F.col(text) if isinstance(text, str) else text
    key = hmac.digest(secret.encode(), purpose.encode(), hashlib.sha256).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, c.cast("binary")), 256))), 256)
    return F.when(c == "", c).otherwise(digest)
