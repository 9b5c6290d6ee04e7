"""Small helpers shared by the text operators."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logflow.plans.common import run_dir

# Words are runs of anything but the six ASCII white-space characters.
# ``bytes.split()`` cuts at exactly these.
WORD_GAP = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have yet (names match in any case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps read the
    same rows even after an executor is lost, and Spark knows the true size
    when it picks a join."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), WORD_GAP, " ")
    gaps = F.length(joined) - F.length(F.replace(joined, F.lit(" "), F.lit("")))
    edges = F.startswith(joined, F.lit(" ")).cast("int") + F.endswith(joined, F.lit(" ")).cast("int")
    return F.when(joined.isin("", " "), 0).otherwise(gaps + 1 - edges).cast("long")


def even_draw(seed: int, *keys: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the keys and the seed
    only, so a rerun or a retried task draws the same."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12)
    return (bits + 0.5) / F.lit(float(1 << 52))


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """Each text of an Arrow column as UTF-8 bytes; null gives no bytes."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def word_codes(data: bytes) -> np.ndarray:
    """One 32-bit code per word, equal on every machine and in every run."""
    return np.fromiter(map(zlib.crc32, data.split()), np.uint32)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (multiply and shift), so that low bits can
    serve as a bucket number."""
    codes = codes * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(32))


# Keeps letters, with A-Z in lower case, and every byte of a character beyond
# ASCII; all else becomes a space.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else b | 0x20 if chr(b).isupper() else 0x20 for b in range(256))
