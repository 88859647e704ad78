"""Document fingerprints: bottom-k sketches of word shingles.

A sketch holds the k smallest distinct hashes of a text's shingles. Sketches of
parts merge into that of the whole, and two of them estimate how much their texts
resemble each other, how far one contains the other, and how many distinct
shingles a text has. A text with fewer than k shingles is held completely, so its
figures are exact.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weir.llm.texts import GROUP_BYTES
from weir.llm.wordhash import shingle_hashes, word_hashes

#: Hashes in a sketch, and words in a shingle.
SKETCH_SIZE = 128
SHINGLE_WORDS = 5
#: Hashes are kept as whole numbers of this many bits.
_BITS = 48


def pack(hashes: np.ndarray) -> str:
    """A sketch's sorted hashes as text: eight characters each."""
    return base64.b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def unpack(sketch: str) -> np.ndarray:
    """The sorted hashes of a sketch."""
    raw = np.frombuffer(base64.b64decode(sketch), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def sketch_texts(texts: list[bytes], size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> list[str]:
    """The sketch of every text."""
    hashes, bounds = shingle_hashes(*word_hashes(texts), width)
    hashes >>= np.uint64(64 - _BITS)
    return [pack(np.unique(hashes[a:b])[:size]) for a, b in zip(bounds[:-1], bounds[1:])]


def merge(sketches: list[str], size: int = SKETCH_SIZE) -> str:
    """The sketch of several parts together."""
    return pack(np.unique(np.concatenate([unpack(s) for s in sketches] or [np.zeros(0, np.uint64)]))[:size])


def distinct_shingles(sketch: str, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    hashes = unpack(sketch)
    return float(len(hashes)) if len(hashes) < size else (size - 1) * 2.0**_BITS / float(hashes[size - 1] + 1)


def resemblance(a: str, b: str, size: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among all shingles of two texts."""
    if a == b:
        return 1.0
    x, y = unpack(a), unpack(b)
    both = np.union1d(x, y)[:size]
    common = np.intersect1d(x, y, assume_unique=True)
    return float(np.count_nonzero(common <= both[-1])) / len(both)


def containment(part: str, whole: str, size: int = SKETCH_SIZE) -> float:
    """Estimated share of the shingles of ``part`` that ``whole`` has too."""
    alike, n = resemblance(part, whole, size), distinct_shingles(part, size)
    union = distinct_shingles(merge([part, whole], size), size)
    return min(1.0, alike * union / n) if n else 1.0


def fingerprint(docs: DataFrame, columns: dict[str, str], size: int = SKETCH_SIZE,
                width: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with text columns replaced by their sketches: ``columns`` names both.

    All other columns and all rows stay. Null texts count as empty; a text without
    words has the empty sketch, one with fewer words than a shingle a single hash.
    """
    others = [docs[c] for c in docs.columns if c not in columns]
    rows = docs.select(*others, *[F.coalesce(docs[c], F.lit("")).alias(to) for c, to in columns.items()])
    keep = len(others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, batch.num_rows * GROUP_BYTES // max(batch.nbytes, 1))
            for part in (batch.slice(i, step) for i in range(0, batch.num_rows, step)):
                made = [pa.array(sketch_texts(c.cast(pa.binary()).to_pylist(), size, width), pa.string())
                        for c in part.columns[keep:]]
                yield pa.RecordBatch.from_arrays([*part.columns[:keep], *made], names=part.schema.names)

    return rows.mapInArrow(run, rows.schema)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Column form of ``resemblance`` for two sketch columns."""
    @F.pandas_udf("double")
    def compare(x, y):
        import pandas as pd

        return pd.Series([resemblance(p, q) for p, q in zip(x, y)], dtype="float64")

    return compare(a, b)
