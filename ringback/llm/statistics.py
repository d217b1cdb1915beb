"""Statistics of whole texts, such as shares of capitals or of different words.

Kept apart from the models that learn from them, so that Python processes which only
compute statistics load little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ringback.llm import text as T

STATISTICS = ("bytes", "word_bytes", "distinct_words", "repeats", "capitals", "digits", "spaces", "marks", "symbols", "beyond_ascii", "lines", "distinct_lines")
LINES = T.byte_table(b"\n\r", lower=False)
SLICE_BYTES = 1 << 20


def _flags(chars: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(chars))


CLASSES = {
    "capitals": _flags(range(0x41, 0x5B)),
    "digits": _flags(range(0x30, 0x3A)),
    "spaces": _flags(T.SPACES),
    "marks": _flags(b".,;:!?'\"()-"),
    "symbols": _flags(b"#$%&*+/<=>@[\\]^_`{|}~"),
    "beyond_ascii": _flags(range(0x80, 0x100)),
}


def _distinct(words: T.Words) -> np.ndarray:
    """Share of different words in each text; 1 without words."""
    sizes = np.diff(words.offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((words.hashes, owner))
    h, o = words.hashes[order], owner[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    return np.where(sizes, np.bincount(o[new], minlength=len(sizes)) / np.maximum(sizes, 1), 1.0)


def statistics_of(column: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` for each text: sizes, and shares of its bytes, words or lines."""
    texts = T.texts_of(column)
    words, lines = texts.words(T.LOWER_WORDS), texts.words(LINES)
    size, n_words = np.diff(texts.offsets), np.diff(words.offsets)
    filled = np.flatnonzero(size)
    share = {k: np.zeros(len(size)) for k in CLASSES}
    for k, flags in CLASSES.items() if len(filled) else ():
        share[k][filled] = np.add.reduceat(flags[texts.data], texts.offsets[filled], dtype=np.int64) / size[filled]
    same = np.zeros(len(words.hashes) + 1, np.int64)
    same[2:] = np.cumsum(words.hashes[1:] == words.hashes[:-1])
    own = {
        "bytes": np.log2(size + 1),
        "word_bytes": size * (1 - share["spaces"]) / np.maximum(n_words, 1),
        "distinct_words": _distinct(words),
        "repeats": (same[words.offsets[1:]] - same[np.minimum(words.offsets[:-1] + 1, words.offsets[1:])]) / np.maximum(n_words, 1),
        "lines": np.diff(lines.offsets) / np.maximum(n_words, 1),
        "distinct_lines": _distinct(lines),
    }
    return np.column_stack([(own | share)[k] for k in STATISTICS])


@F.arrow_udf(ArrayType(DoubleType()))
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """:data:`STATISTICS` of every whole text; a null counts as an empty text."""
    for column in batches:
        parts = [statistics_of(column.slice(a, b - a)) for a, b in T.slices(column, SLICE_BYTES)]
        flat = np.concatenate([p.ravel() for p in parts]) if parts else np.zeros(0)
        yield pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(STATISTICS), pa.int32()), pa.array(flat))
