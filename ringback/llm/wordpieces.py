"""Encode and decode texts with a SentencePiece model, each different word once.

The library turns spaces into visible markers and cuts the text into pieces.  Where no
piece of the model reaches from a word into the marker after it, a text can be cut in
front of every run of markers: the marked words are segmented on their own, each different
one once for a table that every Python process keeps, and their ids are joined again by
position.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ringback.llm import text as T
from ringback.llm.pieces import IdTable

MARK = "▁"
PROBE = "  a Ａ ﬁ  b "
DECODED_AT_ONCE = 1 << 18
KEPT_WORDS = 1_000_000


def marked_words(texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte spans of the marked words of all texts: runs of spaces, each with what follows it.

    The encoder puts one marker before whatever it is given.  So a span leaves out the first space of
    its run, except at the start of a text, where the encoder's own marker comes on top.
    """
    data, offsets = texts.data, texts.offsets
    spaces = np.flatnonzero(data == 0x20)
    last = data[spaces - 1]
    after_mark = (last == 0x81) & (data[spaces - 2] == 0x96) & (data[spaces - 3] == 0xE2)
    firsts = offsets[:-1][np.diff(offsets) > 0]
    inner = np.setdiff1d(spaces[(last != 0x20) & ~after_mark], firsts, assume_unique=True)
    cuts = np.sort(np.r_[firsts, inner])
    return cuts + np.isin(cuts, inner, assume_unique=True), np.r_[cuts[1:], len(data)]


class WordEncoder:
    """Encodes columns of texts and decodes lists of ids with one model."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if self.model.normalize(PROBE) != MARK + PROBE.replace(" ", MARK) or any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError(f"the model {path} changes characters or has pieces that reach across spaces, so its texts cannot be cut into words")
        self.marker = self.model.piece_to_id(MARK)
        self.marked = np.array([p.startswith(MARK) for p in pieces])
        self.table = IdTable(KEPT_WORDS)

    def _segment(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        raw, begins = data[T.ragged(starts, ends - starts)].tobytes(), np.r_[0, np.cumsum(ends - starts)].tolist()
        words = [raw[a:b].decode("utf-8", "replace") for a, b in zip(begins, begins[1:])]
        found = [ids or [self.marker] for ids in self.model.encode(words, num_threads=1)]
        sizes = np.array([*map(len, found)], np.int64)
        return np.fromiter((i for ids in found for i in ids), np.uint32, int(sizes.sum())), np.cumsum(sizes) - sizes, sizes

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of all texts, each with the end id; a null or empty text is that id alone."""
        texts = T.texts_of(column)
        ids, before = np.zeros(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
        if len(texts.data):
            starts, ends = marked_words(texts)
            hashes = T.span_hashes(texts.data, starts, ends, T.ALL_BYTES)
            ids, places = self.table.look_up(hashes, lambda one: self._segment(texts.data, starts[one], ends[one]))
            before = places[np.searchsorted(ends, texts.offsets, "right")]
        return np.insert(ids, before[1:], self.model.eos_id()), before + np.arange(len(before))

    def decode(self, ids: np.ndarray) -> str:
        """The library's text of one list of ids.

        Long lists go in parts that begin with a marker; the library drops that marker as its own.
        """
        parts, a = [], 0
        while a < len(ids):
            b = a + DECODED_AT_ONCE
            ahead = np.flatnonzero(self.marked[ids[b:]][:DECODED_AT_ONCE]) if b < len(ids) else []
            b = b + int(ahead[0]) if len(ahead) else len(ids)
            parts.append(self.model.decode(ids[a:b].tolist()))
            a = b
        return " ".join(parts)


@functools.lru_cache(2)
def encoder(path: str) -> WordEncoder:
    """The encoder of a model file, kept with its table for as long as the process lives."""
    return WordEncoder(path)


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """The text of every list of ids; null for null."""

    @F.arrow_udf(StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = encoder(model_file)
        for column in batches:
            flat, offsets = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            valid = column.is_valid().to_numpy(zero_copy_only=False)
            yield pa.array([words.decode(flat[a:b]) if ok else None for a, b, ok in zip(offsets[:-1], offsets[1:], valid)], pa.string())

    return decode(ids)


def _encode_and_decode(model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(model_file)
        for batch in batches:
            text = batch.column("text")
            for a, b in T.slices(text):
                ids, offsets = words.encode(text.slice(a, b - a))
                decoded = [words.decode(ids[i:j]) for i, j in zip(offsets, offsets[1:])]
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a), lists, pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return run


def encode_and_decode(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row of ``docs`` (doc_id, text): its ids with the end id, and their text.

    ``model_file`` must be readable on every machine.  A null text counts as empty.  Repeated rows and rows
    without an id each give one row; an empty table gives none.
    """
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_encode_and_decode(model_file), f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>, decoded string")
