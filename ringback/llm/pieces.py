"""Tokenise many texts with a byte-level BPE tokenizer, each different piece of text once.

Such a tokenizer never merges across the step from a visible character to white
space, so a text can be cut there and the pieces encoded on their own.  Words repeat a
lot: a piece met before in this process is looked up by its 64-bit hash instead of
being encoded again.  The ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

from ringback.llm import text as T

CACHED_PIECES = 1_000_000
JOINED_BYTES = 1 << 8


def solid_ends(data: np.ndarray) -> np.ndarray:
    """Bytes that surely end a character other than white space."""
    solid = (data > 0x20) & (data != 0x7F)
    before, lead = np.roll(data, 1), np.roll(data, 2)
    wide_space = ((before == 0xC2) & ((data == 0x85) | (data == 0xA0))) | ((data >= 0x80) & (lead >= 0xE1) & (lead <= 0xE3))
    return solid & ~wide_space


class IdTable:
    """Token ids of pieces of text by the pieces' 64-bit hashes.

    When it holds too many, only pieces that were met again stay, or none if these are more than half of what it may hold.
    """

    def __init__(self, limit: int = CACHED_PIECES):
        self.limit = limit
        self.keys, self.first, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.ids, self.again = np.zeros(0, np.uint32), np.zeros(0, bool)

    def _forget(self) -> None:
        kept = self.again & (2 * np.count_nonzero(self.again) <= self.limit)
        first, sizes = self.first[kept], self.size[kept]
        self.ids = self.ids[T.ragged(first.astype(np.int64), sizes.astype(np.int64))]
        self.keys, self.first, self.size = self.keys[kept], (np.cumsum(sizes) - sizes).astype(np.int32), sizes
        self.again = np.zeros(len(self.keys), bool)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each of the sorted keys is or belongs, and whether it is new."""
        place = np.searchsorted(self.keys, keys)
        return place, (np.r_[self.keys, np.uint64(0)][place] != keys) | (place == len(self.keys))

    def look_up(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, before): the ids of all pieces in order, and where those of each piece begin (and the end).

        ``encode`` gets the places of pieces not met before, one of each, and returns all their ids,
        where those of each piece begin and how many they are.
        """
        which, keys = pd.factorize(hashes)
        one = np.zeros(len(keys), np.int64)
        one[which] = np.arange(len(which))
        order = np.argsort(keys)
        keys, one = keys[order], one[order]
        place, new = self._find(keys)
        self.again[place[~new]] = True
        if new.any():
            if len(self.keys) + new.sum() > self.limit and len(self.keys):
                self._forget()
                place, new = self._find(keys)
            ids, first, sizes = encode(one[new])
            first += len(self.ids)
            self.keys, self.first, self.size = (
                np.insert(old, place[new], more) for old, more in ((self.keys, keys[new]), (self.first, first), (self.size, sizes))
            )
            self.again = np.insert(self.again, place[new], False)
            self.ids = np.r_[self.ids, ids]
        at = np.zeros(len(keys), np.int64)
        at[order] = np.searchsorted(self.keys, keys)
        at = at[which]
        sizes = self.size[at].astype(np.int64)
        return self.ids[T.ragged(self.first[at], sizes)], np.r_[0, np.cumsum(sizes)]


class PieceTokenizer:
    """Encodes columns of texts as the library does, special tokens written out in a text included."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one letter for each byte
        self.table = IdTable()

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids, first, size): ids of all pieces, and where those of each piece begin and how many they are."""
        joins = (data[starts] <= 0x20) & solid_ends(data)[ends - 1]
        order = np.argsort(joins, kind="stable")
        sizes = (ends - starts)[order]
        raw = data[T.ragged(starts[order], sizes)].tobytes()
        until = np.cumsum(sizes)
        try:
            raw.decode()
        except UnicodeDecodeError:  # broken characters are read as U+FFFD
            pieces = [raw[a:b].decode("utf-8", "replace").encode() for a, b in zip((until - sizes).tolist(), until.tolist())]
            raw, until = b"".join(pieces), np.cumsum([*map(len, pieces)])
        # Pieces that keep apart when joined are encoded as short texts, the others alone.
        last = until // JOINED_BYTES != np.r_[until[1:] // JOINED_BYTES, -1]
        last[: len(until) - int(joins.sum())] = True
        cuts = [0, *until[last].tolist()]
        texts = [raw[a:b].decode() for a, b in zip(cuts, cuts[1:])]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        # Every id stands for a fixed number of bytes, so the bytes tell whose it is.
        last = np.searchsorted(np.cumsum(self.id_bytes[ids]), until, "right")
        first, size = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        first[order], size[order] = np.r_[0, last[:-1]], np.diff(last, prepend=0)
        return ids, first, size

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets) of all texts; a null text has no ids."""
        texts = T.texts_of(column)
        data = texts.data
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts.offsets), np.int64)
        cut = ((data == 0x20) | (data == 0x0A)) & np.roll(solid_ends(data), 1)
        cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = np.r_[starts[1:], len(data)]
        hashes = T.span_hashes(data, starts, ends, T.ALL_BYTES)
        ids, before = self.table.look_up(hashes, lambda one: self._encode(data, starts[one], ends[one]))
        return ids, before[np.searchsorted(starts, texts.offsets)]
