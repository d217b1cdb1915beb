"""Words of Arrow text columns as 64-bit hashes, and hashes of word or byte windows.

Texts are read as UTF-8 bytes.  Which bytes belong to a word, and what they are
lower-cased to, is a 256-entry table, so one vectorised pass over the bytes finds
and hashes every word.  Work is done in blocks of about a megabyte, whatever the
length of a text, and all hashes are the same on every machine and in every run.

A hash is a polynomial over 64-bit random symbol codes, mixed at the end.  Two
different words or windows share one with a probability of about 2**-64.  Polynomials
of some regular patterns of 512 or more symbols are equal, so long words have a BLAKE2 hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK = 1 << 20
LONG = 1 << 9
SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C15

SPACES = bytes([0x20, *range(0x09, 0x0E)])


def byte_table(separators: bytes, lower: bool) -> np.ndarray:
    """Codes of the 256 bytes: 0 for a separator, a fixed random odd number otherwise."""
    codes = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    codes[list(separators)] = 0
    return codes


# Words as runs of anything but ASCII white space.
CASED_WORDS = byte_table(SPACES, lower=False)
LOWER_WORDS = byte_table(SPACES, lower=True)
# Words as runs of ASCII letters, digits and all characters beyond ASCII.
ALNUM_WORDS = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)
ALL_BYTES = byte_table(b"", lower=False)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p)


POWERS = _powers(BASE, BLOCK + 1)
INVERSES = _powers(pow(BASE, -1, 2**64), BLOCK + 1)


def _sums(symbols: np.ndarray, table: np.ndarray | None, *points: np.ndarray) -> list[np.ndarray]:
    """For each p in each of the sorted arrays ``points``, the sum of symbol[i] * BASE**i over i < p."""
    out = [np.zeros(len(p), np.uint64) for p in points]
    carry, scale = np.zeros(1, np.uint64), np.ones(1, np.uint64)
    for b in range(0, len(symbols), BLOCK):
        part = symbols[b : b + BLOCK]
        s = np.cumsum((part if table is None else table[part]) * POWERS[: len(part)])
        for p, sums in zip(points, out):
            lo, hi = np.searchsorted(p, (b, b + len(part)), "right")
            sums[lo:hi] = carry + scale * s[p[lo:hi] - b - 1]
        carry, scale = carry + scale * s[-1:], scale * POWERS[BLOCK:]
    return out


def _long_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray) -> np.ndarray:
    """BLAKE2 hash of data[start:end] for each span, bytes with the same code in ``table`` taken as one."""
    _, first, which = np.unique(table, return_index=True, return_inverse=True)
    plain = first[which].astype(np.uint8)
    digests = [hashlib.blake2b(plain[data[a:b]], digest_size=8).digest() for a, b in zip(starts.tolist(), ends.tolist())]
    return np.frombuffer(b"".join(digests), "<u8")


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """Hash of symbols[start:end] for spans whose starts and whose ends are sorted; with a ``table``, symbols are bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    far = _powers(int(INVERSES[BLOCK]), int(starts[-1]) // BLOCK + 2)
    before, upto = _sums(symbols, table, starts, ends)
    hashes = mix((upto - before) * INVERSES[starts % BLOCK] * far[starts // BLOCK])
    if table is not None:
        long = np.flatnonzero(ends - starts >= LONG)
        hashes[long] = _long_hashes(symbols, starts[long], ends[long], table)
    return hashes


def window_hashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` symbols from each of the sorted ``starts``."""
    return span_hashes(hashes, starts, starts + size)


@dataclass
class Texts:
    """A run of texts: their joined bytes, and where each begins (one entry more than texts)."""

    data: np.ndarray
    offsets: np.ndarray

    def words(self, table: np.ndarray) -> Words:
        """All words in order; none crosses from one text into the next."""
        inside = table[self.data] != 0
        if not len(inside):
            none = np.zeros(0, np.int64)
            return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(self.offsets), np.int64))
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        first[cuts], last[cuts - 1] = inside[cuts], inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return Words(span_hashes(self.data, starts, ends, table), starts, ends, np.searchsorted(starts, self.offsets))


@dataclass
class Words:
    """Words of a run of texts: hashes, byte spans, and the first word of each text (and the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def positions(self) -> np.ndarray:
        """Each word's place in its own text, from 0."""
        return np.arange(len(self.hashes)) - np.repeat(self.offsets[:-1], np.diff(self.offsets))

    def window_starts(self, size: int) -> np.ndarray:
        """Words at which ``size`` words of one text begin."""
        left = np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self.hashes))
        return np.flatnonzero(left >= size)


def texts_of(column: pa.Array) -> Texts:
    """The texts of a string or binary column; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def slices(column: pa.Array, size: int = SLICE_BYTES, rows: int = 4096) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text and at most ``rows`` texts, so that memory does not follow the batch size."""
    ends = texts_of(column).offsets
    row = 0
    while row < len(column):
        upto = min(row + rows, max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1))
        yield row, upto
        row = upto


def cover_spans(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows of ``size`` from sorted ``starts`` into maximal spans: (starts, ends)."""
    if not len(starts):
        return starts, starts
    new = np.r_[True, np.diff(starts) > size]
    return starts[new], starts[np.r_[new[1:], True]] + size


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of ranges given by start and size, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


def joined_words(texts: Texts, words: Words, keep: np.ndarray) -> list[str]:
    """The kept words of each text, unchanged, with one space between."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep]
    before = np.r_[0, np.cumsum(sizes + 1)]
    data = np.r_[texts.data, np.uint8(0x20)][ragged(starts, sizes + 1)]
    data[before[1:] - 1] = 0x20
    cuts = before[np.r_[0, np.cumsum(keep)][words.offsets]]
    return [bytes(data[a : max(a, b - 1)]).decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])]


def signed(hashes: np.ndarray) -> np.ndarray:
    """Hashes as the 64-bit integers that Spark has."""
    return hashes.view(np.int64)


def member(values: np.ndarray, owner: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each value is in the list of its owner (lists are null, or in any order)."""
    sizes = np.diff(lists.offsets.to_numpy()) if len(lists) else np.zeros(0, np.int64)
    listed = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    sizes = np.where(lists.is_null().to_numpy(zero_copy_only=False), 0, sizes)
    salt = mix(np.arange(len(lists), dtype=np.uint64) + np.uint64(1))
    return np.isin(values ^ salt[owner], listed ^ np.repeat(salt, sizes))
