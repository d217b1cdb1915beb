"""A full-text index over integer symbols: backward search, then positions of the matches.

The text's suffixes are sorted; the symbol before each sorted suffix goes into a
wavelet matrix (a wavelet tree stored level by level) that answers "how often does
this symbol occur before row i" in a few bit counts.  Only every eighth suffix position
is kept: a match steps back through the text until it meets a kept one.
All methods take many patterns or rows at once.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 8


def suffix_array(text: np.ndarray, bits: int) -> np.ndarray:
    """Sorted suffix starts of ``text``, whose symbols need ``bits`` bits; a prefix sorts first.

    Sorts by as many symbols as fit one 63-bit key, then doubles the compared
    length, but only for suffixes that still tie.
    """
    n, packed = len(text), max(1, 63 // bits)
    key = np.zeros(n, np.int64)
    for j in range(packed):
        key <<= bits
        key[: max(0, n - j)] |= text[j:]
    sa = np.argsort(key, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    slots, keys, length = np.arange(n), key[sa], packed
    while len(slots):
        new = np.r_[True, keys[1:] != keys[:-1]]
        heads = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        rank[sa[slots]] = heads
        tied = ~(new & np.r_[new[1:], True])
        slots, heads = slots[tied], heads[tied]
        at = sa[slots]
        keys = heads * (n + 2) + rank[np.minimum(at + length, n)] + 1
        order = np.argsort(keys, kind="stable")
        sa[slots], keys = at[order], keys[order]
        length *= 2
    return sa


class _Bits:
    """A bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(packed) // 8 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def ones(self, i: np.ndarray) -> np.ndarray:
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)

    def at(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Rank and access over a sequence of symbols of ``bits`` bits."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1 == 1
            self.levels.append((level, _Bits(ones), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``i``."""
        start = np.zeros_like(i)
        for level, bits, zeros in self.levels:
            one = (symbol >> level) & 1 == 1
            a, b = bits.ones(start), bits.ones(i)
            start, i = np.where(one, zeros + a, start - a), np.where(one, zeros + b, i - b)
        return i - start

    def access(self, i: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at ``i``, and how often it occurs before ``i``."""
        symbol, start = np.zeros_like(i), np.zeros_like(i)
        for level, bits, zeros in self.levels:
            one, a, b = bits.at(i), bits.ones(start), bits.ones(i)
            symbol |= one.astype(np.int64) << level
            start, i = np.where(one, zeros + a, start - a), np.where(one, zeros + b, i - b)
        return symbol, i - start


class FMIndex:
    """Index over the symbols of ``text``, integers from 0."""

    def __init__(self, text: np.ndarray):
        text = np.r_[text.astype(np.int64) + 1, 0]  # 0 ends the text and occurs nowhere else
        bits = max(1, int(text.max()).bit_length())
        sa = suffix_array(text, bits)
        self.smaller = np.r_[0, np.cumsum(np.bincount(text, minlength=1 << bits))]
        self.symbols = WaveletMatrix(text[sa - 1], bits)
        self.sampled = _Bits(sa % SAMPLE == 0)
        self.kept = sa[sa % SAMPLE == 0]
        self.size, self.top = len(text), int(text.max())

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [lo, hi) of the sorted suffixes that begin with each pattern (one a row, padded)."""
        lo, hi = np.zeros(len(patterns), np.int64), np.where((patterns < self.top).all(axis=1), self.size, 0)
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (lo < hi))
            symbol = patterns[live, lengths[live] - back] + 1
            lo[live] = self.smaller[symbol] + self.symbols.rank(symbol, lo[live])
            hi[live] = self.smaller[symbol] + self.symbols.rank(symbol, hi[live])
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of sorted-suffix rows."""
        out, steps, left = np.zeros(len(rows), np.int64), 0, np.arange(len(rows))
        while len(left):
            done = self.sampled.at(rows)
            out[left[done]] = self.kept[self.sampled.ones(rows[done])] + steps
            left, rows = left[~done], rows[~done]
            symbol, before = self.symbols.access(rows)
            rows, steps = self.smaller[symbol] + before, steps + 1
        return out
