"""Range asymmetric numeral system coding of token ids, one independent block at a time.

All blocks share one static frequency table.  A block is coded by many interleaved
states, token i by state i mod LANES, which emit 32-bit words into one stream.  Every
SEGMENT tokens the states and the place in the stream are kept, so the parts of a
block can be decoded side by side, as they are here.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANES = 2048
SEGMENT = LANES * 128
PRECISION = 20
LOW = np.uint64(1 << 31)


@dataclass
class Frequencies:
    """How many of the 2**PRECISION slots each symbol has, and where they begin."""

    slots: np.ndarray
    starts: np.ndarray
    symbol_of: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """From how often each symbol occurs; one that occurs gets a slot at least."""
        used, total = np.count_nonzero(counts), max(int(counts.sum()), 1)
        if used > 1 << (PRECISION - 1):
            raise ValueError(f"{used} different symbols are too many for {PRECISION} bits")
        slots = np.where(counts > 0, 1 + np.floor(counts * (((1 << PRECISION) - used) / total)), 0).astype(np.int64)
        slots[int(np.argmax(counts))] += (1 << PRECISION) - slots.sum()
        starts = np.cumsum(slots) - slots
        return cls(slots.astype(np.uint64), starts.astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), slots))


def encode(tokens: np.ndarray, table: Frequencies) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, states, places): the stream, and for each segment its states and where its words begin."""
    state, emitted, done = np.full(LANES, LOW, np.uint64), [], 0
    states, places = [], []
    for begin in reversed(range(0, len(tokens), LANES)):
        part = tokens[begin : begin + LANES]
        x, f = state[: len(part)], table.slots[part]
        full = x >= f << np.uint64(63 - PRECISION)
        words = x[full].astype(np.uint32)
        if len(words):
            emitted.append(words)
            done += len(words)
            x = np.where(full, x >> np.uint64(32), x)
        q = x // f
        state[: len(part)] = (q << np.uint64(PRECISION)) + (x - q * f) + table.starts[part]
        if begin % SEGMENT == 0:
            states.append(state.copy())
            places.append(done)
    stream = np.concatenate(emitted[::-1]) if emitted else np.zeros(0, np.uint32)
    return stream, np.array(states[::-1], np.uint64).reshape(-1, LANES), done - np.array(places[::-1], np.int64)


def decode(n: int, words: np.ndarray, states: np.ndarray, places: np.ndarray, table: Frequencies) -> np.ndarray:
    """The ``n`` tokens of a block, or of consecutive segments of one when given only their states and places."""
    out = np.zeros((len(states), SEGMENT), np.uint32)
    x, at, words = states.copy(), places.copy(), np.r_[words, np.uint32(0)].astype(np.uint64)
    left = n - np.arange(len(states)) * SEGMENT
    for begin in range(0, SEGMENT if len(states) > 1 else n, LANES):
        live = np.arange(begin, begin + LANES) < left[:, None]
        slot = x & np.uint64((1 << PRECISION) - 1)
        symbol = table.symbol_of[slot]
        out[:, begin : begin + LANES] = symbol
        new = table.slots[symbol] * (x >> np.uint64(PRECISION)) + slot - table.starts[symbol]
        low = (new < LOW) & live
        nth = np.cumsum(low, axis=1)
        word = words[np.where(low, at[:, None] + nth - 1, len(words) - 1)]
        x = np.where(live, np.where(low, new << np.uint64(32) | word, new), x)
        at += nth[:, -1]
    return out.ravel()[:n]
