"""Find benchmark passages inside documents with one full-text index per shard of documents.

A benchmark item is looked for by its windows of ten consecutive words (a shorter
item by all its words).  Each task indexes its documents in shards of bounded size
and searches all windows at once, so no document is shuffled and any number of
documents may hold the same passage.  The windows are sent to the tasks in blocks of
bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringback.llm import text as T
from ringback.llm.fm_index import FMIndex

WINDOW = 10
ITEM_BLOCK_BYTES = 16 << 20
PATTERNS_AT_ONCE = 1 << 16
FOUND = "struct<n_words:int, spans:array<struct<start:int,end:int>>, items:array<string>>"


@dataclass
class Phrases:
    """Distinct windows of a block of items, and who has each, in flat arrays: some 20 bytes for each word of the items."""

    words: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    first_owner: np.ndarray
    owners: np.ndarray
    items: np.ndarray

    def patterns(self, part: slice) -> np.ndarray:
        """Some of the windows as rows of word numbers from 1, filled up with 0."""
        places = np.arange(self.lengths.max(initial=1))
        inside = places < self.lengths[part, None]
        return np.where(inside, self.text[np.where(inside, self.starts[part, None] + places, 0)], 0).astype(np.int64)

    def items_of(self, which: np.ndarray) -> list[str]:
        """Sorted ids of the items that have any of these windows."""
        owners = self.owners[T.ragged(self.first_owner[which], (self.first_owner[which + 1] - self.first_owner[which]))]
        return sorted(set(self.items[np.unique(owners)]))


def phrases_of(items: list[tuple[str, str]], window: int = WINDOW) -> Phrases:
    """Windows of ``(item id, text)`` pairs."""
    words = T.texts_of(pa.array([text for _, text in items], pa.string())).words(T.ALNUM_WORDS)
    vocabulary, ids = np.unique(words.hashes, return_inverse=True)
    sizes = np.diff(words.offsets)
    short = np.flatnonzero((sizes > 0) & (sizes < window))
    full = words.window_starts(window)
    starts, lengths = np.r_[full, words.offsets[short]], np.r_[np.full(len(full), window), sizes[short]]
    order = np.argsort(starts)
    starts, lengths = starts[order], lengths[order]
    _, first, which = np.unique(T.span_hashes(words.hashes, starts, starts + lengths), return_index=True, return_inverse=True)
    owner, n = np.searchsorted(words.offsets, starts, "right") - 1, max(1, len(items))
    pairs = np.unique(which * n + owner)
    return Phrases(
        vocabulary,
        (ids + 1).astype(np.int32),
        starts[first].astype(np.int32),
        lengths[first].astype(np.int32),
        np.searchsorted(pairs, np.arange(len(first) + 1) * n),
        (pairs % n).astype(np.int32),
        np.array([i for i, _ in items], object),
    )


def _indexed(words: T.Words, vocabulary: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of known words long enough to hold a window, 0 between them; and each symbol's word."""
    none = np.zeros(0, np.int64)
    if not len(vocabulary):
        return none, none
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == words.hashes)
    if not len(known):
        return none, none
    text_of = np.searchsorted(words.offsets, known, "right")
    new = np.r_[True, (np.diff(known) > 1) | (np.diff(text_of) > 0)]
    size = np.diff(np.r_[np.flatnonzero(new), len(known)])
    keep = np.repeat(size >= shortest, size)
    known, new = known[keep], new[keep]
    places = np.arange(len(known)) + np.cumsum(new)
    symbols, origin = np.zeros(len(known) + int(new.sum()) + 1, np.int64), np.zeros(len(known) + int(new.sum()) + 1, np.int64)
    symbols[places], origin[places] = at[known] + 1, known
    return symbols, origin


def search_shard(column: pa.Array, phrases: Phrases) -> list[dict]:
    """Word count, merged hit spans and found items of each text, from one index over all of them."""
    words = T.texts_of(column).words(T.ALNUM_WORDS)
    out = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(words.offsets)]
    symbols, origin = _indexed(words, phrases.words, int(phrases.lengths.min(initial=WINDOW)))
    if not len(symbols):
        return out
    index = FMIndex(symbols)
    parts = [slice(a, a + PATTERNS_AT_ONCE) for a in range(0, len(phrases.starts), PATTERNS_AT_ONCE)]
    lo, hi = map(np.concatenate, zip(*(index.search(phrases.patterns(part), phrases.lengths[part]) for part in parts)))
    found = np.maximum(hi - lo, 0)
    which = np.repeat(np.arange(len(lo)), found)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(found) - found, found) + lo[which]
    starts = origin[index.locate(rows)]
    order = np.argsort(starts, kind="stable")
    starts, which = starts[order], which[order]
    cuts = np.searchsorted(starts, words.offsets)
    for doc in np.flatnonzero(np.diff(cuts)):
        own = slice(cuts[doc], cuts[doc + 1])
        first = starts[own] - words.offsets[doc]
        last = np.maximum.accumulate(first + phrases.lengths[which[own]])
        new = np.r_[True, first[1:] > last[:-1]]
        ends = last[np.r_[new[1:], True]]
        out[doc]["spans"] = [{"start": int(a), "end": int(b)} for a, b in zip(first[new], ends)]
        out[doc]["items"] = phrases.items_of(np.unique(which[own]))
    return out


def _search(phrases):
    @F.arrow_udf(FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        block = phrases.value
        kind = pa.struct([("n_words", pa.int32()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])
        for column in batches:
            found = []
            for a, b in T.slices(column):
                found += search_shard(column.slice(a, b - a), block)
            yield pa.array(found, kind)

    return search


def _merged(found: list) -> F.Column:
    """One result of several: overlapping and touching spans become one."""
    if len(found) == 1:
        return found[0]
    spans = F.array_sort(F.flatten(F.array(*[f["spans"] for f in found])))
    joined = F.aggregate(
        spans,
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (s["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found]))))
    return F.struct(found[0]["n_words"].alias("n_words"), joined.alias("spans"), items.alias("items"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, result: str = "contamination", window: int = WINDOW, block_bytes: int = ITEM_BLOCK_BYTES
) -> DataFrame:
    """``docs`` with a struct column ``result``: what of ``benchmark`` (item_id, text) its texts hold.

    The struct has ``n_words``, ``spans`` (merged ranges of hit words, counted from 0) and ``items``
    (ids of items found, as sorted strings).  Words are runs of ASCII letters, digits and characters
    beyond ASCII, lower-cased in A-Z.  A null or empty text has no words and no hits; a null or empty
    item is never found; a null item id reads as an empty string; items with the same id count once.
    A column of ``docs`` already named ``result`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    items = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    found = []
    for block in range(blocks):
        part = [(r.id, r.text) for r in items.where(F.col("block") == block).select("id", "text").toLocalIterator()]
        found.append(_search(spark.sparkContext.broadcast(phrases_of(part, window)))(F.col("text")))
    names = [f"_{result}_{i}" for i in range(blocks)]
    wide = docs.withColumns(dict(zip(names, found)))
    return wide.withColumn(result, _merged([F.col(n) for n in names])).drop(*names)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, unchanged; those without text stay."""
    found = find_contamination(docs, benchmark, "_found")
    return found.where(F.size("_found.spans") == 0).select(*[F.col(f"`{c}`") for c in docs.columns if c != "_found"])
