"""Remove every stretch of 200 bytes that occurs a second time anywhere in the corpus.

A suffix array over all bytes of a large corpus is out of reach, but 200 equal bytes
agree on more than their beginning: the 32 bytes in them whose hash is lowest.  So only
these anchors are indexed, one in some 85 bytes.  An anchor found once in the corpus is
no repeat.  For the others the bytes around them are brought together and sorted as an
enhanced suffix array: what follows the anchor in order, with common prefix lengths.  A
scan with a stack yields the tree of common-prefix intervals.  In each interval the
bytes before the anchors are compared too; where these differ, the interval's
occurrences make up a maximal repeat, and each is reported at its full length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringback.llm import text as T
from ringback.session import ensure_checkpoint_dir

LENGTH = 200
GRAM = 32
PLACES = 20


def anchors(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, places, starts, ends): anchors in order, and the stretch of all 200-byte strings each stands for.

    The strings are taken in blocks that overlap by all but one of their bytes, so that places within a block
    fit into ``PLACES`` bits however long a text is.
    """
    none = np.zeros(0, np.int64)
    found, stride = [(none.view(np.uint64), none, none, none)], (1 << PLACES) - LENGTH + 1
    for begin in range(0, len(texts.data) - LENGTH + 1, stride):
        data = texts.data[begin : begin + (1 << PLACES)]
        at = np.arange(len(data) - GRAM + 1)
        hashes = T.span_hashes(data, at, at + GRAM, T.ALL_BYTES)
        low = hashes >> np.uint64(PLACES) << np.uint64(PLACES) | at.astype(np.uint64)
        span, width = 1, LENGTH - GRAM + 1
        while span < width:  # the lowest of ever longer runs; ties go to the first
            step = min(span, width - span)
            low = np.minimum(low[:-step], low[step:])
            span += step
        left = np.repeat(texts.offsets[1:], np.diff(np.clip(texts.offsets, begin, begin + len(low)))) - np.arange(begin, begin + len(low))
        valid = np.flatnonzero(left >= LENGTH)
        places = (low[valid] & np.uint64((1 << PLACES) - 1)).astype(np.int64)
        new = places[1:] != places[:-1]
        first, last = np.r_[True, new][: len(valid)], np.r_[new, True][: len(valid)]
        found.append((hashes[places[first]], begin + places[first], begin + valid[first], begin + valid[last]))
    hashes, places, first, last = map(np.concatenate, zip(*found))
    new = places[1:] != places[:-1]  # strings on both sides of a block's end can have the same anchor
    begins, ends = np.r_[True, new][: len(places)], np.r_[new, True][: len(places)]
    return hashes[begins], places[begins], first[begins], last[ends] + LENGTH


def _notes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row to ask about each anchor, and one for every text that has one met twice here already."""
    for batch in batches:
        rows = batch["row_id"].to_numpy(zero_copy_only=False)
        for a, b in T.slices(batch["text"]):
            texts = T.texts_of(batch["text"].slice(a, b - a))
            hashes, places, _, _ = anchors(texts)
            owner = rows[a:b][np.searchsorted(texts.offsets, places, "right") - 1]
            values, first, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            twice = np.flatnonzero(count[which] > 1)
            own = T.mix(hashes[twice] ^ owner[twice].view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(T.signed(np.r_[values, own])),
                    pa.array(np.r_[owner[first], owner[twice]]),
                    pa.array(T.signed(np.r_[values, hashes[twice]]), mask=np.r_[np.ones(len(values), bool), np.zeros(len(twice), bool)]),
                ],
                ["key", "row_id", "found"],
            )


@dataclass
class Surroundings:
    """Shared anchors in a run of texts, with the stretch of all 200-byte strings each stands for and a hash of it."""

    texts: T.Texts
    hashes: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    around: np.ndarray

    def stretches(self, which: np.ndarray, empty: int = 0) -> pa.Array:
        """The bytes of some stretches, and ``empty`` values without any."""
        sizes = (self.ends - self.starts)[which]
        offsets = np.r_[0, np.cumsum(sizes), np.full(empty, sizes.sum())].astype(np.int32)
        data = self.texts.data[T.ragged(self.starts[which], sizes)]
        return pa.BinaryArray.from_buffers(pa.binary(), len(which) + empty, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Surroundings]]:
    """Rows (text, found) in slices, with the anchors of each text that are in its list ``found``."""
    for batch in batches:
        batch = batch.filter(batch["found"].is_valid())
        if not batch.num_rows:
            continue
        for a, b in T.slices(batch["text"]):
            part = batch.slice(a, b - a)
            texts = T.texts_of(part["text"])
            hashes, places, starts, ends = anchors(texts)
            owner = np.searchsorted(texts.offsets, places, "right") - 1
            shared = np.flatnonzero(T.member(hashes, owner, part["found"]))
            hashes, places, starts, ends, owner = (x[shared] for x in (hashes, places, starts, ends, owner))
            around = T.span_hashes(texts.data, starts, ends, T.ALL_BYTES) ^ T.mix((places - starts).astype(np.uint64))
            yield part, Surroundings(texts, hashes, places, starts, ends, owner, around)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each shared anchor, once where several places here have the same.

    Such places are repeats already: each gets a row without bytes that holds its stretch (place, before),
    and the row with the bytes belongs to no text.
    """
    for part, found in surroundings(batches):
        places, starts, ends = found.places, found.starts, found.ends
        _, one, which, count = np.unique(found.around, return_index=True, return_inverse=True, return_counts=True)
        sure = np.flatnonzero(count[which] > 1)
        rows, begin = part["row_id"].to_numpy(zero_copy_only=False)[found.owner], found.texts.offsets[found.owner]
        own = T.mix(found.around[sure] ^ rows[sure].view(np.uint64))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(T.signed(np.r_[found.hashes[one], own])),
                pa.array(np.r_[rows[one], rows[sure]], mask=np.r_[count > 1, np.zeros(len(sure), bool)]),
                pa.array(np.r_[(places - begin)[one], (starts - begin)[sure]].astype(np.int32)),
                pa.array(np.r_[(places - starts)[one], (ends - begin)[sure]].astype(np.int32)),
                found.stretches(one, len(sure)),
            ],
            ["key", "row_id", "place", "before", "around"],
        )


def common_prefix(a: bytes, b: bytes) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def prefix_intervals(lengths: list[int]) -> Iterator[tuple[int, int, int]]:
    """All (length, first, last) of neighbours in a sorted list that share ``length``, from their common prefixes."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lengths, 0]):
        first = i
        while stack and stack[-1][0] > length:
            most, first = stack.pop()
            yield most, first, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(befores: list[bytes], afters: list[bytes], length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each place, how far (back, ahead) it lies in repeats of ``length`` or more bytes.

    ``befores`` are read backwards from the place, ``afters`` forwards; all pairs of them differ.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in afters]
    order = sorted(range(len(afters)), key=afters.__getitem__)
    for ahead, first, last in prefix_intervals([common_prefix(afters[a], afters[b]) for a, b in zip(order, order[1:])]):
        inside = sorted(order[first : last + 1], key=befores.__getitem__)
        shared = [common_prefix(befores[a], befores[b]) for a, b in zip(inside, inside[1:])]
        # Each place goes back as far as with the neighbour it shares most; there the bytes before differ.
        for i, back in zip(inside, map(max, [0, *shared], [*shared, 0])):
            if back + ahead >= length:
                found[i].append((back, ahead))
    return found


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def spans(group: dict[tuple[int, bytes], list[tuple[int | None, int]]]) -> Iterator[tuple[int, int, int]]:
        kinds = list(group)
        alone = any(len(places) == 1 and places[0][0] is not None for places in group.values())
        repeats = maximal_repeats([x[:k][::-1] for k, x in kinds], [x[k:] for k, x in kinds]) if alone and len(kinds) > 1 else [[]] * len(kinds)
        for (before, around), own in zip(kinds, repeats):
            places = group[before, around]
            for row, place in places:
                if row is None:
                    continue
                if len(places) > 1:
                    yield row, place - before, place - before + len(around)
                else:
                    yield from ((row, place - back, place + ahead) for back, ahead in own)

    def packed(rows: list) -> pa.RecordBatch:
        columns = zip(*rows) if rows else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["row_id", "start", "end"])

    key, group, out = None, defaultdict(list), []
    for batch in batches:
        for k, row, place, before, around in zip(*(c.to_pylist() for c in batch.columns)):
            if not around:
                out.append((row, place, before))
                continue
            if k != key:
                out += spans(group)
                key, group = k, defaultdict(list)
            group[before, around].append((row, place))
        yield packed(out)
        out = []
    yield packed([*spans(group)])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in T.slices(batch["text"]):
            part = batch.slice(a, b - a)
            texts = T.texts_of(part["text"])
            sizes = np.diff(part["spans"].offsets.to_numpy())
            sizes = np.where(part["spans"].is_null().to_numpy(zero_copy_only=False), 0, sizes)
            begin, spans = np.repeat(texts.offsets[:-1], sizes), part["spans"].flatten()
            gone = np.zeros(len(texts.data) + 1, np.int64)
            np.add.at(gone, begin + spans.field(0).to_numpy(zero_copy_only=False), 1)
            np.add.at(gone, begin + spans.field(1).to_numpy(zero_copy_only=False), -1)
            gone = np.cumsum(gone)[:-1] > 0
            first = gone.copy()
            first[1:] &= ~gone[:-1]
            starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
            first[starts] = gone[starts]
            count = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][texts.offsets])
            kept = np.r_[0, np.cumsum(~gone)][texts.offsets].astype(np.int32)
            data = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(kept), pa.py_buffer(texts.data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(texts.offsets)), pa.array(count(gone)), pa.array(count(first)), data], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )


def with_shared_anchors(docs: DataFrame) -> DataFrame:
    """``docs`` (row_id, text, ...) with ``found``: the anchors of each text that occur a second time anywhere."""
    known = docs.where(F.octet_length("text") >= LENGTH).select("row_id", "text")
    notes = known.mapInArrow(_notes, "key long, row_id long, found long")
    shared = notes.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("found is not null or n > 1")
    asked = shared.groupBy("row_id").agg(F.collect_set(F.coalesce("found", "key")).alias("found"))
    return docs.join(asked, "row_id", "left")


def remove_repeated_substrings(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs`` (doc_id, text).

    A byte goes if it lies in 200 bytes that also begin anywhere else, in the same text or another, as the
    texts were given; all occurrences go.  ``n_spans`` counts the removed stretches and ``kept`` is the
    other bytes, which may end inside a character.  A null text is empty.  Repeated rows repeat each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_id"))
    # Both joins with the texts are left joins of the same rows, so that Spark shuffles the texts only once.
    contexts = with_shared_anchors(docs).select("doc_id", "row_id", "text", "found").mapInArrow(_contexts, "key long, row_id long, place int, before int, around binary")
    spans = contexts.repartition("key").sortWithinPartitions("key").mapInArrow(_spans, "row_id long, start int, end int")
    gone = spans.groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(gone, "row_id", "left").select("doc_id", "text", "spans").mapInArrow(_removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
