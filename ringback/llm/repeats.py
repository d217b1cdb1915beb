"""List the repeated strings of a corpus, each with every place where it occurs.

Builds on the anchors of :mod:`ringback.llm.substrings`.  The different surroundings of
an anchor are sorted as an enhanced suffix array, and a scan with a stack yields its
common-prefix intervals.  Within an interval the bytes before the anchor are compared in
the same way: a set of places that agree on no more bytes on either side is one maximal
repeat.  Only different surroundings are compared; the places that have each are joined
afterwards, so that a passage in very many documents is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringback.llm import text as T
from ringback.llm.substrings import LENGTH, common_prefix, prefix_intervals, surroundings, with_shared_anchors
from ringback.session import ensure_checkpoint_dir


def repeat_groups(befores: list[bytes], afters: list[bytes], copies: list[int], length: int = LENGTH) -> Iterator[tuple[int, int, list[int]]]:
    """(back, ahead, members) of every maximal repeat of ``length`` or more bytes around one anchor.

    ``befores`` are read backwards from the anchor, ``afters`` forwards; all pairs of them differ, and
    ``copies`` says how many places have each.
    """
    order = sorted(range(len(afters)), key=afters.__getitem__)
    shared = [common_prefix(afters[a], afters[b]) for a, b in zip(order, order[1:])]
    whole = set()
    for ahead, first, last in prefix_intervals(shared):
        inside = sorted(range(first, last + 1), key=lambda i: befores[order[i]])
        backs = [common_prefix(befores[order[a]], befores[order[b]]) for a, b in zip(inside, inside[1:])]
        everywhere = [(0, 0, last - first)] if 0 in backs else []
        for back, a, b in [*prefix_intervals(backs), *everywhere]:
            places = inside[a : b + 1]
            # Places that agree on more bytes ahead belong to an interval further up the tree.
            if back + ahead >= length and min(shared[min(places) : max(places)]) == ahead:
                members = [order[i] for i in places]
                whole.update(k for k in members if (back, ahead) == (len(befores[k]), len(afters[k])))
                yield back, ahead, members
    for k, n in enumerate(copies):
        if n > 1 and k not in whole and len(befores[k]) + len(afters[k]) >= length:
            yield len(befores[k]), len(afters[k]), [k]


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every place of a shared anchor; the bytes around it come once for each kind of surroundings here."""
    for part, found in surroundings(batches):
        _, one = np.unique(found.around, return_index=True)
        first = np.zeros(len(found.around), bool)
        first[one] = True
        for rows in (np.flatnonzero(first), np.flatnonzero(~first)):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(T.signed(found.hashes[rows])),
                    pa.array(T.signed(found.around[rows])),
                    part["doc_id"].take(pa.array(found.owner[rows])),
                    pa.array((found.places - found.texts.offsets[found.owner])[rows]),
                    pa.array((found.places - found.starts)[rows].astype(np.int32)),
                    found.stretches(rows) if first[rows].any() else pa.nulls(len(rows), pa.binary()),
                ],
                ["key", "kind", "doc_id", "place", "before", "around"],
            )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(key: int | None, group: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int, int]]:
        befores, afters = [x[:at][::-1] for _, _, at, x in group], [x[at:] for _, _, at, x in group]
        for back, ahead, members in repeat_groups(befores, afters, [n for _, n, _, _ in group]):
            _, _, at, x = group[members[0]]
            name = int.from_bytes(blake2b(x[at - back : at + ahead], digest_size=8).digest(), "little", signed=True)
            yield from ((group[k][0], name, back, ahead) for k in members)

    def packed(out: list) -> pa.RecordBatch:
        columns = zip(*out) if out else ([], [], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["kind", "repeat", "back", "ahead"])

    key, group = None, []
    for batch in batches:
        out = []
        for k, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if k != key:
                out += rows(key, group)
                key, group = k, []
            group.append(row)
        yield packed(out)
    yield packed([*rows(key, group)])


def find_repeats(docs: DataFrame) -> DataFrame:
    """``(repeat, doc_id, start, end)``: every place, in bytes, of every string of 200 or more bytes that occurs twice.

    ``repeat`` is a 64-bit hash of the string.  Each string comes with all its places, in ``docs`` (doc_id,
    text) as given, and cannot be made longer without losing one of them; only strings longer than the
    surroundings of one anchor come in overlapping pieces.  The bytes in these places are those that
    :func:`ringback.llm.substrings.remove_repeated_substrings` removes.  Null and short texts have no
    places; repeated rows repeat each other, and a null id stays null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row_id"))
    found = with_shared_anchors(docs).select("doc_id", "text", "found")
    places = found.mapInArrow(_places, "key long, kind long, doc_id long, place long, before int, around binary").checkpoint()
    kinds = places.groupBy("key", "kind").agg(F.count("*").alias("n"), F.first("before").alias("before"), F.first("around", ignorenulls=True).alias("around"))
    groups = kinds.repartition("key").sortWithinPartitions("key").mapInArrow(_groups, "kind long, repeat long, back long, ahead long")
    return places.join(groups, "kind").select("repeat", "doc_id", (F.col("place") - F.col("back")).alias("start"), (F.col("place") + F.col("ahead")).alias("end"))
