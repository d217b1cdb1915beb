"""Group documents whose sets of word n-grams are nearly equal.

Every document becomes the set of its n-grams, as hashes in one global order.  Equal
sets are handled once, however many documents have them.  The order is cut into more
segments than similar sets can have differences, so two similar sets agree entirely
on some segment; sets that share a segment meet in a group.  In small sets that segment
may be empty, so these meet by single n-grams instead: the first few in the order, of
which two similar sets always share one.  Each group is joined in a prefix tree (:mod:`ringback.llm.trie`), which finds exactly the similar ones.  Linked
documents are then connected into components.

N-grams are told apart by 52 bits of their hash, and segments by 64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringback.llm import text as T
from ringback.llm.idfilter import Filter
from ringback.llm.trie import Forest
from ringback.operators.components import connected_components
from ringback.session import ensure_checkpoint_dir

BITS = 52
SPARE_SEGMENTS = 4
LEAST_SEGMENTS = 16
SMALL_SET = 16
CLASS_GROWTH = 1.3
BLOCK_SETS = 20_000
BLOCK_TOKENS = 8 << 20
JOIN_TOKENS = 1 << 20


def ngram_sets(column: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, sizes): the distinct word n-grams of each text in order; a shorter text is one n-gram."""
    words = T.texts_of(column).words(T.LOWER_WORDS)
    sizes = np.diff(words.offsets)
    starts, short = words.window_starts(n), np.flatnonzero((sizes > 0) & (sizes < n))
    owner = np.r_[np.repeat(np.arange(len(sizes)), sizes)[starts], short].astype(np.uint64)
    hashes = np.r_[T.window_hashes(words.hashes, starts, n), T.span_hashes(words.hashes, words.offsets[short], words.offsets[short + 1])]
    both = np.unique(owner << np.uint64(BITS) | hashes >> np.uint64(64 - BITS))
    return both & np.uint64((1 << BITS) - 1), np.bincount((both >> np.uint64(BITS)).astype(np.int64), minlength=len(sizes))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, starts) if len(starts) else values[:0]


def set_ids(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for an empty one."""
    out, some = np.zeros(len(sizes), np.uint64), np.flatnonzero(sizes)
    out[some] = T.mix(_sums(T.mix(tokens), (np.cumsum(sizes) - sizes)[some])) | np.uint64(1)
    return out


def _identify(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in T.slices(batch["text"]):
                tokens, sizes = ngram_sets(batch["text"].slice(a, b - a), n)
                ids = pa.array(T.signed(set_ids(tokens, sizes)), mask=sizes == 0)
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(a, b - a), pa.array(sizes), ids], ["doc_id", "n_ngrams", "set_id"])

    return run


def segment_keys(tokens: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, owners): hashes of n-grams or segments of the sets, such that similar sets have an equal one.

    Where the smaller set of a pair has up to ``SMALL_SET`` n-grams, the keys are the n-grams with which each
    set begins, as many as it can have besides those it must share, and one more.  Above that, they are
    segments.  Their number follows from the size of the smaller set, in classes; a set takes part in its own
    class and in those of the smaller sets it may be similar to.  Only segments with n-grams have keys: from 80
    percent up, the chance that similar sets have none of these in common is below one in a billion.
    """
    if not len(tokens):
        return tokens, np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    of_size = np.floor(np.log(np.maximum(sizes, 1)) / np.log(CLASS_GROWTH) + 1e-9).astype(np.int64)
    lowest = np.floor(np.log(np.maximum(np.ceil(sizes * percent / 100), SMALL_SET + 1)) / np.log(CLASS_GROWTH) + 1e-9).astype(np.int64)
    mixed, common = T.mix(tokens), -(-sizes * percent // 100)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    begin = np.flatnonzero((common <= SMALL_SET)[owner] & (place <= (sizes - common)[owner]))
    keys, owners = [T.mix(mixed[begin])], [owner[begin]]
    for step in range(int((of_size - lowest).max(initial=0)) + 1):
        kind = of_size - step
        largest = CLASS_GROWTH ** (kind + 1.0)
        differences = (100 - percent) / (100 + percent) * largest * (1 + 100 / percent)
        segments = np.maximum(np.ceil(differences) + SPARE_SEGMENTS, LEAST_SEGMENTS)
        at = np.flatnonzero(((kind >= lowest) & (sizes > SMALL_SET))[owner])
        if not len(at):
            continue
        segment = (tokens[at] / float(1 << BITS) * segments[owner[at]]).astype(np.int64)
        new = np.flatnonzero(np.r_[True, (segment[1:] != segment[:-1]) | (owner[at][1:] != owner[at][:-1])])
        salt = T.mix((kind[owner[at[new]]] << 32 | segment[new]).astype(np.uint64))
        keys.append(T.mix(_sums(mixed[at], new) ^ salt))
        owners.append(owner[at[new]])
    return np.concatenate(keys), np.concatenate(owners)


def _segments(n: int, percent: int, wanted: Filter | None = None):
    """Keys of the sets; of the ``wanted`` ones also the size of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in T.slices(batch["text"]):
                tokens, sizes = ngram_sets(batch["text"].slice(a, b - a), n)
                ids = set_ids(tokens, sizes)
                first = np.zeros(len(ids), bool)
                first[np.unique(ids, return_index=True)[1]] = True  # equal sets of this slice send their keys once
                tokens, sizes, ids = tokens[np.repeat(first, sizes)], sizes[first], ids[first]
                keys, owners = segment_keys(tokens, sizes, percent)
                if wanted:
                    some = wanted.holds(keys)
                    keys, owners = keys[some], owners[some]
                columns = [pa.array(T.signed(keys)), pa.array(T.signed(ids[owners])), pa.array(sizes[owners].astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns[: 3 if wanted else 2], ["key", "set_id", "size"][: 3 if wanted else 2])

    return run


def _members(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in T.slices(batch["text"]):
                part = batch.slice(a, b - a)
                tokens, sizes = ngram_sets(part["text"], n)
                ends = np.cumsum(sizes)
                right = T.signed(set_ids(tokens, sizes)) == part["set_id"].to_numpy(zero_copy_only=False)
                rows = [
                    (group, doc, tokens[end - size : end].tobytes())
                    for ok, groups, doc, end, size in zip(right, part["groups"].to_pylist(), part["doc_id"].to_pylist(), ends, sizes)
                    for group in (groups if ok else [])
                ]
                groups, docs, sets = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(docs, pa.int64()), pa.array(sets, pa.binary())], ["group", "doc_id", "tokens"])

    return run


def _linked(percent: int):
    def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        column = table["tokens"].chunk(0) if table["tokens"].num_chunks else pa.array([], pa.binary())
        texts = T.texts_of(column)
        docs = table["doc_id"].to_numpy()
        label = Forest(np.frombuffer(texts.data.tobytes(), np.uint64), np.diff(texts.offsets) // 8, table["group"].to_numpy(), percent).components()
        some = label != np.arange(len(label))
        return pa.RecordBatch.from_arrays([pa.array(docs[some]), pa.array(docs[label[some]])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            groups = batch["group"].to_numpy()
            ends = np.r_[np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups)]
            before = T.texts_of(batch["tokens"]).offsets
            start = 0
            for end in ends:
                if held and held[-1]["group"][-1].as_py() != groups[start] and sum(x["tokens"].nbytes for x in held) >= 8 * JOIN_TOKENS:
                    yield links(held)
                    held = []
                if end == len(groups) or before[end] - before[start] >= 8 * JOIN_TOKENS:
                    held.append(batch.slice(start, end - start))
                    start = end
        if held:
            yield links(held)

    return run


def without_inner_groups(members: DataFrame) -> DataFrame:
    """``members`` (group, set_id, size) without groups whose sets are all in one other group.

    A group is named after one of its sets.  Where that set is also in a group of a smaller name, which holds all
    others too, every pair of the group meets there already.  Near copies share segments in many combinations, so most
    of their groups are such parts of another.
    """
    least = members.groupBy("set_id").agg(F.min("group").alias("outer"))
    led = least.where("outer < set_id").select(F.col("set_id").alias("group"), "outer")
    outer = members.select(F.col("group").alias("outer"), "set_id")
    own = members.join(led, "group").select("group", "outer", "set_id").join(outer, ["outer", "set_id"], "left_anti").select("group").distinct()
    return members.join(led.join(own, "group", "left_anti"), "group", "left_anti")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_ngrams, component_id)`` for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of word ``n``-grams have ``percent`` of their union in common,
    or more; ``component_id`` is the smallest id that links lead to.  Words are runs of anything but
    ASCII white space, lower-cased in A-Z.  A text with fewer than ``n`` words is one n-gram; a null or
    empty text has none and is linked with nothing.  A null id is never a component's id if there is another.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.mapInArrow(_identify(n), "doc_id long, n_ngrams long, set_id long").checkpoint()
    sets = known.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null")
    named = docs.where("doc_id is not null")
    keys = named.mapInArrow(_segments(n, percent), "key long, set_id long")
    shared = keys.groupBy("key").agg(F.min("set_id").alias("group"), F.max("set_id").alias("last")).where("group < last").select("key", "group").checkpoint()
    # Most keys belong to one set only; these need not travel again.
    keys = named.mapInArrow(_segments(n, percent, Filter(shared, "key")), "key long, set_id long, size int")
    members = without_inner_groups(keys.join(shared, "key").select("group", "set_id", "size").distinct().checkpoint()).checkpoint()
    # A group of too many sets for one task, or of too long ones, is joined in pairs of blocks.
    blocks = members.groupBy("group").agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_TOKENS)).alias("blocks"))
    own = F.pmod("set_id", "blocks")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.xxhash64("group", F.least(own, j), F.greatest(own, j)))
    asked = members.join(blocks, "group").select("set_id", F.explode(pairs).alias("group")).groupBy("set_id").agg(F.collect_set("group").alias("groups"))
    asked = sets.join(asked, "set_id").checkpoint()
    fetched = named.where(Filter(asked, "doc_id").column("doc_id")).join(asked, "doc_id").select("doc_id", "text", "set_id", "groups")
    grouped = fetched.mapInArrow(_members(n), "group long, doc_id long, tokens binary").repartition("group").sortWithinPartitions("group")
    # The links are read several times below, so they are kept: finding them again would send all sets again.
    labels = connected_components(grouped.mapInArrow(_linked(percent), "a long, b long").checkpoint())
    found = sets.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("set_id", F.coalesce("label", "doc_id").alias("component_id")).checkpoint()
    return known.join(found, "set_id", "left").select("doc_id", "n_ngrams", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without those that are nearly equal to one with a smaller id; rows with equal ids stay or go together."""
    others = near_duplicates(docs, n, percent).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
