"""Remove passages of 50 or more words that an earlier document already has.

Hashing every window of 50 words of a corpus costs too much.  A difference cover is a
few positions out of each 31 such that for any two windows there is a shift, below 31,
that brings both to cover positions.  So two equal windows always share an anchor: 20
equal words that begin at a cover position in either document.  Only anchors are
hashed at first.  Where an anchor occurs in several documents it is extended: all
windows around it are compared, by hash, and the earliest document of each is found.

Each task first settles what its own documents say about an anchor or window and sends
one row for it, so a passage in a third of all documents is no crowded group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringback.llm import text as T
from ringback.session import ensure_checkpoint_dir

WINDOW = 50
PERIOD = 31
COVER = (1, 5, 11, 24, 25, 27)  # every difference modulo 31 occurs between two of these
ANCHOR = WINDOW - PERIOD + 1
NOTES = "key long, doc_id long, found long"


def _notes(values: np.ndarray, docs: np.ndarray, earliest_only: bool) -> pa.RecordBatch:
    """What a task's documents say about hashes ``values``, one row each where others must be asked.

    ``found`` is the hash when this task can already tell that the document shares it; such rows get a
    key of their own.  With ``earliest_only`` the earliest document is not among those.
    """
    order = np.lexsort((docs, values))
    values, docs = values[order], docs[order]
    new = np.r_[True, (values[1:] != values[:-1]) | (docs[1:] != docs[:-1])][: len(values)]
    values, docs = values[new], docs[new]
    first = np.r_[True, values[1:] != values[:-1]][: len(values)]
    alone = first & np.r_[first[1:], True][: len(values)]
    sure = ~first if earliest_only else ~alone
    ask = np.flatnonzero(first)
    own = T.mix(values ^ docs.view(np.uint64))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(T.signed(np.r_[values[ask], own[sure]])),
            pa.array(np.r_[docs[ask], docs[sure]]),
            pa.array(T.signed(np.r_[values[ask], values[sure]]), mask=np.r_[np.ones(len(ask), bool), np.zeros(int(sure.sum()), bool)]),
        ],
        ["key", "doc_id", "found"],
    )


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cover = np.isin(np.arange(PERIOD), COVER)
    for batch in batches:
        docs = batch["doc_id"].to_numpy(zero_copy_only=False)
        for a, b in T.slices(batch["text"]):
            words = T.texts_of(batch["text"].slice(a, b - a)).words(T.CASED_WORDS)
            sizes = np.diff(words.offsets)
            at = words.window_starts(ANCHOR)
            at = at[cover[words.positions()[at] % PERIOD] & np.repeat(sizes >= WINDOW, sizes)[at]]
            yield _notes(T.window_hashes(words.hashes, at, ANCHOR), np.repeat(docs[a:b], sizes)[at], earliest_only=False)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(batch["found"].is_valid())
        if not batch.num_rows:
            continue
        docs = batch["doc_id"].to_numpy(zero_copy_only=False)
        for a, b in T.slices(batch["text"]):
            part = batch.slice(a, b - a)
            words = T.texts_of(part["text"]).words(T.CASED_WORDS)
            owner = np.repeat(np.arange(b - a), np.diff(words.offsets))
            at = words.window_starts(ANCHOR)
            shared = at[T.member(T.window_hashes(words.hashes, at, ANCHOR), owner[at], part["found"])]
            # A window that holds a shared anchor begins at most WINDOW - ANCHOR words before it.
            near = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(near, np.maximum(shared - (WINDOW - ANCHOR), words.offsets[owner[shared]]), 1)
            np.add.at(near, shared + 1, -1)
            starts = words.window_starts(WINDOW)
            starts = starts[np.cumsum(near)[starts] > 0]
            yield _notes(T.window_hashes(words.hashes, starts, WINDOW), docs[a:b][owner[starts]], earliest_only=True)


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in T.slices(batch["text"]):
            part = batch.slice(a, b - a)
            texts = T.texts_of(part["text"])
            words = texts.words(T.CASED_WORDS)
            owner = np.repeat(np.arange(b - a), np.diff(words.offsets))
            some = np.flatnonzero(~part["found"].is_null().to_numpy(zero_copy_only=False)[owner]) if part["found"].null_count < b - a else np.zeros(0, np.int64)
            starts = np.intersect1d(words.window_starts(WINDOW), some, assume_unique=True)
            starts = starts[T.member(T.window_hashes(words.hashes, starts, WINDOW), owner[starts], part["found"])]
            gone = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(gone, starts, 1)
            np.add.at(gone, starts + WINDOW, -1)
            keep = np.cumsum(gone)[:-1] == 0
            n_removed = np.diff(np.r_[0, np.cumsum(~keep)][words.offsets])
            kept = T.joined_words(texts, words, keep)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(np.diff(words.offsets)), pa.array(n_removed), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"]
            )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``docs`` (doc_id, text).

    A word goes if it lies in 50 consecutive words that also occur in a document with a smaller id, as the
    texts were given.  ``kept`` is the other words with one space between.  Words are runs of anything but
    ASCII white space.  A null or empty text has no words.  A null id is neither smaller nor larger than
    another, so such rows keep all words; rows with equal ids do not affect each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= 2 * WINDOW - 1))
    same = Window.partitionBy("key")
    anchors = known.mapInArrow(_anchors, NOTES).withColumn("n", F.count("*").over(same)).where("found is not null or n > 1")
    asked = anchors.groupBy("doc_id").agg(F.collect_set(F.coalesce("found", "key")).alias("found"))
    # Both joins with the texts are left joins of the same rows, so that Spark shuffles the texts only once.
    windows = docs.join(asked, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(_windows, NOTES)
    later = windows.withColumn("first", F.min("doc_id").over(same)).where("found is not null or doc_id > first")
    gone = later.groupBy("doc_id").agg(F.collect_set(F.coalesce("found", "key")).alias("found"))
    return docs.join(gone, "doc_id", "left").select("doc_id", "text", "found").mapInArrow(_removed, "doc_id long, n_words long, n_removed long, kept string")
