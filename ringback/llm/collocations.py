"""Find phrases whose words occur together far more often than by chance.

Phrase counts come from a suffix tree over words that is built in parts.  First all one- and
two-word prefixes are counted; one that is rarer than the smallest count asked for begins no
phrase and drops out.  The other prefixes are dealt to groups of bounded size, every place in
the corpus goes to the group of its prefix with the few words that follow, and each group builds
its subtree on its own: it sorts the followed words and adds up the leaves below every node.

Words are told apart by 64-bit hashes of their language and letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringback.llm import text as T
from ringback.llm.idfilter import Filter
from ringback.session import ensure_checkpoint_dir

BREAKS = b".,;:!?\n\x0b\x0c\r"
WORDS = T.byte_table(BREAKS + b" \t", lower=True)
ENDS_PIECE = np.isin(np.arange(256), list(BREAKS))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

# Places (a word and what follows) that one group holds, about 50 bytes each.
GROUP_PLACES = 1 << 20


@dataclass
class Places:
    """Words of a run of texts: their ids, and how many words each piece has left from there."""

    ids: np.ndarray
    left: np.ndarray
    texts: T.Texts
    words: T.Words
    owner: np.ndarray


def word_places(text: pa.Array, lang: pa.Array) -> Places:
    texts, langs = T.texts_of(text), T.texts_of(lang.fill_null("und"))
    words = texts.words(WORDS)
    owner = np.repeat(np.arange(len(text)), np.diff(words.offsets))
    # Mixed once more than words are: else the word "es" in "en" would get the id of the word "en" in "es".
    salt = T.mix(T.span_hashes(langs.data, langs.offsets[:-1], langs.offsets[1:], T.ALL_BYTES))
    piece = np.searchsorted(np.flatnonzero(ENDS_PIECE[texts.data]), words.starts)
    n = len(piece)
    last = np.flatnonzero(np.r_[(piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1]), True]) if n else np.zeros(0, np.int64)
    left = last[np.searchsorted(last, np.arange(n))] - np.arange(n) + 1 if n else last
    return Places(T.mix(words.hashes ^ salt[owner]), left, texts, words, owner)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Places, pa.Array]]:
    for batch in batches:
        text, lang = batch.column("text"), batch.column("lang")
        for a, b in T.slices(text):
            yield word_places(text.slice(a, b - a), lang.slice(a, b - a)), lang.slice(a, b - a)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for at, lang in _runs(batches):
        ids, one, n = np.unique(at.ids, return_index=True, return_counts=True)
        starts, sizes = at.words.starts[one], (at.words.ends - at.words.starts)[one]
        letters = pa.py_buffer(LOWER[at.texts.data[T.ragged(starts, sizes)]].tobytes())
        words = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int64)), letters])
        langs = lang.fill_null("und").take(pa.array(at.owner[one]))
        yield pa.RecordBatch.from_arrays([pa.array(T.signed(ids)), langs, words.cast(pa.string()), pa.array(n)], ["id", "lang", "word", "n"])


def _dealt(group: np.ndarray, counts: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One row for each group: its rows, flattened, with their counts."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    cuts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else np.zeros(0, np.int64)
    ends = np.r_[cuts, len(group)]
    width = rows.shape[1]
    flat = pa.ListArray.from_arrays(pa.array(ends * width, pa.int32()), pa.array(T.signed(rows[order].ravel())))
    n = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts[order].astype(np.int32)))
    return pa.RecordBatch.from_arrays([pa.array(group[cuts].astype(np.int64)), flat, n], ["group", "ids", "counts"])


def _two_word_prefixes(words: Filter, groups: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, _ in _runs(batches):
            known = words.holds(at.ids)
            first = np.flatnonzero((at.left[:-1] > 1) & known[:-1] & known[1:])
            keys, n = np.unique(T.window_hashes(at.ids, first, 2), return_counts=True)
            yield _dealt(keys % np.uint64(groups), n, keys[:, None])

    return run


def _total_prefixes(min_count: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        keys, which = np.unique(table["ids"].combine_chunks().flatten().to_numpy(), return_inverse=True)
        n = np.bincount(which, table["counts"].combine_chunks().flatten().to_numpy(), len(keys)).astype(np.int64)
        return pa.table({"id": keys[n >= min_count], "n": n[n >= min_count]})

    return run


def followed_words(at: Places, prefixes: Filter, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(prefix, suffix, words): for each place with a frequent prefix, hashes of it and of the whole, and up to ``depth`` word ids.

    The words end before the first two that are not frequent together; zeros fill the rest.
    """
    ids = np.r_[at.ids, np.zeros(depth, np.uint64)]
    pairs = np.flatnonzero(at.left > 1)
    keys = T.window_hashes(at.ids, pairs, 2)
    good = prefixes.holds(keys)
    frequent = np.zeros(len(ids), bool)
    frequent[pairs[good]] = True
    first = pairs[good]
    rows = np.zeros((len(first), depth), np.uint64)
    rows[:, 0], on = ids[first], np.ones(len(first), bool)
    whole = T.mix(ids[first])
    for k in range(1, depth):
        on &= frequent[first + k - 1]
        rows[on, k] = ids[first[on] + k]
        whole = T.mix(whole + rows[:, k])
    return keys[good], whole, rows


def _suffixes(prefixes: Filter, heavy: np.ndarray, groups: int, depth: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for at, _ in _runs(batches):
            prefix, whole, rows = followed_words(at, prefixes, depth)
            _, one, n = np.unique(whole, return_index=True, return_counts=True)
            spread = np.isin(prefix[one], heavy)
            group = (np.where(spread, whole[one], prefix[one]) % np.uint64(groups)).astype(np.int64)
            yield _dealt(np.where(spread, -1 - group, group), n, rows[one])

    return run


def subtree(rows: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every depth from two words on, the phrases of a group of suffixes and how often each occurs.

    In sorted order the suffixes below a node lie side by side, so a node's count is the sum of their counts.
    """
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order].astype(np.int64)
    fresh = np.ones(len(rows), bool)
    fresh[1:] = rows[1:, 0] != rows[:-1, 0]
    for depth in range(2, rows.shape[1] + 1):
        fresh[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
        nodes = np.flatnonzero(fresh)
        total = np.add.reduceat(counts, nodes) if len(nodes) else counts
        whole = rows[nodes, depth - 1] != 0
        yield rows[nodes[whole], :depth], total[whole]


def _build_subtrees(min_count: int, depth: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        rows = table["ids"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, depth)
        # Totals of a prefix that several groups share are not complete yet.
        least = min_count if table["group"][0].as_py() >= 0 else 1
        found = []
        for phrases, n in subtree(rows, table["counts"].combine_chunks().flatten().to_numpy()):
            phrases, n = phrases[n >= least], n[n >= least]
            offsets = pa.array(np.arange(len(n) + 1) * phrases.shape[1], pa.int32())
            found.append(pa.table({"words": pa.ListArray.from_arrays(offsets, pa.array(T.signed(phrases.ravel()))), "n": n}))
        return pa.concat_tables(found)

    return run


def count_phrases(docs: DataFrame, max_words: int = 5, min_count: int = 100) -> tuple[DataFrame, DataFrame]:
    """``(phrases, words)`` of ``docs`` (text, lang).

    ``phrases`` (words, n) has every phrase of one to ``max_words`` words that occurs ``min_count`` times or more, as
    a list of word ids; ``words`` (id, lang, word, n) has every word of every language.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("text", F.col("lang").cast("string").alias("lang"))
    counted = docs.mapInArrow(_count_words, "id long, lang string, word string, n long")
    words = counted.groupBy("id", "lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    frequent = words.where(F.col("n") >= min_count)
    groups = 1 + (words.agg(F.sum("n")).first()[0] or 0) // GROUP_PLACES

    dealt = docs.mapInArrow(_two_word_prefixes(Filter(frequent, "id"), groups), "group long, ids array<long>, counts array<int>")
    prefixes = dealt.groupBy("group").applyInArrow(_total_prefixes(min_count), "id long, n long").checkpoint()
    places = prefixes.agg(F.sum("n")).first()[0] or 0
    # A prefix with more places than a group holds is spread over groups; there are fewer such prefixes than groups.
    heavy = np.array([r.id for r in prefixes.where(F.col("n") > GROUP_PLACES).select("id").collect()], np.int64).view(np.uint64)

    followed = _suffixes(Filter(prefixes, "id"), heavy, 1 + places // GROUP_PLACES, max_words)
    nodes = docs.mapInArrow(followed, "group long, ids array<long>, counts array<int>").groupBy("group")
    nodes = nodes.applyInArrow(_build_subtrees(min_count, max_words), "words array<long>, n long")
    longer = nodes.groupBy("words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    return frequent.select(F.array("id").alias("words"), "n").union(longer).checkpoint(), words


def _weakest_cuts(found: DataFrame, counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``found`` (lang, phrase, words, a) with n, and l, r and score of the cut that scores lowest."""
    size = F.size("words")
    cuts = found.join(F.broadcast(totals), "lang").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn("rest", F.slice("words", F.col("k") + 1, size - F.col("k")))
    cuts = cuts.join(counts.select(F.col("words").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(counts.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    whole = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.withColumn("over", whole("a") * 1000 * whole("n")).withColumn("under", whole("l") * whole("r")).withColumn("score", F.expr("over div under"))
    return scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: each language's ``top`` phrases of ``docs`` (text, lang).

    A phrase has 2 to ``max_words`` words of one piece of text and occurs ``a >= min_count`` times.  Cut in two, its
    score is ``floor(1000 * a * n / (l * r))`` with the counts ``l`` and ``r`` of both parts and ``n`` of all words of the
    language; the lowest-scoring cut counts, the first on ties.  A phrase that only occurs inside a longer one is left
    out.  Equal scores go by ``a``, then by the phrase.  A null text has no words, a null language is ``und``.
    """
    counts, words = count_phrases(docs, max_words, min_count)
    longer = counts.where(F.size("words") > 1)
    size = F.size("words")
    parts = longer.where(size > 2).select(F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"), "n")
    inside = parts.groupBy("words").agg(F.max("n").alias("outer"))
    own = longer.join(inside, "words", "left").where("outer is null or outer < n").select("words", F.col("n").alias("a"))
    spelt = own.select("words", "a", F.posexplode("words").alias("at", "id")).join(words.drop("n"), "id")
    spelt = spelt.groupBy("words", "a").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("parts"))
    named = spelt.select("lang", F.array_join("parts.word", " ").alias("phrase"), "words", "a")
    scored = _weakest_cuts(named, counts, words.groupBy("lang").agg(F.sum("n").alias("n"))).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Parts of a language are cut to size before all of it meets in one task.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
