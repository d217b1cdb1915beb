import re

import numpy as np
import pyarrow as pa

from ringback.llm import text as T

TEXTS = ["Abc  d\x0be", None, "", " \n", "x" * 50, "Abc", "é\x1cb Été_9", "a b ABC"]


def test_words_follow_their_patterns_and_never_cross_texts():
    for table, pattern, lower in (
        (T.CASED_WORDS, rb"[^\x20\x09-\x0D]+", False),
        (T.LOWER_WORDS, rb"[^\x20\x09-\x0D]+", True),
        (T.ALNUM_WORDS, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True),
    ):
        texts = T.texts_of(pa.array(TEXTS))
        words = texts.words(table)
        found, hashes = [], {}
        for i in range(len(TEXTS)):
            for w in range(words.offsets[i], words.offsets[i + 1]):
                word = bytes(texts.data[words.starts[w] : words.ends[w]])
                word = word.lower() if lower else word
                found.append((i, word))
                assert hashes.setdefault(word, words.hashes[w]) == words.hashes[w]
        raw = [(t or "").encode() for t in TEXTS]
        assert found == [(i, w) for i, t in enumerate(raw) for w in re.findall(pattern, t.lower() if lower else t)]
        assert len(set(hashes.values())) == len(hashes)


def test_window_hashes_do_not_depend_on_where_the_window_is(monkeypatch):
    monkeypatch.setattr(T, "BLOCK", 1 << 20)
    h = np.random.default_rng(1).integers(0, 2**63, 700, dtype=np.uint64)
    long = np.concatenate([np.zeros(T.BLOCK * 2 - 350, np.uint64), h])
    starts = np.arange(690)
    assert (T.window_hashes(h, starts, 10) == T.window_hashes(long, starts + T.BLOCK * 2 - 350, 10)).all()


def test_long_regular_words_differ():
    # Made up for this test: two strings whose polynomials are equal for any letters.
    one, other = "a", "b"
    for _ in range(11):
        one, other = one + other, other + one
    words = T.texts_of(pa.array([f"{one} {other}", other.upper()])).words(T.LOWER_WORDS)
    assert words.hashes[0] != words.hashes[1] == words.hashes[2]


def test_slices_cover_all_rows_in_order():
    column = pa.array(["a" * 10, None, "b" * 100, "c", "", "d" * 5])
    assert list(T.slices(column, 12)) == [(0, 2), (2, 3), (3, 6)]
    assert list(T.slices(pa.array([], pa.string()))) == []


def test_cover_spans_merge_overlapping_and_touching_windows():
    starts, ends = T.cover_spans(np.array([0, 1, 5, 20]), 4)
    assert (starts.tolist(), ends.tolist()) == ([0, 20], [9, 24])
