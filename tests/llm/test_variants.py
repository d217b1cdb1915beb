import random
from collections import Counter

import numpy as np
import pytest

from ringback.llm import variants as V


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words, min_letters, min_count, factor=5):
    n = {w: c for w, c in Counter(w for w in words if w).items() if c >= min_count and len(w) >= min_letters}
    form, out = {}, {}
    near = {w: [o for o in n if one_edit(w, o)] for w in n}
    for w in n:
        best = min(near[w], key=lambda o: (-n[o], o), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("block", [1 << 14, 40])
def test_matches_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(V, "BLOCK_LETTERS", block)
    rng = random.Random(block)
    words = [None, "", "ab", "x" * 3000, "x" * 3001, "x" * 2999 + "é"] * 2
    for _ in range(400):
        w = "".join(rng.choices("aeinxéÿ", k=rng.randrange(2, 6)))
        words += [w] * rng.choice([1, 2, 3, 15, 80])
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(4)
    got = {r.word: tuple(r)[1:] for r in V.group_variants(table, min_letters=3, min_count=2).collect()}
    assert got == expected(words, 3, 2)


def test_forms_are_followed_to_the_last(spark):
    chain = spark.createDataFrame([(f"w{i}", f"w{i + 1}") for i in range(20)] + [("a", "b")], "word string, form string")
    assert dict(V.follow_forms(chain).collect()) == {**{f"w{i}": "w20" for i in range(20)}, "a": "b"}


def test_one_edit_apart():
    rows = lambda *words: np.array([[*map(ord, w)] for w in words])
    assert V.one_edit_apart(rows("abcd", "abcd", "abcd"), rows("abcd", "abxd", "bacd")).tolist() == [False, True, False]
    assert V.one_edit_apart(rows("aab", "abc", "abc"), rows("aaab", "xabc", "acbc")).tolist() == [True, True, True]
    assert V.one_edit_apart(rows("abc"), rows("cabx")).tolist() == [False]


def test_letter_runs_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Ab ÀÉx3y", "w"), (2, None, "w"), (None, "Zz", "w"), (3, "", "w")], "doc_id long, text string, word string")
    assert sorted(V.letter_runs(docs, 2).collect(), key=str) == sorted([(1, "ab"), (1, "ÀÉx"), (None, "zz")], key=str)
    assert V.group_variants(docs.select("word").limit(0)).count() == 0
    with pytest.raises(ValueError):
        V.group_variants(docs.select("word"), factor=1)
