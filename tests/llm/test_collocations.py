import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ringback.llm import collocations as C


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected(rows, max_words, min_count, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    hidden = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and f[(p[0], *p[i:j])] <= a}
    out = []
    for p, a in found.items():
        if p in hidden:
            continue
        lang, words = p[0], p[1:]
        cuts = [(1000 * a * n[lang] // (f[(lang, *words[:k])] * f[(lang, *words[k:])]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), f[(lang, *words[:k])], f[(lang, *words[k:])], n[lang]))
    rank, result = Counter(), []
    for lang, score, a, phrase, left, right, total in sorted(out):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, total, -score))
    return result


def rows():
    rng = random.Random(6)
    made = []
    for _ in range(300):
        words = rng.choices(["of", "the", "New", "york", "city", "Île", "a", "x" * 50], [5, 5, 2, 1, 1, 1, 3, 1], k=rng.randrange(30))
        words = " ".join(words).replace("New", "New York City" if rng.random() < 0.8 else "new")
        made.append((re.sub(" (?=a)", lambda m: rng.choice([" ", ", ", "\t", "\n", "  "]), words), rng.choice(["en", "fr", None])))
    return made + [("to be or not to be " * 40, "en"), ("", "en"), (None, "fr"), (". ,", None), ("one", "xx")]


@pytest.mark.parametrize("places", [1 << 20, 30])
def test_matches_counting_all_phrases(spark, monkeypatch, places):
    monkeypatch.setattr(C, "GROUP_PLACES", places)
    docs = spark.createDataFrame([(t, lang, i) for i, (t, lang) in enumerate(rows())], "text string, lang string, words int").repartition(3)
    got = C.collocations(docs, min_count=8, top=25)
    assert sorted(map(tuple, got.collect())) == expected(rows(), 5, 8, 25)
    assert [t for _, t in got.dtypes] == ["string", "bigint", "string", *["bigint"] * 5]


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    def full(self, ids, column):
        self.packed, self.mask = np.full(1, 255, np.uint8), np.uint64(7)

    monkeypatch.setattr(C.Filter, "__init__", full)
    docs = spark.createDataFrame(rows(), "text string, lang string")
    assert sorted(map(tuple, C.collocations(docs, max_words=3, min_count=10).collect())) == expected(rows(), 3, 10, 2000)


def test_filter_holds_what_it_was_given(spark):
    given = spark.range(-50_000, 50_000, 7).select((C.F.col("id") * 2**40 + 3 * C.F.col("id")).alias("id"))
    ids = np.array([r.id for r in given.collect()]).view(np.uint64)
    found = C.Filter(given, "id")
    assert found.holds(ids).all() and found.holds(ids + np.uint64(1)).mean() < 0.01


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert C.collocations(spark.createDataFrame([(None, None), ("", "en")], "text string, lang string")).count() == 0


def test_words_left_in_a_piece():
    at = C.word_places(pa.array(["a b, c", None, "d\te f"]), pa.array(["en", None, "en"]))
    assert at.left.tolist() == [2, 1, 1, 3, 2, 1]


def test_words_spelt_like_languages_keep_to_their_own_language(spark):
    docs = [("en es la en es", "es"), ("es en es es the", "en")] * 5
    got = C.collocations(spark.createDataFrame(docs, "text string, lang string"), min_count=5)
    assert sorted(map(tuple, got.collect())) == expected(docs, 5, 5, 2000)
    at = C.word_places(pa.array(["en", "es"]), pa.array(["es", "en"]))
    assert at.ids[0] != at.ids[1]
