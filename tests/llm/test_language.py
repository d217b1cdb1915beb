import random

import numpy as np

from ringback.llm import language as L


def test_codewords_differ_and_every_bit_splits():
    for n in (2, 4, 5, 6, 30):
        codes = L.codewords(n)
        assert len({tuple(c) for c in codes}) == n
        assert (np.abs(codes.sum(axis=0)) < n).all()
    assert L.codewords(1).shape == (1, 0)


def test_held_out_accuracy(spark):
    rng = random.Random(4)
    parts = {"xa": ["ka", "lo", "mi"], "xb": ["str", "ung", "ach"], "xc": ["é", "que", "ou"], "xd": ["ka", "ung", "ç"]}
    rows = []
    for i in range(400):
        lang = rng.choice(list(parts))
        rows.append((i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randrange(2, 30))), lang, 0.5))
    rows += [(400, None, "xa", 0.0), (401, "12 !?", "xb", 0.0), (402, "", None, 0.0), (None, "str", None, 0.0), (1, rows[1][1], rows[1][2], 0.0)]
    got = L.detect_language(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")).collect()
    assert len(got) == len(rows)
    truth = {r[0]: r[2] for r in rows}
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(held) > 90 and np.mean([r.lang_pred == truth[r.doc_id] for r in held]) > 0.97
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (400, 401, 402, None)] == ["und", "und", "und", "xb"]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_or_one_language_to_learn(spark):
    docs = spark.createDataFrame([(i, "abc", None) for i in range(4)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in L.detect_language(docs).collect()} == {"und"}
    one = spark.createDataFrame([(i, "abc", "en") for i in range(9)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in L.detect_language(one).collect()} == {("en", 1.0)}
