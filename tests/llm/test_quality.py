import random

import numpy as np
import pyarrow as pa

from ringback.llm import quality as Q
from ringback.llm.statistics import STATISTICS, statistics_of


def test_statistics_of_plain_repeated_and_missing_texts():
    got = statistics_of(pa.array(["ab Cd\nab", "x x x x", "", None, "#1"]))
    named = [dict(zip(STATISTICS, row)) for row in got]
    assert named[0]["distinct_words"] == 2 / 3 and named[0]["capitals"] == 1 / 8 and named[0]["word_bytes"] == 2
    assert named[0]["lines"] == 2 / 3 and named[0]["repeats"] == 0
    assert named[1]["repeats"] == 3 / 4 and named[1]["distinct_words"] == 1 / 4
    assert (got[2] == got[3]).all() and named[2]["bytes"] == 0
    assert named[4]["symbols"] == 0.5 and named[4]["digits"] == 0.5


def test_tree_rules_are_all_paths():
    text = "Tree\n  If (feature 0 <= 0.5)\n   If (feature 2 > 1.5)\n    Predict: 0.0\n   Else (feature 2 <= 1.5)\n    Predict: 1.0\n  Else (feature 0 > 0.5)\n   Predict: 0.0\n"
    assert [r.conditions for r in Q.tree_rules(text)] == [
        ((0, False, 0.5),),
        ((0, False, 0.5), (2, True, 1.5)),
        ((0, False, 0.5), (2, False, 1.5)),
        ((0, True, 0.5),),
    ]


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 8)))
    docs, labels = [], []
    for i in range(600):
        bad = i % 4 == 0
        text = " ".join([word()] * 40) if bad else " ".join(word() for _ in range(40))
        docs.append((i, text, 1))
        labels.append((i, int(not bad)))
    docs += [(None, None, 0), (1000, "", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score int")
    marks = spark.createDataFrame(labels + [(1000, None)], "doc_id long, quality int")
    got = Q.score_quality(table, marks).collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 1000]
    assert len(held) > 80 and np.mean([(r.score >= 0.3) == (r.doc_id % 4 > 0) for r in held]) > 0.97
    kept = Q.keep_good(table.where("doc_id < 1000"), marks)
    assert kept.columns == table.columns and abs(kept.count() - 450) < 10


def test_without_both_labels_the_score_is_constant(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in Q.score_quality(docs, labels).collect()} == {0.5}
    assert Q.score_quality(docs.limit(0), labels).count() == 0


def test_slices_and_very_long_texts_change_nothing(spark):
    texts = ["Some words, 12. " * 200_000, None, "", "Ab c"] * 2
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = [r[0] for r in docs.select(Q.text_statistics("text")).collect()]
    assert got == [statistics_of(pa.array([t], pa.string())).ravel().tolist() for t in texts]
