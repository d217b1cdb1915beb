import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ringback.llm import jaccard as J


def brute_force(docs, n, percent):
    sets = []
    for i, t in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append((i, {tuple(w[j : j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()))
    label = [i for i, _ in sets]
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(sets):
            for j, (_, b) in enumerate(sets):
                if a and b and label[i] != label[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((i, len(s), x) for (i, s), x in zip(sets, label))


def corpus():
    rng = random.Random(12)
    word = lambda: rng.choice(["The", "é", "x,", "of"]) + str(rng.randrange(200))
    docs, i = [], 0
    for _ in range(40):
        base = [word() for _ in range(rng.choice([2, 4, 12, 40, 150, 400]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randrange(0, 2 + len(base) // 40)):
                copy[rng.randrange(len(copy))] = word()
            docs.append((i := i + rng.randrange(1, 5), rng.choice([" ", "\n\n"]).join(copy)))
    return [*docs, (5000, None), (5001, ""), (5002, " \n"), (5003, docs[3][1].upper().replace("É", "é")), (5004, "ha " * 9000), (5005, "ha ha ha ha ha")]


@pytest.mark.parametrize(("n", "percent", "sets", "tokens"), [(3, 90, 20_000, 300), (5, 80, 2, 8 << 20)])
def test_matches_brute_force(spark, monkeypatch, n, percent, sets, tokens):
    monkeypatch.setattr(J, "BLOCK_SETS", sets)
    monkeypatch.setattr(J, "BLOCK_TOKENS", tokens)
    docs = corpus()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, group string").repartition(4)
    expected = brute_force(docs, n, percent)
    assert len({x for *_, x in expected}) < len(docs) - 20
    assert sorted(tuple(r) for r in J.near_duplicates(table, n, percent).collect()) == expected
    kept = J.keep_one_of_each(table, n, percent)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({x for *_, x in expected})


def test_ngrams_that_differ_in_a_long_regular_word_are_counted_apart():
    # Made up for this test: two strings whose polynomials are equal for any letters.
    one, other = "a", "b"
    for _ in range(10):
        one, other = one + other, other + one
    assert J.ngram_sets(pa.array([f"x {one} y x {other} y"]), 3)[1].tolist() == [4]


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_small_similar_sets_share_a_key_wherever_their_ngrams_lie(percent):
    rng = random.Random(4)
    for small in range(1, J.SMALL_SET + 1):
        for large in range(small, small * 100 // percent + 1):
            both = rng.sample(range(10_000), large)  # all in the first segment
            sets = [sorted(both), sorted(both[:small])]
            keys, owners = J.segment_keys(np.array(sum(sets, []), np.uint64), np.array([large, small]), percent)
            assert {*keys[owners == 0].tolist()} & {*keys[owners == 1].tolist()}


def test_groups_inside_another_are_left_out_and_no_pair_is_lost(spark):
    rng = random.Random(8)
    groups = {g: {g, *rng.sample(range(g, 60), min(60 - g, rng.randrange(1, 9)))} for g in rng.sample(range(59), 40)}
    groups |= {100: {100, 101, 102, 103}, 101: {101, 102, 103}, 102: {102, 103}}
    table = spark.createDataFrame([(g, x, 1) for g, sets in groups.items() for x in sets], "group long, set_id long, size int")
    left = {}
    for r in J.without_inner_groups(table).collect():
        left.setdefault(r.group, set()).add(r.set_id)
    pairs = lambda found: {(a, b) for sets in found.values() for a in sets for b in sets}
    assert pairs(left) == pairs(groups)
    assert 100 in left and not {101, 102} & {*left}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "d"), (3, "a b c"), (3, "zz"), (1, "zz")], "doc_id long, text string")
    assert sorted(map(str, (tuple(r) for r in J.near_duplicates(docs).collect()))) == sorted(map(str, [(None, 1, 3), (None, 1, None), (3, 1, 3), (3, 1, 1), (1, 1, 1)]))
    assert J.near_duplicates(docs.limit(0)).count() == 0
