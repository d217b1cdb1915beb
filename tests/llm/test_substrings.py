import random

import pyarrow as pa

from ringback.llm import substrings as S
from ringback.llm import text as T


def brute_force(docs):
    seen = {}
    raw = [(i, (t or "").encode()) for i, t in docs]
    for d, (_, x) in enumerate(raw):
        for j in range(len(x) - S.LENGTH + 1):
            seen.setdefault(x[j : j + S.LENGTH], []).append((d, j))
    gone = [bytearray(len(x)) for _, x in raw]
    for places in seen.values():
        for d, j in places if len(places) > 1 else []:
            gone[d][j : j + S.LENGTH] = b"\x01" * S.LENGTH
    return sorted((i, len(x), sum(g), len([1 for a, b in zip(b"\0" + g, g) if b > a]), bytes(c for c, k in zip(x, g) if not k)) for (i, x), g in zip(raw, gone))


def test_matches_brute_force(spark):
    rng = random.Random(21)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(n) for n in (170, 199, 185, 260, 900)]
    docs = []
    for i in range(90):
        parts = [text(rng.randrange(120)) if rng.random() < 0.6 else (p := rng.choice(passages))[rng.randrange(4) : len(p) - rng.randrange(4)] for _ in range(rng.randrange(6))]
        docs.append((i, "".join(parts)))
    # Longer left parts shared by few inside a passage shared by many, a periodic text, copies and odd rows.
    docs += [(100 + i, text(60) + "tail" * (i % 3) + passages[4]) for i in range(12)]
    docs += [(200, "ab " * 700), (201, "x" * 201), (202, "y" * 200), (203, None), (204, ""), (205, docs[3][1]), (205, docs[3][1]), (206, passages[3] * 2)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string")
    for parts in (1, 6):
        got = S.remove_repeated_substrings(table.repartition(parts)).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == brute_force(docs)


def test_anchors_do_not_depend_on_the_length_of_a_text(monkeypatch):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh \n", k=S.LENGTH))
    long = "".join(rng.choices("abcdefgh \n", k=6000)) + passage
    texts = T.texts_of(pa.array(["x" + passage, "", "ab " * 700, long, "short"]))
    whole = [x.tolist() for x in S.anchors(texts)]
    monkeypatch.setattr(S, "PLACES", 9)
    hashes, places, starts, ends = found = [x.tolist() for x in S.anchors(texts)]
    assert found == whole
    of = lambda start: next((h, p - start) for h, p, a, b in zip(hashes, places, starts, ends) if a <= start and start + S.LENGTH <= b)
    assert of(1) == of(int(texts.offsets[4]) - S.LENGTH)


def test_prefix_intervals_are_the_tree_of_shared_beginnings():
    assert sorted(S.prefix_intervals([2, 5, 5, 1])) == [(1, 0, 4), (2, 0, 3), (5, 1, 3)]
    assert list(S.prefix_intervals([0, 0])) == []


def test_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "z" * 300), (1, "q" * 150)], "doc_id long, text string")
    assert {(r.doc_id, r.n_removed) for r in S.remove_repeated_substrings(docs).collect()} == {(None, 300), (1, 0)}
    assert S.remove_repeated_substrings(docs.limit(0)).count() == 0
