import random
import re

from ringback.llm import passages as P


def brute_force(docs):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in docs]
    first = {}
    for i, w in words:
        for j in range(len(w) - P.WINDOW + 1):
            if i is not None:
                key = tuple(w[j : j + P.WINDOW])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for j in range(len(w) - P.WINDOW + 1):
            if i is not None and first[tuple(w[j : j + P.WINDOW])] < i:
                gone.update(range(j, j + P.WINDOW))
        out.append((-1 if i is None else i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_every_pair_of_positions_meets_at_a_cover_position():
    for difference in range(P.PERIOD):
        assert any((c + difference) % P.PERIOD in P.COVER for c in P.COVER)


def test_matches_brute_force(spark):
    rng = random.Random(9)
    word = lambda: rng.choice(["a", "bé", "C", "dd", "e,", "\x1c", "ff", "g"]) + str(rng.randrange(30))
    passages = [[word() for _ in range(n)] for n in (50, 51, 49, 80, 200)]
    docs = []
    for i in rng.sample(range(1000), 90):
        parts = [[word() for _ in range(rng.randrange(70))] if rng.random() < 0.5 else rng.choice(passages)[rng.randrange(2) :] for _ in range(rng.randrange(5))]
        docs.append((i, rng.choice([" ", "\n", "  \t"]).join(w for p in parts for w in p)))
    docs += [(2000, None), (2001, ""), (None, " ".join(passages[4])), (2002, "ha " * 3000), (2003, "ha " * 70), (2004, docs[0][1]), (2004, docs[1][1]), (2005, docs[0][1])]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, kept string")
    for parts in (1, 7):
        got = P.remove_repeated_passages(table.repartition(parts)).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == brute_force(docs)
    assert sum(r.n_removed for r in got) > 1000


def test_empty_table(spark):
    assert P.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
