import random
from collections import defaultdict

from ringback.llm import repeats as R
from ringback.llm import substrings as S


def test_groups_around_an_anchor_match_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        some = lambda: "".join(rng.choices("ab", k=rng.randrange(5))).encode()
        count = defaultdict(int)
        for _ in range(rng.randrange(1, 9)):
            count[some(), b"#" + some()] += 1
        befores, afters = map(list, zip(*count))
        occurs = defaultdict(set)  # (before, after) of each string around the anchor: who has it
        for k, (before, after) in enumerate(count):
            for i in range(len(before) + 1):
                for j in range(1, len(after) + 1):
                    occurs[before[:i], after[:j]].add(k)
        want = set()
        for (before, after), who in occurs.items():
            longer = [occurs.get((before + c, after)) for c in (b"a", b"b")] + [occurs.get((before, after + c)) for c in (b"a", b"b")]
            if sum(count[befores[k], afters[k]] for k in who) > 1 and who not in longer and len(before) + len(after) >= 3:
                want.add((len(before), len(after), frozenset(who)))
        got = [(back, ahead, frozenset(who)) for back, ahead, who in R.repeat_groups(befores, afters, list(count.values()), 3)]
        assert len(got) == len(set(got)) and set(got) == want


def test_every_repeat_has_all_its_places(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [text(n) for n in (190, 210, 260, 700)]
    docs = [(i, text(40) + (p := rng.choice(passages))[rng.randrange(9) :] + text(30)) for i in range(40)]
    # The same long passage in most documents, copies, a periodic text and odd rows.
    docs += [(100 + i, text(i) + passages[3] + text(9)) for i in range(60)]
    docs += [(200, docs[3][1]), (201, docs[3][1]), (201, docs[3][1]), (202, "ab " * 200), (203, None), (204, ""), (205, "x" * 200)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string").repartition(5)

    groups = defaultdict(set)
    for r in R.find_repeats(table).collect():
        groups[r.repeat].add((r.doc_id, r.start, r.end))
    raw = {i: (t or "").encode() for i, t in docs}
    removed = {i: set() for i in raw}
    for places in groups.values():
        (string,) = {raw[i][a:b] for i, a, b in places}
        assert len(string) >= S.LENGTH
        assert places == {(i, a, a + len(string)) for i, x in raw.items() for a in range(len(x)) if x.startswith(string, a)}
        for i, a, b in places:
            removed[i].update(range(a, b))
    want = {r.doc_id: r.n_removed for r in S.remove_repeated_substrings(table).collect()}
    assert {i: len(gone) for i, gone in removed.items()} == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert R.find_repeats(docs).count() == 0
