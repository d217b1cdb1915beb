import random
import re

import pytest

from ringback.llm import contamination as C

# Made-up texts and benchmark items.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def brute_force(text, items, window):
    words = WORD.findall((text or "").lower().encode())
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall((item or "").lower().encode())
        size = min(window, len(own))
        for j in range(len(own) - size + 1 if own else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == own[j : j + size]:
                    hit.update(range(i, i + size))
                    found.add("" if item_id is None else str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_brute_force(spark, block_bytes):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "B", "cé", "d1"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 3, 4, 5, 9]))) for i in range(5)] + [(7, None), (8, "?!"), (None, text(6)), (1, text(7))]
    docs = [(i, text(rng.randrange(60)), "x") for i in range(40)] + [(40, None, None), (40, "", "x"), (41, items[2][1], None), (42, "zz " * 3000 + items[4][1], "x")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string, contamination string")
    got = C.find_contamination(table, bench, window=4, block_bytes=block_bytes).collect()
    assert sorted((r.doc_id, r.contamination.n_words, sum(s.end - s.start for s in r.contamination.spans), r.contamination["items"]) for r in got) == sorted(
        (i, *brute_force(t, items, 4)) for i, t, _ in docs
    )
    for r in got:
        spans = r.contamination.spans
        assert all(a.end < b.start for a, b in zip(spans, spans[1:]))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert [r.contamination["items"] for r in C.find_contamination(docs, bench).collect()] == [[]]
    assert C.find_contamination(docs.limit(0), bench).count() == 0


def test_drop_contaminated_keeps_clean_rows_as_they_are(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"so {passage}!", "a"), (2, "one two three", "b"), (3, None, "c")], "doc_id long, text string, source string")
    bench = spark.createDataFrame([("q", passage + " eleven")], "item_id string, text string")
    kept = C.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_windows_of_a_large_benchmark_stay_small():
    # Made-up items of random words; a window takes no more room than a few numbers.
    rng = random.Random(9)
    items = [(str(i), " ".join(f"{rng.getrandbits(20):x}" for _ in range(200))) for i in range(2000)]
    phrases = C.phrases_of(items)
    assert len(phrases.starts) > 380_000
    arrays = [phrases.words, phrases.text, phrases.starts, phrases.lengths, phrases.first_owner, phrases.owners]
    assert sum(a.nbytes for a in arrays) < 40 * 400_000
    assert phrases.items_of(phrases.owners[:0].astype(int)) == []
