import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from ringback.llm import wordpieces as W

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
# Made-up texts with spaces, literal markers, control characters and letters the model lacks.
PARTS = ["a", "The", " ", " ", "  ", "▁", "\n", "\t", "é", "日本", "😀", "\x00", "</s>", "<0x0A>", "ing", "12", "　", "\U0010fffe", "nd"]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=PATH)


@pytest.fixture(scope="module")
def words():
    return W.WordEncoder(PATH)


def check(words, library, texts):
    ids, offsets = words.encode(pa.array(texts, pa.string()))
    for text, a, b in zip(texts, offsets, offsets[1:]):
        whole = library.encode(text or "", add_eos=True)
        assert ids[a:b].tolist() == whole, text
        assert words.decode(ids[a:b]) == library.decode(whole), text


def test_same_ids_as_whole_texts(words, library):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(2000)]
    texts = ["", None, " ", "", *texts, "x" * 30_000, "word " * 9000, " " * 5000, None, ""]
    for _ in range(2):  # the second time from the table
        check(words, library, texts)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(), max_size=4))
def test_same_ids_for_any_text(words, library, texts):
    check(words, library, texts)


def test_long_lists_are_decoded_in_parts(words, library, monkeypatch):
    monkeypatch.setattr(W, "DECODED_AT_ONCE", 3)
    check(words, library, [" some  words with   spaces ", "日本語の文" * 9, "▁ ▁a  b", "one"])


def test_a_small_table_changes_nothing(library):
    words = W.WordEncoder(PATH)
    words.table.limit = 5
    check(words, library, ["a b c d e f g", "a b"])
    check(words, library, ["h i j", "a b"])


def test_every_row_of_a_table(spark, library):
    rows = [(1, "Hello  there", 0), (1, "Hello  there", 0), (None, "no id", 0), (2, None, 0), (3, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    got = W.encode_and_decode(docs, PATH).collect()
    expected = [(i, library.encode(t or "", add_eos=True), t or "") for i, t, _ in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert W.encode_and_decode(docs.limit(0), PATH).count() == 0
    stored = spark.createDataFrame([(library.encode("Hello  there"),), (None,), ([],)], "ids array<int>")
    assert [r[0] for r in stored.select(W.decode_ids("ids", PATH)).collect()] == ["Hello  there", None, ""]


def test_models_that_cannot_be_cut_are_refused(monkeypatch):
    monkeypatch.setattr(W, "MARK", "e")  # as if pieces such as "the" held a marker
    with pytest.raises(ValueError):
        W.WordEncoder(PATH)


def test_marked_words_of_a_text():
    starts, ends = W.marked_words(W.T.texts_of(pa.array(["a  b", "", " c"])))
    assert list(zip(starts.tolist(), ends.tolist())) == [(0, 1), (2, 4), (4, 6)]
    assert np.all(starts <= ends)
