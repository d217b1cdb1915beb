import numpy as np
import pytest

from ringback.llm.fm_index import FMIndex, suffix_array


def test_suffix_array_matches_sorting_every_suffix():
    rng = np.random.default_rng(3)
    for n, top in ((1, 2), (60, 2), (200, 5), (300, 300)):
        text = rng.integers(0, top, n)
        expected = sorted(range(n), key=lambda i: list(text[i:]))
        assert suffix_array(text, 9).tolist() == expected
    periodic = np.tile([1, 2, 3], 100)
    assert suffix_array(periodic, 2).tolist() == sorted(range(300), key=lambda i: list(periodic[i:]))


@pytest.mark.parametrize("top", [3, 40])
def test_search_and_locate_find_every_occurrence(top):
    rng = np.random.default_rng(top)
    text = rng.integers(0, top, 2000)
    patterns = np.zeros((50, 4), np.int64)
    lengths = rng.integers(1, 5, 50)
    for i, k in enumerate(lengths):
        patterns[i, :k] = rng.integers(1, top, k)
    index = FMIndex(text)
    lo, hi = index.search(patterns, lengths)
    for i, k in enumerate(lengths):
        expected = [p for p in range(len(text) - k + 1) if (text[p : p + k] == patterns[i, :k]).all()]
        assert sorted(index.locate(np.arange(lo[i], hi[i]))) == expected


def test_empty_text_has_no_matches():
    lo, hi = FMIndex(np.zeros(0, np.int64)).search(np.array([[1, 1]]), np.array([2]))
    assert lo[0] >= hi[0]
