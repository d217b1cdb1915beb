import numpy as np
import pytest

from ringback.llm import rans


@pytest.mark.parametrize("n", [0, 1, 255, 257, rans.SEGMENT, rans.SEGMENT * 3 + 17])
def test_round_trip_whole_and_from_a_checkpoint(n):
    rng = np.random.default_rng(n)
    tokens = np.minimum(rng.geometric(0.01, n), 50_000).astype(np.uint32)
    table = rans.Frequencies.of(np.bincount(tokens, minlength=60_000))
    words, states, places = rans.encode(tokens, table)
    assert (rans.decode(n, words, states, places, table) == tokens).all()
    if n > 2 * rans.SEGMENT:
        assert (rans.decode(n - rans.SEGMENT, words, states[1:], places[1:], table) == tokens[rans.SEGMENT :]).all()
        assert 4 * len(words) < 2 * n


def test_rare_and_single_symbols():
    tokens = np.r_[np.zeros(100_000, np.uint32), np.arange(5000, dtype=np.uint32)]
    table = rans.Frequencies.of(np.bincount(tokens))
    assert table.slots.sum() == 1 << rans.PRECISION
    assert (rans.decode(len(tokens), *rans.encode(tokens, table), table) == tokens).all()
    same = np.full(1000, 3, np.uint32)
    table = rans.Frequencies.of(np.bincount(same))
    assert (rans.decode(1000, *rans.encode(same, table), table) == same).all()
