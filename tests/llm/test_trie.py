import numpy as np
import pytest

from ringback.llm.trie import Forest


def brute_force(sets, groups, percent):
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if groups[i] == groups[j] and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_components_match_brute_force(percent):
    rng = np.random.default_rng(percent)
    sets, groups = [], []
    for group in range(25):
        base = set(rng.integers(0, 60, rng.integers(1, 30)).tolist())
        for _ in range(rng.integers(1, 9)):
            changed = base ^ set(rng.integers(0, 60, rng.integers(0, 4)).tolist())
            sets.append(changed or {1})
            groups.append(group)
    tokens = np.concatenate([np.sort(list(s)) for s in sets])
    got = Forest(tokens, np.array([len(s) for s in sets]), np.array(groups), percent).components()
    assert got.tolist() == brute_force(sets, groups, percent)
