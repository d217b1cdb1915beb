"""Find similar sets in a trie of their ordered tokens.

The sets of a group are stored in a trie, smallest token first, as far as they share a
beginning.  One set of each group is then compared with all others of its group in one
walk: the overlap along a shared beginning is counted once, and a subtree is left when
even a full match of what remains could not reach the similarity.  The walks of all
groups advance together, level by level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ringback.llm.text import ragged


@dataclass
class _Level:
    """Nodes of one depth: their parent, token, and the smallest and largest set below."""

    parent: np.ndarray
    token: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


class Forest:
    """One trie for each group; ``groups`` must be sorted, ``tokens`` hold the sets one after the other."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int):
        self.percent, self.sizes = percent, sizes
        new = np.r_[True, groups[1:] != groups[:-1]][: len(groups)]
        self.group, self.first = np.cumsum(new) - 1, np.flatnonzero(new)
        owner = np.repeat(self.group, sizes)
        # Tokens as ranks within their group; ranks of later groups are larger.
        order = np.lexsort((tokens, owner))
        t, o = tokens[order], owner[order]
        fresh = np.r_[True, (t[1:] != t[:-1]) | (o[1:] != o[:-1])][: len(t)]
        self.ids = np.empty(len(tokens), np.int64)
        self.ids[order] = np.cumsum(fresh) - 1
        self.n_ids = int(fresh.sum())
        self.first_id = np.searchsorted(o[fresh], np.arange(len(self.first)))
        self.starts = np.cumsum(sizes) - sizes
        self._build()

    def _build(self) -> None:
        self.levels: list[_Level] = []
        self.depth, self.node = np.zeros(len(self.sizes), np.int64), np.zeros(len(self.sizes), np.int64)
        live, node, depth = np.arange(len(self.sizes)), self.group, 0
        while len(live):
            shared = (np.bincount(node)[node] > 1) & (self.sizes[live] > depth)
            done = live[~shared]
            self.depth[done], self.node[done] = depth, node[~shared]
            live, node = live[shared], node[shared]
            if not len(live):
                break
            keys, node = np.unique(node * self.n_ids + self.ids[self.starts[live] + depth], return_inverse=True)
            smallest, largest = np.full(len(keys), 1 << 60), np.zeros(len(keys), np.int64)
            np.minimum.at(smallest, node, self.sizes[live])
            np.maximum.at(largest, node, self.sizes[live])
            self.levels.append(_Level(keys // self.n_ids, keys % self.n_ids, smallest, largest))
            depth += 1

    def similar(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(seed, other) pairs for ``seeds``, at most one of each group, with enough in common."""
        mark = np.zeros(self.n_ids + 1, np.int64)
        mark[self.ids[ragged(self.starts[seeds], self.sizes[seeds])] + 1] = 1
        passed = np.cumsum(mark)
        mark = mark[1:]
        seed_of = np.full(len(self.first), -1)
        seed_of[self.group[seeds]] = seeds
        overlap = [np.where(seed_of >= 0, 0, -1)]  # -1: not reached
        seed = seed_of
        for depth, level in enumerate(self.levels, 1):
            found, below = np.full(len(level.token), -1), np.full(len(level.token), -1)
            at = np.flatnonzero(overlap[-1][level.parent] >= 0)
            if not len(at):
                break
            own, token = seed[level.parent[at]], level.token[at]
            count = overlap[-1][level.parent[at]] + mark[token]
            left = self.sizes[own] - (passed[token + 1] - passed[self.first_id[self.group[own]]])
            most = count + np.minimum(left, level.largest[at] - depth)
            enough = (100 + self.percent) * most >= self.percent * (self.sizes[own] + level.smallest[at])
            found[at[enough]], below[at] = count[enough], own
            overlap.append(found)
            seed = below
        sets = np.flatnonzero((seed_of[self.group] >= 0) & (self.depth < len(overlap)))
        common = np.full(len(sets), -1)
        for depth in np.unique(self.depth[sets]):
            here = self.depth[sets] == depth
            common[here] = overlap[depth][self.node[sets[here]]]
        sets, common = sets[common >= 0], common[common >= 0]
        tails = self.sizes[sets] - self.depth[sets]
        sums = np.r_[0, np.cumsum(mark[self.ids[ragged(self.starts[sets] + self.depth[sets], tails)]])]
        ends = np.cumsum(tails)
        common += sums[ends] - sums[ends - tails]
        own = seed_of[self.group[sets]]
        close = (100 * common >= self.percent * (self.sizes[own] + self.sizes[sets] - common)) & (own != sets)
        return own[close], sets[close]

    def components(self) -> np.ndarray:
        """For each set the first set of its group that similar sets connect it to.

        Sets connected to the first of their group need no walk of their own: whatever is not connected
        to it walks, and so meets them.
        """
        label, walked = np.arange(len(self.sizes)), np.zeros(len(self.sizes), bool)
        seeds = self.first
        while len(seeds):
            walked[seeds] = True
            own, other = self.similar(seeds)
            joined = np.zeros(len(label), bool)
            joined[label[own]] = joined[label[other]] = True
            lowest = np.full(len(self.first), len(label))
            np.minimum.at(lowest, self.group[own], np.minimum(label[own], label[other]))
            label = np.where(joined[label], lowest[self.group], label)
            waiting = np.flatnonzero(~walked & (label != label[self.first[self.group]]))
            seeds = waiting[np.unique(self.group[waiting], return_index=True)[1]]
        return label
