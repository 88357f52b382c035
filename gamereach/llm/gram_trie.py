"""A prefix tree of ordered n-gram sets, and a similarity join that walks it."""

from __future__ import annotations

import numpy as np

from gamereach.llm.text_bytes import ranges

#: Longest run of grams in one node; a long run is a chain of nodes, so that a walk can stop within it.
NODE_GRAMS = 32
#: Sets that walk the tree together.
WALKERS = 64
#: Nodes that walkers visit at once, which bounds the memory of a walk in a wide tree.
VISITS = 1 << 16


def prefix_lengths(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first grams a set needs, so that it shares one of them with each similar set's first ones."""
    return sizes - -(-sizes * percent // 100) + 1


class GramTrie:
    """Sets of small integers, each ascending, that share the nodes of their common beginnings."""

    def __init__(self, sets: list[np.ndarray], grams_in_all: int, percent: int):
        self.percent = percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        grams, begin, end, parent, smallest, largest, last = [], [], [], [], [], [], []
        path: list[int] = []
        before = np.zeros(0, np.int64)
        self.node_of_set = np.zeros(len(sets), np.int64)
        for i in order:
            own = sets[i]
            some = min(len(before), len(own))
            differ = np.flatnonzero(before[:some] != own[:some])
            common = int(differ[0]) if len(differ) else some
            while path and end[path[-1]] > common:
                top = path.pop()
                if begin[top] < common:
                    # Part the node where this set leaves it; the later half keeps what hangs below.
                    new, kept = len(begin), common - begin[top]
                    grams.append(grams[top][:kept])
                    begin.append(begin[top]), end.append(common), parent.append(parent[top])
                    grams[top], begin[top], parent[top] = grams[top][kept:], common, new
                    path.append(new)
                    break
            at = common
            while at < len(own):
                upto = min(len(own), at + NODE_GRAMS)
                grams.append(own[at:upto])
                begin.append(at), end.append(upto), parent.append(path[-1] if path else -1)
                path.append(len(begin) - 1)
                at = upto
            self.node_of_set[i] = path[-1]
            before = own
        count = len(begin)
        self.end, self.parent = np.array(end), np.array(parent)
        self.length = np.array([len(g) for g in grams])
        self.grams, self.at = np.concatenate(grams), np.concatenate([[0], np.cumsum(self.length)[:-1]])
        self.last = self.grams[self.at + self.length - 1]
        self.smallest, self.largest = np.full(count, np.iinfo(np.int64).max), np.zeros(count, np.int64)
        np.minimum.at(self.smallest, self.node_of_set, self.sizes)
        np.maximum.at(self.largest, self.node_of_set, self.sizes)
        for node in np.argsort(-self.end, kind="stable").tolist():
            if (up := parent[node]) >= 0:
                self.smallest[up] = min(self.smallest[up], self.smallest[node])
                self.largest[up] = max(self.largest[up], self.largest[node])
        self.children = np.argsort(self.parent, kind="stable")
        self.child_at = np.searchsorted(self.parent[self.children], np.arange(-1, count + 1))
        self.sets = np.argsort(self.node_of_set, kind="stable")
        self.set_at = np.searchsorted(self.node_of_set[self.sets], np.arange(count + 1))
        self._index_roots(sets, grams_in_all)
        self.column = np.full(grams_in_all, -1, np.int32)  # where a gram stands among those of the walkers, if it does

    def _index_roots(self, sets: list[np.ndarray], grams: int) -> None:
        """Note for each gram the roots above the sets that have it among their first ones."""
        root = np.where(self.parent < 0, np.arange(len(self.parent)), self.parent)
        while (root != root[root]).any():
            root = root[root]
        few = prefix_lengths(self.sizes, self.percent)
        entry = np.unique(np.concatenate([own[:n] for own, n in zip(sets, few, strict=True)]).astype(np.int64) * len(root)
                          + np.repeat(root[self.node_of_set], few))
        self.entry_root = (entry % len(root)).astype(np.int32)
        self.entry_at = np.concatenate([[0], np.cumsum(np.bincount(entry // len(root), minlength=grams))])

    def entries(self, walker: np.ndarray) -> np.ndarray:
        """The roots that can have sets similar to the walker below them."""
        first = walker[: int(prefix_lengths(np.array([len(walker)]), self.percent)[0])]
        at = self.entry_at[first]
        return np.unique(self.entry_root[ranges(at, self.entry_at[first + 1] - at)])

    def similar(self, walkers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (walker, set) whose common grams are at least ``percent`` of those in either.

        Walkers enter where a similar set can be, and go down level by level, and the overlap with a node counts for
        all sets below it.  A walker leaves a subtree once even a match of all
        remaining grams would not make it similar to the shortest set there.
        """
        percent, sizes = self.percent, np.array([len(w) for w in walkers], np.int64)
        held = np.unique(np.concatenate(walkers))
        self.column[held] = np.arange(len(held))
        holds = np.zeros((len(walkers), len(held) + 1), bool)  # the last column is for all other grams
        for i, own in enumerate(walkers):
            holds[i, self.column[own]] = True
        passed = np.zeros(holds.shape, np.int32)
        np.cumsum(holds[:, :-1], axis=1, out=passed[:, 1:])
        roots = [self.entries(w) for w in walkers]
        who, node = np.repeat(np.arange(len(walkers)), [len(r) for r in roots]), np.concatenate(roots).astype(np.int64)
        waiting, found = [(who, node, np.zeros(len(who), np.int64))], []
        while waiting:
            who, node, common = waiting.pop()
            if len(who) > VISITS:
                waiting.append((who[VISITS:], node[VISITS:], common[VISITS:]))
                who, node, common = who[:VISITS], node[:VISITS], common[:VISITS]
            fits = (sizes[who] * percent <= 100 * self.largest[node]) & (self.smallest[node] * percent <= 100 * sizes[who])
            who, node, common = who[fits], node[fits], common[fits]
            if not len(who):
                continue
            length = self.length[node]
            hits = holds[np.repeat(who, length), self.column[self.grams[ranges(self.at[node], length)]]]
            common = common + np.add.reduceat(hits, np.cumsum(length) - length, dtype=np.int64)
            before = passed[who, np.searchsorted(held, self.last[node], side="right")]
            rest = np.minimum(sizes[who] - before, self.largest[node] - self.end[node])
            alive = (common + rest) * (100 + percent) >= percent * (sizes[who] + self.smallest[node])
            who, node, common = who[alive], node[alive], common[alive]
            ending = self.set_at[node + 1] - self.set_at[node]
            sets = self.sets[ranges(self.set_at[node], ending)]
            a, same = np.repeat(who, ending), np.repeat(common, ending)
            linked = same * (100 + percent) >= percent * (sizes[a] + self.sizes[sets])
            found.append((a[linked], sets[linked]))
            below = self.child_at[node + 2] - self.child_at[node + 1]
            waiting.append((np.repeat(who, below), self.children[ranges(self.child_at[node + 1], below)], np.repeat(common, below)))
        self.column[held] = -1
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked entries the same, smallest label."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a].copy(), low)
        np.minimum.at(labels, labels[b].copy(), low)
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def link_sets(sets: list[np.ndarray], grams: int, percent: int) -> np.ndarray:
    """Label each set by the first one that it is linked with, directly or over others."""
    trie, labels = GramTrie(sets, grams, percent), np.arange(len(sets))
    for low in range(0, len(sets), WALKERS):
        who, other = trie.similar(sets[low : low + WALKERS])
        labels = merge_labels(labels, who + low, other)
    return labels
