"""A prefix tree of ordered sets, searched for sets of high Jaccard similarity.

Elements that many sets share come first, so the sets share long paths near the
root and one comparison of a path serves all sets below it.  Chains of nodes
with one child are kept as one run of elements.  The module ships to Python
workers by value.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PrefixTree:
    """``elements`` holds distinct sets one after the other, ``sizes`` their sizes (1 or more)."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
        place = np.empty(len(counts), np.int64)
        place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        ordered = np.sort(owner * len(counts) + place[codes]) - owner * len(counts)
        cuts = np.append(0, np.cumsum(sizes))
        keys = ordered.astype(">u4").tobytes()
        self.order = sorted(range(len(sizes)), key=lambda k: keys[4 * cuts[k] : 4 * cuts[k + 1]])
        self.sets = [ordered[cuts[k] : cuts[k + 1]] for k in self.order]
        self.sizes = np.array([len(x) for x in self.sets])
        self.marks = np.zeros(len(counts), bool)
        self._build()

    def _build(self) -> None:
        """Nodes of the sorted sets, from what each has in common with the one before."""
        first, last, depth, parent = [0], [0], [0], [-1]

        def node(at, deep):
            first.append(at), last.append(at), depth.append(deep), parent.append(-1)
            return len(first) - 1

        path = [0]
        for k in range(len(self.sets) + 1):
            common = 0
            if 0 < k < len(self.sets):
                n = min(len(self.sets[k - 1]), len(self.sets[k]))
                differ = self.sets[k - 1][:n] != self.sets[k][:n]
                common = int(differ.argmax()) if differ.any() else n
            while depth[path[-1]] > common:
                done = path.pop()
                last[done] = k
                if depth[path[-1]] < common:
                    path.append(node(first[done], common))
                parent[done] = path[-1]
            if k < len(self.sets):
                path.append(node(k, len(self.sets[k])))
        last[0] = len(self.sets)

        self.first, self.last, self.depth = np.array(first), np.array(last), np.array(depth)
        self.parent = np.array(parent)
        above = self.depth[self.parent]
        above[0] = 0
        runs = [self.sets[a][b:c] for a, b, c in zip(first, above, depth)]
        self.elements = np.concatenate(runs)
        self.ends = np.cumsum([len(x) for x in runs])
        self.starts = self.ends - (self.depth - above)
        self.last_element = self.elements[np.maximum(self.ends - 1, 0)]
        spans = np.column_stack([self.first, self.last]).ravel()
        self.shortest = np.minimum.reduceat(np.append(self.sizes, self.sizes.max()), spans)[::2]
        self.longest = np.maximum.reduceat(np.append(self.sizes, 0), spans)[::2]
        self.children = np.argsort(self.parent, kind="stable")[1:]
        self.child_cuts = np.searchsorted(self.parent[self.children], np.arange(len(first) + 1))

    def similar(self, k: int, percent: int, alive: np.ndarray) -> np.ndarray:
        """Places of the ``alive`` sets whose similarity with set ``k`` is ``percent`` or more."""
        query = self.sets[k]
        size = len(query)
        self.marks[query] = True
        living = np.append(0, np.cumsum(alive))
        nodes, shared, found = np.zeros(1, np.int64), np.zeros(1, np.int64), []
        while len(nodes):
            below = self.child_cuts[nodes + 1] - self.child_cuts[nodes]
            shared = np.repeat(shared, below)
            nodes = self.children[_ranges(self.child_cuts[nodes], below)]
            some = living[self.last[nodes]] > living[self.first[nodes]]
            nodes, shared = nodes[some], shared[some]
            if not len(nodes):
                break
            lengths = self.ends[nodes] - self.starts[nodes]
            met = self.marks[self.elements[_ranges(self.starts[nodes], lengths)]]
            shared = shared + np.add.reduceat(met, np.cumsum(lengths) - lengths, dtype=np.int64)
            # What the longest set below lacks, and what the query has left for the shortest.
            missed = self.depth[nodes] - shared
            left = size - np.searchsorted(query, self.last_element[nodes], side="right")
            near = (100 * self.longest[nodes] - (100 + percent) * missed >= percent * size) & (
                (100 + percent) * (shared + left) >= percent * (size + self.shortest[nodes])
            )
            nodes, shared = nodes[near], shared[near]
            ending = self.first[nodes]
            linked = alive[ending] & (self.sizes[ending] == self.depth[nodes])
            linked &= (100 + percent) * shared >= percent * (size + self.sizes[ending])
            found.append(ending[linked])
        self.marks[query] = False
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Links that join the sets exactly as all links do, by their given places.

        A set that is found leaves the tree, so a large group of similar sets
        costs one search and not one for each pair.
        """
        alive = np.ones(len(self.sets), bool)
        out = []
        for seed in range(len(self.sets)):
            if not alive[seed]:
                continue
            alive[seed] = False
            waiting = [seed]
            while waiting and alive.any():
                k = waiting.pop()
                for other in self.similar(k, percent, alive).tolist():
                    alive[other] = False
                    waiting.append(other)
                    out.append((self.order[k], self.order[other]))
        return out


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, one range after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
