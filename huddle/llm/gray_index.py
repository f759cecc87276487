"""A search tree over 64-bit fingerprints in Gray order, in numpy.

Sorted by their rank in the reflected Gray sequence, neighbouring fingerprints differ in
few bits. Each node of the tree holds the bits that all fingerprints below it share and
that its parent does not hold yet. A search sums up the differing bits on its way down and
leaves out a whole group as soon as the sum passes the limit.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 4
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the Gray sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayTree:
    """Tree over patterns that are already in Gray order.

    ``masks`` has the bits that count in each pattern: all of them for fingerprints, fewer
    for patterns that stand for a group.
    """

    def __init__(self, patterns: np.ndarray, masks: np.ndarray | None = None):
        self.size = len(patterns)
        masks = np.full(len(patterns), ALL) if masks is None else masks
        levels = [(patterns & masks, masks)]
        while len(levels[-1][0]) > FAN_OUT:
            patterns, masks = levels[-1]
            at = np.arange(0, len(patterns), FAN_OUT)
            ones, any_one = np.bitwise_and.reduceat(patterns, at), np.bitwise_or.reduceat(patterns, at)
            shared = np.bitwise_and.reduceat(masks, at) & ~(ones ^ any_one)
            levels.append((ones & shared, shared))
        # Keep in every node only what its parent does not have.
        self.levels = []
        for k, (patterns, masks) in enumerate(levels):
            above = np.repeat(levels[k + 1][1], FAN_OUT)[:len(masks)] if k + 1 < len(levels) else np.uint64(0)
            self.levels.append((patterns, masks & ~above))

    def search(self, queries: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, leaf) that differ in at most ``limit`` of the bits that count in the leaf."""
        top = len(self.levels[-1][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        sums = np.zeros(len(query), np.uint8)
        for k in range(len(self.levels) - 1, -1, -1):
            patterns, masks = self.levels[k]
            sums = sums + np.bitwise_count((queries[query] ^ patterns[node]) & masks[node])
            near = sums <= limit
            query, node, sums = query[near], node[near], sums[near]
            if k:
                below = len(self.levels[k - 1][0])
                node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                query, sums = np.repeat(query, FAN_OUT), np.repeat(sums, FAN_OUT)
                if len(node) and node.max() >= below:
                    there = node < below
                    query, node, sums = query[there], node[there], sums[there]
        return query, node


def join_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give linked items (a[i], b[i]) one label, the least of their groups.

    ``labels`` maps every item to the least item of its group.
    """
    while len(a):
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            break
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
