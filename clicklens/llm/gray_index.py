"""Gray-order hierarchical index over 64-bit fingerprints for Hamming-distance joins."""

from __future__ import annotations

import numpy as np

FANOUT = 8
MAX_PAIRS = 1 << 19


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the Gray order, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """Fingerprints sorted by group and Gray rank under nodes of ``FANOUT`` children.

    A node keeps the bits on which all fingerprints below it agree (``fixed``) and
    their values (``pattern``).  A pair of nodes is followed only while the
    differences on bits fixed in both, added up on the way down, stay within the
    distance, so whole groups are ruled out at once.
    """

    def __init__(self, groups: np.ndarray, codes: np.ndarray):
        self.order = np.lexsort((gray_rank(codes), groups))
        groups, ones = groups[self.order], codes[self.order]
        zeros = ~ones
        self.levels = [(~np.uint64(0) * np.ones_like(ones), ones, groups, groups)]
        low = high = groups
        while len(ones) > 1:
            cuts = np.arange(0, len(ones), FANOUT)
            ones, zeros = np.bitwise_and.reduceat(ones, cuts), np.bitwise_and.reduceat(zeros, cuts)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            self.levels.append((ones | zeros, ones, low, high))

    def components(self, distance: int) -> np.ndarray:
        """Label every fingerprint so that those linked within ``distance`` inside a group share a label.

        Node pairs already joined in one component are skipped, so a dense cluster
        does not cost all its pairs.
        """
        labels = np.arange(len(self.order))
        top = len(self.levels) - 1
        stack = [(top, np.zeros(1, int), np.zeros(1, int), np.zeros(1, np.uint8), np.zeros(1, np.uint64))]
        while stack:
            level, left, right, differences, counted = stack.pop()
            if len(left) > MAX_PAIRS // FANOUT**2:
                half = len(left) // 2
                for part in (slice(half, None), slice(None, half)):
                    stack.append((level, left[part], right[part], differences[part], counted[part]))
                continue
            if level == 0:
                labels = _unite(labels, left, right)
                continue
            if level == 1:
                joined = self._joined(labels, left, right)
                left, right, differences, counted = left[~joined], right[~joined], differences[~joined], counted[~joined]
            found = self._children(level - 1, left, right, differences, counted, distance)
            if len(found[0]):
                stack.append((level - 1, *found))
        result = np.empty_like(labels)
        result[self.order] = self.order[labels]
        return result

    def _joined(self, labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cuts = np.arange(0, len(labels), FANOUT)
        low, high = np.minimum.reduceat(labels, cuts), np.maximum.reduceat(labels, cuts)
        return (low[left] == high[left]) & (low[right] == high[right]) & (low[left] == low[right])

    def _children(self, level, left, right, differences, counted, distance):
        fixed, pattern, low, high = self.levels[level]
        steps = np.arange(FANOUT)
        a = np.repeat(left * FANOUT, FANOUT**2) + np.tile(np.repeat(steps, FANOUT), len(left))
        b = np.repeat(right * FANOUT, FANOUT**2) + np.tile(steps, FANOUT * len(left))
        parent = np.repeat(np.arange(len(left)), FANOUT**2)
        keep = np.flatnonzero((b < len(fixed)) & (a <= b if level else a < b))
        a, b, parent = a[keep], b[keep], parent[keep]
        keep = np.flatnonzero(high[a] >= low[b])
        a, b, parent = a[keep], b[keep], parent[keep]
        both = fixed[a] & fixed[b]
        new = both & ~counted[parent]
        total = differences[parent] + np.bitwise_count((pattern[a] ^ pattern[b]) & new)
        keep = np.flatnonzero(total <= distance)
        return a[keep], b[keep], total[keep], both[keep]


def _unite(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the components of linked positions; a label is the lowest position of its component."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            jumped = labels[labels]
            if (jumped == labels).all():
                break
            labels = jumped
