"""How far two suffixes of a sequence agree, in constant time once a sample of the suffixes is sorted.

Positions whose remainder modulo 7 is 1, 2 or 4 form a difference cover: any two
positions reach sampled ones after the same shift, of six at most.  So only three
suffixes in seven are sorted.  Two suffixes are compared item by item up to the
shift; from there on the smallest common prefix between the two samples, in sorted
order, is a range minimum of a sparse table.
"""

from __future__ import annotations

import numpy as np

PERIOD, COVER = 7, (1, 2, 4)
#: For two remainders, the shift after which both positions are sampled.
SHIFT = np.array([[next(s for s in range(PERIOD) if {(a + s) % PERIOD, (b + s) % PERIOD} <= set(COVER))
                   for b in range(PERIOD)] for a in range(PERIOD)])


class CommonPrefixes:
    """Over non-negative integers; the sequence ends in items of its own, so no two suffixes are equal."""

    def __init__(self, items: np.ndarray):
        self.n = len(items)
        self.items = np.r_[items.astype(np.int64), -1 - np.arange(2 * PERIOD)]
        at = np.arange(self.n + PERIOD)
        self.sample = at[np.isin(at % PERIOD, COVER)]
        self.rank = np.zeros(self.n + 2 * PERIOD, np.int64)
        order = self._sorted()
        self.place = np.zeros(self.n + 2 * PERIOD, np.int64)
        self.place[order] = np.arange(len(order))
        self.table = [self._adjacent(order)]
        while 2 << len(self.table) - 1 <= len(order):
            last, half = self.table[-1], 1 << len(self.table) - 1
            self.table.append(np.minimum(last[:-half], last[half:]))

    def _sorted(self) -> np.ndarray:
        """Sampled suffixes in order: by their first seven items, then by twice as many as long as some are tied."""
        self.levels = []
        order = self.sample[np.lexsort([self.items[self.sample + i] for i in reversed(range(PERIOD))])]
        new = np.r_[True, np.any([self.items[order[1:] + i] != self.items[order[:-1] + i] for i in range(PERIOD)], axis=0)]
        width = PERIOD
        while True:
            rank = np.zeros(self.n + 2 * PERIOD, np.int64)
            rank[order] = np.cumsum(new)
            self.levels.append((width, rank))
            if new.all():
                return order
            follower = rank[np.minimum(order + width, len(rank) - 1)]
            resorted = np.lexsort((follower, rank[order]))
            order, follower = order[resorted], follower[resorted]
            before = rank[order]
            new = np.r_[True, (before[1:] != before[:-1]) | (follower[1:] != follower[:-1])]
            width *= 2

    def _adjacent(self, order: np.ndarray) -> np.ndarray:
        """Common prefix of each sorted suffix with the one before it, from the ranks of ever shorter prefixes."""
        a, b = order[:-1].copy(), order[1:].copy()
        start = b.copy()
        for width, rank in reversed(self.levels):
            same = rank[np.minimum(a, len(rank) - 1)] == rank[np.minimum(b, len(rank) - 1)]
            a[same] += width
            b[same] += width
        self.levels = []
        return np.r_[0, b - start + self._plain(a, b, np.full(len(a), PERIOD))].astype(np.int32)

    def _plain(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Agreeing items from a and b on, up to ``most`` of them, one by one."""
        found = np.zeros(len(a), np.int64)
        left = np.arange(len(a))
        for i in range(PERIOD):
            left = left[(most[left] > i) & (self.items[a[left] + i] == self.items[b[left] + i])]
            found[left] += 1
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes from each a and b; a and b differ and lie in the sequence."""
        shift = SHIFT[a % PERIOD, b % PERIOD]
        found = self._plain(a, b, shift)
        far = np.flatnonzero(found == shift)
        x, y = self.place[a[far] + shift[far]], self.place[b[far] + shift[far]]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y)
        level = np.frexp(high - low + 1)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            found[far[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << int(k)) + 1])
        return found
