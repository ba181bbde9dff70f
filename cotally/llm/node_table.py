"""A minimal perfect hash from digests to slots of flat arrays."""

from __future__ import annotations

import numpy as np

from cotally.llm.grams import BASE, mixed

#: Places per key on each level.  More of them leave fewer keys for the next level.
ROOM = 2


class NodeTable:
    """Gives each of ``n`` distinct 128-bit digests its own slot from 0 to ``n - 1``.

    On each level the keys are thrown at twice as many places.  A key that has its place to
    itself takes the next free slot; the others go on to the next level with another hash.
    A lookup compares the whole digest stored at the slot, so that a digest which is not in
    the table is never taken for one that is.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self.high, self.low = np.empty_like(high), np.empty_like(low)
        self._levels: list[np.ndarray] = []
        given = 0
        while len(high):
            places = self._places(high, low, len(self._levels), ROOM * len(high))
            alone = np.bincount(places, minlength=ROOM * len(high))[places] == 1
            slots = np.arange(given, given + alone.sum())
            level = np.full(ROOM * len(high), -1, np.int64)
            level[places[alone]] = slots
            self.high[slots], self.low[slots] = high[alone], low[alone]
            self._levels.append(level)
            given += len(slots)
            high, low = high[~alone], low[~alone]

    @staticmethod
    def _places(high: np.ndarray, low: np.ndarray, level: int, room: int) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * BASE % (1 << 64))
        hashes = mixed(mixed(high.view(np.uint64) + seed) ^ low.view(np.uint64))
        return (hashes % np.uint64(room)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that are not in the table."""
        found = np.full(len(high), -1, np.int64)
        left = np.arange(len(high))
        for number, level in enumerate(self._levels):
            slots = level[self._places(high[left], low[left], number, len(level))]
            hit = slots >= 0
            same = (self.high[slots] == high[left]) & (self.low[slots] == low[left]) & hit
            found[left[same]] = slots[same]
            left = left[~hit]
        return found
