"""A minimal perfect hash over the keys that one task holds."""

from __future__ import annotations

import numpy as np

from shoplens.llm.words import mix


class SlotTable:
    """Numbers distinct pairs of 64-bit values from 0 on, without gaps.

    Keys are spread over a bit array; those that meet another key go on to the
    next, smaller one.  A key's slot is the rank of its bit in all arrays.  Each
    slot remembers its key, so a lookup tells unknown keys from known ones.
    """

    def __init__(self, first: np.ndarray, second: np.ndarray):
        left = np.arange(len(first))
        self._levels: list[tuple[int, np.ndarray]] = []
        placed = 0
        while len(left):
            size = 2 * len(left) + 1
            at = self._cells(first[left], second[left], size)
            alone = np.bincount(at, minlength=size) == 1
            self._levels.append((placed, np.where(alone, np.cumsum(alone) - 1, -1)))
            placed += int(alone.sum())
            left = left[~alone[at]]
            if len(self._levels) > 64:
                raise ValueError("keys are not distinct")
        self.first, self.second = np.zeros(placed, np.uint64), np.zeros(placed, np.uint64)
        slots = self._find(first, second)
        self.first[slots], self.second[slots] = first, second

    def _cells(self, first: np.ndarray, second: np.ndarray, size: int, level: int | None = None) -> np.ndarray:
        seed = np.uint64(len(self._levels) if level is None else level)
        return (mix(first + mix(second + seed)) % np.uint64(size)).astype(np.int64)

    def _find(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        slots = np.full(len(first), -1, np.int64)
        for level, (start, ranks) in enumerate(self._levels):
            left = np.flatnonzero(slots < 0)
            rank = ranks[self._cells(first[left], second[left], len(ranks), level)]
            slots[left[rank >= 0]] = start + rank[rank >= 0]
        return slots

    def slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        if not len(self.first):
            return np.full(len(first), -1, np.int64)
        slots = self._find(first, second)
        own = (slots >= 0) & (self.first[slots] == first) & (self.second[slots] == second)
        return np.where(own, slots, -1)
