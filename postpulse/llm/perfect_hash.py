"""A minimal perfect hash function: numbers n known keys from 0 to n - 1.

Keys are hashed into a table somewhat larger than their number. Those that have
a place to themselves mark it; the others go on to a table of their own size,
and so on. A key's number is the number of marks before its own. That takes about
six bits for each key, whatever the keys are.
"""

from __future__ import annotations

import numpy as np

from postpulse.llm.words import mix

#: Places for each key that is still without one.
ROOM = 1.5

_STEP = 0x9E3779B97F4A7C15


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """`keys` are different 64-bit integers."""
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        keys, before = keys.astype(np.uint64), 0
        while len(keys):
            places = int(len(keys) * ROOM) // 64 * 64 + 64
            at = self._places(keys, len(self.tables), places)
            alone = np.bincount(at, minlength=places) == 1
            marks = np.packbits(alone, bitorder="little").view("<u8")
            ranks = before + np.cumsum(np.bitwise_count(marks), dtype=np.int64) - np.bitwise_count(marks)
            self.tables.append((marks, ranks))
            before += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, table: int, places: int) -> np.ndarray:
        own = np.uint64((table + 1) * _STEP % (1 << 64))
        return (mix(keys + own) % np.uint64(places)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of known keys. Any other key gets some number, too, or -1."""
        keys = keys.astype(np.uint64)
        numbers = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for table, (marks, ranks) in enumerate(self.tables):
            if not len(left):
                break
            at = self._places(keys[left], table, len(marks) * 64)
            word, bit = marks[at >> 6], (at & 63).astype(np.uint64)
            found = word >> bit & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            numbers[left[found]] = (ranks[at >> 6] + np.bitwise_count(lower))[found]
            left = left[~found]
        return numbers
