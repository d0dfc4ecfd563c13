"""A cuckoo filter: a compact set of hashes that may say yes in error, never no."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Entries that may push each other on before the filter counts as full.
MOST_MOVES = 500


class CuckooFilter:
    """Holds a 16-bit print of each 64-bit hash in one of two buckets, so that hashes can be removed.

    A filter that is full says yes to every hash from then on.
    """

    def __init__(self, expected: int):
        buckets = 1 << max(1, int(expected / (0.8 * SLOTS))).bit_length()
        self.table = np.zeros((buckets, SLOTS), np.uint16)
        self.full = False

    @classmethod
    def from_bytes(cls, packed: bytes) -> CuckooFilter:
        found = cls(0)
        found.full = packed[0] == 1
        found.table = np.frombuffer(packed, np.uint16, offset=2).reshape(-1, SLOTS).copy()
        return found

    def to_bytes(self) -> bytes:
        return bytes([self.full, 0]) + self.table.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        prints = np.maximum(hashes >> np.uint64(48), np.uint64(1))
        first = hashes & np.uint64(len(self.table) - 1)
        return prints.astype(np.uint16), first.astype(np.int64), self._other(first, prints).astype(np.int64)

    def _other(self, bucket, prints):
        return bucket ^ (prints * np.uint64(0x5BD1E995) & np.uint64(len(self.table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may have been added."""
        prints, first, second = self._places(hashes)
        found = (self.table[first] == prints[:, None]) | (self.table[second] == prints[:, None])
        return found.any(axis=1) | self.full

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that the filter does not hold."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(hashes)), strict=True):
            for bucket in buckets:
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                self._push(mark, buckets[1])

    def _push(self, mark: int, bucket: int) -> None:
        for move in range(MOST_MOVES):
            slot = (mark + move) % SLOTS
            pushed = int(self.table[bucket, slot])
            self.table[bucket, slot] = mark
            mark, bucket = pushed, int(self._other(np.uint64(bucket), np.uint64(pushed)))
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
        self.full = True

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(hashes)), strict=True):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
