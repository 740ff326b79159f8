"""A minimal perfect hash: numbers each of n known keys from 0 to n - 1, without storing them."""

from __future__ import annotations

import numpy as np

ROOM = 1.6


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Levels of bits. A key that falls on a place of its own sets the bit there; the others go on to the next level.

    A key's number is how many bits are set before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ends = np.cumsum([0, *(int(bits.sum()) for bits in levels)])
        self.before = [start + np.cumsum(bits) - bits for start, bits in zip(ends, levels)]

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """The hash of distinct whole numbers."""
        levels = []
        while len(keys):
            size = int(len(keys) * ROOM) + 8
            places = _places(keys, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[places]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; one that was not hashed gets -1 or that of some other key."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = _places(keys[left], level, len(bits))
            hit = bits[places]
            found[left[hit]] = self.before[level][places[hit]]
            left = left[~hit]
        return found

    def packed(self) -> list[bytes]:
        return [len(bits).to_bytes(8, "little") + np.packbits(bits).tobytes() for bits in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, np.uint8, offset=8), count=int.from_bytes(b[:8], "little")).astype(bool) for b in levels])
