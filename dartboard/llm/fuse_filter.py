"""Binary fuse filters: a static set of 64-bit keys in about nine bits a key.

Every key has three slots in neighbouring segments of a byte table, and the
bytes there combine to the key's own byte.  A key of the set always passes;
another one passes once in 256 times.  The table can't take further keys, so
a filter belongs to a set that doesn't change.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TRIES = 64


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment: int
    table: np.ndarray

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Which of ``keys`` (uint64) may be in the set."""
        if not len(self.table):
            return np.zeros(len(keys), dtype=bool)
        slots, own = _places(keys, self.seed, self.segment, len(self.table))
        return np.bitwise_xor.reduce(self.table[slots], axis=1) == own


def build_filter(keys: np.ndarray) -> FuseFilter:
    """The filter of ``keys`` (uint64; repeated ones count once)."""
    keys = np.unique(keys)
    n = len(keys)
    if not n:
        return FuseFilter(0, 0, np.zeros(0, dtype=np.uint8))
    log = np.log(max(n, 2))
    segment = 1 << min(18, int(log / np.log(3.33) + 2.25))
    segments = max(1, int(np.ceil(n * max(1.125, 0.875 + 0.25 * np.log(1e6) / log) / segment)) - 2)
    size = (segments + 2) * segment
    for seed in range(TRIES):
        slots, own = _places(keys, seed, segment, size)
        order = _peel(slots, size)
        if order is None:
            continue
        table = np.zeros(size, dtype=np.uint8)
        for which, free in reversed(order):
            table[free] = own[which] ^ np.bitwise_xor.reduce(table[slots[which]], axis=1)
        return FuseFilter(seed, segment, table)
    raise RuntimeError(f"no filter for {n} keys after {TRIES} seeds")


def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's three slots and its own byte."""
    h = keys + np.uint64(0x9E3779B97F4A7C15) * np.uint64(seed + 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    h ^= h >> np.uint64(31)
    first = ((h >> np.uint64(32)) * np.uint64(size - 2 * segment)) >> np.uint64(32)
    within = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ (h & within)
    third = (first + np.uint64(2 * segment)) ^ ((h >> np.uint64(18)) & within)
    return np.stack((first, second, third), axis=1).astype(np.int64), (h >> np.uint64(40)).astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Keys in rounds, each with a slot that no key of a later round uses; None if there is no such order."""
    count = np.bincount(slots.ravel(), minlength=size)
    owner = np.zeros(size, dtype=np.int64)
    np.bitwise_xor.at(owner, slots.ravel(), np.repeat(np.arange(len(slots)), 3))
    free, order, left = np.flatnonzero(count == 1), [], len(slots)
    while len(free):
        which, at = np.unique(owner[free], return_index=True)
        order.append((which, free[at]))
        left -= len(which)
        touched = slots[which].ravel()
        np.subtract.at(count, touched, 1)
        np.bitwise_xor.at(owner, touched, np.repeat(which, 3))
        free = np.unique(touched[count[touched] == 1])
    return None if left else order
