"""A compressed set of positions that answers "where is the k-th one?".

Positions are split by their high bits into containers of 65,536 possible values. Each container
takes the smallest of three forms: a sorted array, a bitmap, or runs of consecutive positions. The
number of positions before each container is kept, so a lookup finds the container by binary search
and the position by a look inside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN_BITS = 16
BITMAP_WORDS = (1 << SPAN_BITS) // 64
BITMAP_BYTES = BITMAP_WORDS * 8


@dataclass(frozen=True)
class Array:
    low: np.ndarray

    def select(self, k: int) -> int:
        return int(self.low[k])


@dataclass(frozen=True)
class Bitmap:
    words: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        bits = np.unpackbits(self.words[at : at + 1].view(np.uint8), bitorder="little")
        return 64 * at + int(np.flatnonzero(bits)[k - int(self.before[at])])


@dataclass(frozen=True)
class Runs:
    first: np.ndarray
    before: np.ndarray

    def select(self, k: int) -> int:
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return int(self.first[at]) + k - int(self.before[at])


def _before(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def container(low: np.ndarray) -> Array | Bitmap | Runs:
    """The smallest form for different ascending values below 65,536, at least one."""
    starts = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    array, runs = 2 * len(low), 4 * len(starts)
    if runs < min(array, BITMAP_BYTES):
        return Runs(low[starts].astype(np.uint16), starts)
    if array <= BITMAP_BYTES:
        return Array(low.astype(np.uint16))
    bits = np.zeros(1 << SPAN_BITS, np.uint8)
    bits[low] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    return Bitmap(words, _before(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)))


class BoundarySet:
    """Different non-negative positions, given in ascending order."""

    def __init__(self, positions: np.ndarray):
        positions = np.asarray(positions, np.int64)
        high = positions >> SPAN_BITS
        starts = np.flatnonzero(np.diff(high, prepend=-1))
        self.high, self.before, self.size = high[starts], starts, len(positions)
        self.containers = [container(p & ((1 << SPAN_BITS) - 1)) for p in np.split(positions, starts[1:])] if self.size else []

    def __len__(self) -> int:
        return self.size

    def select(self, k: int) -> int:
        """The position with `k` smaller ones before it."""
        if not 0 <= k < self.size:
            raise IndexError(k)
        at = int(np.searchsorted(self.before, k, side="right")) - 1
        return (int(self.high[at]) << SPAN_BITS) + self.containers[at].select(k - int(self.before[at]))
