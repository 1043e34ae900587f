"""Suffix arrays of word sequences, and occurrences of a block near a place, for many queries at once.

``SuffixIndex`` sorts all suffixes of a sequence of numbers by prefix
doubling.  The ranks of each doubling name the blocks of 1, 2, 4, ... words, so
two positions start with equal blocks if their ranks are equal, and all
occurrences of a block lie in one range of the suffix array.  ``WaveletMatrix``
finds the next occurrence after a place within such a range.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Numbers under ``2**levels`` by their bits, highest first; all methods take arrays of queries."""

    def __init__(self, values: np.ndarray):
        self.n, self.levels = len(values), max(int(len(values)).bit_length(), 1)
        self.words: list[np.ndarray] = []
        self.before: list[np.ndarray] = []
        self.zeros: list[int] = []
        for bit in range(self.levels - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 - self.n % 64, bool)), bitorder="little").view("<u8")
            self.words.append(packed)
            self.before.append(np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)]))
            self.zeros.append(self.n - int(self.before[-1][-1]))
            values = np.concatenate([values[~ones], values[ones]])

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a level before each position."""
        word = at >> 6
        inside = self.words[level][word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[level][word] + np.bitwise_count(inside)

    def below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many numbers in the range ``low:high`` are less than ``limit``."""
        count = np.where(limit >> self.levels > 0, high - low, 0)
        limit = np.where(limit >> self.levels > 0, 0, limit)
        for level in range(self.levels):
            bit = (limit >> (self.levels - 1 - level) & 1).astype(bool)
            a, b = self._ones(level, low), self._ones(level, high)
            count += np.where(bit, (high - b) - (low - a), 0)
            low, high = np.where(bit, self.zeros[level] + a, low - a), np.where(bit, self.zeros[level] + b, high - b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number with ``k`` smaller ones before it in the range ``low:high``, which must hold more than ``k``."""
        value = np.zeros(len(low), np.int64)
        for level in range(self.levels):
            a, b = self._ones(level, low), self._ones(level, high)
            zeros = (high - b) - (low - a)
            one = k >= zeros
            k = np.where(one, k - zeros, k)
            value = value << 1 | one
            low, high = np.where(one, self.zeros[level] + a, low - a), np.where(one, self.zeros[level] + b, high - b)
        return value


class SuffixIndex:
    """All suffixes of ``codes`` in order, and a name for every block of 1, 2, 4, ... numbers that occurs twice."""

    def __init__(self, codes: np.ndarray):
        self.n = n = len(codes)
        self.names: list[np.ndarray] = []
        key, size = codes, 1
        while True:
            self.suffixes = np.argsort(key)
            ordered = key[self.suffixes]
            new = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
            name = np.empty(n, np.int32)
            name[self.suffixes] = np.repeat(new, np.diff(np.append(new, n)))
            self.names.append(name)
            if len(new) == n:
                break
            # blocks that run past the end are shorter, so they come first
            tail = np.zeros(n, np.int64)
            tail[:max(n - size, 0)] = name[size:].astype(np.int64) + 1
            key = name.astype(np.int64) * (n + 1) + tail
            size *= 2
        self.by_place = WaveletMatrix(self.suffixes)

    def block_range(self, level: int, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of the suffix array that starts with the block of ``2**level`` numbers at each position."""
        low = self.names[level][at].astype(np.int64)
        ends = np.searchsorted(self.names[level][self.suffixes], low, "right")
        return low, ends

    def occurrences(self, low: np.ndarray, high: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
        """Within each range of the suffix array, the occurrences from ``start`` up to ``stop``: number, first, second and last.

        With fewer occurrences, the places of missing ones are -1.
        """
        skip, end = self.by_place.below(low, high, start), self.by_place.below(low, high, stop)
        found = []
        for k, there in ((skip, end > skip), (skip + 1, end > skip + 1), (end - 1, end > skip)):
            place = np.full(len(low), -1)
            place[there] = self.by_place.smallest(low[there], high[there], k[there])
            found.append(place)
        return end - skip, *found

    def common(self, a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
        """How far the sequence is the same from each ``a`` and ``b`` on, or backwards from just before them."""
        a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            size, names = 1 << level, self.names[level]
            x, y = (a - size, b - size) if backwards else (a, b)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) + size <= self.n)
            same = inside & (names[np.where(inside, x, 0)] == names[np.where(inside, y, 0)])
            a, b = (np.where(same, x, a), np.where(same, y, b)) if backwards else (a + size * same, b + size * same)
            length += size * same
        return length
