"""Wavelet matrix: a sequence of integers as bit planes that answer queries in place.

Plane l holds bit l (from the highest) of every value, after a stable sort by the bits above it,
zeros first.  With counts of ones per block, each plane answers how many ones precede a position,
which is enough to read a value, count one, or find where it occurs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BLOCK_BYTES = 64


class WaveletMatrix(NamedTuple):
    length: int
    zeros: list[int]          # zeros in each plane
    planes: list[np.ndarray]  # packed bits, highest first
    ranks: list[np.ndarray]   # ones before each block

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """From unsigned values; as many planes as the largest needs."""
        largest = values.max(initial=0)
        width = max(1, int(largest).bit_length())
        values = values.astype(np.min_scalar_type(largest))
        zeros, planes, ranks = [], [], []
        for shift in reversed(range(width)):
            ones = (values >> shift) & 1 == 1
            packed = np.packbits(ones)
            padded = np.pad(packed, (0, -len(packed) % _BLOCK_BYTES)).reshape(-1, _BLOCK_BYTES)
            before = np.cumsum(np.bitwise_count(padded).sum(axis=1, dtype=np.int64))
            planes.append(packed)
            ranks.append(np.concatenate([[0], before]).astype("<u4"))
            low = values.take(np.flatnonzero(~ones))  # three times as fast as a mask
            zeros.append(len(low))
            values = np.concatenate([low, values.take(np.flatnonzero(ones))])
        return cls(len(values), zeros, planes, ranks)

    def _ones_before(self, level: int, at: int) -> int:
        byte, bit = divmod(at, 8)
        block = byte // _BLOCK_BYTES
        plane = self.planes[level]
        count = int(self.ranks[level][block]) + int(np.bitwise_count(plane[block * _BLOCK_BYTES:byte]).sum())
        return count + (int(plane[byte] >> (8 - bit)).bit_count() if bit else 0)

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3] >> (7 - (at & 7))) & 1

    def value(self, at: int) -> int:
        """The value at a position."""
        out = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones_before(level, at)
            out, at = out << 1 | bit, zeros + ones if bit else at - ones
        return out

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``value`` before ``end`` lie after the last plane."""
        begin = 0
        if value >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, begin), self._ones_before(level, end)
            if value >> (len(self.zeros) - 1 - level) & 1:
                begin, end = zeros + ones[0], zeros + ones[1]
            else:
                begin, end = begin - ones[0], end - ones[1]
        return begin, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often a value occurs before position ``end``."""
        begin, end = self._range(value, self.length if end is None else end)
        return end - begin

    def positions(self, value: int) -> list[int]:
        """Where a value occurs, in order."""
        begin, end = self._range(value, self.length)
        return sorted(self._trace_back(value, i) for i in range(begin, end))

    def _trace_back(self, value: int, at: int) -> int:
        for level in reversed(range(len(self.zeros))):
            bit = value >> (len(self.zeros) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the ``nth`` (from 0) one or zero of a plane, by halving."""
        low, high = 0, self.length
        while low < high:
            middle = (low + high) // 2
            ones = self._ones_before(level, middle + 1)
            if (ones if bit else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low

    def values(self) -> np.ndarray:
        """The whole sequence, by undoing the sorts from the last plane up."""
        out = np.zeros(self.length, np.min_scalar_type((1 << len(self.zeros)) - 1))
        for shift, (zeros, packed) in enumerate(zip(reversed(self.zeros), reversed(self.planes))):
            ones = np.unpackbits(packed, count=self.length).view(bool)
            above = np.empty_like(out)
            above[np.flatnonzero(~ones)] = out[:zeros]
            above[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << shift)
            out = above
        return out.astype("<u4")
