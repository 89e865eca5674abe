"""Elias-Fano coding of non-decreasing numbers with bulk access by position.

Each number is split: its low bits are packed side by side, its high part is one bit in a
long bit vector (bit ``high + position``). About ``2 + log2(largest / count)`` bits hold a
number. A select directory, one running count per 64 bits, finds the n-th set bit.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<qqB")


class EliasFano:
    """A read-only sequence of non-decreasing integers from 0."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self._low, self._high = count, low_bits, low, high
        self._words = high.reshape(-1, 8)
        set_bits = np.bitwise_count(self._words.copy().view(np.uint64)[:, 0]).astype(np.int64) if len(high) else np.zeros(0, np.int64)
        self._before = np.concatenate([[0], np.cumsum(set_bits)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        count = len(values)
        if not count:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8))
        low_bits = max(0, int(int(values[-1]) // count).bit_length() - 1)
        shifts = np.arange(low_bits)
        low = np.packbits(((values[:, None] >> shifts) & 1).astype(np.uint8), axis=None, bitorder="little")
        at = (values >> low_bits) + np.arange(count)
        high = np.zeros((int(at[-1]) // 64 + 1) * 64, np.uint8)
        high[at] = 1
        return cls(count, low_bits, low, np.packbits(high, bitorder="little"))

    def select(self, positions: np.ndarray) -> np.ndarray:
        """Where the set bits number ``positions`` (from 0) lie in the high bit vector."""
        word = np.searchsorted(self._before, positions, side="right") - 1
        bits = np.unpackbits(self._words[word], axis=1, bitorder="little")
        nth = positions - self._before[word] + 1
        return word * 64 + (np.cumsum(bits, axis=1) == nth[:, None]).argmax(axis=1)

    def take(self, positions: np.ndarray) -> np.ndarray:
        """The numbers at ``positions``."""
        positions = np.asarray(positions, np.int64)
        if not len(positions):
            return np.zeros(0, np.int64)
        high = (self.select(positions) - positions) << self.low_bits
        if not self.low_bits:
            return high
        at = positions[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = (self._low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return high + (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def to_bytes(self) -> bytes:
        return _HEAD.pack(self.count, len(self._low), self.low_bits) + self._low.tobytes() + self._high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, low_size, low_bits = _HEAD.unpack_from(data)
        body = np.frombuffer(data, np.uint8, offset=_HEAD.size)
        return cls(count, low_bits, body[:low_size], body[low_size:])
