"""Elias-Fano encoding of ascending integers.

``n`` values below ``u`` take about ``2 + log2(u / n)`` bits each: the low
bits are stored as they are, the high bits as a bit string in which the i-th
one stands at position ``high(i) + i``. Positions of every 512th one are kept,
so a single value is found without decoding the others.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE_EVERY = 512
_HEAD = "<QBQQ"  # values, low bits, bytes of low bits, bytes of high bits


class EliasFano:
    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.low_bits, self._low, self._high, self._samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative values in ascending order; equal ones may repeat."""
        values = np.asarray(values, np.uint64)
        n = len(values)
        if not n:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, "<u8"))
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must ascend")
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((values[:, None] >> shifts) & np.uint64(1)).astype(np.uint8))
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, np.uint8)
        bits[ones] = 1
        return cls(n, low_bits, low, np.packbits(bits), ones[::SAMPLE_EVERY].astype("<u8"))

    def to_bytes(self) -> bytes:
        head = struct.pack(_HEAD, self.n, self.low_bits, len(self._low), len(self._high))
        return head + self._low.tobytes() + self._high.tobytes() + self._samples.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        n, low_bits, low, high = struct.unpack_from(_HEAD, data)
        at = struct.calcsize(_HEAD)
        return cls(n, low_bits, np.frombuffer(data, np.uint8, low, at),
                   np.frombuffer(data, np.uint8, high, at + low),
                   np.frombuffer(data, "<u8", -(-n // SAMPLE_EVERY), at + low + high))

    def _join(self, ones: np.ndarray, first: int) -> np.ndarray:
        """Values first, first + 1, ... from the places of their ones."""
        count, width = len(ones), self.low_bits
        values = (ones - np.arange(first, first + count)).astype(np.uint64) << np.uint64(width)
        if width:
            start = first * width
            stop = start + count * width
            bits = np.unpackbits(self._low[start // 8:-(-stop // 8)])[start % 8:start % 8 + count * width]
            values |= (bits.reshape(count, width).astype(np.uint64) << np.arange(width, dtype=np.uint64)).sum(
                axis=1, dtype=np.uint64)
        return values

    def select(self, i: int) -> int:
        """The i-th value."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = i // SAMPLE_EVERY
        start = int(self._samples[block])
        last = block + 1 == len(self._samples)
        stop = len(self._high) * 8 if last else int(self._samples[block + 1])
        bits = np.unpackbits(self._high[start // 8:-(-stop // 8)])[start % 8:]
        one = start + int(np.flatnonzero(bits)[i - block * SAMPLE_EVERY])
        return int(self._join(np.array([one]), i)[0])

    def values(self) -> np.ndarray:
        """All values."""
        return self._join(np.flatnonzero(np.unpackbits(self._high)), 0)
