"""Elias-Fano coding of a non-decreasing integer sequence, with a select directory.

Each value is split into low bits, packed at fixed width, and a high part,
written in unary into one bit array. That takes about ``2 + log2(max / n)``
bits a value. The position of every 64th set bit is kept, so one value is read
by scanning a few bytes from there, without decoding the sequence.
"""

from __future__ import annotations

import struct

import numpy as np

_HEADER = "<QBQ"  # values, low bits a value, bytes of the high part
_STEP = 64
_ONES = np.array([bin(b).count("1") for b in range(256)], dtype=np.int64)


def encode(values: np.ndarray) -> bytes:
    """The coded form of ``values`` (non-negative, non-decreasing)."""
    values = np.asarray(values, dtype=np.int64)
    n = len(values)
    if n and (values[0] < 0 or (np.diff(values) < 0).any()):
        raise ValueError("Elias-Fano coding needs a non-decreasing, non-negative sequence")
    top = int(values[-1]) if n else 0
    low = max(0, (top // n).bit_length() - 1) if n else 0
    ones = (values >> low) + np.arange(n)
    unary = np.zeros(int(ones[-1]) + 1 if n else 0, dtype=np.uint8)
    unary[ones] = 1
    high = np.packbits(unary, bitorder="little")
    lows = ((values[:, None] >> np.arange(low)) & 1).astype(np.uint8).ravel()
    samples = ones[::_STEP].astype("<u8")
    return b"".join((struct.pack(_HEADER, n, low, len(high)), samples.tobytes(), high.tobytes(), np.packbits(lows, bitorder="little").tobytes()))


class EliasFano:
    """Random access to a coded sequence."""

    def __init__(self, blob: bytes):
        self.n, self.low, high_bytes = struct.unpack_from(_HEADER, blob)
        at, samples = struct.calcsize(_HEADER), -(-self.n // _STEP)
        self._samples = np.frombuffer(blob, "<u8", samples, at)
        self._high = np.frombuffer(blob, np.uint8, high_bytes, at + 8 * samples)
        self._lows = np.frombuffer(blob, np.uint8, offset=at + 8 * samples + high_bytes)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        position, left = int(self._samples[i // _STEP]), i % _STEP
        byte = position // 8
        word = int(self._high[byte]) >> (position % 8) << (position % 8)
        while left >= _ONES[word]:
            left -= int(_ONES[word])
            byte += 1
            word = int(self._high[byte])
        for _ in range(left):
            word &= word - 1
        one = byte * 8 + (word & -word).bit_length() - 1
        return ((one - i) << self.low) | self._low_bits(i)

    def _low_bits(self, i: int) -> int:
        if not self.low:
            return 0
        first = i * self.low
        last = first + self.low
        chunk = int.from_bytes(self._lows[first // 8 : -(-last // 8)].tobytes(), "little")
        return (chunk >> (first % 8)) & ((1 << self.low) - 1)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.n]
        lows = np.unpackbits(self._lows, bitorder="little", count=self.n * self.low).reshape(self.n, self.low)
        return ((ones - np.arange(self.n)) << self.low) + lows.astype(np.int64) @ (1 << np.arange(self.low, dtype=np.int64))
