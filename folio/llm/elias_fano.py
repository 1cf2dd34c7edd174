"""Elias-Fano code of ascending whole numbers with direct access.

A number's low bits are stored as they are. Its high part is a count in unary:
bit ``high + i`` of a bit string is set for number ``i``. That takes at most
about two bits a number above the low bits. The place of every 256th set bit
is kept too, so finding one number reads a short stretch of the bit string.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLED = 256
_HEAD = struct.Struct("<QQBQ")


class EliasFano:
    def __init__(self, count: int, largest: int, low_bits: int, low: np.ndarray, high: np.ndarray, places: np.ndarray):
        self.count, self.largest, self.low_bits = count, largest, low_bits
        self.low, self.high, self.places = low, high, places

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Code of ascending values from 0 on; equal neighbours are fine."""
        values = np.asarray(values, np.uint64)
        count, largest = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (largest // max(count, 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)[None, :] & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        return cls(count, largest, low_bits, np.packbits(low.ravel()), np.packbits(bits), ones[::SAMPLED].astype("<u8"))

    def _low(self, first: int, last: int) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(last - first, np.int64)
        start, stop = first * self.low_bits, last * self.low_bits
        bits = np.unpackbits(self.low[start // 8:(stop + 7) // 8])[start % 8:start % 8 + stop - start]
        return bits.reshape(-1, self.low_bits) @ (np.int64(1) << np.arange(self.low_bits, dtype=np.int64))

    def part(self, first: int, last: int) -> np.ndarray:
        """Values ``first`` to ``last`` - 1."""
        if first >= last:
            return np.zeros(0, np.int64)
        start = int(self.places[first // SAMPLED])
        end = int(self.places[(last - 1) // SAMPLED + 1]) if (last - 1) // SAMPLED + 1 < len(self.places) \
            else len(self.high) * 8
        bits = np.unpackbits(self.high[start // 8:end // 8 + 1])
        bits[:start % 8] = 0
        skipped = first // SAMPLED * SAMPLED
        ones = np.flatnonzero(bits)[first - skipped:last - skipped] + start // 8 * 8
        return ((ones - np.arange(first, last)) << self.low_bits) + self._low(first, last)

    def __getitem__(self, index: int) -> int:
        return int(self.part(index, index + 1)[0])

    def to_bytes(self) -> bytes:
        return (_HEAD.pack(self.count, self.largest, self.low_bits, len(self.high))
                + self.low.tobytes() + self.high.tobytes() + self.places.tobytes())

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        count, largest, low_bits, high = _HEAD.unpack_from(data)
        low = (count * low_bits + 7) // 8
        at = _HEAD.size
        return cls(count, largest, low_bits, np.frombuffer(data, np.uint8, low, at),
                   np.frombuffer(data, np.uint8, high, at + low), np.frombuffer(data, "<u8", -1, at + low + high)
                   if count else np.zeros(0, "<u8"))
