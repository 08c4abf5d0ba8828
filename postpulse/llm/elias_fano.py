"""Elias-Fano coding of ascending numbers, with selection of single entries.

Each number is cut in two: its low bits are packed side by side, its high part
is a run of zeros closed by a one. That takes about 2 + log2(range / count)
bits a number. The position of every 256th one is kept, so the i-th number is
found by counting bits over a short stretch.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
_HEADER = struct.Struct("<QQQQ")


def encode(values: np.ndarray) -> bytes:
    """`values`: ascending, not negative, repeats allowed."""
    values = np.asarray(values, dtype=np.uint64)
    count = len(values)
    largest = int(values[-1]) if count else 0
    low_bits = max(0, (largest // count).bit_length() - 1) if count else 0
    places = np.arange(low_bits, dtype=np.uint64)
    low = np.packbits(((values[:, None] >> places) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
    bits = np.zeros(int(ones[-1]) + 1 if count else 0, dtype=np.uint8)
    bits[ones] = 1
    high = np.packbits(bits, bitorder="little")
    samples = ones[::SAMPLE].astype("<u4" if len(bits) < 1 << 32 else "<u8")
    header = _HEADER.pack(count, low_bits, len(high), samples.itemsize)
    return header + samples.tobytes() + high.tobytes() + low.tobytes()


class EliasFano:
    """Reads what encode() wrote, without unpacking it."""

    def __init__(self, data: bytes):
        self.count, self.low_bits, high_bytes, width = _HEADER.unpack_from(data)
        at = _HEADER.size
        samples = -(-self.count // SAMPLE)
        self.samples = np.frombuffer(data, f"<u{width}", samples, at)
        at += samples * width
        self.high = np.frombuffer(data, np.uint8, high_bytes, at)
        self.low = np.frombuffer(data, np.uint8, -(-self.count * self.low_bits // 8), at + high_bytes)

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        start = int(self.samples[i // SAMPLE])
        left = i % SAMPLE + 1
        byte = start // 8
        skip = int(np.bitwise_count(self.high[byte] & ((1 << start % 8) - 1)))
        ones = skip + left  # counted from the start of the byte
        while True:
            counts = np.cumsum(np.bitwise_count(self.high[byte : byte + 64]), dtype=np.int64)
            if counts[-1] >= ones:
                break
            ones -= int(counts[-1])
            byte += 64
        at = int(np.searchsorted(counts, ones))
        ones -= int(counts[at - 1]) if at else 0
        bits = np.flatnonzero(np.unpackbits(self.high[byte + at : byte + at + 1], bitorder="little"))
        high = (byte + at) * 8 + int(bits[ones - 1]) - i
        low = 0
        for k in range(self.low_bits):
            bit = i * self.low_bits + k
            low |= (int(self.low[bit // 8]) >> bit % 8 & 1) << k
        return high << self.low_bits | low

    def all(self) -> np.ndarray:
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        if not self.low_bits:
            return high.astype(np.int64)
        bits = np.unpackbits(self.low, count=self.count * self.low_bits, bitorder="little")
        low = bits.reshape(-1, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (high << self.low_bits) | low
