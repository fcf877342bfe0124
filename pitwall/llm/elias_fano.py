"""Rising sequences of integers in near-minimal space, with access to any one of them.

Elias-Fano coding: the low bits of every value are stored as they are, the high bits as the
distances between values in unary. Selecting the n-th set bit of the unary part gives the high
bits of value n; the positions of every ``SAMPLED``-th set bit are kept, so that a lookup scans a
few bytes only. A sequence of n values up to u takes about n * (2 + log2(u / n)) bits.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLED = 256
_HEAD = struct.Struct("<QQBQ")  # values, largest value, low bits, bytes of the unary part
_ONES = np.array([bin(byte).count("1") for byte in range(256)], np.int64)


def encode(values: np.ndarray) -> bytes:
    """Code values that never fall and are not negative."""
    values = np.asarray(values, np.uint64)
    count, top = len(values), int(values[-1]) if len(values) else 0
    low = max(0, (top // count).bit_length() - 1) if count else 0
    bits = (values[:, None] >> np.arange(low, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    ones = (values >> np.uint64(low)).astype(np.int64) + np.arange(count)
    unary = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
    unary[ones] = 1
    packed = np.packbits(unary, bitorder="little").tobytes()
    samples = ones[::SAMPLED].astype("<u4").tobytes()
    return _HEAD.pack(count, top, low, len(packed)) + samples + packed + np.packbits(bits, bitorder="little").tobytes()


class Sequence:
    """A coded sequence: ``sequence[n]`` decodes one value, ``decode()`` all of them."""

    def __init__(self, data: bytes) -> None:
        self.count, self.top, self.low, size = _HEAD.unpack_from(data)
        at = _HEAD.size
        samples = -(-self.count // SAMPLED)
        self.samples = np.frombuffer(data, "<u4", samples, at)
        self.unary = np.frombuffer(data, np.uint8, size, at + 4 * samples)
        self.lows = np.frombuffer(data, np.uint8, -(-self.count * self.low // 8), at + 4 * samples + size)

    def __len__(self) -> int:
        return self.count

    def _select(self, n: int) -> int:
        """The position of set bit n of the unary part."""
        start = int(self.samples[n // SAMPLED])
        left = n % SAMPLED + int(_ONES[self.unary[start // 8] & (1 << start % 8) - 1])
        byte = start // 8
        while True:
            ahead = np.cumsum(_ONES[self.unary[byte : byte + SAMPLED]])
            if ahead[-1] > left:
                skipped = int(np.searchsorted(ahead, left, "right"))
                left -= int(ahead[skipped - 1]) if skipped else 0
                bits = np.unpackbits(self.unary[byte + skipped : byte + skipped + 1], bitorder="little")
                return 8 * (byte + skipped) + int(np.flatnonzero(bits)[left])
            left -= int(ahead[-1])
            byte += SAMPLED

    def __getitem__(self, n: int) -> int:
        if not 0 <= n < self.count:
            raise IndexError(n)
        first = n * self.low
        part = int.from_bytes(self.lows[first // 8 : (first + self.low) // 8 + 1].tobytes(), "little")
        return (self._select(n) - n) << self.low | part >> first % 8 & (1 << self.low) - 1

    def decode(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.unary, bitorder="little"))[: self.count]
        high = (ones - np.arange(self.count)).astype(np.int64) << self.low
        bits = np.unpackbits(self.lows, count=self.count * self.low, bitorder="little").reshape(self.count, self.low)
        return high | bits.astype(np.int64) @ (np.int64(1) << np.arange(self.low, dtype=np.int64))
