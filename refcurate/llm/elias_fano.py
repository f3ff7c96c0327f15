"""Elias-Fano coding of sorted integers with select: near-minimal space, any element without decoding the rest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Every so many elements the position of its upper bit is kept, so select looks at few bytes.
SAMPLE = 256


@dataclass
class EliasFano:
    """n non-decreasing integers from 0: low ``width`` bits packed, the rest as gaps in unary."""

    n: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n = len(values)
        width = max(0, int(values[-1]) // n).bit_length() - 1 if n else 0
        width = max(0, width)
        bits = np.empty((n, width), np.uint8)
        for bit in range(width):
            bits[:, bit] = (values >> np.uint64(bit)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(bits.ravel()), np.packbits(high), ones[::SAMPLE].astype(np.uint32))

    def to_bytes(self) -> bytes:
        head = np.array([self.n, self.width, len(self.low), len(self.high)], "<u8")
        return b"".join(x.tobytes() for x in (head, self.samples.astype("<u4"), self.low, self.high))

    @classmethod
    def from_bytes(cls, data: bytes, at: int = 0) -> tuple[EliasFano, int]:
        """Read one structure that starts at ``at``; returns it and where it ends."""
        n, width, low, high = (int(x) for x in np.frombuffer(data, "<u8", 4, at))
        at, sampled = at + 32, -(-n // SAMPLE)
        samples = np.frombuffer(data, "<u4", sampled, at)
        at += 4 * sampled
        return cls(n, width, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low), samples), at + low + high

    def select(self, i: int) -> int:
        """Element ``i``: its upper bit is found from the nearest sample, its low bits are read in place."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, left = int(self.samples[i // SAMPLE]), i % SAMPLE
        first = start // 8
        left += int(np.unpackbits(self.high[first : first + 1])[: start % 8].sum())
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[first : first + 64]))
            if left < len(ones):
                upper = first * 8 + int(ones[left]) - i
                break
            left, first = left - len(ones), first + 64
        begin = i * self.width
        bits = np.unpackbits(self.low[begin // 8 : (begin + self.width + 7) // 8])[begin % 8 :][: self.width]
        return (upper << self.width) + sum(int(b) << k for k, b in enumerate(bits))

    def decode(self) -> np.ndarray:
        """All elements in order."""
        upper = np.flatnonzero(np.unpackbits(self.high))[: self.n].astype(np.uint64) - np.arange(self.n, dtype=np.uint64)
        values = upper << np.uint64(self.width)
        bits = np.unpackbits(self.low)[: self.n * self.width].reshape(self.n, self.width)
        for bit in range(self.width):
            values |= bits[:, bit].astype(np.uint64) << np.uint64(bit)
        return values
