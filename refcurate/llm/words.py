"""Words, lines and their hashes for whole blocks of texts at once, as numpy arrays over UTF-8 bytes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import xxhash

#: Bytes that separate words: space and tab to carriage return.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BASE = 0x9E3779B97F4A7C15
#: Spans of so many bytes are hashed one by one: sums modulo a power of two can be equal for long regular patterns.
LONG_SPAN = 512
_CODES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@lru_cache(2)
def _powers(n: int, base: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class SpanHasher:
    """Hashes of any byte spans of one block, short ones from two prefix sums of a polynomial modulo 2**64."""

    def __init__(self, data: np.ndarray) -> None:
        self.data = data
        self.size = 1 << max(16, len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * _powers(self.size, _BASE)[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        inverse = _powers(self.size, pow(_BASE, -1, 1 << 64))
        hashes = mixed((self.sums[ends] - self.sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts >= LONG_SPAN).tolist():
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[starts[i] : ends[i]].tobytes())
        return hashes


@dataclass
class Words:
    """Words of a block: byte ``starts`` and ``ends``, and per text the range ``first[i]:first[i + 1]`` of its words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> Words:
        inside = ~SPACE[data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = offsets[:-1][np.diff(offsets) > 0]  # a text's first byte begins a word, the byte before it ends one
        begins[filled] = inside[filled]
        closes[filled[1:] - 1] = inside[filled[1:] - 1]
        starts = np.flatnonzero(begins)
        return cls(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))

    @property
    def text(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def windows(hashes: np.ndarray, words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words within a text, and the word that each begins at."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    n = len(hashes) - length + 1
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    ends = np.repeat(words.first[1:], np.diff(words.first))[:n]
    at = np.flatnonzero(np.arange(n) + length <= ends)
    return mixed(total[at]), at


def in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Make hashes of different texts differ."""
    return mixed(hashes + text.astype(np.uint64) * np.uint64(_BASE))


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.isin(keys, twice[np.diff(twice, prepend=twice[:1] - np.uint64(1)) != 0]) if len(twice) else np.zeros(len(keys), bool)


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of values over the range of each text."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[first[1:]] - sums[first[:-1]]
