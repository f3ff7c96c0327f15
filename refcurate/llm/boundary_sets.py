"""Sorted sets of offsets in compressed containers, with select: the k-th offset without unpacking the set."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Offsets that share their bits above these 16 share a container.
LOW_BITS = 16
#: Bytes of a bitmap of all 2**16 low parts; an array or runs are used where they are smaller.
BITMAP_BYTES = (1 << LOW_BITS) // 8


def packed(low: np.ndarray) -> tuple[str, np.ndarray]:
    """The smallest form of a container's sorted 16-bit values: ``array``, ``bitmap`` or ``runs`` of first and last."""
    breaks = np.flatnonzero(np.diff(low.astype(np.int32)) != 1)
    array_bytes, run_bytes = 2 * len(low), 4 * (len(breaks) + 1)
    if run_bytes < min(array_bytes, BITMAP_BYTES):
        return "runs", np.stack([low[np.append(0, breaks + 1)], low[np.append(breaks, len(low) - 1)]], axis=1)
    if array_bytes <= BITMAP_BYTES:
        return "array", low
    bits = np.zeros(1 << LOW_BITS, np.uint8)
    bits[low] = 1
    return "bitmap", np.packbits(bits)


def select_in(kind: str, data: np.ndarray, k: int) -> int:
    """Value number ``k`` of one container."""
    if kind == "array":
        return int(data[k])
    if kind == "runs":
        ends = np.cumsum(data[:, 1].astype(np.int64) - data[:, 0] + 1)
        run = int(np.searchsorted(ends, k, "right"))
        return int(data[run, 1]) - int(ends[run] - 1 - k)
    ends = np.cumsum(np.bitwise_count(data), dtype=np.int64)
    byte = int(np.searchsorted(ends, k, "right"))
    ones = np.flatnonzero(np.unpackbits(data[byte : byte + 1]))
    return 8 * byte + int(ones[k - ends[byte]])  # k - ends is negative: counted from the byte's last value


@dataclass
class BoundarySet:
    """Containers in order, the high bits of each, and how many offsets there are up to the end of each."""

    high: np.ndarray
    ends: np.ndarray
    containers: list[tuple[str, np.ndarray]]

    @classmethod
    def of(cls, offsets: np.ndarray) -> BoundarySet:
        """The set of ascending, distinct offsets from 0."""
        high = offsets >> LOW_BITS
        ends = np.append(np.flatnonzero(np.diff(high)) + 1, len(offsets)) if len(offsets) else np.zeros(0, np.int64)
        low = (offsets & ((1 << LOW_BITS) - 1)).astype(np.uint16)
        starts = np.append(0, ends)[: len(ends)]
        return cls(high[starts], ends, [packed(low[a:b]) for a, b in zip(starts, ends, strict=True)])

    def __len__(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    def select(self, k: int) -> int:
        """Offset number ``k``: its container is found by the counts, its place there by the container itself."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        i = int(np.searchsorted(self.ends, k, "right"))
        kind, data = self.containers[i]
        return (int(self.high[i]) << LOW_BITS) + select_in(kind, data, k - (int(self.ends[i - 1]) if i else 0))
