"""Hashes of many substrings of a byte array at once, and access to Arrow text buffers."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
#: One odd 64-bit value per byte, the same in every process.
_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be compared or ordered."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    found = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        found.append(np.multiply.accumulate(steps))
    return found[0], found[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """As many powers as ``size`` asks for, at least; tables double in size, so few are built."""
    return _powers(1 << max(16, int(size).bit_length()))


class SubstringHashes:
    """Answers the hash of any substring of ``data`` from two prefix sums."""

    def __init__(self, data: np.ndarray):
        self.power, self.inverse = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * self.power[: len(data)], out=self.sums[1:])

    def every(self, length: int) -> np.ndarray:
        """The hash of each substring of ``length`` bytes, in order."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of each substring ``[begin, end)``; its length counts too."""
        return mix((self.sums[end] - self.sums[begin]) * self.inverse[begin] + (end - begin).astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of a string or binary column without a copy; a null counts as empty.

    ``bytes[offsets[i]:offsets[i + 1]]`` is row i.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return starts.astype(np.int64), np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
