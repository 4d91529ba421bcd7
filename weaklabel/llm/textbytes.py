"""UTF-8 bytes of Arrow text columns as numpy arrays, and hashes of their substrings.

The hash of a byte string b is the sum of R[b_i] * P^i modulo 2^64, with R a random
table.  From prefix sums, the hash of any substring takes one subtraction and one
multiplication, so all substrings of interest are hashed in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_WORDS = np.random.default_rng(20240229).integers(1, 2**64 - 1, size=(2, 256), dtype=np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class Hasher:
    """Substring hashes under one of two independent bases."""

    def __init__(self, which: int = 0):
        self.table = _WORDS[which]
        self.base = _BASES[which]
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.powers) <= n:
            for name, base in (("powers", self.base), ("inverse", pow(self.base, -1, 2**64))):
                p = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
                p[0] = 1
                setattr(self, name, np.multiply.accumulate(p))

    def prefixes(self, values: np.ndarray) -> np.ndarray:
        """Prefix sums over bytes, or over 64-bit codes of longer symbols."""
        self._reach(len(values))
        terms = self.table[values] if values.dtype == np.uint8 else values.copy()
        terms *= self.powers[: len(values)]
        out = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=out[1:])
        return out

    def between(self, prefixes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mixed hashes of the substrings [start, end)."""
        h = (prefixes[end] - prefixes[start]) * self.inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        h ^= h >> np.uint64(32)
        return h


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts end to end, and the n + 1 offsets between them; null is empty."""
    if column.null_count:
        column = column.fill_null("" if not pa.types.is_binary(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``size`` bytes, or one longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` steps, for each pair, end to end."""
    total = int(counts.sum())
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)
