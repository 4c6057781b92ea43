"""Elias-Fano coding of non-decreasing integers with select.

n values below u take about n * (2 + log2(u / n)) bits: the low bits of every value are
stored as they are, the high bits in unary in a bitmap, in which value i is the i-th set bit.
A directory of the set bits before every block of the bitmap lets `select` reach value i
without decoding the values before it.
"""

from __future__ import annotations

import numpy as np

BLOCK_BYTES = 64


def _pack_low(values: np.ndarray, bits: int) -> bytes:
    if not bits or not len(values):
        return b""
    planes = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(planes.astype(np.uint8).ravel(), bitorder="little").tobytes()


def encode(values: np.ndarray) -> dict:
    """Codes non-decreasing integers >= 0 as a dict of `n`, `low_bits`, `low`, `high`, `directory`."""
    v = np.asarray(values, dtype=np.uint64)
    n = len(v)
    if not n:
        return {"n": 0, "low_bits": 0, "low": b"", "high": b"", "directory": b""}
    low_bits = max(0, (int(v[-1]) // n).bit_length() - 1)
    places = (v >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    bitmap = np.zeros(-(-(int(places[-1]) + 1) // (8 * BLOCK_BYTES)) * 8 * BLOCK_BYTES, dtype=np.uint8)
    bitmap[places] = 1
    before = np.concatenate([[0], np.cumsum(bitmap.reshape(-1, 8 * BLOCK_BYTES).sum(axis=1, dtype=np.int64))[:-1]])
    return {
        "n": n,
        "low_bits": low_bits,
        "low": _pack_low(v & np.uint64((1 << low_bits) - 1), low_bits),
        "high": np.packbits(bitmap, bitorder="little").tobytes(),
        "directory": before.astype("<u4").tobytes(),
    }


class EliasFano:
    """Reads values out of what `encode` made."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, directory: bytes):
        self.n, self.low_bits = n, low_bits
        self.low = np.frombuffer(low, dtype=np.uint8)
        self.high = np.frombuffer(high, dtype=np.uint8).reshape(-1, BLOCK_BYTES)
        self.directory = np.frombuffer(directory, dtype="<u4").astype(np.int64)

    def select(self, which: np.ndarray) -> np.ndarray:
        """The values at the given positions (0-based)."""
        i = np.asarray(which, dtype=np.int64)
        if not len(i):
            return np.zeros(0, dtype=np.int64)
        block = np.searchsorted(self.directory, i, side="right") - 1
        used, row = np.unique(block, return_inverse=True)
        bits = np.unpackbits(self.high[used], axis=1, bitorder="little")
        # Places of the set bits of the used blocks, in order; the wanted one lies this far in its block.
        first = np.concatenate([[0], np.cumsum(bits.sum(axis=1, dtype=np.int64))[:-1]])
        place = np.nonzero(bits)[1][first[row] + i - self.directory[block]]
        high = block * 8 * BLOCK_BYTES + place - i
        if not self.low_bits:
            return high
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        planes = (self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1
        return (high << self.low_bits) | (planes.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)

    def all(self) -> np.ndarray:
        return self.select(np.arange(self.n))
