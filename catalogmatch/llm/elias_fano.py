"""Elias-Fano coding of sorted numbers: near-minimal space, with access to any of them.

Of each number the lower bits are packed one after the other. The upper part
of number ``i`` is a set bit at position ``upper + i`` of a bit string. To find
the ``i``-th set bit, the count of set bits before each block is kept, in 32
bits a block; only the block that holds it is searched.
"""

from __future__ import annotations

import struct

import numpy as np

#: Bits between two kept counts, and numbers looked up at once.
BLOCK, LOOKUPS = 1024, 4096
HEADER = struct.Struct("<QQQ")


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each number, one after the other."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little")
    return np.packbits(bits.reshape(-1), bitorder="little")


class EliasFano:
    """Non-decreasing numbers below 2**64, at most 2**32 of them."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, ranks: np.ndarray):
        self.count, self.width, self.low, self.high, self.ranks = count, width, low, high, ranks

    def __len__(self) -> int:
        return self.count

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // count).bit_length() - 1) if count else 0
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        blocks = (int(places[-1]) if count else 0) // BLOCK + 1
        marks = np.zeros(blocks * BLOCK, np.uint8)
        marks[places] = 1
        before = np.concatenate([[0], np.cumsum(marks.reshape(-1, BLOCK).sum(axis=1, dtype=np.int64))[:-1]])
        return cls(count, width, _packed(values, width), np.packbits(marks, bitorder="little"), before.astype(np.uint32))

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        indexes = np.asarray(indexes, np.int64)
        if len(indexes) and not 0 <= indexes.min() <= indexes.max() < self.count:
            raise IndexError("no such number")
        out = np.empty(len(indexes), np.uint64)
        for first in range(0, len(indexes), LOOKUPS):
            wanted = indexes[first : first + LOOKUPS]
            block = np.searchsorted(self.ranks, wanted, side="right") - 1
            bits = np.unpackbits(self.high.reshape(-1, BLOCK // 8)[block], axis=1, bitorder="little")
            nth = (wanted - self.ranks[block] + 1)[:, None]
            upper = block * BLOCK + (np.cumsum(bits, axis=1, dtype=np.int16) >= nth).argmax(axis=1) - wanted
            places = wanted[:, None] * self.width + np.arange(self.width)
            low = (self.low[places >> 3] >> (places & 7).astype(np.uint8)) & 1
            weights = np.left_shift(np.uint64(1), np.arange(self.width, dtype=np.uint64))
            out[first : first + LOOKUPS] = (upper.astype(np.uint64) << np.uint64(self.width)) + (low * weights).sum(axis=1, dtype=np.uint64)
        return out

    def to_bytes(self) -> bytes:
        head = HEADER.pack(self.count, self.width, len(self.ranks))
        return head + self.ranks.astype("<u4").tobytes() + self.high.tobytes() + self.low.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes | memoryview) -> EliasFano:
        count, width, blocks = HEADER.unpack_from(data)
        at = HEADER.size
        ranks = np.frombuffer(data, "<u4", blocks, at)
        at += 4 * blocks
        high = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at)
        return cls(count, width, np.frombuffer(data, np.uint8, offset=at + len(high)), high, ranks)
