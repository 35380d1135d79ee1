"""Words and their hashes for many texts at once, computed on UTF-8 bytes with numpy.

A word's 64-bit hash depends only on its bytes, so it is the same in every
task and on every machine. ASCII letters are lower-cased first.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Base of the polynomial over a word's bytes; odd, so it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
SPAN = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that separate words: space and tab to carriage return.
SPACES = np.ones(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class Words(NamedTuple):
    data: np.ndarray  # lower-cased bytes of all texts, one after the other
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] are those of text i

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def owner(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text begins and ends in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.LargeStringArray, inside: np.ndarray) -> Words:
    """Cut texts into words, the longest runs of the bytes that ``inside`` marks."""
    raw, offsets = text_bytes(texts)
    data = LOWER[raw]
    within = inside[raw]
    before = np.zeros(len(data), bool)
    before[1:] = within[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after = np.zeros(len(data), bool)
    after[:-1] = within[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(within & ~before)
    return Words(data, starts, np.flatnonzero(within & ~after) + 1, np.searchsorted(starts, offsets))


@lru_cache(maxsize=4)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    inverse = pow(BASE, -1, 1 << 64)
    out = []
    for factor in (BASE, inverse):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20250301).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: Words, prefixes: tuple[int, ...] = ()) -> np.ndarray | list[np.ndarray]:
    """A 64-bit hash of each word; with ``prefixes``, also of its first so many bytes."""
    count = len(words.starts)
    out = [np.empty(count, np.uint64) for _ in range(1 + len(prefixes))]
    first = 0
    while first < count:
        # So many words that their bytes fit in SPAN, one at least.
        start = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, start + SPAN, side="right")))
        size = int(words.ends[last - 1] - start)
        power, inverse = powers(1 << max(20, (size + 1).bit_length()))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_VALUES[words.data[start : start + size]] * power[:size], out=total[1:])
        a, b = words.starts[first:last] - start, words.ends[first:last] - start
        out[0][first:last] = mix((total[b] - total[a]) * inverse[a])
        for n, values in zip(prefixes, out[1:], strict=True):
            values[first:last] = mix((total[np.minimum(a + n, b)] - total[a]) * inverse[a] + np.uint64(n))
        first = last
    return out if prefixes else out[0]


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, of all texts joined; callers drop those across texts."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(BASE) + hashes[k : k + count]
    return mix(out)


def within_text(bounds: np.ndarray, length: int) -> np.ndarray:
    """Of ``sequence_hashes``, marks those whose words are all in one text."""
    total = int(bounds[-1])
    room = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(total)
    return room[: max(0, total - length + 1)] >= length
