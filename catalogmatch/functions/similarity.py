"""Token-set similarity between product names.

The score splits both names on whitespace into token sets, compares the
shared tokens ``I`` and the two differences ``X`` and ``Y`` (each sorted by
code point and joined by single spaces), and takes the best of three
normalised indel ratios.  Pairs are scored in Arrow batches; the longest
common subsequence of ``X`` and ``Y`` uses the bit-parallel method of Allison and Dix (1986) as refined
by Crochemore et al. (2001) and Hyyrö (2004), vectorised with numpy.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_WORD_BITS = 64
_CHUNK = 2048
#: Texts that are compared with a whole block at a time.
_ROWS = 512
#: Counts kept for the letters of a text; all of ASCII's printable ones have their own.
_LETTERS = 96
#: Texts that are ruled out by their letters at a time; so few that the counts stay in the processor's cache.
_TRIED = 32
#: From this score on, the letters in common rule out most pairs by themselves.
_SELECTIVE_SCORE = 50.0


def lcs_length(a: str, b: str) -> int:
    """LCS length of two strings, bit-parallel over Python integers."""
    if len(a) > len(b):
        a, b = b, a
    if not a:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        m = masks.get(ch)
        if m:
            u = v & m
            v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def _ascii_matrix(data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Rows of UTF-8 bytes padded to ``width`` (pure ASCII rows only)."""
    cols = np.arange(width, dtype=np.int64)
    idx = offsets[:, None] + cols[None, :]
    valid = cols[None, :] < lengths[:, None]
    if data.size == 0:
        return np.zeros((len(offsets), width), dtype=np.uint8)
    out = data[np.minimum(idx, data.size - 1)]
    return np.where(valid, out, 0).astype(np.uint8)


def _lcs_ascii_chunk(data_s, off_s, len_s, data_l, off_l, len_l) -> np.ndarray:
    """Bit-parallel LCS for ASCII pairs whose shorter side has at most 64 characters.

    A per-pair table of position masks for each byte value is scattered once
    from the shorter string; each character of the longer string then costs one
    gather and four word operations, vectorised across the whole chunk.
    """
    m = len(len_s)
    width = int(len_s.max())
    depth = int(len_l.max())
    rows = np.arange(m)
    short = _ascii_matrix(data_s, off_s, len_s, width)
    table = np.zeros((m, 128), dtype=np.uint64)
    for k in range(width):
        live = k < len_s
        table[rows[live], short[live, k]] |= np.uint64(1) << np.uint64(k)
    table[:, 0] = 0
    full = np.where(
        len_s >= _WORD_BITS,
        np.uint64(0xFFFFFFFFFFFFFFFF),
        np.left_shift(np.uint64(1), len_s.astype(np.uint64)) - np.uint64(1),
    ).astype(np.uint64)
    v = full.copy()
    longer = _ascii_matrix(data_l, off_l, len_l, depth)
    for j in range(depth):
        u = v & table[rows, longer[:, j]]
        v = ((v + u) | (v - u)) & full
    return len_s - np.bitwise_count(v).astype(np.int64)


def _string_buffers(arr: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    arr = arr.cast(pa.large_string())
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    starts = offsets[:-1]
    lengths = offsets[1:] - starts
    valid = np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    return data, starts, np.where(valid, lengths, 0)


def lcs_arrow(left: pa.Array, right: pa.Array) -> pa.Array:
    """LCS lengths of aligned string pairs as an Arrow array; nulls count as empty."""
    n = len(left)
    out = np.zeros(n, dtype=np.int64)
    if n == 0:
        return pa.array(out.astype(np.int32), pa.int32())
    da, oa, ba = _string_buffers(left)
    db, ob, bb = _string_buffers(right)
    ca = np.asarray(pc.fill_null(pc.utf8_length(left), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cb = np.asarray(pc.fill_null(pc.utf8_length(right), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    ascii_rows = (ca == ba) & (cb == bb)
    swap = ba > bb
    len_s = np.where(swap, bb, ba)
    len_l = np.where(swap, ba, bb)
    fast = ascii_rows & (len_s > 0) & (len_s <= _WORD_BITS)
    slow = np.nonzero(~ascii_rows & (np.minimum(ca, cb) > 0) | ascii_rows & (len_s > _WORD_BITS))[0]
    idx = np.nonzero(fast)[0]
    if idx.size:
        idx = idx[np.argsort(len_l[idx], kind="stable")]
        for start in range(0, idx.size, _CHUNK):
            part = idx[start : start + _CHUNK]
            sw = swap[part]
            off_s = np.where(sw, ob[part], oa[part])
            off_l = np.where(sw, oa[part], ob[part])
            # Bytes of each side come from their own buffers; split by side.
            res = np.empty(part.size, dtype=np.int64)
            for flag in (False, True):
                sel = sw == flag
                if not sel.any():
                    continue
                ds, dl = (db, da) if flag else (da, db)
                res[sel] = _lcs_ascii_chunk(ds, off_s[sel], len_s[part][sel], dl, off_l[sel], len_l[part][sel])
            out[part] = res
    if slow.size:
        lv = left.take(pa.array(slow)).to_pylist()
        rv = right.take(pa.array(slow)).to_pylist()
        for k, x, y in zip(slow, lv, rv):
            out[k] = lcs_length(x or "", y or "")
    return pa.array(out.astype(np.int32), pa.int32())


def _code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), dtype="<u4")


class TextBlock:
    """Space-joined token sets as arrays, for scoring one block against another.

    ``alphabet`` holds the code points of both blocks in order, and ``order`` the
    places of all characters' repeats from frequent to rare.
    """

    #: Repeats of a character that the counts tell apart; further ones are only added up.
    REPEATS = 3

    def __init__(self, texts: list[str], alphabet: np.ndarray, order: np.ndarray):
        self.texts = texts
        self.lengths = np.array([len(t) for t in texts], dtype=np.int64)
        size, depth = len(alphabet), int(self.lengths.max(initial=1))
        self.chars = np.full((len(texts), depth), size, dtype=np.int32)
        filled = np.arange(depth) < self.lengths[:, None]
        self.chars[filled] = np.searchsorted(alphabet, _code_points(texts))
        owner = np.repeat(np.arange(len(texts)), self.lengths)
        counts = np.bincount(owner * size + self.chars[filled], minlength=len(texts) * size).reshape(len(texts), size)
        # One bit for each repeat of a character; the most frequent ones of all texts come first.
        bits = np.packbits(np.hstack([counts > t for t in range(self.REPEATS)])[:, order], axis=1)
        self.letters = np.ascontiguousarray(np.pad(bits, ((0, 0), (0, 8 - bits.shape[1] % 8)))).view(np.uint64)
        self.beyond = np.maximum(counts - self.REPEATS, 0).sum(axis=1)
        self.rest = self.lengths - np.bitwise_count(self.letters[:, 0])
        self.masks = np.zeros((len(texts), size + 1), dtype=np.uint64)
        for k in range(min(depth, _WORD_BITS)):
            rows = np.flatnonzero((self.lengths > k) & (self.lengths <= _WORD_BITS))
            self.masks[rows, self.chars[rows, k]] |= np.uint64(1 << k)

    def most_common(self, other: TextBlock, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """At least as many characters as the texts ``i`` have in common with the texts ``j`` of ``other``."""
        return np.bitwise_count(self.letters[i] & other.letters[j]).sum(axis=1, dtype=np.int64) + np.minimum(self.beyond[i], other.beyond[j])

    def likeliest(self, other: TextBlock, rows: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of each of ``rows`` and the ``count`` texts of ``other`` that share most frequent characters for their length."""
        theirs, lengths, count = other.letters[:, 0].copy(), other.lengths.astype(np.float32), min(count, len(other.texts))
        found = [np.zeros((0, count), dtype=np.int64)]
        for start in range(0, len(rows), _TRIED):
            some = rows[start : start + _TRIED]
            both = np.add.outer(self.lengths[some].astype(np.float32), lengths)
            share = np.bitwise_count(self.letters[some, :1] & theirs) / np.maximum(both, 1)
            found.append(np.argpartition(-share, count - 1, axis=1)[:, :count])
        return np.repeat(rows, count), np.concatenate(found).ravel()

    def may_share(self, other: TextBlock, rows: slice, share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ``rows`` and texts of ``other`` that may have a ``share`` of their characters in common."""
        found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        theirs, lengths, rest = other.letters[:, 0].copy(), other.lengths.astype(np.float32), other.rest.astype(np.float32)
        for start in range(rows.start, rows.stop, _TRIED):
            some = slice(start, min(start + _TRIED, rows.stop))
            part = share[some.start - rows.start : some.stop - rows.start]
            room = np.minimum.outer(self.rest[some].astype(np.float32), rest)
            room += np.bitwise_count(self.letters[some, :1] & theirs)
            room -= np.multiply.outer(part.astype(np.float32), lengths)
            i, j = np.divmod(np.flatnonzero(room >= (part * self.lengths[some] - 1e-2).astype(np.float32)[:, None]), max(len(theirs), 1))
            found.append((i + start, j))
        i, j = (np.concatenate(side) for side in zip(*found, strict=True))
        common = self.most_common(other, i, j)
        good = (common > 0) & (common >= share[i - rows.start] * (self.lengths[i] + other.lengths[j]) - 1e-3)
        return i[good], j[good]


def _by_frequency(texts: list[str], alphabet: np.ndarray) -> np.ndarray:
    """Places of the repeats of all characters, those that most texts have first."""
    size = len(alphabet)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    counts = np.bincount(owner * size + np.searchsorted(alphabet, _code_points(texts)), minlength=len(texts) * size).reshape(len(texts), size)
    return np.argsort(-np.concatenate([(counts > t).sum(axis=0) for t in range(TextBlock.REPEATS)]), kind="stable")


def _lcs_of_pairs(left: TextBlock, right: TextBlock, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """LCS lengths of the texts ``i`` of one block and ``j`` of the other, many at a time."""
    out = np.zeros(len(i), dtype=np.int64)
    short = left.lengths[i] <= _WORD_BITS
    turned = ~short & (right.lengths[j] <= _WORD_BITS)
    for k in np.flatnonzero(~short & ~turned):
        out[k] = lcs_length(left.texts[i[k]], right.texts[j[k]])
    for chosen, a, b, x, y in ((short, left, right, i, j), (turned, right, left, j, i)):
        pairs = np.flatnonzero(chosen)
        pairs = pairs[np.argsort(b.lengths[y[pairs]], kind="stable")]
        for start in range(0, pairs.size, 8 * _CHUNK):
            part = pairs[start : start + 8 * _CHUNK]
            mine, theirs = x[part], y[part]
            size = a.lengths[mine].astype(np.uint64)
            full = np.where(size == _WORD_BITS, ~np.uint64(0), np.left_shift(np.uint64(1), size % np.uint64(_WORD_BITS)) - np.uint64(1))
            flat, base, v = a.masks.ravel(), mine * a.masks.shape[1], full.copy()
            for column in b.chars[theirs, : int(b.lengths[theirs].max(initial=0))].T:
                u = v & flat[base + column]
                v = ((v + u) | (v - u)) & full
            out[part] = a.lengths[mine] - np.bitwise_count(v)
    return out


def _holders(texts: list[str]) -> dict[str, list[int]]:
    """The places of the texts that hold each token."""
    found: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        for token in text.split(" "):
            found.setdefault(token, []).append(i)
    return found


def _best_of(i: np.ndarray, j: np.ndarray, scores: np.ndarray, top_k: int, order: np.ndarray | None) -> np.ndarray:
    """Places of the ``top_k`` best pairs of each left text, ties by ``order``."""
    best = np.lexsort((j if order is None else order[j], -scores, i))
    return best[np.arange(len(i)) - np.searchsorted(i[best], i[best]) < top_k]


def _raise_floor(floor: np.ndarray, i: np.ndarray, scores: np.ndarray, top_k: int) -> None:
    """Raise each left text's ``floor`` to its ``top_k``-th best score, if it has so many."""
    best = np.lexsort((-scores, i))
    last = best[np.arange(len(i)) - np.searchsorted(i[best], i[best]) == top_k - 1]
    floor[i[last]] = np.maximum(floor[i[last]], scores[last])


def unshared_scores(
    left: list[str], right: list[str], threshold: float, top_k: int | None = None, order: np.ndarray | None = None,
    floor: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of token sets without a common token that score ``threshold`` or more, and above 0.

    Returns places in ``left``, places in ``right`` and scores. The score is
    ``200 * LCS / (la + lb)``, so the characters two texts have in common bound
    it; those are counted in a few machine words for many pairs, and only pairs that
    may reach the threshold are compared. With ``top_k`` each left text keeps
    its best pairs, ties by ``order``. Where the threshold is low, a few likely
    pairs of each text are compared first, as their scores rule out most others
    before these are listed. ``floor`` holds a score for each left text below
    which its pairs are not needed.
    """
    alphabet = np.unique(_code_points([*left, *right]))
    order_of_letters = _by_frequency(right, alphabet)
    a, b = TextBlock(left, alphabet, order_of_letters), TextBlock(right, alphabet, order_of_letters)
    words = [[set(text.split(" ")) for text in side] for side in (left, right)]
    floor = np.full(len(left), float(threshold)) if floor is None else np.maximum(floor, threshold)
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]

    def scored(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        both = a.lengths[i] + b.lengths[j]
        return 100.0 - 100.0 * (both - 2 * _lcs_of_pairs(a, b, i, j)).astype(np.float64) / np.maximum(both, 1)

    def apart(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return np.array([words[0][x].isdisjoint(words[1][y]) for x, y in zip(i.tolist(), j.tolist(), strict=True)], dtype=bool)

    for start in range(0, len(left), _ROWS):
        rows = slice(start, min(start + _ROWS, len(left)))
        if top_k is not None and right:
            i, j = a.likeliest(b, start + np.flatnonzero(floor[rows] < _SELECTIVE_SCORE), 16 * top_k)
            good = apart(i, j)
            _raise_floor(floor, i[good], scored(i[good], j[good]), top_k)
        # The slack covers rounding in the bound; scores are compared exactly below.
        i, j = a.may_share(b, rows, (floor[rows] - 1e-3) / 200.0)
        scores = scored(i, j)
        good = np.flatnonzero((scores >= floor[i]) & (scores > 0))
        good = good[apart(i[good], j[good])]
        i, j, scores = i[good], j[good], scores[good]
        if top_k is not None:
            best = _best_of(i, j, scores, top_k, order)
            i, j, scores = i[best], j[best], scores[best]
        found.append((i, j, scores))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def shared_scores(
    left: list[str], right: list[str], threshold: float, top_k: int | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of token sets with a common token that score ``threshold`` or more.

    The lengths of the common tokens give two of the three ratios. The third
    needs the LCS of what is left, which is found only where the letters in
    common allow a better score; with ``top_k``, one that may be among the
    best of its left text.
    """
    mine, theirs = _holders(left), _holders(right)
    tokens = [[dict.fromkeys(text.split(" ")) for text in side] for side in (left, right)]
    (a, la), (b, lb) = _letter_counts(left), _letter_counts(right)
    floor = np.full(len(left), float(threshold))
    found = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
    # Words that always come together, as in a fixed phrase, count as one.
    sizes: dict[tuple[tuple[int, ...], tuple[int, ...]], int] = {}
    for t in mine.keys() & theirs.keys() - {""}:
        holders = tuple(mine[t]), tuple(theirs[t])
        sizes[holders] = sizes.get(holders, 0) + len(t) + 1
    both_sides: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
    for (i, j), size in sizes.items():
        for part, places in groupby(i, key=lambda place: place // _ROWS):
            both_sides.setdefault(part, []).append((size, np.array(list(places)) - part * _ROWS, np.array(j)))
    for start in range(0, len(left), _ROWS):
        common = np.zeros((min(_ROWS, len(left) - start), len(right)), dtype=np.int32)
        for size, i, j in both_sides.get(start // _ROWS, []):
            common[i[:, None], j] += size
        held = np.flatnonzero(common != 0)
        i, j = np.divmod(held, max(len(right), 1))
        inner = common.ravel()[held].astype(np.int64) - 1
        i = i + start
        short, both = np.minimum(la[i], lb[j]), la[i] + lb[j]
        scores = 100.0 - 100.0 * (short - inner) / (inner + short)
        if top_k is not None:
            _raise_floor(floor, i, scores, top_k)
        better = np.flatnonzero((scores < 100.0) & (200.0 * short >= (np.maximum(floor[i], scores) - 1e-6) * both))
        for at in range(0, better.size, 8 * _CHUNK):
            part = better[at : at + 8 * _CHUNK]
            letters = np.minimum(a[i[part]], b[j[part]]).sum(axis=1, dtype=np.int64)
            part = part[200.0 * letters >= (np.maximum(floor[i[part]], scores[part]) - 1e-6) * both[part]]
            if not part.size:
                continue
            rest = []
            for x, y in zip(i[part].tolist(), j[part].tolist(), strict=True):
                x, y = tokens[0][x], tokens[1][y]
                rest.append((" ".join([t for t in x if t not in y]), " ".join([t for t in y if t not in x])))
            xs, ys = zip(*rest, strict=True)
            lcs = lcs_arrow(pa.array(xs, pa.string()), pa.array(ys, pa.string())).to_numpy().astype(np.int64)
            apart = both[part] - 2 * (inner[part] + 1) - 2 * lcs
            scores[part] = np.maximum(scores[part], 100.0 - 100.0 * apart / both[part])
        good = scores >= floor[i]
        found.append((i[good], j[good], scores[good]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def block_scores(
    left: list[str], right: list[str], threshold: float, top_k: int | None = None, order: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of token sets that score ``threshold`` or more, and above 0; with ``top_k`` the best of each left text."""
    shared = shared_scores(left, right, threshold, top_k)
    floor = np.full(len(left), float(threshold))
    if top_k is not None:
        _raise_floor(floor, shared[0], shared[2], top_k)
    unshared = unshared_scores(left, right, threshold, top_k, order, floor)
    i, j, scores = (np.concatenate(part) for part in zip(shared, unshared, strict=True))
    if top_k is not None:
        best = _best_of(i, j, scores, top_k, order)
        i, j, scores = i[best], j[best], scores[best]
    return i, j, scores


def token_set_scores(left: list[str | None], right: list[str | None], threshold: float) -> np.ndarray:
    """Token-set scores of aligned pairs of space-joined token sets; NaN below ``threshold``.

    Set arithmetic and the length-only ratios run per pair; the LCS of the two
    differences runs vectorised, and only for pairs whose upper bound (LCS at
    its largest) can still reach ``threshold``.
    """
    n = len(left)
    scores = np.full(n, np.nan)
    todo, xs, ys, parts = [], [], [], []
    for k in range(n):
        a = left[k].split(" ") if left[k] else []
        b = right[k].split(" ") if right[k] else []
        if not a or not b:
            if threshold <= 0:
                scores[k] = 0.0
            continue
        sb = set(b)
        inter = [t for t in a if t in sb]
        sa = set(a)
        x = [t for t in a if t not in sb]
        y = [t for t in b if t not in sa]
        if inter and (not x or not y):
            scores[k] = 100.0
            continue
        li = len(" ".join(inter))
        sx, sy = " ".join(x), " ".join(y)
        lx, ly = len(sx), len(sy)
        g = 1 if li else 0
        ta, tb = li + g + lx, li + g + ly
        side = 0.0
        if li:
            side = max(100.0 - 100.0 * (g + lx) / (li + ta), 100.0 - 100.0 * (g + ly) / (li + tb))
        bound = 100.0 - 100.0 * (lx + ly - 2 * min(lx, ly)) / (ta + tb)
        if max(side, bound) < threshold:
            continue
        todo.append(k)
        xs.append(sx)
        ys.append(sy)
        parts.append((lx, ly, ta, tb, side))
    if todo:
        lcs = lcs_arrow(pa.array(xs, pa.string()), pa.array(ys, pa.string())).to_numpy()
        for j, k in enumerate(todo):
            lx, ly, ta, tb, side = parts[j]
            full = 100.0 - 100.0 * (lx + ly - 2 * int(lcs[j])) / (ta + tb)
            best = max(full, side)
            if best >= threshold:
                scores[k] = best
    return scores


def _letter_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """How often each letter occurs in each text, with rare letters sharing a count, and the texts' lengths."""
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    letters = _code_points(texts) % _LETTERS
    owner = np.repeat(np.arange(len(texts)), lengths)
    return np.bincount(owner * _LETTERS + letters, minlength=len(texts) * _LETTERS).reshape(-1, _LETTERS).astype(np.uint16), lengths


def may_reach(left: pa.Array, right: pa.Array, threshold: float) -> np.ndarray:
    """Which aligned pairs have enough letters in common to score ``threshold``.

    Each of the three ratios is at most ``200 * c / (c + m)`` for ``c`` common
    letters and a shorter text of ``m``.
    """
    sides = [side.fill_null("").dictionary_encode() for side in (left, right)]
    (a, la), (b, lb) = (_letter_counts(side.dictionary.to_pylist()) for side in sides)
    i, j = (side.indices.to_numpy() for side in sides)
    common = np.minimum(a[i], b[j]).sum(axis=1, dtype=np.int64)
    return 200.0 * common >= (threshold - 1e-6) * (common + np.minimum(la[i], lb[j]))


def token_set_score_udf(threshold: float):
    """An Arrow-batched column function scoring two space-joined token-set columns; null below ``threshold``."""

    @F.arrow_udf(DoubleType())
    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        values = np.full(len(left), np.nan)
        chosen = may_reach(left, right, threshold)
        values[chosen] = token_set_scores(*(side.filter(pa.array(chosen)).to_pylist() for side in (left, right)), threshold)
        return pa.array(values, pa.float64(), mask=np.isnan(values))

    # Marked non-deterministic only so that a filter on the score is not
    # pushed below it, which would evaluate it twice per pair.
    return score.asNondeterministic()
