"""Score documents with a language model learned from a part of them.

The model predicts each byte from up to four bytes before it, by partial
matching: a byte not seen after a context escapes to the next shorter one,
where the bytes of the longer context no longer count. Every context of the
training text counts, however rare. A plain model of single words scores
beside it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmatch import session
from catalogmatch.llm.frames import blocks, stored, with_columns
from catalogmatch.llm.words import SPACES, find_words, text_bytes, word_hashes

#: Bytes of the longest context.
ORDER = 4
#: Byte sequences that are at least this share of all bytes, four million at most, are looked up in every task; the others by a join.
SEQUENCE_SHARE = 2.5e-7
#: Words that are at least this share of all training tokens, a million at most, are looked up in every task; the others by a join.
WORD_SHARE = 1e-6
#: Distinct keys that a counting task holds before it passes them on.
MOST_KEYS = 3_000_000

#: What is counted: words, byte sequences and texts to learn from, and byte sequences of the other texts.
WORD, SEQUENCE, TEXT, OTHER = range(4)


def previous_bytes(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For each byte, those 1 to ``ORDER`` places before it in its text, 0 before the start."""
    starts = offsets[:-1]
    out = []
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), np.uint8)
        before[back:] = data[:-back]
        for k in range(back):
            before[(starts + k)[starts + k < offsets[1:]]] = 0
        out.append(before)
    return out


def _sequences(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, itself in the lowest eight bits and those before it above; and where each text begins and ends."""
    data, offsets = text_bytes(texts)
    sequence = data.astype(np.int64)
    for back, before in enumerate(previous_bytes(data, offsets), 1):
        sequence |= before.astype(np.int64) << (8 * back)
    return sequence, offsets


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1 if len(keys) else 0))
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, of byte sequences and of texts in a task's part, as (kind, key, n)."""
    held: dict[int, list] = {WORD: [], SEQUENCE: [], OTHER: []}
    texts = 0

    def emit(kind: int) -> pa.RecordBatch:
        keys, counts = _merged(held[kind])
        held[kind] = []
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys), pa.array(counts)], names=["kind", "key", "n"]
        )

    for batch, column in blocks(batches, "body"):
        learn = batch.column("learn")
        learned, others = column.filter(learn), column.filter(pc.invert(learn))
        texts += len(learned)
        found = []
        if len(learned):
            found += [(WORD, word_hashes(find_words(learned, SPACES)).view(np.int64)), (SEQUENCE, _sequences(learned)[0])]
        if len(others):
            found.append((OTHER, _sequences(others)[0]))
        for kind, keys in found:
            held[kind].append(np.unique(keys, return_counts=True))
            if len(held[kind]) >= 8:
                held[kind] = [_merged(held[kind])]
                if len(held[kind][0][0]) > MOST_KEYS:
                    yield emit(kind)
    for kind in held:
        if held[kind]:
            yield emit(kind)
    yield pa.RecordBatch.from_arrays([pa.array([TEXT], pa.int32()), pa.array([0]), pa.array([texts])], names=["kind", "key", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key stands in sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _log(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(part, 1) / np.maximum(whole, 1))


def byte_chances(keys: np.ndarray, learned: tuple[np.ndarray, np.ndarray], pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The log10 probability of the last byte of each sequence after those before it.

    ``learned`` has the training counts of all sequences whose last three bytes
    are those of one in ``keys``, whichever the last one is; ``pairs`` those of
    all sequences of two bytes. Both are sorted by key.
    """
    chance = after = None
    for length in range(ORDER + 1):
        source, counts = pairs if length < 2 else learned
        followed, n = _merged([(source & ((1 << 8 * (length + 1)) - 1), counts)])
        # Sorted by key, the bytes after a context stand together.
        contexts, first = np.unique(followed >> 8, return_index=True)
        total = np.add.reduceat(n, first) if len(first) else n
        kinds = np.diff(np.append(first, len(n)))
        own, known = _find(contexts, (keys >> 8) & ((1 << 8 * length) - 1))
        at, seen = _find(followed, keys & ((1 << 8 * (length + 1)) - 1))
        count = np.where(seen, n[at], 0) if len(n) else np.zeros(len(keys), np.int64)
        if length == 0:
            after = np.full(len(keys), -np.log10(max(1, 256 - len(n))))
            chance = after
        elif len(contexts):
            # The next shorter context without the bytes that this one has seen.
            shorter = np.searchsorted(up_contexts, contexts & ((1 << 8 * (length - 1)) - 1))
            same = up_n[np.searchsorted(up_followed, followed & ((1 << 8 * length) - 1))]
            left_kinds = up_kinds[shorter] - kinds
            left = up_total[shorter] - np.add.reduceat(same, first) + left_kinds
            escaped = np.where(left_kinds > 0, _log(left_kinds, left), 0.0)
            after = np.where(up_count > 0, _log(up_count, left[own]), escaped[own] + after)
        if len(contexts):
            whole = total + kinds
            chance = np.where(known, np.where(seen, _log(count, whole[own]), _log(kinds, whole)[own] + after), chance)
        up_contexts, up_followed, up_n, up_total, up_kinds, up_count = contexts, followed, n, total, kinds, count
    return chance


def _sequence_chances(counts: DataFrame) -> DataFrame:
    """Every byte sequence of the texts as (key, n, value): how often it occurs, and its last byte's log10 probability."""
    pairs = (
        counts.where(F.col("kind") == SEQUENCE).groupBy(F.col("key").bitwiseAND(0xFFFF).alias("key")).agg(F.sum("n").alias("n"))
        .orderBy("key").toArrow()
    )
    pairs = pairs["key"].to_numpy(), pairs["n"].to_numpy()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("kind", pa.int32()), ("key", pa.int64()), ("n", pa.int64())]))
        kind, key, n = (rows[c].to_numpy() for c in ("kind", "key", "n"))
        if len(key):
            keys, every = _merged([(key, n)])
            learned = kind == SEQUENCE
            value = byte_chances(keys, _merged([(key[learned], n[learned])]), pairs)
            for a in range(0, len(keys), 1 << 16):
                part = slice(a, a + (1 << 16))
                yield pa.RecordBatch.from_arrays([pa.array(keys[part]), pa.array(every[part]), pa.array(value[part])], names=["key", "n", "value"])

    # A task has all sequences with the same two bytes before the last one, so every longer context is whole.
    near = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    return counts.where(F.col("kind").isin(SEQUENCE, OTHER)).repartition(near).mapInArrow(compute, "key long, n long, value double")


def language_scores(documents: DataFrame, training: Column, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Score every text by models learned from the rows where ``training`` holds.

    New columns: ``n_tokens`` (words between white space, in lower case, and
    one end), ``n_known`` (tokens that occur in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed single-token counts) and
    ``score`` (log10 probability of the bytes by partial matching). A null or
    empty text has the end token only and a ``score`` of 0. ``keep`` names the
    columns to return beside them, all by default; a column named like a new
    one is replaced.
    """
    session.ship_package(documents.sparkSession)
    texts = documents.select(F.col(text).cast("string").alias("body"), F.coalesce(training, F.lit(False)).alias("learn"))
    counts = texts.mapInArrow(_count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))
    counts = stored(counts, "counts")
    sums = {r.kind: (r.total, r.distinct) for r in counts.groupBy("kind").agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).collect()}
    ends = sums.get(TEXT, (0, 0))[0]
    words, vocabulary = sums.get(WORD, (0, 0))
    tokens, vocabulary = words + ends, vocabulary + (ends > 0)

    chances = stored(_sequence_chances(counts), "chances")
    length = sum(sums.get(kind, (0, 0))[0] for kind in (SEQUENCE, OTHER))
    known = counts.where(F.col("kind") == WORD).select("kind", "key", "n", F.log10(F.col("n") + 0.5).alias("value"))
    values = known.union(chances.select(F.lit(SEQUENCE), "key", "n", "value"))

    def frequent(rows: DataFrame, least: float) -> tuple[np.ndarray, np.ndarray]:
        found = rows.where(F.col("n") >= max(1, least)).select("key", F.col("value").cast("float")).orderBy("key").toArrow()
        return found["key"].to_numpy(), found["value"].to_numpy()

    shared = documents.sparkSession.sparkContext.broadcast((frequent(known, tokens * WORD_SHARE), frequent(chances, length * SEQUENCE_SHARE)))
    least = np.log10(tokens + 0.5 * (vocabulary + 1))

    def look_up(kind: int, keys: np.ndarray, bounds: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> tuple:
        """For each text: how many keys are in the table and the sum of their values; and the text, kind, key and count of the others."""
        distinct, inverse = np.unique(keys, return_inverse=True)
        at, hit = _find(table[0], distinct)
        value = np.where(hit, table[1][at], 0.0) if len(table[0]) else np.zeros(len(distinct))
        sums = np.concatenate([[0.0], np.cumsum(value[inverse], dtype=np.float64)])
        found = hit[inverse]
        seen = np.concatenate([[0], np.cumsum(found)])
        others = np.flatnonzero(~found)
        owner = np.searchsorted(bounds, others, side="right") - 1
        pair, n = np.unique(owner * max(1, len(distinct)) + inverse[others], return_counts=True)
        owner, which = np.divmod(pair, max(1, len(distinct)))
        return seen[bounds[1:]] - seen[bounds[:-1]], sums[bounds[1:]] - sums[bounds[:-1]], (owner, np.full(len(n), kind), distinct[which], n)

    def score(texts: pa.LargeStringArray) -> dict:
        words, sequences = shared.value
        found = find_words(texts, SPACES)
        seen, word_sum, rare_words = look_up(WORD, word_hashes(found).view(np.int64), found.bounds, words)
        _, byte_sum, rare_sequences = look_up(SEQUENCE, *_sequences(texts), sequences)
        owner, *rare = (np.concatenate(x) for x in zip(rare_words, rare_sequences, strict=True))
        order = np.argsort(owner, kind="stable")
        ends = np.searchsorted(owner[order], np.arange(len(texts) + 1))
        rows = pa.StructArray.from_arrays([pa.array(x[order], t) for x, t in zip(rare, (pa.int32(), pa.int64(), pa.int64()), strict=True)], ["kind", "key", "times"])
        return {
            "n_tokens": np.diff(found.bounds) + 1, "__seen": seen, "__sum": word_sum, "__bytes": byte_sum,
            "__rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows),
        }

    new = {"n_tokens", "n_known", "train_tokens", "base_score", "score"}
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in new]
    schema = "n_tokens long, __seen long, __sum double, __bytes double, __rare array<struct<kind:int,key:long,times:long>>"
    scored = with_columns(documents, text, schema, score, kept)
    scored = stored(scored.withColumn("__row", F.monotonically_increasing_id()), "scores")
    is_word, times = F.col("kind") == WORD, F.col("times")
    rare = (
        scored.select("__row", F.inline("__rare")).join(values, ["kind", "key"], "left").groupBy("__row")
        .agg(
            F.sum(F.when(is_word, times * F.coalesce("value", F.log10(F.lit(0.5))))).alias("__rare_sum"),
            F.sum(F.when(is_word & F.col("value").isNotNull(), times)).alias("__rare_seen"),
            F.sum(F.when(~is_word, times * F.col("value"))).alias("__rare_bytes"),
        )
    )
    end = float(np.log10(ends + 0.5))
    zero = F.lit(0)
    return scored.join(rare, "__row", "left").select(
        *kept, "n_tokens", (F.col("__seen") + F.coalesce("__rare_seen", zero) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("__sum") + F.coalesce("__rare_sum", F.lit(0.0)) + end - F.col("n_tokens") * float(least)).alias("base_score"),
        (F.col("__bytes") + F.coalesce("__rare_bytes", F.lit(0.0))).alias("score"),
    )
