"""Phrases whose words occur together more often than their parts would suggest.

Phrases are counted one length after the other. Within a block of text, units
(words at first) get ids by falling frequency, so frequent ones have small
ids. The pairs of neighbouring units then fall into square tiles: where many
pairs meet, a tile is a dense array with an address for each pair; the pairs
of all other tiles are sorted and counted as coordinates. Frequent pairs are
ranked anew and become the units of the next length. Spark adds up the counts
of all blocks.

No phrase is more frequent than a part of it, so only neighbours that were
both frequent in the whole corpus are counted. A bit map of fixed size tells
which were; a phrase let through by chance is counted and dropped afterwards.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch import session
from catalogmatch.llm.frames import blocks, stored
from catalogmatch.llm.words import Words, find_words, mix, word_hashes

#: Bytes that end a piece of text, and those that part its words.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[list(b".,;:!?\n\x0b\x0c\r")] = True
WORD_BYTES = ~SEPARATORS
WORD_BYTES[[9, 32]] = False

#: Units along the side of a tile, and pairs from which a tile is dense.
TILE, DENSE = 512, 16_384
#: Bits of the map of frequent phrases; the map is 16 MB however many there are.
MAP_BITS = 1 << 27
KEY_FACTOR = 1_000_003
#: Text bytes of a block.
BLOCK = 2 << 20

UNKNOWN_LANGUAGE = "und"


def count_pairs(left: np.ndarray, right: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of ids below ``units``, as sorted ``left * units + right``, and their counts."""
    if not len(left):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    across = -(-units // TILE)
    tile = left // TILE * across + right // TILE
    sizes = np.bincount(tile)
    rare = sizes[tile] < DENSE
    codes, counts = np.unique((left * units + right)[rare], return_counts=True)
    found = [(codes, counts)]
    for t in np.flatnonzero(sizes >= DENSE):
        inside = tile == t
        table = np.bincount(left[inside] % TILE * TILE + right[inside] % TILE)
        cells = np.flatnonzero(table)
        found.append(((t // across * TILE + cells // TILE) * units + t % across * TILE + cells % TILE, table[cells]))
    codes, counts = (np.concatenate(parts) for parts in zip(*found, strict=True))
    order = np.argsort(codes)
    return codes[order], counts[order]


def longer_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word, from their own and that word's checksum."""
    return (keys * KEY_FACTOR + words) % (1 << 32)


def phrase_key(lang: Column, phrase: Column) -> Column:
    """The same key, worked out word by word from a phrase's text."""
    start = F.crc32(lang.cast("binary"))
    return F.aggregate(F.split(phrase, " ", -1), start, lambda key, word: (key * KEY_FACTOR + F.crc32(word.cast("binary"))) % (1 << 32))


def by_frequency(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts the most frequent first, and each one's place in it."""
    order = np.argsort(-counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return order, rank


def _spelled(words: Words, chosen: np.ndarray) -> pa.Array:
    """The text of some words."""
    starts, sizes = words.starts[chosen], words.ends[chosen] - words.starts[chosen]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
    return pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(data.tobytes())])


def block_phrases(texts: pa.LargeStringArray, languages: pa.Array, length: int, frequent: np.ndarray | None = None) -> pa.RecordBatch:
    """Language, words and count of the phrases of ``length`` words in a block of texts.

    ``frequent`` is the bit map of shorter phrases, needed from two words on.
    """
    words = find_words(texts, WORD_BYTES)
    coded = languages.dictionary_encode()
    owner = words.owner()
    language = coded.indices.to_numpy()[owner]
    _, first, unit, counts = np.unique(mix(word_hashes(words) + language.astype(np.uint64)), return_index=True, return_inverse=True, return_counts=True)
    order, rank = by_frequency(counts)
    first, counts, unit = first[order], counts[order], rank[unit]
    word = unit
    labels = phrases = _spelled(words, first)
    phrase_language = language[first]
    if length > 1:
        checksums = np.fromiter(map(zlib.crc32, labels.to_pylist()), np.int64, len(labels))
        starts = np.array([zlib.crc32(name.encode()) for name in coded.dictionary.to_pylist()], np.int64)
        keys = longer_keys(starts[phrase_language], checksums)
        # Two words are neighbours if they are in the same text with no separator between them.
        breaks = np.cumsum(SEPARATORS[words.data], dtype=np.int32)[words.starts]
        joined = (breaks[1:] == breaks[:-1]) & (owner[1:] == owner[:-1])
    at = np.arange(len(word))
    for size in range(2, length + 1):
        known = (frequent[keys % MAP_BITS >> 3] >> (keys & 7).astype(np.uint8) & 1).astype(bool)
        good = np.zeros(len(word) + 1, bool)
        good[at] = known[unit]
        # A phrase starts wherever one of the last length does, with another at the next word.
        keep = good[at] & good[at + 1]
        keep[keep] = joined[at[keep] + size - 2]
        at, unit = at[keep], unit[keep]
        units = max(len(phrases), len(labels))
        last = word[at + size - 1]
        codes, counts = count_pairs(unit, last, units)
        order, rank = by_frequency(counts)
        if size < length:
            unit = rank[np.searchsorted(codes, unit * units + last)]
        before, last = np.divmod(codes[order], units)
        counts, phrase_language, keys = counts[order], phrase_language[before], longer_keys(keys[before], checksums[last])
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(before)), labels.take(pa.array(last)), b" ")
    names = coded.dictionary.take(pa.array(phrase_language))
    return pa.RecordBatch.from_arrays([names, phrases.cast(pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "found"])


def count_phrases(documents: DataFrame, length: int, frequent=None) -> DataFrame:
    """How often each phrase of ``length`` words occurs in each language: ``lang``, ``phrase``, ``found``.

    ``documents`` has the columns ``lang`` and ``body``; ``frequent`` is a
    broadcast bit map of shorter phrases.
    """
    session.ship_package(documents.sparkSession)

    def count(batches):
        for batch, texts in blocks(batches, "body", BLOCK):
            yield block_phrases(texts, batch["lang"], length, frequent and frequent.value)

    return documents.mapInArrow(count, "lang string, phrase string, found long").groupBy("lang", "phrase").agg(F.sum("found").alias("found"))


def frequent_map(phrases: DataFrame, before: np.ndarray | None = None) -> np.ndarray:
    """The bit map of phrases, added to one from ``before``; tasks build it in 4 KB parts."""
    place = phrase_key(F.col("lang"), F.col("phrase")) % MAP_BITS
    parts = phrases.select((place / 32768).cast("long").alias("part"), (place % 32768).alias("bit")).groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    out = np.zeros(MAP_BITS // 8, np.uint8) if before is None else before.copy()
    for row in parts.toLocalIterator():
        out[row.part * 4096 : (row.part + 1) * 4096] |= np.frombuffer(row.bits, np.uint8)
    return out


def _inner_phrases(words: Column) -> Column:
    """All phrases of two words or more within a longer one, as texts."""
    size = F.size(words)
    runs = F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda start: F.array_join(F.slice(words, start, n), " ")),
    )
    return F.array_distinct(F.flatten(runs))


def phrase_score(a: str, left: str, right: str) -> Column:
    """``1000000 * a * a / (left * right)``, rounded down; the products may pass 64 bits."""
    a, left, right = (f"CAST({c} AS DECIMAL(19))" for c in (a, left, right))
    return F.expr(f"(1000000 * {a} * {a}) DIV ({left} * {right})").cast("long")


def collocations(
    documents: DataFrame, longest: int = 3, least: int = 10, share: int = 50, best: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of each language, by how firmly their parts hold together.

    Letters A-Z count as small ones. A phrase of ``a`` occurrences, at least
    ``least``, that is cut into parts of ``l`` and ``r`` occurrences scores
    ``1000000 * a * a / (l * r)``, rounded down, at its weakest cut, the first
    of equals. Phrases within a longer one that has at least ``share`` percent
    of their occurrences are left out.

    Returns ``lang``, ``rank`` (up to ``best``), ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score``. Null texts count as
    empty, a null language as ``und``; repeated rows count each time, and other
    columns are not read.
    """
    context = documents.sparkSession.sparkContext
    source = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).cast("string").alias("body"))
    words = stored(count_phrases(source, 1), "words")
    totals = words.groupBy("lang").agg(F.sum("found").alias("n"))
    counts, bits = words.where(F.col("found") >= least), None
    last = counts
    for length in range(2, longest + 1):
        bits = frequent_map(last, bits)
        last = stored(count_phrases(source, length, context.broadcast(bits)).where(F.col("found") >= least), "phrases")
        counts = counts.union(last)

    candidates = counts.withColumn("words", F.split("phrase", " ", -1)).where(F.size("words") > 1)
    cuts = candidates.select("lang", "phrase", F.col("found").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cuts = cuts.select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words") - F.col("cut")), " ").alias("right"),
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("found").alias(name)), ["lang", side])
    weakest = cuts.withColumn("score", phrase_score("a", "l", "r")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    inner = candidates.where(F.size("words") > 2).select("lang", F.explode(_inner_phrases(F.col("words"))).alias("phrase"), "found")
    within = inner.groupBy("lang", "phrase").agg(F.max("found").alias("longer"))
    free = weakest.join(within, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )
