"""Find and remove benchmark text in training documents.

Every run of ten consecutive words of a benchmark item is a window. The
windows' hashes go to every task as one sorted table; documents are scanned
word by word against it, and each hit is confirmed by its words.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmatch.llm.frames import with_columns
from catalogmatch.llm.words import ALPHANUMERIC, Words, find_words, sequence_hashes, within_text, word_hashes

WINDOW_WORDS = 10
#: Benchmark text that is scanned for at once; a larger benchmark takes several passes over the documents.
PASS_BYTES = 64 << 20


def _phrase(words: Words, first: int, length: int) -> bytes:
    return b" ".join(words.text(i) for i in range(first, first + length))


class WindowIndex:
    """The windows of benchmark items, by number of words."""

    def __init__(self, items: list[tuple[object, str]], length: int = WINDOW_WORDS):
        words = find_words(pa.array([text for _, text in items], pa.large_string()), ALPHANUMERIC)
        found: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for (item, _), first, last in zip(items, words.bounds[:-1], words.bounds[1:], strict=True):
            size = min(length, int(last - first))
            for start in range(first, last - size + 1) if size else ():
                found[size][_phrase(words, start, size)].add(str(item))
        self.phrases = {size: dict(phrases) for size, phrases in found.items()}
        self.hashes = {}
        for size, phrases in self.phrases.items():
            cut = find_words(pa.array([p.decode() for p in phrases], pa.large_string()), ALPHANUMERIC)
            self.hashes[size] = np.unique(sequence_hashes(word_hashes(cut), size)[cut.bounds[:-1]])
        # One bit for each value of a window's lowest 20 bits tells most other windows apart at once.
        self.maybe = {size: np.zeros(1 << 20, bool) for size in self.hashes}
        for size, hashes in self.hashes.items():
            self.maybe[size][hashes & np.uint64(0xFFFFF)] = True

    def scan(self, texts: pa.LargeStringArray) -> dict:
        words = find_words(texts, ALPHANUMERIC)
        hashes = word_hashes(words)
        covered = np.zeros(len(hashes) + 1, np.int64)
        owner, items = words.owner(), defaultdict(set)
        for size, known in self.hashes.items():
            windows = sequence_hashes(hashes, size)
            hits = np.flatnonzero(self.maybe[size][windows & np.uint64(0xFFFFF)] & within_text(words.bounds, size))
            hits = hits[np.isin(windows[hits], known)]
            for start in hits:
                if found := self.phrases[size].get(_phrase(words, start, size)):
                    covered[start] += 1
                    covered[start + size] -= 1
                    items[owner[start]] |= found
        covered = np.cumsum(covered[:-1]) > 0
        ranges = []
        for i, (first, last) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            turns = np.flatnonzero(np.diff(covered[first:last], prepend=False, append=False)) if i in items else []
            ranges.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)])
        return {
            "n_words": np.diff(words.bounds),
            "ranges": pa.array(ranges, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
            "items": pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
        }


def contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None,
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside a benchmark window), ``ranges`` (those words) and ``items`` (ids found).

    Words are ASCII letters and digits and everything beyond ASCII, in lower
    case. An item of fewer than ten words is one window; one without words, or
    a null one, matches nothing. A null or empty document has no words. ``keep``
    names the columns to return beside the new ones, all by default; a column
    named like a new one is replaced.

    A benchmark of over ``PASS_BYTES`` is scanned for in several passes, so no
    task ever holds more than that of it.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col(item_text).isNotNull()).select(item_id, item_text)
    passes = 1 + (items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0) // PASS_BYTES
    kept = [c for c in (documents.columns if keep is None else keep) if c.lower() not in ("n_words", "n_hit", "ranges", "items")]
    found = documents.select(*kept, F.col(text).alias("__body"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(passes)) == k).collect()
        index = spark.sparkContext.broadcast(WindowIndex([tuple(r) for r in part]))
        done = [c for c in found.columns if c.startswith("__found")]
        found = with_columns(
            found, "__body", "n_words long, ranges array<struct<start:long,end:long>>, items array<string>",
            lambda t, index=index: index.value.scan(t), [*kept, *done, *(["__body"] if k + 1 < passes else [])],
        )
        if k + 1 < passes:
            found = found.withColumn(f"__found{k}", F.struct("ranges", "items")).drop("n_words", "ranges", "items")
    done = [F.col(c) for c in found.columns if c.startswith("__found")]
    ranges = F.array_sort(F.flatten(F.array("ranges", *[c["ranges"] for c in done])))
    # Ranges in order of their start: each adds what lies beyond the words counted so far.
    counted = F.aggregate(
        ranges, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda acc, r: F.struct(
            F.greatest(acc["end"], r["end"]).alias("end"),
            (acc["n"] + F.greatest(F.lit(0).cast("long"), r["end"] - F.greatest(acc["end"], r["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )
    names = F.array_sort(F.array_distinct(F.flatten(F.array("items", *[c["items"] for c in done]))))
    return found.select(*kept, "n_words", counted.alias("n_hit"), ranges.alias("ranges"), names.alias("items"))
