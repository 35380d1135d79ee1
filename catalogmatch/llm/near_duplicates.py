"""Near-duplicate documents by MinHash.

A document is the set of its five-word shingles. Documents with equal sets
form a class, and one member stands for it from then on. Each class gets a
signature of universal-hash minima, cut into bands; classes that agree on a
whole band share a bucket. Within a bucket, signatures select the pairs worth
checking, and the full sets confirm them. Connected components of the
confirmed links come from alternating large-star and small-star steps.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmatch.llm.frames import stored, with_columns
from catalogmatch.llm.words import SPACES, find_words, sequence_hashes, word_hashes

SHINGLE_WORDS = 5
#: A pair of similarity 0.8 shares no band once in 100,000 times; one of 0.85, once in 10 million.
BANDS, BAND_ROWS = 30, 5
#: A pair is checked unless its signatures agree so much less than the threshold, in standard deviations.
SLACK = 4.5
#: Members of a bucket that one task compares with as many others.
BUCKET_BLOCK = 512

_rng = np.random.default_rng(5)
FACTORS = _rng.integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _rng.integers(0, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64)


def shingle_sets(texts: pa.LargeStringArray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text of fewer than five words is one shingle; one without words has none.
    """
    words = find_words(texts, SPACES)
    hashes = word_hashes(words)
    shingles = sequence_hashes(hashes, SHINGLE_WORDS)
    out = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            out.append(np.unique(shingles[first : last - SHINGLE_WORDS + 1]))
        else:
            out.append(sequence_hashes(hashes[first:last], last - first) if last > first else hashes[:0])
    return out


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash over a set, as its upper 32 bits."""
    low = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 2048):
        low = np.minimum(low, (FACTORS[:, None] * shingles[k : k + 2048] + SHIFTS[:, None]).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32)


def _describe(texts: pa.LargeStringArray, full: bool) -> dict:
    sets = shingle_sets(texts)
    out = {
        "n_shingles": [len(s) for s in sets],
        "set_key": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
        "signature": pa.array([signature(s).tobytes() if len(s) else b"" for s in sets]),
    }
    if full:
        out["shingles"] = pa.array([s.tobytes() for s in sets], pa.binary())
    return out


def linked_pairs(bucket: pa.Table, percent: int) -> list[tuple[bytes, bytes]]:
    """Links that connect what is similar among a bucket's members.

    Members carry a side, 0 or 1; with both sides present only pairs across
    them are compared. A pair that confirmed links already connect is skipped,
    so a group of n near copies gives at most n - 1 links.
    """
    keys = bucket["set_key"].to_pylist()
    sides = bucket["side"].to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in bucket["shingles"].to_pylist()]
    marks = np.stack([np.frombuffer(s, np.uint32) for s in bucket["signature"].to_pylist()])
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / marks.shape[1]) ** 0.5
    found = []
    for i in range(len(keys) - 1):
        alike = (marks[i + 1 :] == marks[i]).mean(axis=1)
        near = np.flatnonzero(alike >= least)
        found += [(-alike[j], i, i + 1 + int(j)) for j in near]
    across = sides.min() != sides.max()
    parent = list(range(len(keys)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    links = []
    for _, i, j in sorted(found):
        a, b = sets[i], sets[j]
        if across and sides[i] == sides[j] or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)) or root(i) == root(j):
            continue
        common = len(np.intersect1d(a, b, assume_unique=True))
        if 100 * common >= percent * (len(a) + len(b) - common):
            parent[root(i)] = root(j)
            links.append((keys[i], keys[j]))
    return links


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected to, as (node, root).

    Each round links every node's larger neighbours to its smallest one
    (large star), then its smaller neighbours (small star), until nothing
    changes. Every round is written to the shared folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = stored(large, "links")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.union(lowest).distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state


def near_duplicates(documents: DataFrame, percent: int = 80, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns, for each input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included), ``text_key`` (a hash
    of the text) and ``kept`` (whether the row's id is that one). A null or
    empty text has no shingles and links with nothing, nor does a row without
    an id, whose ``component_id`` is null and which is kept. Rows that repeat
    an id each get their own text's group.
    Other input columns are not read.
    """
    found = with_columns(
        documents.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("text_key"), F.col(text).alias("body")), "body",
        "n_shingles long, set_key binary, signature binary", lambda t: _describe(t, False), ["id", "text_key"],
    )
    found = stored(found, "signatures")
    classes = found.where("n_shingles > 0 and id is not null").groupBy("set_key").agg(
        F.min("id").alias("first_id"), F.min("signature").alias("signature")
    )
    classes = stored(classes, "classes")

    width = 4 * BAND_ROWS
    bands = [F.xxhash64(F.lit(k), F.substring("signature", k * width + 1, width)) for k in range(BANDS)]
    entries = classes.select("set_key", "first_id", F.explode(F.array(*bands)).alias("bucket"))
    # Buckets with the same members are worked on once.
    shared = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_key")).alias("members"))
        .where("size > 1").groupBy("size", "members").agg(F.min("bucket").alias("bucket"))
    )
    members = stored(entries.join(shared.select("bucket", "size"), "bucket"), "buckets")

    wanted = stored(members.select(F.col("first_id").alias("id")).distinct(), "wanted")
    sets = with_columns(
        documents.select(F.col(id_column).alias("id"), F.col(text).alias("body")).join(wanted, "id", "left_semi"), "body",
        "n_shingles long, set_key binary, signature binary, shingles binary", lambda t: _describe(t, True), [],
    ).dropDuplicates(["set_key"])

    # A large bucket is cut into blocks, and each pair of blocks is a group of its own.
    count = F.ceil(F.col("size") / BUCKET_BLOCK)
    own = F.pmod(F.xxhash64("set_key"), count)
    groups = (
        members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
        .select("bucket", "set_key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
        .withColumn("side", (F.col("own") != F.col("low")).cast("int")).drop("own")
        .join(sets.select("set_key", "signature", "shingles"), "set_key")
    )

    def link(bucket: pa.Table) -> pa.Table:
        links = linked_pairs(bucket, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})

    links = groups.groupBy("bucket", "low", "high").applyInArrow(link, "a binary, b binary")
    roots = connected_components(links)
    roots = roots.union(roots.select("root", "root").distinct())
    grouped = roots.join(classes.select(F.col("set_key").alias("node"), "first_id"), "node")
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("lowest"))
    joined = stored(grouped.join(lowest, "root").select(F.col("node").alias("set_key"), "lowest"), "components")
    labels = classes.select("set_key", "first_id").join(joined, "set_key", "left").select(
        "set_key", F.coalesce("lowest", "first_id").alias("lowest")
    )
    return found.join(labels, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles",
        F.when(F.col("id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("lowest")).otherwise(F.col("id"))).alias("component_id"),
        "text_key",
    ).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def without_near_duplicates(documents: DataFrame, percent: int = 80, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, with all its columns.

    Of rows that repeat both id and text, one stays. Rows without an id all stay.
    """
    kept = near_duplicates(documents, percent, text, id_column).where("kept").select(F.col(id_column).alias("__id"), F.col("text_key").alias("__key"))
    rows = documents.withColumn("__id", F.col(id_column)).withColumn("__key", F.xxhash64(text))
    chosen = rows.join(kept.where("__id is not null").distinct(), ["__id", "__key"], "left_semi").dropDuplicates(["__id", "__key"])
    return chosen.unionByName(rows.where("__id is null")).select(*documents.columns)
