"""Near duplicates against a comparison of all pairs of sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from catalogmatch.llm.near_duplicates import connected_components, near_duplicates


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(rows: list[tuple], percent: int) -> dict:
    """Smallest id reachable from each id, by comparing every two documents."""
    sets = {i: shingles(text) for i, text in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


def edited(rng: random.Random, words: list[str], edits: int) -> str:
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies around the threshold, chains, short and odd texts."""
    rng = random.Random(3)
    texts = [None, "", " \t", "One two", "one TWO", "one two three four five", "a b c d e f", "É a b c d", "é a b c d", "one two"]
    for size, copies in ((60, 12), (150, 120), (400, 10)):
        base = [f"b{size}x{rng.randrange(300)}" for _ in range(size)]
        texts += [edited(rng, base, rng.randrange(6)) for _ in range(copies)] + [" ".join(base)] * 5
        chain = base
        for _ in range(6):
            chain = edited(rng, chain, 2).split()
            texts.append(" ".join(chain).upper())
    texts.append(" ".join(f"long{k}" for k in range(200_000)))
    ids = rng.sample(range(1000), len(texts))
    return [*zip(ids, texts, strict=True), (None, "one two"), (None, None)]


@pytest.mark.parametrize("percent", [80, 85])
def test_equals_comparison_of_all_pairs(spark, rows, percent):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component_id string, size int")
    found = near_duplicates(docs, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == components(rows, percent)
    assert len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in found if r.doc_id is None] == [(None, True)] * 2


def test_equals_comparison_of_all_pairs_on_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    found = near_duplicates(docs, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(rows, 85)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(f"{k:03}", f"{k + 1:03}") for k in range(40)] + [("900", f"{k}") for k in range(901, 960)] + [("500", "500")]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert found == {f"{k:03}": "000" for k in range(1, 41)} | {f"{k}": "900" for k in range(901, 960)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
