"""Groups of names that are spelled alike, against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from catalogmatch.functions.similarity import token_set_scores
from catalogmatch.functions.text import token_set
from catalogmatch.operators import spelling
from catalogmatch.operators.components import connected_components
from pyspark.sql import functions as F
from test_similar_texts import made_up_names


def groups(names: list[str], links: list[tuple[str, str]]) -> dict[str, str]:
    """The smallest name that each name is connected to."""
    parent = {n: n for n in names}

    def find(x: str) -> str:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in names}


def made_up_mixes(seed: int) -> list[str]:
    """Names of one to twelve words, many of them frequent; made up for the test."""
    rng = random.Random(seed)
    frequent = ["Tank", "mix", "Unknown", "Product", "4L", "a", "b", "applied", "with", "care", "before", "rain", "twice"]
    rare = [n.replace(" ", "") or "x" for n in made_up_names(150, 12, seed)]
    out = {"Tank", "ab b", "b bc", "a"}
    for _ in range(450):
        words = rng.sample(frequent, rng.choice([0, 1, 1, 1, 2, 3, 6, 11])) + rng.sample(rare, rng.choice([1, 1, 1, 2]))
        rng.shuffle(words)
        out.add(" ".join(words))
    return sorted(out)


@pytest.mark.parametrize("threshold", [90.0, 95.0])
def test_links_connect_what_all_pairs_connect(spark, threshold):
    names = sorted({*made_up_mixes(1), *made_up_names(250, 28, 2)} - {""})
    frame = spark.createDataFrame([(n,) for n in names], "raw_product_name string")
    texts = {r[0]: r[1] for r in frame.select("raw_product_name", F.array_join(token_set(F.col("raw_product_name")), " ")).collect()}
    links = []
    for a in names:
        scores = token_set_scores([texts[a]] * len(names), [texts[b] for b in names], threshold)
        links += [(a, b) for b, score in zip(names, scores, strict=True) if score >= threshold]
    want = groups(names, links)
    found = [tuple(r) for r in spelling.spelling_links(frame, threshold).collect()]
    assert groups(names, found) == want
    assert 10 < len(set(want.values())) < len(names) - 10


def test_names_with_a_frequent_word_are_not_compared_with_each_other(spark):
    """Links grow with the names, not with their pairs."""
    names = [f"XYZ Unknown Product {n}" for n in range(1000, 4000)]
    frame = spark.createDataFrame([(n,) for n in names], "raw_product_name string")
    links = spelling.spelling_links(frame, 90.0).checkpoint()
    assert links.count() < 3 * len(names)
    found = connected_components(frame.select(F.col("raw_product_name").alias("node")), links)
    assert [r.component for r in found.select("component").distinct().collect()] == [names[0]]
