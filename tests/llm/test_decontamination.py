"""Benchmark passages against a search with plain lists of words."""

from __future__ import annotations

import re

import pytest

from catalogmatch.llm import decontamination
from catalogmatch.llm.decontamination import contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def expected(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words, hit, found = WORD.findall(lower(text or "")), set(), set()
    for item, passage in items:
        window = WORD.findall(lower(passage or ""))
        size = min(10, len(window))
        for k in range(len(window) - size + 1) if size else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == window[k : k + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


PASSAGE = "the quick brown fox jumps over the lazy dog and runs away from 3 bears"
ITEMS = [(1, PASSAGE), (2, "Über, DREI words"), (3, None), (4, "--"), (10, PASSAGE), (11, PASSAGE[20:]), (None, "one")]
TEXTS = [
    None, "", PASSAGE, PASSAGE.upper().replace(" ", "--"), PASSAGE[4:60], f"x {PASSAGE} über drei words {PASSAGE}", "über drei", "One one",
    "the quick brown fox jumps over the lazy dog", "über drei words " * 3000, "Über", "drei words",
]


@pytest.mark.parametrize("pass_bytes", [1 << 26, 60])
def test_equals_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    docs = spark.createDataFrame([(k, t, 7, "i") for k, t in enumerate(TEXTS)], "doc_id long, text string, n_hit int, items string").coalesce(1)
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, bench).collect()}
    assert found == {k: expected(t, [(i, p) for i, p in ITEMS]) for k, t in enumerate(TEXTS)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert contamination(docs, none).first().n_hit == 0
    assert contamination(docs.limit(0), none).count() == 0
