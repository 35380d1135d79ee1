"""Phrase mining against counting every phrase one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from catalogmatch.llm import collocations
from catalogmatch.llm.jobs import find_collocations


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain(rows: list[tuple], longest: int = 3, least: int = 10, best: int = 2000) -> list[tuple]:
    found: dict = {}
    for lang, text in rows:
        counts = found.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for size in range(1, longest + 1):
                counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in found.items():
        total = sum(c for p, c in counts.items() if len(p) == 1)
        candidates = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        scored = []
        for phrase, a in candidates.items():
            longer = [q for q in candidates if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))]
            if any(100 * candidates[q] >= 50 * a for q in longer):
                continue
            score, _, left, right = min(
                (1_000_000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k, counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))
            )
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def test_dense_and_sparse_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 4)
    monkeypatch.setattr(collocations, "DENSE", 20)
    rng = np.random.default_rng(1)
    left, right = (rng.geometric(0.2, 3000) - 1 for _ in range(2))
    units = int(max(left.max(), right.max())) + 1
    codes, counts = collocations.count_pairs(left, right, units)
    assert dict(zip(codes.tolist(), counts.tolist(), strict=True)) == Counter((left * units + right).tolist())
    assert len(collocations.count_pairs(left[:0], right[:0], 0)[0]) == 0


def test_equals_counting_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 4000)
    rng = random.Random(5)
    words = ["New", "york", "état", "the", "of", "THE", "a b", "x", "–"]
    rows = [(rng.choice(["en", "fr", None]), "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", " ", ", ", ".", "\n"]) for _ in range(rng.randrange(30)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("de", "word " * 5000), ("it", "..!"), ("en", "\x1cq w")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, `phrase.x` int")
    for longest in (2, 3, 4):
        got = sorted(tuple(r) for r in collocations.collocations(frame, longest=longest).collect())
        assert got == plain(rows, longest)
    assert collocations.collocations(frame.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rng = random.Random(7)
    rows = [(a := rng.randrange(10**14, 10**15), a + rng.randrange(10**13), a + rng.randrange(10**15)) for _ in range(200)]
    got = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", collocations.phrase_score("a", "l", "r")).collect()
    assert all(score == 1_000_000 * a * a // (left * right) for a, left, right, score in got)


def test_documents(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in find_collocations(spark, odd).collect()) == plain(rows)
