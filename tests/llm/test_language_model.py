"""Language scores against plain counting and a direct evaluation of partial matching."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from catalogmatch.llm import language_model
from catalogmatch.llm.language_model import ORDER, language_scores


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def base(rows: list[tuple], text: str | None) -> tuple:
    counts = Counter(t for x, learn in rows if learn for t in tokens(x))
    total = sum(counts.values())
    below = math.log10(total + 0.5 * (len(counts) + 1))
    own = tokens(text)
    return len(own), sum(counts[t] > 0 for t in own), total, pytest.approx(sum(math.log10(counts[t] + 0.5) - below for t in own))


def partial_matching(rows: list[tuple], text: str | None) -> float:
    """Byte by byte, from the longest context down, with the bytes of longer contexts excluded."""
    after = defaultdict(Counter)
    pad = b"\0" * ORDER
    for x, learn in rows:
        if learn:
            data = pad + (x or "").encode()
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    after[data[i - k : i]][data[i]] += 1
    data, total = pad + (text or "").encode(), 0.0
    for i in range(ORDER, len(data)):
        excluded: set = set()
        for k in range(ORDER, -1, -1):
            seen = {b: n for b, n in after[data[i - k : i]].items() if b not in excluded}
            if not seen:
                continue
            whole = sum(seen.values()) + len(seen)
            if data[i] in seen:
                total += math.log10(seen[data[i]] / whole)
                break
            total += math.log10(len(seen) / whole)
            excluded |= set(seen)
        else:
            total += math.log10(1 / (256 - len(excluded)))
    return total


ROWS = [
    ("The cat sat on the mat. the CAT", True), ("the dog sat", True), (None, True), ("", True), ("abracadabra " * 30, True),
    ("the cat saw a dög\n\n on the\tmat", False), (None, False), ("zzz qqq", False), ("unseen words only", False), ("é" * 9, True),
]


@pytest.mark.parametrize(("word_share", "sequence_share"), [(1e-6, 1e-6), (0.02, 0.01), (1.0, 1.0)])
def test_equals_direct_evaluation(spark, monkeypatch, word_share, sequence_share):
    monkeypatch.setattr(language_model, "WORD_SHARE", word_share)
    monkeypatch.setattr(language_model, "SEQUENCE_SHARE", sequence_share)
    df = spark.createDataFrame([(k, *r, 1) for k, r in enumerate(ROWS)], "doc_id long, text string, learn boolean, score int").repartition(3)
    for r in language_scores(df, F.col("learn")).collect():
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == base(ROWS, r.text)
        assert r.score == pytest.approx(partial_matching(ROWS, r.text), rel=1e-4)


def test_rare_contexts_count_in_a_large_text(spark):
    rows = [("the cat sat on the mat " * 3000, True), ("Žluťoučký kůň", True), ("Žluťoučký kůň", False), ("the kůň", False)]
    df = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string, learn boolean")
    for r in language_scores(df, F.col("learn")).collect():
        assert r.score == pytest.approx(partial_matching(rows, r.text), rel=1e-4)


def test_nothing_to_learn_from_and_empty_table(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    r = language_scores(df, F.lit(False)).first()
    assert (r.n_tokens, r.n_known, r.train_tokens) == (3, 0, 0) and r.base_score == pytest.approx(0)
    assert language_scores(df.limit(0), F.lit(True)).count() == 0


def test_real_text_is_likelier_than_shuffled(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("length(text) between 100 and 5000")
    both = docs.select("text", F.lit(True).alias("learn")).union(docs.limit(20).select(F.array_join(F.shuffle(F.split("text", "")), ""), F.lit(False)))
    mean = {r.learn: r.per_byte for r in language_scores(both, F.col("learn")).groupBy("learn").agg((F.sum("score") / F.sum(F.octet_length("text"))).alias("per_byte")).collect()}
    assert mean[True] > mean[False] + 0.5
