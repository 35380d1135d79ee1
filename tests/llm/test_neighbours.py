"""Nearest vectors against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogmatch.llm import neighbours
from catalogmatch.llm.neighbours import nearest


def expected(rows: dict[int, np.ndarray], queries: list[int], count: int) -> list[tuple]:
    ids = np.array(sorted(rows))
    matrix = np.stack([rows[i] for i in ids]).astype(float)
    out = []
    for q in queries:
        scores = np.einsum("j,ij->i", rows[q].astype(float), matrix)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:count]
        out += [(q, rank, int(ids[k]), pytest.approx(scores[k], abs=1e-12)) for rank, k in enumerate(order, 1)]
    return out


def found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_exact_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 500)
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 30)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 20)
    rng = np.random.default_rng(2)
    rows = {i: (rng.normal(size=8) * rng.choice([0.1, 1, 3])).astype(np.float32) for i in range(1500)}
    rows |= {i: rows[3] for i in range(1500, 1900)}  # one vector many times
    odd = [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] + [1.0] * 7), (5060, [None] + [1.0] * 7), (None, [1.0] * 8), (5080, [float("inf")] * 8)]
    table = [(i, v.tolist(), "x") for i, v in rows.items()] + [(i, v, "x") for i, v in odd] + [(20, rows[20].tolist(), "x")]
    df = spark.createDataFrame(table, "vec_id long, embedding array<float>, score string")
    assert found(nearest(df, F.col("vec_id") % 20 == 0)) == expected(rows, [i for i in sorted(rows) if i % 20 == 0], 20)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert found(nearest(df, F.col("vec_id") == 0)) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert found(nearest(df.limit(0), F.lit(True))) == []


def test_recall_with_relaxed_pruning(spark, data_dir):
    from catalogmatch.llm.jobs import NEIGHBOUR_FACTOR

    df = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    is_query = F.col("vec_id") % 20 == 0
    want = {r[:1] + r[2:3] for r in found(nearest(df, is_query))}
    got = {r[:1] + r[2:3] for r in found(nearest(df, is_query, factor=NEIGHBOUR_FACTOR))}
    assert len(got) == len(want)
    assert len(got & want) >= 0.95 * len(want)
