"""Quality and toxicity: held-out accuracy, and the chain's probabilities against all labellings."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogmatch.llm import jobs, quality, samples, toxicity
from catalogmatch.llm.frames import fold


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.classify_quality, "quality", 0.96), (jobs.classify_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    folder = f"{data_dir}/sf0.1"
    rows = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right, share = rows.select(F.avg((F.col("predicted") == F.col(label)).cast("int")), F.avg(label)).first()
    assert right >= least > max(share, 1 - share)


def test_chain_probabilities_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    odds, moves = rng.uniform(0.1, 5, (3, 6)), rng.uniform(0.2, 3, (2, 2))
    want = np.zeros_like(odds)
    for row, own in enumerate(odds):
        total = 0
        for states in product((0, 1), repeat=len(own)):
            weight = np.prod(own[np.flatnonzero(states)]) * np.prod([moves[a, b] for a, b in zip(states, states[1:])])
            total += weight
            want[row] += weight * np.array(states)
        want[row] /= total
    starts = toxicity.text_starts(np.array([0, 6, 6, 12, 18]))
    assert np.allclose(toxicity.marginals(odds.ravel(), starts, moves), want.ravel())


@pytest.mark.parametrize("size", [1, 64, 65, 5000])
def test_a_long_chain_equals_one_step_after_another(size):
    rng = np.random.default_rng(5)
    odds, moves = np.exp(rng.uniform(-30, 30, size)), rng.uniform(0.01, 50, (2, 2))
    starts = rng.random(size) < 0.002
    starts[0] = True
    ahead, behind = np.zeros((size, 2)), np.ones((size, 2))
    for t in range(size):
        own = np.array([1, odds[t]])
        ahead[t] = own if starts[t] else ahead[t - 1] @ moves * own
        ahead[t] /= ahead[t].sum()
    for t in range(size - 2, -1, -1):
        if not starts[t + 1]:
            behind[t] = moves @ (behind[t + 1] * [1, odds[t + 1]])
            behind[t] /= behind[t].sum()
    both = ahead * behind
    assert np.allclose(toxicity.marginals(odds, starts, moves), both[:, 1] / both.sum(axis=1))


def test_copies_are_told_by_their_shingles_and_label():
    sets = [np.arange(10), np.arange(1, 11), np.arange(10), np.arange(100, 110), np.zeros(0), np.arange(6, 20)]
    labels = np.array([1, 1, 0, 1, 1, 1])
    assert toxicity.first_of_copies([s.astype(np.uint64) for s in sets], labels).tolist() == [True, False, True, True, False, True]


def test_words_late_in_a_text_are_learned(spark):
    """Texts made up for the test; in toxic ones a word near the start and one 180 words later are toxic."""
    rng = np.random.default_rng(7)
    plain = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(400)]
    rows = []
    for k in range(200):
        words = list(rng.choice(plain, 260))
        if k % 2:
            words[10], words[190] = "idiot", "scumbag"
        rows.append((k, " ".join(words), k % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    new = spark.createDataFrame([(1000 + k, " ".join([*rng.choice(plain, 30), "scumbag", *rng.choice(plain, 30)])) for k in range(20)], "doc_id long, text string")
    out = toxicity.toxicity(docs.select("doc_id", "text").union(new), docs.select("doc_id", "toxic"), F.lit(True)).where("doc_id >= 1000").collect()
    assert [r.text[s.start : s.end] for r in out for s in r.toxic_spans] == ["scumbag"] * 20


def test_a_sample_has_one_row_for_each_id_and_a_bounded_size(spark, monkeypatch):
    docs = spark.range(300).selectExpr("id % 3 as doc_id", "repeat('x', int(id)) as text")
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, toxic int")
    rows = sorted((r.id, len(r.body), r.label) for r in samples.labelled_sample(docs, labels, "toxic", F.lit(True)).collect())
    assert rows == [(0, 297, 1), (1, 298, 1)]
    monkeypatch.setattr(samples, "SAMPLE_BYTES", 100)
    assert samples.labelled_sample(docs, labels, "toxic", F.lit(True)).count() == 1


def test_learns_from_short_texts_only(spark):
    """Comments made up for the test, all of the same length; one word makes them toxic."""
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 9))
    rows = [(k, f"{word()} you {'idiot' if k % 2 else 'ideal'} {word()}", k % 2) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    out = toxicity.toxicity(docs, docs.select("doc_id", "toxic"), F.col("doc_id") < 150, keep=["doc_id", "toxic"]).where("doc_id >= 150").collect()
    assert len(out) == 50 and all((r.score > 0.5) == bool(r.toxic) for r in out)
    assert all(len(r.toxic_spans) == r.toxic for r in out)


def test_hinge_loss_reaches_the_dual_optimum():
    """At the optimum, points beyond the margin have no weight, and the margin is met by the others."""
    rows = [np.array([0, 2]), np.array([0]), np.array([1]), np.array([1, 2])]
    weights = quality.fit_hinge(rows, np.ones(3), np.array([1.0, 1, -1, -1]))
    assert [np.sign(weights[r].sum() + weights[-1]) for r in rows] == [1, 1, -1, -1]


@pytest.mark.parametrize("score", [quality.quality_scores, toxicity.toxicity])
def test_odd_rows(spark, odd, score):
    labels = spark.read.parquet(f"{odd}/labels.parquet")
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("lang", "score").union(
        spark.createDataFrame([(None, None, "x", "x", 1), (-1, "", None, None, 0), (-2, "word " * 300_000, "", "", 0)], "a long, b string, c string, d string, e long"))
    out = score(docs, labels, fold() != 0)
    assert out.count() == docs.count()
    assert out.where("score is null or not score between 0 and 1").count() == 0
    assert score(docs.limit(0), labels, fold() != 0).count() == 0
    assert score(docs, labels.limit(0), fold() != 0).count() == docs.count()


def test_toxic_spans(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    unknown = " ".join(f"plain{k}" for k in range(5000))
    docs = spark.createDataFrame([(1, "Ünlike the rest that idiot is on the thing"), (2, unknown)], "doc_id long, text string")
    given = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = toxicity.toxicity(docs.selectExpr("-doc_id as doc_id", "text").union(given), spark.read.parquet(f"{folder}/labels.parquet"), fold() != 0)
    toxic, clean = out.where("doc_id < 0").orderBy(F.desc("doc_id")).collect()
    assert [(s.start, s.end) for s in toxic.toxic_spans] == [(21, 26)]
    assert not clean.toxic_spans and clean.score < 0.1
