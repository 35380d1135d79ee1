"""Classify text quality by a linear model on n-gram indicators.

Each n-gram that occurs in a text is a feature, scaled by the log ratio of its
rates in the two classes (naive Bayes); a support vector machine with hinge
loss is fitted to the scaled features by dual coordinate descent. The n-grams
are those of bytes and of word shapes, so they also show repeated words, odd
signs and capitals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from catalogmatch.llm.frames import with_columns
from catalogmatch.llm.samples import labelled_sample
from catalogmatch.llm.words import SPACES, find_words, mix, text_bytes, word_hashes

#: Features are n-grams hashed to so many bins.
BINS = 1 << 16
SMOOTHING, PENALTY, ROUNDS = 1.0, 0.1, 12
#: Share of the sample kept back to turn margins into probabilities.
CALIBRATION = 0.25

#: The class of a byte: other, digit, lower case, capital, beyond ASCII.
SHAPES = np.zeros(256, np.uint64)
SHAPES[48:58], SHAPES[97:123], SHAPES[65:91], SHAPES[128:] = 1, 2, 3, 4


def ngram_bins(texts: pa.LargeStringArray) -> list[np.ndarray]:
    """Marks, for each text, the bins of the n-grams that it has."""
    data, offsets = text_bytes(texts)
    data = data.astype(np.uint32)
    pairs = data.copy()
    pairs[1:] |= data[:-1] << 8
    triples = pairs.copy()
    triples[2:] |= data[:-2] << 16
    grams = [((x * np.uint32(2654435761 + 2 * k)) >> np.uint32(16)).astype(np.uint16) for k, x in enumerate((data, pairs, triples))]

    words = find_words(texts, SPACES)
    raw = text_bytes(texts)[0]
    hashes = word_hashes(words)
    repeated = np.zeros(len(hashes), np.uint64)
    repeated[1:] = hashes[1:] == hashes[:-1]
    shape = SHAPES[raw[words.starts]] + 5 * SHAPES[raw[words.ends - 1]] + 25 * repeated + 50 * np.minimum(words.ends - words.starts, 15).astype(np.uint64)
    chain = shape.copy()
    chain[1:] += 1000 * shape[:-1]
    shapes = [(mix(x + np.uint64(1)) & np.uint64(BINS - 1)).astype(np.uint16) for x in (shape, chain + np.uint64(10**7))]

    out = []
    for i in range(len(texts)):
        marks = np.zeros(BINS, bool)
        for n, gram in enumerate(grams):
            marks[gram[offsets[i] + n : offsets[i + 1]]] = True
        for n, gram in enumerate(shapes):
            marks[gram[words.bounds[i] + n : words.bounds[i + 1]]] = True
        out.append(marks)
    return out


def fit_hinge(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Weights that minimise the hinge loss, by dual coordinate descent; the last one is the constant."""
    rng = np.random.default_rng(11)
    weights, duals = np.zeros(len(scale) + 1), np.zeros(len(rows))
    squares = np.array([(scale[r] ** 2).sum() + 1 for r in rows])
    for _ in range(ROUNDS):
        for i in rng.permutation(len(rows)):
            row, factor = rows[i], scale[rows[i]]
            gradient = signs[i] * (weights[row] @ factor + weights[-1]) - 1
            dual = min(max(duals[i] - gradient / squares[i], 0.0), PENALTY)
            if dual != duals[i]:
                step = (dual - duals[i]) * signs[i]
                weights[row] += step * factor
                weights[-1] += step
                duals[i] = dual
    return weights


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Coefficients, the constant last, of a lightly penalised logistic regression, by Newton's method."""
    x = np.column_stack([features, np.ones(len(labels))])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(x.shape[1])
        beta += np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * beta), -5, 5)
    return beta


@dataclass
class QualityModel:
    weights: np.ndarray
    constant: float
    slope: float
    shift: float

    def score(self, texts: pa.LargeStringArray) -> np.ndarray:
        margins = np.array([self.weights[marks].sum() for marks in ngram_bins(texts)]) + self.constant
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))


def fit(sample: DataFrame) -> QualityModel:
    """Fit the model to a sample (id, body, label) of bounded size; a text's features take 128 KB at most."""
    rows = with_columns(
        sample, "body", "bins binary", lambda t: {"bins": pa.array([np.flatnonzero(m).astype(np.uint16).tobytes() for m in ngram_bins(t)])}, ["id", "label"]
    ).orderBy("id").toArrow()
    labels = rows["label"].to_numpy()
    if len(np.unique(labels)) < 2:
        constant = 4.0 * (labels.mean() > 0.5) - 2 if len(labels) else 0.0
        return QualityModel(np.zeros(BINS), constant, 1.0, 0.0)
    bins = [np.frombuffer(b, np.uint16) for b in rows["bins"].to_pylist()]
    held = np.random.default_rng(13).random(len(bins)) < CALIBRATION
    if len(np.unique(labels[held])) < 2 or len(np.unique(labels[~held])) < 2:
        held[:] = False
    learn = np.flatnonzero(~held)
    rates = [np.bincount(np.concatenate([bins[i] for i in learn if labels[i] == c]), minlength=BINS) + SMOOTHING for c in (0, 1)]
    ratio = np.log(rates[1] / rates[1].sum()) - np.log(rates[0] / rates[0].sum())
    fitted = fit_hinge([bins[i] for i in learn], ratio, np.where(labels[learn] > 0, 1.0, -1.0))
    weights = fitted[:-1] * ratio
    rest = np.flatnonzero(held) if held.any() else learn
    margins = np.array([weights[bins[i]].sum() for i in rest]) + fitted[-1]
    slope, shift = fit_logistic(margins[:, None], labels[rest])
    return QualityModel(weights.astype(np.float32), float(fitted[-1]), float(slope), float(shift))


def quality_scores(
    documents: DataFrame, labels: DataFrame, allowed: Column, label: str = "quality", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that a text has label 1, learned from the ``allowed`` labels.

    Only the text counts. A null or empty text gets the score of one without
    features; without labels of both kinds every text gets the same score.
    ``keep`` names the columns to return beside it, all by default; a column
    named ``score`` is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(labelled_sample(documents, labels, label, allowed, text)))
    return with_columns(documents, text, "score double", lambda t: {"score": model.value.score(t)}, keep)
