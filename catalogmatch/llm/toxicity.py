"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Documents carry labels, words do not. Words that occur in toxic documents
almost only are labelled toxic there, and the field is trained on whole texts
labelled so: each word is toxic or not, with weights for the word and its
beginnings and for neighbouring states. The forward-backward algorithm gives
each word's probability; a document's score follows from their sum.

All texts of a block are worked on as one row of words. At a text's first word
the state before it is ignored, so a text is one chain, however long, and no
text influences another.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogmatch.llm.frames import blocks, with_columns
from catalogmatch.llm.near_duplicates import shingle_sets
from catalogmatch.llm.quality import fit_logistic
from catalogmatch.llm.samples import labelled_sample
from catalogmatch.llm.words import ALPHANUMERIC, Words, find_words, text_bytes, word_hashes

#: Features of a word are itself and its first so many bytes, hashed to ``BINS`` bins.
PREFIXES = (4, 5, 6, 7, 8, 10)
BINS = 1 << 18
#: Words that are stepped through one by one; all such stretches of a chain advance together.
STRETCH = 64
#: Words that training works on at once; a longer text is a part of its own.
PART_WORDS = 1 << 16
#: A feature marks toxic words if it is in at least so many toxic documents, and if so large a share of its documents is toxic.
LEAST_DOCUMENTS, LEAST_SHARE = 3, 0.75
STEPS, RATE, PENALTY = 40, 0.5, 1e-4
#: Words of at least this probability are reported as toxic spans.
SPAN_PROBABILITY = 0.5


def word_features(texts: pa.LargeStringArray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words of all texts, each word's hash, and the bins of its features."""
    words = find_words(texts, ALPHANUMERIC)
    hashes = word_hashes(words, PREFIXES)
    return words, hashes[0], np.stack([(h & np.uint64(BINS - 1)).astype(np.int32) for h in hashes], axis=1)


def text_starts(bounds: np.ndarray) -> np.ndarray:
    """Marks the first word of each text that has any."""
    starts = np.zeros(bounds[-1], bool)
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    return starts


def fractions(p: np.ndarray, q: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """All x[t] = (p[t] x[t-1] + q[t]) / (u[t] x[t-1] + v[t]), from 1 before the first.

    Two such steps in a row are one of the same form. So the steps of each
    stretch are joined first, the values between stretches follow from those,
    and then all stretches are filled in at once.
    """
    count = len(p)
    if count <= STRETCH:
        x, out = 1.0, np.empty(count)
        for t, (a, b, c, d) in enumerate(zip(p.tolist(), q.tolist(), u.tolist(), v.tolist(), strict=True)):
            out[t] = x = (a * x + b) / (c * x + d)
        return out
    rows = -(-count // STRETCH)

    def cut(values: np.ndarray, rest: int) -> np.ndarray:
        filled = np.full(rows * STRETCH, float(rest))
        filled[:count] = values
        return np.ascontiguousarray(filled.reshape(rows, STRETCH).T)

    p, q, u, v = cut(p, 1), cut(q, 0), cut(u, 0), cut(v, 1)
    a, b, c, d = p[0], q[0], u[0], v[0]
    for t in range(1, STRETCH):
        a, b, c, d = p[t] * a + q[t] * c, p[t] * b + q[t] * d, u[t] * a + v[t] * c, u[t] * b + v[t] * d
        size = a + b + c + d
        a, b, c, d = a / size, b / size, c / size, d / size
    x = np.concatenate([[1.0], fractions(a, b, c, d)[:-1]])
    out = np.empty_like(p)
    for t in range(STRETCH):
        out[t] = x = (p[t] * x + q[t]) / (u[t] * x + v[t])
    return out.T.ravel()[:count]


def passes(odds: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward and the backward pass over texts whose first words ``starts`` marks.

    ``odds`` are a word's own odds of being toxic, ``moves[i, j]`` the weight
    of state j after state i. Each pass holds, for every word, the weight of
    the toxic state divided by that of the other one.
    """
    if not len(odds):
        return odds, odds
    (stay, enter), (leave, keep) = (np.where(starts, 1.0, m) for m in moves[0]), (np.where(starts, 1.0, m) for m in moves[1])
    forward = fractions(odds * keep, odds * enter, leave, stay)
    # Seen from the last word, whose value is 1.
    steps = (odds * keep, leave, odds * enter, stay)
    backward = fractions(*[np.concatenate([[1.0], step[:0:-1]]) for step in steps])[::-1]
    return forward, backward


def marginals(odds: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The probability of the toxic state at each word."""
    forward, backward = passes(odds, starts, moves)
    return forward * backward / (1 + forward * backward)


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of each bin
    constant: float
    moves: np.ndarray
    document: np.ndarray = None  # of the features that ``summary`` gives, the constant last

    def tag(self, texts: pa.LargeStringArray) -> tuple[Words, np.ndarray]:
        """The words of all texts and the probability of each to be toxic."""
        words, _, bins = word_features(texts)
        odds = np.exp(np.clip(self.weights[bins].sum(axis=1) + self.constant, -30, 30))
        return words, marginals(odds, text_starts(words.bounds), self.moves)


def summary(words: Words, chances: np.ndarray) -> np.ndarray:
    """What of its words' probabilities a document is scored by: their sum, also against its length, and the highest.

    Cubes are summed, so that a thousand words of a small probability, as
    unknown words have it, don't add up to a toxic one.
    """
    total = np.concatenate([[0.0], np.cumsum(chances**3)])
    expected = np.maximum(0, total[words.bounds[1:]] - total[words.bounds[:-1]])
    sizes = np.diff(words.bounds)
    highest = np.zeros(len(sizes))
    full = np.flatnonzero(sizes)
    if len(full):
        highest[full] = np.maximum.reduceat(chances, words.bounds[:-1][full])
    return np.column_stack([np.log1p(expected), np.log1p(100 * expected / np.maximum(sizes, 20)), highest])


def first_of_copies(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Marks the texts that are no copies: most of their shingles are in no earlier text of the same label."""
    sizes, new = np.array([len(s) for s in sets], np.int64), np.zeros(len(sets), np.int64)
    for label in (0, 1):
        own = np.flatnonzero((labels == label) & (sizes > 0))
        if len(own):
            first = np.unique(np.concatenate([sets[i] for i in own]), return_index=True)[1]
            new[own] = np.bincount(np.searchsorted(np.cumsum(sizes[own]), first, side="right"), minlength=len(own))
    return 2 * new > sizes


@dataclass
class TrainingTexts:
    """The words of all sampled texts, in order, as numbers of distinct words."""

    features: np.ndarray  # bins of each distinct word
    words: np.ndarray
    bounds: np.ndarray  # words bounds[i]:bounds[i + 1] are those of text i
    labels: np.ndarray
    single: np.ndarray  # texts that are no copies of others

    @classmethod
    def read(cls, texts: pa.Table) -> TrainingTexts:
        hashes, known, features, sizes, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros((0, 1 + len(PREFIXES)), np.int32)], [0], []
        for _, part in blocks(texts.to_batches(), "body"):
            words, own, bins = word_features(part)
            distinct, first = np.unique(own, return_index=True)
            hashes.append(own)
            known.append(distinct)
            features.append(bins[first])
            sizes.extend(np.diff(words.bounds))
            sets += shingle_sets(part)
        distinct, first = np.unique(np.concatenate(known), return_index=True)
        labels = texts["label"].to_numpy()
        numbers = np.concatenate([np.searchsorted(distinct, own).astype(np.int32) for own in hashes])
        return cls(np.concatenate(features)[first], numbers, np.cumsum(sizes), labels, first_of_copies(sets, labels))

    def toxic_words(self) -> np.ndarray:
        """Marks the words that are labelled toxic: those in toxic texts with a feature that is found in such texts almost only."""
        toxic, every = np.zeros(BINS, np.int64), np.zeros(BINS, np.int64)
        for i in np.flatnonzero(self.single):
            own = np.unique(self.features[self.words[self.bounds[i] : self.bounds[i + 1]]])
            every[own] += 1
            toxic[own] += self.labels[i]
        marking = (toxic >= LEAST_DOCUMENTS) & (toxic >= LEAST_SHARE * every)
        return marking[self.features].any(axis=1)[self.words] & np.repeat(self.labels == 1, np.diff(self.bounds))


def fit_field(texts: TrainingTexts) -> ToxicityModel:
    """Maximise the likelihood of the labelled words by gradient steps, each weight with a rate of its own."""
    weights, constant, log_moves = np.zeros(BINS), -3.0, np.zeros((2, 2))
    past, past_constant, past_moves = np.full(BINS, 1e-8), 1e-8, np.full((2, 2), 1e-8)
    toxic, starts, features = texts.toxic_words(), text_starts(texts.bounds), texts.features
    count, both = max(1, int(toxic.sum())), ~starts[1:]
    before, after = toxic[:-1], toxic[1:]
    counted = np.array([[(a & b & both).sum() for b in (~after, after)] for a in (~before, before)])
    total = texts.bounds[-1]
    parts = np.unique([*texts.bounds[np.searchsorted(texts.bounds, np.arange(0, total, PART_WORDS))], total])
    chance = np.empty(total, np.float32)
    for _ in range(STEPS if total else 0):
        of_word = np.exp(np.clip(weights[features].sum(axis=1) + constant, -30, 30))
        moves, expected = np.exp(log_moves), np.zeros((2, 2))
        for first, last in zip(parts[:-1], parts[1:], strict=True):
            odds = of_word[texts.words[first:last]]
            forward, backward = passes(odds, starts[first:last], moves)
            chance[first:last] = forward * backward / (1 + forward * backward)
            # How often each move is expected: what leads to it, its own weight, and what follows.
            behind, ahead = forward[:-1], odds[1:] * backward[1:]
            share = ~starts[first + 1 : last] / (moves[0, 0] + moves[0, 1] * ahead + moves[1, 0] * behind + moves[1, 1] * behind * ahead)
            expected += moves * [[share.sum(), share @ ahead], [share @ behind, share @ (behind * ahead)]]
        error = np.bincount(texts.words, toxic - chance, len(features)) / count
        gradient = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), BINS) - PENALTY * weights
        past += gradient**2
        weights += RATE * gradient / np.sqrt(past)
        past_constant += error.sum() ** 2
        constant += RATE * error.sum() / past_constant**0.5
        step = (counted - expected) / count - PENALTY * log_moves
        past_moves += step**2
        log_moves += 0.1 * RATE * step / np.sqrt(past_moves)
    return ToxicityModel(weights.astype(np.float32), constant, np.exp(log_moves))


def fit(sample: DataFrame) -> ToxicityModel:
    """Fit the field and the document score to a sample (id, body, label) of bounded size, on the driver."""
    rows = sample.orderBy("id").toArrow()
    model = fit_field(TrainingTexts.read(rows))
    features = [summary(*model.tag(texts)) for _, texts in blocks(rows.to_batches(), "body")]
    model.document = fit_logistic(np.concatenate([np.zeros((0, 3)), *features]), rows["label"].to_numpy())
    return model


def _spans(words: Words, chances: np.ndarray, texts: pa.LargeStringArray) -> pa.Array:
    """Runs of toxic words, as code points from the start of each text."""
    offsets = text_bytes(texts)[1]
    out: list[list] = [[] for _ in range(len(texts))]
    toxic, owner = np.flatnonzero(chances >= SPAN_PROBABILITY), words.owner()
    last = -2
    for k in toxic.tolist():
        i = owner[k]
        begin = offsets[i]
        # A code point is a byte that doesn't continue one.
        place = lambda end, begin=begin: int(np.count_nonzero((words.data[begin:end] & 0xC0) != 0x80))
        if k == last + 1 and out[i]:
            out[i][-1]["end"] = place(words.ends[k])
        else:
            out[i].append({"start": place(words.starts[k]), "end": place(words.ends[k])})
        last = k
    return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))


def toxicity(
    documents: DataFrame, labels: DataFrame, allowed: Column, label: str = "toxic", text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``toxic_spans``, its toxic words.

    The field learns from the ``allowed`` labels, and only the text counts. A
    null or empty text has no toxic words. ``keep`` names the columns to return
    beside the new ones, all by default; a column named like one is replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(labelled_sample(documents, labels, label, allowed, text)))

    def score(texts: pa.LargeStringArray) -> dict:
        words, chances = model.value.tag(texts)
        x = summary(words, chances) @ model.value.document[:-1] + model.value.document[-1]
        return {"score": 1 / (1 + np.exp(-np.clip(x, -500, 500))), "toxic_spans": _spans(words, chances, texts)}

    return with_columns(documents, text, "score double, toxic_spans array<struct<start:int,end:int>>", score, keep)
