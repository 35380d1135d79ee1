"""Pairs of similar names found without comparing all with all, against comparing all with all."""

from __future__ import annotations

import random

import numpy as np
import pytest

from catalogmatch.functions import similarity
from catalogmatch.functions.similarity import block_scores, lcs_length, token_set_scores, unshared_scores
from catalogmatch.operators import fuzzy


def made_up_names(count: int, longest: int, seed: int, letters: str = "abcdeé  ZX5") -> list[str]:
    """Names in families that differ by a few letters; made up for the test."""
    rng = random.Random(seed)
    out = set()
    while len(out) < count:
        base = [rng.choice(letters) for _ in range(rng.randrange(1, longest))]
        for _ in range(6):
            name = list(base)
            for _ in range(rng.randrange(1 + len(base) // 8)):
                at = rng.randrange(len(name) + 1)
                name[at : at + rng.randrange(2)] = rng.choice(["", "q", "a"])
            out.add(" ".join(sorted(set("".join(name).split()))))
    return sorted(out)


def plain_scores(left: list[str], right: list[str]) -> dict[tuple[int, int], float]:
    return {
        (i, j): 100 - 100 * (len(a) + len(b) - 2 * lcs_length(a, b)) / (len(a) + len(b))
        for i, a in enumerate(left) for j, b in enumerate(right) if a and b and not set(a.split()) & set(b.split())
    }


@pytest.mark.parametrize("threshold", [0.0, 60.0, 72.0])
def test_blocks_score_all_pairs_that_reach_the_threshold(threshold):
    names = [*made_up_names(150, 30, 1), *made_up_names(20, 160, 2), "a" * 64, "ab" * 40]
    left, right = names[::2], names[1::2]
    want = {pair: score for pair, score in plain_scores(left, right).items() if score >= threshold and score > 0}
    i, j, scores = unshared_scores(left, right, threshold)
    assert dict(zip(zip(i.tolist(), j.tolist(), strict=True), scores.tolist(), strict=True)) == want

    order = np.arange(len(right))[::-1].copy()
    i, j, scores = unshared_scores(left, right, threshold, 3, order)
    for k in range(len(left)):
        best = sorted(((-score, order[b], b) for (a, b), score in want.items() if a == k))[:3]
        assert [(-score, b) for score, _, b in best] == list(zip(scores[i == k].tolist(), j[i == k].tolist(), strict=True))


@pytest.mark.parametrize("threshold", [0.0, 50.0, 72.0])
def test_blocks_score_pairs_with_and_without_common_words(threshold):
    names = [*made_up_names(250, 30, 1), *made_up_names(40, 160, 2), "a", "", "a b"]
    left, right = names[::2], names[1::2]
    plain = token_set_scores([a for a in left for _ in right], right * len(left), threshold).reshape(len(left), -1)
    want = {(i, j): plain[i, j] for i, j in np.argwhere(plain > 0).tolist()}
    i, j, scores = block_scores(left, right, threshold)
    assert len(i) == len(want) and dict(zip(zip(i.tolist(), j.tolist(), strict=True), scores.tolist(), strict=True)) == want

    order = np.arange(len(right))[::-1].copy()
    for top_k in (1, 3):
        i, j, scores = block_scores(left, right, threshold, top_k, order)
        for k in range(len(left)):
            best = sorted((-score, order[b], b) for (a, b), score in want.items() if a == k)[:top_k]
            assert [(-score, b) for score, _, b in best] == list(zip(scores[i == k].tolist(), j[i == k].tolist(), strict=True))


def test_letters_rule_out_most_pairs_before_they_are_compared(monkeypatch):
    """Names with a fixed phrase and names of unlike letters, made up for the test; more than one part of a block."""
    phrase = "applied before rain with care"
    names = [n for n in made_up_names(1300, 14, 7, "abcdefghijklmnop") if n]
    left, right = names[::2] + [f"{phrase} {n}" for n in names[:40]], names[1::2] + [f"{phrase} {n}" for n in names[40:80]]
    left, right = ([" ".join(sorted(set(n.split()))) for n in side] for side in (left, right))
    compared = []
    lcs_of_pairs = similarity._lcs_of_pairs
    monkeypatch.setattr(similarity, "_lcs_of_pairs", lambda a, b, i, j: compared.append(len(i)) or lcs_of_pairs(a, b, i, j))
    plain = token_set_scores([a for a in left for _ in right], right * len(left), 72.0).reshape(len(left), -1)
    i, j, scores = block_scores(left, right, 72.0)
    assert dict(zip(zip(i.tolist(), j.tolist(), strict=True), scores.tolist(), strict=True)) == {(i, j): plain[i, j] for i, j in np.argwhere(plain > 0).tolist()}
    assert sum(compared) < 0.05 * len(left) * len(right)


def test_likely_pairs_rule_out_most_others_before_they_are_listed(monkeypatch):
    """Without a threshold the best texts of each name are found from a small part of all pairs; repeated and empty texts count too."""
    names = made_up_names(1600, 16, 11, "abcdefghijklmnopqrstuv")
    left, right = [*names[::2], "", names[0]], [*names[1::2], "", names[1]]
    listed = []
    may_share = similarity.TextBlock.may_share

    def counted(*args):
        found = may_share(*args)
        listed.append(len(found[0]))
        return found

    monkeypatch.setattr(similarity.TextBlock, "may_share", counted)
    order = np.arange(len(right))[::-1].copy()
    i, j, scores = unshared_scores(left, right, 0.0, 3, order)
    assert sum(listed) < 0.25 * len(left) * len(right)
    want = plain_scores(left, right)
    for k in {*range(0, len(left), 40), len(left) - 2, len(left) - 1}:
        best = sorted((-want[k, b], order[b], b) for b in range(len(right)) if want.get((k, b)))[:3]
        assert [(-score, b) for score, _, b in best] == list(zip(scores[i == k].tolist(), j[i == k].tolist(), strict=True))


def test_segments_find_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(fuzzy, "PLACED_LENGTH", 20)
    names = [n for n in [*made_up_names(250, 24, 3, "abcdeéZX5"), *made_up_names(80, 90, 4, "abcdeé")] if n]
    left, right = names[::2] + [""], names[1::2] + names[:40:2]
    sides = [
        fuzzy.prepare_side(spark.createDataFrame([(str(k), n) for k, n in enumerate(side)], "id string, name string"), "id", "name", p).checkpoint()
        for side, p in ((left, "l"), (right, "r"))
    ]
    scores = plain_scores(left, right)
    for threshold in (85.0, 90.0, 96.0, 100.0):
        found = fuzzy._segment_pairs(*sides, threshold).collect()
        want = {pair for pair, score in scores.items() if score >= threshold}
        assert len(found) == len(want) and {(int(r.l_key), int(r.r_key)) for r in found} == want
    assert sum(score >= 85 for score in scores.values()) > 50
