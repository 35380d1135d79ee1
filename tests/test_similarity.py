"""The LCS kernel and the token-set score against textbook versions."""

from __future__ import annotations

import math
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from catalogmatch.functions.similarity import lcs_arrow, lcs_length, token_set_scores
from scoring import lcs_dp, token_set_ratio

ALPHABET = "abcAB é ß2"


@given(st.text(alphabet=ALPHABET, max_size=30), st.text(alphabet=ALPHABET, max_size=90))
@settings(max_examples=300, deadline=None)
def test_lcs_length_matches_dynamic_programming(a, b):
    assert lcs_length(a, b) == lcs_dp(a, b)


def test_lcs_arrow_matches_dynamic_programming_on_mixed_batches():
    rng = random.Random(7)
    left, right = [], []
    for _ in range(2000):
        n, m = rng.randint(0, 80), rng.randint(0, 80)
        alphabet = "ab" if rng.random() < 0.5 else "abcdefgh é"
        left.append("".join(rng.choice(alphabet) for _ in range(n)))
        right.append("".join(rng.choice(alphabet) for _ in range(m)))
    left[3] = None
    got = lcs_arrow(pa.array(left, pa.string()), pa.array(right, pa.string())).to_pylist()
    want = [lcs_dp(a or "", b or "") for a, b in zip(left, right)]
    assert got == want


def _token_set(s: str) -> str:
    return " ".join(sorted(set(s.split())))


@given(st.lists(st.sampled_from(["Plonark", "Plonrak", "II", "Max", "Duo", "a", "b", "ß", "Ünd"]), max_size=5),
       st.lists(st.sampled_from(["Plonark", "II", "Maxx", "Duo", "a", "c", "ß", "Und"]), max_size=5))
@settings(max_examples=300, deadline=None)
def test_token_set_scores_match_the_definition(a, b):
    s1, s2 = " ".join(a), " ".join(b)
    want = token_set_ratio(s1, s2)
    got = token_set_scores([_token_set(s1)], [_token_set(s2)], 0.0)[0]
    assert abs(got - want) < 1e-9


def test_known_scores():
    assert token_set_ratio("Plonrak II", "Plonark II") == 90.0
    assert token_set_scores(["II Plonrak"], ["II Plonark"], 72.0)[0] == 90.0
    # One shared word with nothing left on one side scores 100.
    assert token_set_scores(["Quimdel"], ["Duo Quimdel"], 72.0)[0] == 100.0
    # Below the threshold the score is left out.
    assert math.isnan(token_set_scores(["zzzz"], ["Quimdel"], 72.0)[0])
