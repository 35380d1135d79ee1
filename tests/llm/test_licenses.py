"""Licence notices: phrases against plain lists of words, rules against all of them run on every text."""

from __future__ import annotations

import re

import pytest

from catalogmatch.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [
    None, "", "All rights\nreserved. CC-BY cc by-sa all rights ALL RIGHTS RESERVED", "cc", "by cc", "General Public -- License", "İ all rights reserved",
    "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: MIT", "see https://opensource.org/licenses/MIT now",
    "the MIT License", "GNU General Public License version 3", "all rights reserved " * 4000, "spdx-license-identifier: bsd-3-clause", "commit license",
]


def phrases(text: str | None) -> tuple:
    words = WORD.findall((text or "").encode().lower().decode())
    at = [(k, label) for p, label in licenses.PHRASES.items() for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
    starts = [k for k, _ in at]
    return len(words), len(at), min(starts, default=None), max(starts, default=None), sorted({label for _, label in at})


def test_phrases(spark, odd):
    docs = spark.createDataFrame([(t, "x") for t in TEXTS], "text string, score string").unionByName(
        spark.read.parquet(f"{odd}/documents.parquet").selectExpr("text", "lang as score"))
    for r in licenses.license_notices(docs).collect():
        assert 0 <= r.score <= 1
    rows = licenses.license_notices(docs.withColumnRenamed("score", "other"), keep=["text"]).collect()
    assert all((r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) == phrases(r.text) for r in rows)
    assert licenses.license_notices(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("text", "labels"), [
    ("licensed under the apache license, version 2.0.", ["licence-grant", "apache-2.0"]),
    ("apache license, version 1.1", ["apache-1.1"]),
    ("spdx-license-identifier: mit", ["mit"]),
    ("spdx-license-identifier: gpl-2.0", ["gpl-2.0"]),
    ("see https://opensource.org/licenses/mit now", ["mit"]),
    ("the commit license", []),
])
def test_labels(text, labels):
    assert [d[0] for d in licenses.detections(text)] == labels


@pytest.mark.parametrize(("text", "label", "found"), [
    ("/*\n * under the gnu General Public\n * License version 3\n */", "gpl-3.0", "gnu General Public\n * License version 3"),
    ("the  MIT\nLicense", "mit", "MIT\nLicense"),
    ("# apache\tlicense,\r\n#   version  1.1", "apache-1.1", "apache\tlicense,\r\n#   version  1.1"),
    ("/* mozilla public   *\n *   license 2.0 */", "mpl-2.0", "mozilla public   *\n *   license 2.0"),
    ("//x\n// see https://opensource.org/licenses/isc\n// now", "isc", "opensource.org/licenses/isc"),
])
def test_wrapped_notices(text, label, found):
    assert (label, found) in [(d[0], text[d[1] : d[2]]) for d in licenses.detections(text.lower())]


def test_keywords_lose_no_match():
    """Every licence's name, address and tag is found by its own rule through the keywords."""
    rules = licenses.signature_rules()
    assert len(rules) > 200
    samples = [t.lower() for t in TEXTS if t] + [f"x {a} y" for *_, a in licenses.LICENSES] + [p for _, p, _, _ in licenses.LICENSES]
    samples += [re.sub(r"\\b|\(\?:|\)\??|\[sc\]|\?", lambda m: "c" if m[0] == "[sc]" else "", x) for _, p, _, _ in licenses.LICENSES for x in p.split("|")]
    for text in samples:
        for rule in rules:
            if re.search(rule.pattern, text):
                assert any(word in text for word in rule.keywords), (rule, text)
