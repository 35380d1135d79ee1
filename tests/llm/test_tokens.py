"""Encoding against the reference library of the vocabulary's format, and the way back."""

from __future__ import annotations

import os
import random

import pytest

from catalogmatch.llm.tokens import TokenAutomaton, Tokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer as Library

    return Library.from_file(PATH)


@pytest.fixture(scope="module")
def automaton():
    with open(PATH, encoding="utf-8") as file:
        return TokenAutomaton(file.read())


def test_equals_the_library_on_invented_texts(library, automaton):
    rng = random.Random(1)
    signs = "aaaabbcdeeehilnoprsttuww  \t\n\r\x0b\x1c\x85\u00a0\u2003'’.,!=-_0019ßéÉñ中文的😀\u0301\u200d\ufeff٣²Ⅷ"
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["", " ", "a" * 3000, "ab" * 2000, "<|endoftext|>x<|endoftext|>", "it's we'll THEY'RE", " \n\n  x  ", "=" * 700, "<|endoftext|"]
    want = library.encode_batch(texts, add_special_tokens=False)
    for text, expected in zip(texts, want, strict=True):
        ids = memoryview(automaton.encode(text)).cast("i").tolist()
        assert ids == expected.ids, text
        assert automaton.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_documents(spark, odd, library):
    tokenizer = Tokenizer(spark, PATH)
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumnRenamed("lang", "tokens")
    found = tokenizer.encode(docs, decoded="Source")
    assert sorted(c.lower() for c in found.columns) == sorted(docs.columns)
    rows = found.select("text", "tokens", "Source", tokenizer.decode(found.tokens).alias("again")).collect()
    assert all(r.again == r.Source for r in rows)
    want = library.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    assert all(r.tokens == w.ids and r.again == (r.text or "") for r, w in zip(rows, want, strict=True))
    assert tokenizer.encode(docs.limit(0)).count() == 0
