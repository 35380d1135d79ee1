"""Token files: the coding of boundaries, and the way from texts to files and back."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalogmatch.llm import token_files
from catalogmatch.llm.elias_fano import EliasFano
from catalogmatch.llm.jobs import write_and_read_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_numbers_come_back_from_near_minimal_space():
    rng = np.random.default_rng(3)
    for top, count in [(0, 0), (1, 5), (10, 3000), (1 << 20, 5000), (1 << 40, 9), (1 << 62, 4000)]:
        values = np.sort(rng.integers(0, top + 1, count))
        data = EliasFano.of(values).to_bytes()
        again = EliasFano.from_bytes(data)
        order = rng.permutation(count)
        assert (again.select(order) == values[order].astype(np.uint64)).all() and len(again) == count
    ends = np.cumsum(rng.integers(1, 1000, 100_000))
    assert len(EliasFano.of(ends).to_bytes()) < 100_000 * 11.5 / 8
    with pytest.raises(IndexError):
        again.select(np.array([count]))


def test_words_apart_give_the_ids_of_whole_texts():
    library = Tokenizer.from_file(VOCABULARY)
    encoder = token_files.WordEncoder(library.to_str())
    rng = random.Random(2)
    signs = "aaaabbcdeeehilnoprsttuww   \t\n\r\x0b\x1c\x85\u00a0\u2003'’.,!=-_0019ßéÉñΣσİ中文的😀\u0301\u0338\u200d\ufeff٣²Ⅷ"
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(4000)]
    texts += ["", " ", "a" * 3000, "ab " * 2000, "<|endoftext|>x <|endoftext|> <|EndOfText|>", "it's we'll THEY'RE", "ΟΔΟΣ ΟΔΟΣ."]
    for text in texts:
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_files_hold_all_documents_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "READ_IDS", 50)
    rng = random.Random(6)
    rows = [(n * 7 - 900, "word " * rng.randrange(40), "x") for n in range(300)]
    rows += [(5000, "lots of words " * 30_000, "x"), (5001, None, None), (5001, "", None), (5001, "a", None), (None, "no id", None)]
    rng.shuffle(rows)
    folder = str(tmp_path / "out")
    frame = spark.createDataFrame(rows, "doc_id long, text string, `tokens.x` string")
    files = token_files.write_token_files(frame, VOCABULARY, folder, end_id=1)
    assert files.groupBy().sum("documents").first()[0] == len(rows)
    library = Tokenizer.from_file(VOCABULARY)
    want = sorted((i is not None, i or 0, [*library.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    got = [(r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.tokens, "<u4").tolist()) for r in found]
    assert sorted(got) == want and [g[:2] for g in got] == [w[:2] for w in want]
    assert [r.start for r in found] == [0, *np.cumsum([len(g[2]) for g in got])[:-1].tolist()]
    empty = token_files.write_token_files(frame.limit(0), VOCABULARY, str(tmp_path / "empty"))
    assert empty.count() == token_files.read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_the_report_describes_the_files(spark, small):
    library = Tokenizer.from_file(VOCABULARY)
    start = 0
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = sorted(write_and_read_tokens(spark, small).collect())
    assert [r.doc_id for r in got] == sorted(docs)
    for row in got:
        ids = [*library.encode(docs[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
