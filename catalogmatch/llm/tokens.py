"""Byte-pair encoding by a search for the one path of tokens that fit together.

The rule for what fits is that of an automaton which starts with one state and
a loop for each byte, and to which each merge adds one gadget, in order:
wherever its left token leads to a state with an arc for its right token, an
arc for the merged token bypasses both, and the right token's arc is cut from
the state behind the left one. In the end exactly one path spells each word:
its encoding.

The automaton itself is not built, as most of its arcs are never asked for.
Whether a token may follow another is worked out from the merges that made the
two, and remembered. The path is searched from a word's start, the longest
token first, going back from dead ends.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch import session
from catalogmatch.llm.frames import with_columns

#: Words, numbers, other signs and white space, as byte-level vocabularies split texts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words whose encoding a task remembers, and arcs in its transition table.
MOST_WORDS, MOST_ARCS = 300_000, 300_000


def printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, for the characters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Memory(dict):
    """A dictionary that works out missing values and starts anew at ``most`` entries."""

    def __init__(self, compute, most: int):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class TokenAutomaton:
    """Encodes and decodes with the vocabulary of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        if model["type"] != "BPE" or data["pre_tokenizer"]["type"] != "ByteLevel" or data["normalizer"]:
            raise ValueError("only byte-level BPE without a normalizer is supported")
        byte = printable_bytes()
        spell = lambda token: bytes(byte[c] for c in token)
        vocabulary = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.labels = {i: spell(t) for t, i in vocabulary.items() if t not in self.special}
        self.ids = {label: i for i, label in self.labels.items()}
        self.labels |= {i: t.encode() for t, i in self.special.items()}
        #: When the gadget of each pair of tokens was added; for each merged token, when, and its parts.
        self.added: dict[int, int] = {}
        size = max(self.labels) + 1
        self.born, self.left, self.right = [-1] * size, [0] * size, [0] * size
        for when, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            first, second, merged = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.added.setdefault(first << 32 | second, when)
            if self.born[merged] < 0:
                self.born[merged], self.left[merged], self.right[merged] = when, first, second
        #: Length of the longest token with these first four bytes, or of so many as it has.
        self.reach: dict[bytes, int] = {}
        #: Of each token, its length and the longest other token that it begins with.
        self.length, self.shorter = [0] * size, [-1] * size
        for label, token in self.ids.items():
            self.length[token] = len(label)
            for cut in range(len(label) - 1, 0, -1):
                if label[:cut] in self.ids:
                    self.shorter[token] = self.ids[label[:cut]]
                    break
            for cut in (1, 2, 3, 4):
                self.reach[label[:cut]] = max(self.reach.get(label[:cut], 1), len(label))
        self.split = regex.compile(SPLIT).findall
        self.arcs = Memory(self._arc, MOST_ARCS)
        self.words = Memory(lambda word: array("i", self._path(word.encode())).tobytes(), MOST_WORDS)

    def _arc(self, pair: int) -> bool:
        """Whether the state behind one token has an arc for another once all gadgets are in.

        ``pair`` holds the first token's id above the second one's 32 bits.
        """
        added, born = self.added, self.born
        last, token, until = pair >> 32, pair & 0xFFFFFFFF, len(added)
        while added.get(last << 32 | token, until) >= until:
            if born[last] > born[token]:
                # The state behind a merged token began as that behind its right part, before its own cut.
                until, last = born[last], self.right[last]
            elif born[token] >= 0:
                # An arc for a merged token was added where its left part had one, after the cut.
                until, token = born[token] + 1, self.left[token]
            else:
                return True
        return False

    def _longest(self, word: bytes, start: int) -> int:
        """The longest token that a word goes on with; every byte is a token."""
        size = self.reach.get(word[start : start + 4], 3)
        while (token := self.ids.get(word[start : start + size])) is None:
            size -= 1
        return token

    def _path(self, word: bytes) -> list[int]:
        """The tokens along the only path that spells a word.

        From each place the longest token is tried first. Just one path leads
        to a place, so a place that proved a dead end is not entered again.
        """
        arcs, length, shorter, end = self.arcs, self.length, self.shorter, len(word)
        path: list[int] = []
        start, last, dead = 0, -1, set()
        token = self._longest(word, 0)
        while True:
            while token >= 0 and (start + length[token] in dead or last >= 0 and not arcs[last << 32 | token]):
                token = shorter[token]
            if token >= 0:
                path.append(token)
                start, last = start + length[token], token
                if start == end:
                    return path
                token = self._longest(word, start)
            else:
                dead.add(start)
                token = path.pop()
                start -= length[token]
                last = path[-1] if path else -1
                token = shorter[token]

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers."""
        if not any(t in text for t in self.special):
            return b"".join(map(self.words.__getitem__, self.split(text)))
        parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
        return b"".join(np.int32(self.special[p]).tobytes() if p in self.special else b"".join(map(self.words.__getitem__, self.split(p))) for p in parts)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.labels.__getitem__, ids)).decode("utf-8", "replace")

    def encode_all(self, texts: pa.LargeStringArray) -> pa.Array:
        found = [self.encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode_all(self, tokens: pa.ListArray) -> pa.Array:
        """The text of each row of ids; null stays null."""
        return pa.array([self.decode(row.values.to_numpy().tolist()) if row.is_valid else None for row in tokens], pa.string())


@lru_cache(maxsize=1)
def automaton_of(definition: str) -> TokenAutomaton:
    """The automaton of a vocabulary; later tasks in the same process find it with all that it remembers."""
    return TokenAutomaton(definition)


class Tokenizer:
    """A vocabulary at work on DataFrames; its file is read once, on the driver, and is of fixed size."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            self.definition = spark.sparkContext.broadcast(file.read())
        session.ship_package(spark)

    def encode(self, documents: DataFrame, text: str = "text", keep: list[str] | None = None, decoded: str | None = None) -> DataFrame:
        """Add ``tokens``, the ids of each text; a null or empty text has none.

        A special token's own text becomes that token. With ``decoded``, a
        column of that name gets the text that the ids decode to, worked out
        where the ids are. ``keep`` names the columns to return beside them,
        all by default; a column named like a new one is replaced.
        """
        definition = self.definition

        def run(texts: pa.LargeStringArray) -> dict:
            automaton = automaton_of(definition.value)
            found = automaton.encode_all(texts)
            return {"tokens": found} | ({decoded: automaton.decode_all(found)} if decoded else {})

        return with_columns(documents, text, "tokens array<int>" + (f", `{decoded}` string" if decoded else ""), run, keep)

    def decode(self, tokens: Column) -> Column:
        """The text of an array of token ids; null stays null."""
        definition = self.definition

        @F.arrow_udf("string")
        def text_of(ids: pa.Array) -> pa.Array:
            return automaton_of(definition.value).decode_all(ids)

        return text_of(tokens)
