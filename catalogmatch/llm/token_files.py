"""Write the token ids of documents as binary files for training, and read them back.

A file is one array of little-endian ids, of all its documents in ascending
order of their id, so a trainer can map it into memory as it is. An id takes 16
bits, or 32 if the vocabulary has ids beyond 65,535.
Behind the array come the documents' ids and the places where each document
ends, both Elias-Fano coded, and a footer of fixed size.

Tasks write their files under names of their own, and the table ``files``
beside them lists those that count: the files of tasks that were lost or ran
twice are never read.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from catalogmatch import session
from catalogmatch.llm.elias_fano import EliasFano
from catalogmatch.llm.frames import blocks
from catalogmatch.llm.tokens import Memory, printable_bytes

#: A file ends once it holds so many ids or documents.
FILE_IDS, FILE_DOCUMENTS = 1 << 26, 1 << 19
#: Ids that are read at once; a longer document is read by itself.
READ_IDS = 1 << 20
#: Distinct words whose ids a process remembers.
MOST_WORDS = 300_000
#: Letters that stand for themselves in every normal form, and signs behind them, which are always apart.
LATIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)").fullmatch

FOOTER = struct.Struct("<8sQQQQqQQ")
MAGIC = b"TOKENS01"
FILES_SCHEMA = "part int, number int, name string, documents long, ids long"


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    White space separates words in every vocabulary that drops it, so the ids
    of a text are those of its words, one after the other. Words of Latin
    letters go straight to the library's merging step where a trial shows that
    lower-casing is all that its earlier steps do to them.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        if self._whole("a b") != self._whole("a \n b"):
            raise ValueError("the vocabulary keeps white space, so words can't be encoded apart")
        self.merge = self.library.model.tokenize
        self.spelling = {byte: char for char, byte in printable_bytes().items()}
        self.plain = all(self._merged(w) == self._whole(w) for w in ("Word", "THE", "École", "ßÿÀz")) and self._whole("a.") == self._whole("a .")
        self.letters, self.signs = Memory(self._merged, MOST_WORDS), Memory(self._whole, MOST_WORDS)
        self.words = Memory(self._encoded, MOST_WORDS)

    def _whole(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, word: str) -> bytes:
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.spelling)
        return array("I", [token.id for token in self.merge(word)]).tobytes()

    def _encoded(self, word: bytes) -> bytes:
        spelled = word.decode()
        if self.plain and (parts := LATIN(spelled)):
            letters, signs = parts.groups()
            return self.letters[letters] + self.signs[signs] if signs else self.letters[letters]
        return self._whole(spelled)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text, 32 bits each."""
        return b"".join(map(self.words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder that all tasks of a process share."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    return WordEncoder(definition)


def _file_system(folder: str):
    """The file system of a folder as tasks reach it, and the folder's path there."""
    from urllib.parse import unquote, urlparse

    from pyarrow import fs

    parts = urlparse(folder)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path) if parts.scheme else folder
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class FileWriter:
    """Writes documents to files of bounded size; ``done`` has a row for each finished one."""

    def __init__(self, folder: str, part: int, width: int):
        self.system, self.folder = _file_system(folder)
        self.width = width
        self.part, self.done, self.stream = part, [], None

    def add(self, doc_id: int | None, ids: bytes) -> None:
        if self.stream is None:
            self.name = f"{self.part:06d}-{len(self.done):04d}-{uuid.uuid4().hex[:12]}.tokens"
            self.stream = self.system.open_output_stream(f"{self.folder}/{self.name}")
            self.doc_ids, self.ends, self.nulls = [], [], 0
        if doc_id is None:
            self.nulls += 1
        else:
            self.doc_ids.append(doc_id)
        self.ends.append((self.ends[-1] if self.ends else 0) + len(ids) // 4)
        self.stream.write(ids if self.width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes())
        if self.ends[-1] >= FILE_IDS or len(self.ends) >= FILE_DOCUMENTS:
            self.close()

    def close(self) -> None:
        if self.stream is None:
            return
        least = self.doc_ids[0] if self.doc_ids else 0
        keys = EliasFano.of(np.array(self.doc_ids, np.int64).astype(np.uint64) - np.uint64(least % (1 << 64))).to_bytes()
        ends = EliasFano.of(np.array(self.ends)).to_bytes()
        self.stream.write(keys + ends + FOOTER.pack(MAGIC, self.width, self.ends[-1], len(self.ends), self.nulls, least, len(keys), len(ends)))
        self.stream.close()
        self.done.append((self.part, len(self.done), self.name, len(self.ends), self.ends[-1]))
        self.stream = None


class TokenFile(NamedTuple):
    """An open file; documents are numbered from 0."""

    source: pa.NativeFile
    width: int
    doc_ids: EliasFano
    least: int
    nulls: int
    ends: EliasFano

    @classmethod
    def open(cls, source: pa.NativeFile) -> TokenFile:
        size = source.size()
        magic, width, ids, _, nulls, least, key_bytes, end_bytes = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        index = memoryview(source.read_at(key_bytes + end_bytes, width * ids))
        return cls(source, width, EliasFano.from_bytes(index[:key_bytes]), least, nulls, EliasFano.from_bytes(index[key_bytes:]))

    def documents(self, first: int, last: int) -> tuple[list[int | None], np.ndarray, bytes]:
        """Ids, boundaries and tokens of the documents from ``first`` up to ``last``, not included."""
        known = np.arange(max(first, self.nulls), last) - self.nulls
        keys = (self.doc_ids.select(known) + np.uint64(self.least % (1 << 64))).astype(np.int64).tolist()
        bounds = self.ends.select(np.arange(max(first - 1, 0), last)).astype(np.int64)
        if first == 0:
            bounds = np.concatenate([[0], bounds])
        tokens = self.source.read_at(self.width * int(bounds[-1] - bounds[0]), self.width * int(bounds[0]))
        ids = np.frombuffer(tokens, f"<u{self.width}").astype("<u4", copy=False)
        return [None] * (last - first - len(keys)) + keys, bounds, ids.tobytes()

    def batches(self) -> Iterator[tuple[list[int | None], np.ndarray, bytes]]:
        """All documents in steps of bounded size."""
        first = 0
        while first < len(self.ends):
            last = min(first + 4096, len(self.ends))
            bounds = self.ends.select(np.arange(first, last))
            start = int(self.ends.select(np.array([first - 1]))[0]) if first else 0
            last = first + max(1, int(np.searchsorted(bounds, start + READ_IDS, side="right")))
            yield self.documents(first, last)
            first = last


def write_token_files(
    documents: DataFrame, vocabulary: str, folder: str, end_id: int = 1, text: str = "text", id_column: str = "doc_id"
) -> DataFrame:
    """Encode all documents and write them to ``folder`` in ascending order of their whole-number id.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file, on the machine
    that submits the job; ``end_id`` is put behind each document. A null text
    counts as empty. Rows without an id come first; those that repeat one are
    all written. Returns the table of files, also stored in ``folder``:
    ``name``, ``documents``, ``ids``, and ``start``, the ids before it.
    """
    spark = documents.sparkSession
    session.ship_package(spark)
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()
    definition = spark.sparkContext.broadcast(content)
    width = 2 if max(end_id, *WordEncoder(content).library.get_vocab().values()) < 1 << 16 else 4
    end = np.array([end_id], "<u4").tobytes()
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text).cast("string").alias("body"))
    # The hash deals rows that repeat an id over several tasks.
    ordered = rows.withColumn("hash", F.xxhash64("body")).repartitionByRange("id", "hash").sortWithinPartitions("id", "hash").drop("hash")

    def write(batches):
        system, path = _file_system(f"{folder}/data")
        system.create_dir(path)
        encoder, writer = word_encoder(definition.value), FileWriter(f"{folder}/data", TaskContext.get().partitionId(), width)
        for batch, texts in blocks(batches, "body"):
            for doc_id, body in zip(batch["id"].to_pylist(), texts.cast(pa.large_binary()).to_pylist(), strict=True):
                writer.add(doc_id, encoder.encode(body) + end)
        writer.close()
        columns = list(zip(*writer.done)) or [[]] * 5
        kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["part", "number", "name", "documents", "ids"])

    ordered.mapInArrow(write, FILES_SCHEMA).write.parquet(f"{folder}/written")
    # One row for each file, so a window over all of them is small.
    before = F.sum("ids").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1))
    written = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/written")
    written.select("name", "documents", "ids", F.coalesce(before, F.lit(0)).alias("start")).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start`` and ``tokens``.

    ``start`` is the number of ids of all documents before it; ``tokens`` holds
    the ids as 32-bit little-endian numbers.
    """
    session.ship_package(spark)
    files = spark.read.parquet(f"{folder}/files").select("name", "start")

    def read(batches):
        system, path = _file_system(f"{folder}/data")
        for batch in batches:
            for name, start in zip(batch["name"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with system.open_input_file(f"{path}/{name}") as source:
                    for doc_ids, bounds, tokens in TokenFile.open(source).batches():
                        cuts = pa.py_buffer((4 * (bounds - bounds[0])).astype(np.int64).tobytes())
                        ids = pa.Array.from_buffers(pa.large_binary(), len(doc_ids), [None, cuts, pa.py_buffer(tokens)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(start + bounds[:-1], pa.int64()), ids.cast(pa.binary())], ["doc_id", "start", "tokens"]
                        )

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "name").mapInArrow(read, "doc_id long, start long, tokens binary")
