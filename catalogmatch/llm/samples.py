"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch.llm.frames import stored

#: Labelled documents that a classifier is fitted on, at most.
SAMPLE_ROWS = 8000
#: Text that they hold together, at most; only a first text that is longer by itself exceeds it.
SAMPLE_BYTES = 64 << 20


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, allowed: Column, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Labelled documents as (id, body, label), drawn by a hash of their id, within ``SAMPLE_ROWS`` and ``SAMPLE_BYTES``.

    ``allowed`` selects the labels that may be learned from. Rows without an id
    or a label are left out. Of rows that repeat an id, the one with the
    greatest text counts, and of an id's labels the greatest.
    """
    wanted = (
        labels.where(allowed).where(F.col(id_column).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(id_column).alias("id")).agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("body"))
    drawn = stored(texts.join(F.broadcast(wanted), "id").groupBy("id").agg(F.max("body").alias("body"), F.max("label").alias("label")), "sample")
    # The window holds no texts, and SAMPLE_ROWS rows at most.
    size = F.octet_length("body").cast("long").alias("size")
    before = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chosen = drawn.select("id", size).select("id", before.alias("total"), "size").where((F.col("total") <= SAMPLE_BYTES) | (F.col("total") == F.col("size")))
    return drawn.join(F.broadcast(chosen.select("id")), "id")
