"""Turn a table of documents into training data.

Toxic documents go, then near duplicates and documents with benchmark text;
credentials in what is left are masked, and the texts become token ids. Each
stage works on the written result of the one before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch import session
from catalogmatch.llm import decontamination, near_duplicates, secrets, tokens, toxicity
from catalogmatch.llm.frames import fold, table

#: Documents that are toxic with at least this probability go.
TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the ``labels`` table, doesn't reject."""
    scored = toxicity.toxicity(docs.withColumn("__row", F.struct(*docs.columns)), table(spark, sf_dir, "labels"), fold() != 0, keep=["__row"])
    return scored.where(F.col("score") < TOXIC).select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the ``benchmark`` table."""
    rows = docs.withColumn("__row", F.struct(*docs.columns))
    found = decontamination.contamination(rows, table(spark, sf_dir, "benchmark"), keep=["__row"])
    return found.where(F.col("n_hit") == 0).select("__row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return secrets.without_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids, and the text they decode to.

    The vocabulary is ``byte_bpe_50k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokens.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(docs, keep=["doc_id", "lang", "source"], decoded="text").withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = session.new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
