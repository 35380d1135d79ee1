"""Runnable queries over the text tables of a folder; each returns one row per document or hit."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch import session
from catalogmatch.llm import collocations, conversations, decontamination, language_model, licenses, near_duplicates, neighbours, personal_data, quality, secrets, token_files, tokens, toxicity
from catalogmatch.llm.frames import fold, table
from catalogmatch.llm.spans import listed

#: How much more of each tree than is certain the vector search rules out.
NEIGHBOUR_FACTOR = 4.0


def _counted(found: DataFrame, base: list[str]) -> DataFrame:
    """Counts and a digest of the spans of the base kinds, and all spans as text."""
    spans = F.col("spans")
    of_base = F.filter(spans, lambda s: s["kind"].isin(base))

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(k) for k in base], F.sha2(listed(of_base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a digest and the spans."""
    found = personal_data.personal_data(table(spark, folder, "documents"), keep=["doc_id"])
    return _counted(found, ["email", "ip", "card", "phone"])


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates, at a similarity of 0.85, that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, a digest and the spans."""
    return _counted(secrets.secrets(table(spark, folder, "documents"), keep=["doc_id"]), ["assign", "access", "hex"])


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document: words hit and the items they come from."""
    found = decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document: places of the base phrases, labels and a score."""
    found = licenses.license_notices(table(spark, folder, "documents"), keep=["doc_id"])
    labels = F.array_sort(F.array_distinct(F.concat("phrase_labels", F.transform("notices", lambda n: n["label"]))))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), "score",
    )


def encode_and_decode(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to.

    ``vocabulary`` is the path of a byte-level BPE file; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokens.Tokenizer(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = tokenizer.encode(table(spark, folder, "documents"), keep=["doc_id"], decoded="decoded")
    ids = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, factor=NEIGHBOUR_FACTOR)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by models learned from four fifths of them."""
    documents = table(spark, folder, "documents").select("doc_id", "text", (fold() == 1).alias("held_out"))
    return language_model.language_scores(documents, ~F.col("held_out"), keep=["doc_id", "held_out"])


def _classified(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of the ids."""
    scored = quality.quality_scores(table(spark, folder, "documents"), table(spark, folder, "labels"), fold() != 0, keep=["doc_id"])
    return _classified(scored, 0.3)


def classify_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of the ids."""
    scored = toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"), fold() != 0, keep=["doc_id"])
    return _classified(scored, 0.5)


def conversation_report(turns: DataFrame) -> DataFrame:
    """The faults of every conversation, its cheapest repair, and a digest of the repaired text.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    found, repaired = conversations.repair_conversations(turns)
    digests = conversations.conversation_digests(repaired).withColumnRenamed("conv_id", "of")
    return found.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def write_and_read_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write every document's token ids to binary files, and describe what the files hold.

    ``vocabulary`` is the path of a ``tokenizers`` file; by default
    ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = session.new_folder(spark, "token-files")
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, folder, "documents"), vocabulary, path)
    found = token_files.read_token_files(spark, path)
    return found.select("doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language."""
    return collocations.collocations(table(spark, folder, "documents"))
