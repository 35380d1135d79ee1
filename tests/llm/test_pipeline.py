"""The whole pipeline on documents with planted cases."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_removes_what_it_should_and_nothing_else(spark, data_dir, tmp_path):
    given = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{given}/documents.parquet")
    passage = spark.read.parquet(f"{given}/benchmark.parquet").orderBy("item_id").first().text
    # Invented documents: one toxic, a pair of near copies, one with a benchmark passage, one with a made-up credential.
    words = [f"plain{k}" for k in range(60)]
    made = [
        (900001, "that stupid idiot is worthless trash and a pathetic clown"), (900002, " ".join(words)), (900003, " ".join(words[:-1])),
        (900004, "in front " + passage), (900005, "the token = abcdefgh12345 is here"), (900006, None), (None, "a text without an id"),
    ]
    extra = spark.createDataFrame([(i, t, "en", "made", 1) for i, t in made], docs.schema)
    docs.union(extra).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{given}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    out = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).where("source = 'made'").collect()}
    assert out == {900002: " ".join(words), 900005: "the [secret] is here", 900006: "", None: "a text without an id"}


def test_empty_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
