"""The catch-up job as checkpointed Structured Streaming queries.

The source folder is read as a file stream; each micro-batch is resolved with
the same cascade as the daily job and written with ``foreachBatch``.  A batch's
run id derives from the stream name and batch id, and its decisions and queue
rows are written with dynamic partition overwrite, so a batch replayed after a
failure replaces its own output.  Each batch ends by appending a commit row
under the stream's pipeline name, which is what readers of the store trust.
``trigger(availableNow=True)`` processes everything available and stops, and
the checkpoint lets a restarted stream pick up only files it has not read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch.operators import cascade as C
from catalogmatch.plans import runs
from catalogmatch.plans.source_quality import is_late, late_row_report, late_rows

SOURCE_SCHEMA = "id string, grower_id bigint, flow_published_at timestamp, received_at timestamp, features string"


def read_source_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The source records under ``path`` as a stream of new files, with a fixed schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_run_id(stream_name: str, batch_id: int) -> str:
    return f"{stream_name}_{batch_id:08d}"


def resolve_batch(batch: DataFrame, d: C.Dictionaries, run_id: str, clock: dt.datetime,
                  threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Decisions of one micro-batch: candidates deduplicated within the batch, then resolved."""
    return runs.decide(batch, d, runs.DEFAULT_WATERMARK, run_id, clock, threshold)


def decide_batch(batch: DataFrame, batch_id: int, inputs: runs.Inputs, store: runs.Store, stream_name: str, clock: dt.datetime) -> None:
    """Resolve one micro-batch into the store; a replayed batch replaces all that it wrote before."""
    run_id = batch_run_id(stream_name, batch_id)
    decisions = resolve_batch(batch, inputs.dictionaries(), run_id, clock)
    store.write_run("decisions", decisions, run_id)
    written = store.decisions_of(run_id)
    store.write_run("review_queue", runs.queue_rows(written, clock), run_id)
    store.write_run("hourly_counts", count_by_hour(written), run_id)
    end = written.agg(F.max("flow_published_at")).first()[0]
    mark = store.spark.createDataFrame([(stream_name, end or runs.DEFAULT_WATERMARK, clock, run_id)], runs.WATERMARK_SCHEMA)
    store.write_run("watermarks", mark, run_id)


def stream_run(spark: SparkSession, source_path: str, inputs: runs.Inputs, store: runs.Store,
               checkpoint: str, stream_name: str = runs.STREAM,
               clock: dt.datetime | None = None, max_files_per_trigger: int | None = None) -> None:
    """Resolve every new source file into the store, then stop.

    Dictionaries are read once per batch so a long-running stream sees their
    current rows.  ``clock`` fixes the decision time of every batch (for
    repeatable runs); by default each batch uses its start time.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decide_batch(batch, batch_id, inputs, store, stream_name, clock or dt.datetime.now(dt.timezone.utc))

    query = (
        read_source_stream(spark, source_path, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def final_decisions(store: runs.Store, stream_name: str = runs.STREAM) -> DataFrame:
    """Committed stream decisions, one per (record, name), keeping the earliest publish time."""
    committed = store.watermarks().where(F.col("pipeline_name") == stream_name).select("run_id")
    rows = store.decisions().join(committed, "run_id", "left_semi")
    keep = F.struct("flow_published_at", "run_id", "match_method", "normalized_name", "product_id",
                    "category", "npk_analysis", "confidence")
    return rows.groupBy("feature_id", "raw_product_name").agg(F.min_by(keep, keep).alias("d")).select(
        "feature_id", "d.flow_published_at", "raw_product_name", "d.match_method", "d.normalized_name",
        "d.product_id", "d.category", "d.npk_analysis", "d.confidence",
    )


def count_by_hour(decisions: DataFrame) -> DataFrame:
    """Decisions per publish hour and method."""
    return decisions.groupBy(F.date_trunc("hour", "flow_published_at").alias("window_start"), "match_method").agg(
        F.count(F.lit(1)).alias("candidates")
    )


def hourly_method_counts(store: runs.Store) -> DataFrame:
    """``(window_start, match_method, candidates)`` over all committed batches of a store's streams.

    Each batch keeps its share of the counts under its run id. A batch that is
    replayed after a failure replaces its share, so nothing counts twice and no
    late row is dropped; this only adds up the shares.
    """
    shares = store.spark.read.schema("window_start timestamp, match_method string, candidates bigint, run_id string").parquet(store.path("hourly_counts"))
    return shares.join(store.committed_runs(), "run_id", "left_semi").groupBy("window_start", "match_method").agg(F.sum("candidates").alias("candidates"))


def quarantine_late_rows(spark: SparkSession, source_path: str, main_output: str, late_output: str,
                         checkpoint: str, max_delay_seconds: int = 86_400) -> None:
    """Split the source stream: rows landing over a day late go to a side table, the rest continue.

    Each batch is cached once and written to both tables, so the source is
    read once per batch.
    """

    def split(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        late = late_rows(batch, max_delay_seconds)
        late_row_report(late).write.mode("overwrite").parquet(f"{late_output}/batch_id={batch_id}")
        on_time = batch.where(~is_late(max_delay_seconds))
        on_time.write.mode("overwrite").parquet(f"{main_output}/batch_id={batch_id}")
        batch.unpersist()

    query = (
        read_source_stream(spark, source_path)
        .writeStream.foreachBatch(split)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
