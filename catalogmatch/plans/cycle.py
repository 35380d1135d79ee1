"""Several daily runs interleaved with review work, as the job lives in practice.

Each cycle: the daily job runs at its clock, seeing only records published by
then; reviewers' decisions made by then are applied to the queue; accepted
answers are promoted to aliases and merged into an alias table the next run
reads.  The promoted aliases are merged idempotently, so a replayed cycle adds
nothing twice.  The result summarises the stored state after every run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch.operators.dictionaries import dictionary_merge
from catalogmatch.plans import review as V
from catalogmatch.plans import runs as RN

SUMMARY_SCHEMA = (
    "run_id string, clock timestamp, status string, total_candidates bigint, resolved bigint, "
    "queued_for_review bigint, junk bigint, aliases_added bigint, open_items bigint"
)


def default_clocks() -> list[dt.datetime]:
    """The first of each month from July to November 2025, at 06:00 UTC."""
    return [dt.datetime(2025, m, 1, 6, tzinfo=dt.timezone.utc) for m in range(7, 12)]


def daily_cycle(spark: SparkSession, folder: str, store: RN.Store, decisions: DataFrame,
                clocks: list[dt.datetime], pipeline: str = RN.DAILY) -> DataFrame:
    """Run the job at each clock, applying and promoting the review decisions made before it."""
    aliases_path = store.path("promoted_aliases")
    inputs = RN.Inputs(spark, folder, extra_aliases=aliases_path)
    summary = []
    for i, clock in enumerate(clocks):
        run_id = RN.new_run_id(clock, f"cycle-{i}")
        _, counts = RN.incremental_run(inputs, store, run_id, clock, pipeline, until=clock)
        status = "success" if counts.get("total_candidates") else "no_new_data"
        seen = decisions.where(F.col("reviewed_at") <= F.lit(clock))
        state = V.apply_review_decisions(store.review_queue(), seen)
        open_items = state.where(~F.col("resolved")).count()
        current = inputs.dictionaries().aliases
        promoted = V.promoted_alias_rows(V.promote_accepted_reviews(seen, current), current)
        fresh = dictionary_merge(current.withColumn("merge_key", F.upper("raw_text")),
                                 promoted.withColumn("merge_key", F.upper("raw_text")), "merge_key").drop("merge_key")
        fresh = fresh.persist()
        added = fresh.count()
        if added:
            fresh.write.mode("append").parquet(aliases_path)
        fresh.unpersist()
        summary.append((run_id, clock, status, counts.get("total_candidates", 0), counts.get("resolved", 0),
                        counts.get("queued_for_review", 0), counts.get("junk", 0), added, open_items))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)
