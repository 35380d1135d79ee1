"""Decide records again, or for the first time, outside the daily run.

* Records that landed behind the daily watermark are never read by a daily
  run; :func:`recover_late_records` finds and decides them.
* After reviewers' answers have become aliases, recent history can be decided
  again; :func:`latest_decisions` then tells what changed.

Both append to the decision log under run ids of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch.operators import cascade as C
from catalogmatch.operators import dictionaries as D
from catalogmatch.operators import extract as E
from catalogmatch.plans import review as V
from catalogmatch.plans import runs as RN
from catalogmatch.plans.source_quality import mark_intervals

RECOVERY = "name_resolution_recovery"
KEY = ["feature_id", "raw_product_name"]


def missed_for_good(source: DataFrame, watermarks: DataFrame, pipeline: str = RN.DAILY) -> DataFrame:
    """Source rows with a payload and a publish time, and ``missed``: whether no run of a job reads them.

    A run reads what was published after the mark in force. A row is missed if
    the mark in force when it landed, and every later one, had passed its
    publish time: it is compared with the lowest of these marks, so a rewind
    saves the rows behind it. Rows find the mark of their arrival by an
    equi-join on the day.
    """
    later = Window.orderBy("_start").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    intervals = mark_intervals(watermarks, pipeline).withColumn("_lowest", F.min("_mark").over(later))
    # The last mark stays in force, so arrivals after it are looked up on its first day.
    days = intervals.select("_start", "_end", "_lowest", F.explode(F.sequence(F.to_date("_start"), F.to_date(F.coalesce("_end", "_start")))).alias("_day"))
    rows = source.where(F.col("flow_published_at").isNotNull() & F.col("features").isNotNull())
    last = intervals.agg(F.to_date(F.max("_start"))).first()[0]
    if last is None:
        return rows.withColumn("missed", F.lit(False))
    rows = rows.withColumn("_arrival", F.least(F.to_date("received_at"), F.lit(last)))
    in_force = (F.col("_arrival") == F.col("_day")) & (F.col("received_at") >= F.col("_start")) & (F.col("_end").isNull() | (F.col("received_at") < F.col("_end")))
    passed = F.coalesce(F.col("flow_published_at") <= F.col("_lowest"), F.lit(False))
    return rows.join(days, in_force, "left").select(*source.columns, passed.alias("missed"))


def missed_candidates(source: DataFrame, watermarks: DataFrame, pipeline: str = RN.DAILY) -> DataFrame:
    """Candidates of missed rows that no row read by the job yields as well."""
    rows = missed_for_good(source, watermarks, pipeline)
    missed = rows.where("missed")
    # Only the other versions of the same records can hold the same candidates.
    read = rows.where("NOT missed").join(missed.select("id").distinct(), "id", "left_semi")
    return E.extract_candidates(E.incremental_scan(missed)).join(E.extract_candidates(E.incremental_scan(read)), KEY, "left_anti")


def recover_late_records(inputs: RN.Inputs, store: RN.Store, run_id: str, clock: dt.datetime, threshold: float = C.DEFAULT_THRESHOLD) -> DataFrame:
    """Decide the missed candidates that no committed run has decided; returns the run's decisions.

    The run commits under a pipeline name of its own, so the daily watermark
    stays as it is. A run id that is committed already is not decided again.
    """
    if not store.committed_runs().where(F.col("run_id") == run_id).isEmpty():
        return store.decisions_of(run_id)
    missed = missed_candidates(inputs.source(), store.watermarks())
    fresh = missed.join(store.decisions(), KEY, "left_anti")
    decisions = C.match_cascade(fresh, inputs.dictionaries(), threshold)
    store.write_run("decisions", RN.stamped(decisions, run_id, clock), run_id)
    written = store.decisions_of(run_id)
    store.write_run("review_queue", RN.queue_rows(written, clock), run_id)
    end = written.agg(F.max("flow_published_at")).first()[0]
    if end is not None:
        mark = store.spark.createDataFrame([(RECOVERY, end, clock, run_id)], RN.WATERMARK_SCHEMA)
        store.write_run("watermarks", mark, run_id)
    return written


def merge_accepted_reviews(decisions: DataFrame, aliases: DataFrame, path: str) -> int:
    """Append accepted answers to the promoted aliases at ``path``; returns how many were new.

    Merging the same decisions again adds nothing.
    """
    spark = aliases.sparkSession
    if RN.Store(spark, path)._exists(path):
        aliases = aliases.unionByName(spark.read.schema(aliases.schema).parquet(path))
    promoted = V.promoted_alias_rows(V.promote_accepted_reviews(decisions, aliases), aliases).select(*aliases.columns)
    keyed = promoted.withColumn("merge_key", F.upper("raw_text"))
    new = D.dictionary_merge(aliases.withColumn("merge_key", F.upper("raw_text")), keyed, "merge_key").drop("merge_key").checkpoint()
    new.write.mode("append").parquet(path)
    return new.count()


def latest_decisions(log: DataFrame) -> DataFrame:
    """The latest decision on each candidate of a decision log, and how it differs from the first one."""
    result = F.struct("match_method", "normalized_name", "product_id", "category")
    version = F.struct("decided_at", "run_id")
    both = log.groupBy(*KEY).agg(
        F.max_by(result, version).alias("now"), F.min_by(result, version).alias("before"), F.count(F.lit(1)).alias("times_decided")
    )
    again = F.col("times_decided") > 1
    return both.select(
        *KEY, "now.*", "times_decided",
        F.when(again, F.col("before.match_method")).alias("previous_method"), F.when(again, F.col("before.normalized_name")).alias("previous_name"),
        (again & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed"),
    )


def redecide_after_promotion(inputs: RN.Inputs, store: RN.Store, reviews: DataFrame, since: dt.datetime, clock: dt.datetime) -> DataFrame:
    """Decide everything, merge accepted reviews into the aliases, decide what was published after ``since`` again.

    ``inputs.extra_aliases`` names the folder of promoted aliases. Both runs
    stay in the decision log; returns each candidate's latest decision.
    """
    for step, mark in enumerate((RN.DEFAULT_WATERMARK, since)):
        if step:
            aliases = RN.read_table(store.spark, inputs.folder, RN.ALIASES)
            merge_accepted_reviews(reviews, aliases, inputs.extra_aliases)
        now = clock + dt.timedelta(seconds=step)
        run_id = RN.new_run_id(now, "again" if step else "")
        store.write_run("decisions", RN.decide(inputs.source(), inputs.dictionaries(), mark, run_id, now), run_id)
        end = store.decisions_of(run_id).agg(F.max("flow_published_at")).first()[0]
        store.write_run("watermarks", store.spark.createDataFrame([(RN.DAILY, end or mark, now, run_id)], RN.WATERMARK_SCHEMA), run_id)
    return latest_decisions(store.decisions())
