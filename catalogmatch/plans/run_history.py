"""Reports over the job's own bookkeeping: the watermark history and the run log.

Both tables gain one row per run, so they stay small however large the source
grows; ordered windows over them are partitioned by job where there is a job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch.plans.source_quality import lag_seconds

DEFAULT_WATERMARK = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)

# SQL over the raw tables stating what each report returns, used to test the
# DataFrame code.
CURRENT_WATERMARK_SQL = """
SELECT pipeline_name,
       arg_max(watermark_ts, (updated_at, watermark_ts)) AS watermark_ts,
       max(updated_at) AS updated_at
FROM pipeline_watermark
GROUP BY pipeline_name
"""

RECENT_RUNS_SQL = """
SELECT row_number() OVER (ORDER BY logged_at DESC, run_id, status) AS position,
       run_id, status, total_candidates, resolved, queued_for_review,
       round(duration_seconds, 1) AS duration_seconds, logged_at
FROM run_log
ORDER BY logged_at DESC, run_id, status
LIMIT 10
"""

FAILED_RUNS_REPORT_SQL = """
SELECT e.run_id, e.logged_at, e.error_message, e.watermark_start,
       EXISTS (SELECT 1 FROM run_log s WHERE s.run_id = e.run_id AND s.status = 'success') AS also_succeeded
FROM run_log e
WHERE e.status = 'error'
"""

WATERMARK_REWINDS_SQL = """
SELECT pipeline_name, updated_at, watermark_ts, previous_watermark_ts, delta_seconds,
       CASE WHEN delta_seconds < 0 THEN 'rewind' ELSE 'stall' END AS kind
FROM (
  SELECT *, trunc((epoch_us(watermark_ts) - epoch_us(previous_watermark_ts)) / 1000000.0)::BIGINT AS delta_seconds
  FROM (
    SELECT pipeline_name, updated_at, watermark_ts,
           lag(watermark_ts) OVER (PARTITION BY pipeline_name ORDER BY updated_at, watermark_ts) AS previous_watermark_ts
    FROM pipeline_watermark
  )
  WHERE previous_watermark_ts IS NOT NULL
)
WHERE delta_seconds <= 0
"""

RUN_DURATION_STATS_SQL = """
SELECT CAST(date_trunc('week', logged_at AT TIME ZONE 'UTC') AS DATE) AS week,
       count(*) AS runs,
       count(*) FILTER (WHERE status = 'success') AS successes,
       count(*) FILTER (WHERE status = 'no_new_data') AS no_new_data,
       count(*) FILTER (WHERE status = 'error') AS errors,
       count(*) FILTER (WHERE status = 'error') / count(*) AS error_rate,
       avg(duration_seconds) FILTER (WHERE status = 'success') AS mean_duration,
       max(duration_seconds) FILTER (WHERE status = 'success') AS max_duration,
       coalesce(sum(total_candidates) FILTER (WHERE status = 'success'), 0) AS candidates
FROM run_log
GROUP BY 1
"""


def current_watermark(watermarks: DataFrame) -> DataFrame:
    """Per job, the mark written last (latest ``updated_at``; ties to the larger mark)."""
    order = F.struct("updated_at", "watermark_ts")
    return watermarks.groupBy("pipeline_name").agg(
        F.max_by("watermark_ts", order).alias("watermark_ts"),
        F.max("updated_at").alias("updated_at"),
    )


def watermark_of(watermarks: DataFrame, pipeline: str) -> dt.datetime:
    """The current mark of one job as a Python value, the default when it has none."""
    row = current_watermark(watermarks.where(F.col("pipeline_name") == pipeline)).first()
    if row is None or row.watermark_ts is None:
        return DEFAULT_WATERMARK
    return row.watermark_ts


def recent_runs(run_log: DataFrame, n: int = 10) -> DataFrame:
    """The last ``n`` run-log rows, newest first, for the status report."""
    order = [F.desc("logged_at"), F.asc("run_id"), F.asc("status")]
    top = run_log.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "run_id", "status", "total_candidates", "resolved", "queued_for_review",
        F.round("duration_seconds", 1).alias("duration_seconds"), "logged_at",
    )


def run_duration_stats(run_log: DataFrame) -> DataFrame:
    """Runs by status, error rate and duration of successful runs per ISO week (Monday, UTC)."""
    status = F.col("status")
    ok = status == "success"
    return run_log.groupBy(F.to_date(F.date_trunc("week", "logged_at")).alias("week")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("successes"),
        F.count_if(status == "no_new_data").alias("no_new_data"),
        F.count_if(status == "error").alias("errors"),
        (F.count_if(status == "error") / F.count(F.lit(1))).alias("error_rate"),
        F.avg(F.when(ok, F.col("duration_seconds"))).alias("mean_duration"),
        F.max(F.when(ok, F.col("duration_seconds"))).alias("max_duration"),
        F.coalesce(F.sum(F.when(ok, F.col("total_candidates"))), F.lit(0)).cast("long").alias("candidates"),
    )


def failed_runs_report(run_log: DataFrame) -> DataFrame:
    """Error rows with their message, and whether the same run id also logged a success."""
    succeeded = run_log.where(F.col("status") == "success").select("run_id").distinct().withColumn(
        "also_succeeded", F.lit(True)
    )
    return (
        run_log.where(F.col("status") == "error")
        .join(succeeded, "run_id", "left")
        .select(
            "run_id", "logged_at", "error_message", "watermark_start",
            F.coalesce("also_succeeded", F.lit(False)).alias("also_succeeded"),
        )
    )


def run_log_consistency(run_log: DataFrame) -> DataFrame:
    """Successful runs whose counts do not add up, lack an end, or do not chain to the previous run."""
    ok = run_log.where(F.col("status") == "success")
    prev_end = F.lag("watermark_end").over(Window.orderBy("logged_at", "run_id"))
    staged = ok.withColumn("_prev_end", prev_end).withColumn(
        "_first", F.row_number().over(Window.orderBy("logged_at", "run_id")) == 1
    )
    counts = ["total_candidates", "resolved", "queued_for_review"]
    mismatch = F.exists(F.array(*[F.col(c).isNull() for c in counts]), lambda x: x) | (
        F.col("resolved") + F.col("queued_for_review") != F.col("total_candidates")
    )
    problems = F.array(
        F.when(mismatch, F.lit("count_mismatch")),
        F.when(F.col("watermark_end").isNull(), F.lit("no_end")),
        F.when(~F.col("_first") & ~F.col("watermark_start").eqNullSafe(F.col("_prev_end")), F.lit("gap")),
        F.when(F.col("watermark_end") < F.col("watermark_start"), F.lit("backwards")),
    )
    return staged.select(
        "run_id", "logged_at", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    ).distinct()


def watermark_rewinds(watermarks: DataFrame) -> DataFrame:
    """Writes where a job's mark moved backwards or stayed put, with the previous mark."""
    w = Window.partitionBy("pipeline_name").orderBy("updated_at", "watermark_ts")
    staged = watermarks.withColumn("previous_watermark_ts", F.lag("watermark_ts").over(w)).where(
        F.col("previous_watermark_ts").isNotNull()
    )
    delta = lag_seconds("watermark_ts", "previous_watermark_ts")
    return staged.withColumn("delta_seconds", delta).where(F.col("delta_seconds") <= 0).select(
        "pipeline_name", "updated_at", "watermark_ts", "previous_watermark_ts", "delta_seconds",
        F.when(F.col("delta_seconds") < 0, F.lit("rewind")).otherwise(F.lit("stall")).alias("kind"),
    )
