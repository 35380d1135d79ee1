"""Data-quality reports over the raw source records.

The source is the only table that grows with the business, so every report
here is a single scan with grouped aggregates; ids are the grouping key only
where the question is about ids (republished records).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch.operators.extract import with_payload_problem

DAY = 86_400

# SQL over the raw table stating what the report returns, used to test the
# DataFrame code.
REPUBLISHED_RECORDS_SQL = """
SELECT id AS feature_id, count(*) AS rows,
       count(DISTINCT coalesce(features, chr(0))) AS distinct_payloads,
       count(*) - count(DISTINCT (flow_published_at, received_at, features, grower_id)) AS identical_rows,
       min(flow_published_at) AS first_published_at, max(flow_published_at) AS last_published_at
FROM spray_features
GROUP BY id
HAVING count(*) >= 2
"""


def lag_seconds(later: str, earlier: str) -> F.Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    micros = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return (micros / F.lit(1_000_000)).cast("long")


def source_daily_profile(source: DataFrame, candidates: DataFrame) -> DataFrame:
    """Records, distinct ids, missing and unparsable payloads and candidates per UTC publish date."""
    per_day = with_payload_problem(source).groupBy(F.to_date("flow_published_at").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("features").isNull()).alias("null_payloads"),
        F.count_if(F.col("reason").isin("invalid_json", "not_object")).alias("invalid_payloads"),
    )
    cands = candidates.groupBy(F.to_date("flow_published_at").alias("publish_date")).agg(
        F.count(F.lit(1)).alias("candidates")
    )
    joined = per_day.join(cands, per_day.publish_date.eqNullSafe(cands.publish_date), "left")
    return joined.select(
        per_day.publish_date, "records", "distinct_ids", "null_payloads", "invalid_payloads",
        F.coalesce(cands.candidates, F.lit(0)).alias("candidates"),
    )


def republished_records(source: DataFrame) -> DataFrame:
    """Ids delivered in two or more rows, with distinct payloads, exact repeats and publish span."""
    combo = F.struct("flow_published_at", "received_at", "features", "grower_id")
    return (
        source.groupBy(F.col("id").alias("feature_id"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            # A struct is never null, so a null payload counts as one value.
            F.count_distinct(F.struct("features")).alias("distinct_payloads"),
            F.count_distinct(combo).alias("_combos"),
            F.min("flow_published_at").alias("first_published_at"),
            F.max("flow_published_at").alias("last_published_at"),
        )
        .where(F.col("rows") >= 2)
        .select(
            "feature_id", "rows", "distinct_payloads",
            (F.col("rows") - F.col("_combos")).alias("identical_rows"),
            "first_published_at", "last_published_at",
        )
    )


def mark_intervals(watermarks: DataFrame, pipeline: str) -> DataFrame:
    """When each mark of a job was in force: ``[_start, _end)`` with the mark.

    The mark in force at time t is the one written last at or before t; marks
    written at the same instant resolve to the largest.  The history has one
    row per run, so this window over one job's rows is small.
    """
    marks = (
        watermarks.where(F.col("pipeline_name") == pipeline)
        .groupBy(F.col("updated_at").alias("_start"))
        .agg(F.max("watermark_ts").alias("_mark"))
    )
    return marks.withColumn("_end", F.lead("_start").over(Window.orderBy("_start")))


def late_arrivals_behind_watermark(source: DataFrame, watermarks: DataFrame,
                                   pipeline: str = "name_resolution") -> DataFrame:
    """Source rows that landed after the watermark in force had passed their publish time.

    The mark in force on arrival is a range lookup.  It is answered by an
    equi-join on the arrival date against the mark intervals exploded to the
    days they cover (a broadcast of about one row per run and day), followed
    by the exact range test, so no row is compared with the whole history.
    Arrivals after the last mark was written are keyed to that mark's day.
    """
    intervals = mark_intervals(watermarks, pipeline)
    last = intervals.agg(F.max("_start")).first()[0]
    rows = source.where(F.col("flow_published_at").isNotNull() & F.col("features").isNotNull())
    if last is None:
        return rows.select(
            F.col("id").alias("feature_id"), "grower_id", "flow_published_at", "received_at",
            F.lit(None).cast("timestamp").alias("watermark_ts"), F.lit(None).cast("long").alias("lag_seconds"),
        ).where(F.lit(False))
    days = intervals.select(
        "_start", "_end", "_mark",
        F.explode(F.sequence(F.to_date("_start"), F.to_date(F.coalesce("_end", "_start")))).alias("_day"),
    )
    keyed = rows.withColumn("_day", F.least(F.to_date("received_at"), F.to_date(F.lit(last))))
    in_force = (F.col("received_at") >= F.col("_start")) & (
        F.col("_end").isNull() | (F.col("received_at") < F.col("_end"))
    )
    late = keyed.join(F.broadcast(days), "_day").where(in_force & (F.col("flow_published_at") <= F.col("_mark")))
    return late.select(
        F.col("id").alias("feature_id"), "grower_id", "flow_published_at", "received_at",
        F.col("_mark").alias("watermark_ts"),
        lag_seconds("received_at", "flow_published_at").alias("lag_seconds"),
    )


def is_late(max_delay_seconds: int = DAY) -> F.Column:
    """True when a row landed more than ``max_delay_seconds`` after its publish time, never null."""
    lag = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("flow_published_at"))
    return F.coalesce(F.col("flow_published_at").isNotNull() & (lag > F.lit(max_delay_seconds * 1_000_000)),
                      F.lit(False))


def late_rows(source: DataFrame, max_delay_seconds: int = DAY) -> DataFrame:
    """Rows that landed more than ``max_delay_seconds`` after their publish time."""
    return source.where(is_late(max_delay_seconds))


def late_row_report(late: DataFrame) -> DataFrame:
    return late.select(
        F.col("id").alias("feature_id"), "grower_id", "flow_published_at", "received_at",
        lag_seconds("received_at", "flow_published_at").alias("lag_seconds"),
    )


def quarantine_clearance(checked: DataFrame) -> DataFrame:
    """Per record with a bad payload, when a valid version landed after the last bad one.

    ``checked`` holds all source rows with ``reason``, null where the payload
    is valid.
    """
    bad = checked.where("reason IS NOT NULL").groupBy(F.col("id").alias("feature_id")).agg(
        F.count(F.lit(1)).alias("bad_rows"),
        F.max("received_at").alias("last_bad_received_at"),
        F.min_by("reason", F.struct(-F.unix_micros("received_at"), F.col("reason"))).alias("last_reason"),
    )
    valid = checked.where("reason IS NULL").select(F.col("id").alias("feature_id"), "received_at")
    cleared = valid.join(bad, "feature_id").where("received_at > last_bad_received_at").groupBy("feature_id").agg(
        F.min("received_at").alias("cleared_at")
    )
    return bad.join(cleared, "feature_id", "left")


def marked_quarantine(bad: DataFrame, clearance: DataFrame) -> DataFrame:
    """The quarantined rows with ``cleared_at`` of their record, null while no valid version has landed."""
    cleared = clearance.select(F.col("feature_id").alias("id"), "cleared_at")
    return bad.join(cleared, "id", "left").select(*bad.columns, "cleared_at")
