"""The daily job and its stored state.

A run reads the source records published since its job's current watermark,
resolves every candidate and appends to four tables kept in one folder:

* ``decisions``: every candidate's decision, partitioned by ``run_id``;
* ``review_queue``: the unmatched candidates, partitioned by ``run_id``;
* ``watermarks``: one row per committed run, carrying its ``run_id``;
* ``run_log``: one row per attempt, with counts, duration and status.

Parquet has no multi-table transaction, so a run commits by writing its
watermark row last.  Each run's rows have a folder of their own in every
table, so a retried run replaces its own partial output, also by nothing; a run
that was committed before is never decided again.  Readers that keep only runs with a watermark row never
see a partial run.  The decisions are written once and read back, so the
queue, the summary and the new watermark all come from the same stored rows.

Tables that existed before the store (an older watermark history, run log or
review queue) can be named as a base folder; they are read alongside the
store's own rows and never written.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch.operators import cascade as C
from catalogmatch.operators import extract as E
from catalogmatch.plans import reports as R
from catalogmatch.plans.run_history import DEFAULT_WATERMARK, current_watermark
from catalogmatch.session import new_folder
from catalogmatch.sources.tables import (
    ABBREVIATIONS, ALIASES, CATALOG, REVIEW_QUEUE, RULES, RUN_LOG, SOURCE, WATERMARKS, read_table,
)

DAILY = "name_resolution"
STREAM = "name_resolution_stream"
BACKFILL = "name_resolution_backfill"

DECISION_COLUMNS = [
    "run_id", "feature_id", "flow_published_at", "raw_product_name", "matched_text", "match_method",
    "normalized_name", "product_id", "category", "npk_analysis", "confidence", "notes", "decided_at",
]
QUEUE_COLUMNS = [
    "feature_id", "flow_published_at", "raw_product_name", "run_id", "queued_at",
    "resolved", "resolved_at", "resolved_by", "resolution_note",
]
WATERMARK_SCHEMA = "pipeline_name string, watermark_ts timestamp, updated_at timestamp, run_id string"
RUN_LOG_SCHEMA = (
    "run_id string, watermark_start timestamp, watermark_end timestamp, total_candidates bigint, "
    "resolved bigint, queued_for_review bigint, junk bigint, duration_seconds double, status string, "
    "error_message string, logged_at timestamp"
)


def as_utc(value: dt.datetime | None) -> dt.datetime | None:
    """A timestamp collected from Spark (naive, in the local zone) as an aware UTC value."""
    if value is None:
        return None
    return value.astimezone(dt.timezone.utc)


def new_run_id(clock: dt.datetime, salt: str = "", pipeline: str = DAILY) -> str:
    """``run_<yyyymmdd>_<hhmmss>_<6 hex>`` for a run of ``pipeline`` starting at ``clock`` (UTC)."""
    stamp = clock.astimezone(dt.timezone.utc)
    tail = hashlib.sha1(f"{pipeline}|{stamp.isoformat()}|{salt}".encode()).hexdigest()[:6]
    return f"run_{stamp:%Y%m%d_%H%M%S}_{tail}"


class Store:
    """The job's tables under one folder, with optional read-only base tables."""

    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(jpath)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = self.path(name)
        if self._exists(path):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.createDataFrame([], schema)

    def _base(self, name: str) -> DataFrame | None:
        if self.base is None:
            return None
        return read_table(self.spark, self.base, name)

    # Writers -----------------------------------------------------------------

    def write_run(self, name: str, df: DataFrame, run_id: str) -> None:
        """Replace a run's rows of a table by those of ``df``, leaving other runs untouched."""
        df.drop("run_id").write.mode("overwrite").parquet(f"{self.path(name)}/run_id={run_id}")

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    # Readers -----------------------------------------------------------------

    def decisions_of(self, run_id: str) -> DataFrame:
        """The stored decisions of one run, committed or not."""
        df = self.spark.read.schema(decision_schema()).parquet(self.path("decisions")).where(F.col("run_id") == run_id)
        return df.select(*DECISION_COLUMNS)

    def watermarks(self) -> DataFrame:
        own = self._read("watermarks", WATERMARK_SCHEMA).select("pipeline_name", "watermark_ts", "updated_at", "run_id")
        base = self._base(WATERMARKS)
        if base is None:
            return own
        return base.withColumn("run_id", F.lit(None).cast("string")).unionByName(own)

    def committed_runs(self) -> DataFrame:
        return self.watermarks().where(F.col("run_id").isNotNull()).select("run_id").distinct()

    def decisions(self) -> DataFrame:
        """Decisions of committed runs only."""
        path = self.path("decisions")
        if not self._exists(path):
            return self.spark.createDataFrame([], decision_schema())
        df = self.spark.read.schema(decision_schema()).parquet(path).select(*DECISION_COLUMNS)
        return df.join(self.committed_runs(), "run_id", "left_semi")

    def review_queue(self) -> DataFrame:
        """The review queue: the base table plus queue rows of committed runs."""
        own = self._read("review_queue", _queue_schema()).select(*QUEUE_COLUMNS)
        own = own.join(self.committed_runs(), "run_id", "left_semi")
        base = self._base(REVIEW_QUEUE)
        return own if base is None else base.select(*QUEUE_COLUMNS).unionByName(own)

    def run_log(self) -> DataFrame:
        own = self._read("run_log", RUN_LOG_SCHEMA)
        base = self._base(RUN_LOG)
        if base is None:
            return own
        base = base.select(
            *[F.col(c).cast(t) for c, t in _run_log_types() if c != "junk"]
        ).withColumn("junk", F.lit(None).cast("bigint"))
        return base.unionByName(own)

    def watermark(self, pipeline: str, besides: str | None = None) -> dt.datetime:
        """The current watermark of ``pipeline``, as if the run ``besides`` had not been committed."""
        marks = self.watermarks().where(F.col("pipeline_name") == pipeline)
        if besides is not None:
            marks = marks.where(~F.col("run_id").eqNullSafe(besides))
        row = current_watermark(marks).first()
        return as_utc(row.watermark_ts) if row is not None and row.watermark_ts is not None else DEFAULT_WATERMARK


def _run_log_types() -> list[tuple[str, str]]:
    return [tuple(part.strip().split(" ")) for part in RUN_LOG_SCHEMA.split(",")]


def decision_schema() -> str:
    types = {
        "flow_published_at": "timestamp", "confidence": "double", "decided_at": "timestamp",
    }
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in DECISION_COLUMNS)


def _queue_schema() -> str:
    types = {
        "flow_published_at": "timestamp", "queued_at": "timestamp", "resolved": "boolean",
        "resolved_at": "timestamp",
    }
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in QUEUE_COLUMNS)


@dataclass
class Inputs:
    """Where a run reads the source and the dictionaries."""

    spark: SparkSession
    folder: str
    extra_aliases: str | None = None

    def source(self) -> DataFrame:
        return read_table(self.spark, self.folder, SOURCE)

    def dictionaries(self) -> C.Dictionaries:
        """The dictionaries, read afresh so every run sees the current rows.

        ``extra_aliases`` names a folder of alias rows added since (such as
        promoted review answers); when it exists they join the alias table.
        """
        tables = [read_table(self.spark, self.folder, name) for name in (CATALOG, ABBREVIATIONS, ALIASES, RULES)]
        if self.extra_aliases and Store(self.spark, self.extra_aliases)._exists(self.extra_aliases):
            extra = self.spark.read.parquet(self.extra_aliases).select(*tables[2].columns)
            tables[2] = tables[2].unionByName(extra)
        return C.Dictionaries(*tables)


def written_once(candidates: DataFrame) -> DataFrame:
    """The candidates as a table of their own, as several steps read them and parsing the payloads is slow."""
    spark = candidates.sparkSession
    path = new_folder(spark, "candidates")
    candidates.write.parquet(path)
    return spark.read.schema(candidates.schema).parquet(path)


def decide(source: DataFrame, d: C.Dictionaries, watermark: dt.datetime, run_id: str, clock: dt.datetime,
           threshold: float = C.DEFAULT_THRESHOLD, protect_npk: bool = False,
           until: dt.datetime | None = None) -> DataFrame:
    """The decision rows of one run: every candidate after ``watermark``, resolved and stamped.

    With ``until``, records published later are not yet visible (for replaying
    history run by run).
    """
    if until is not None:
        source = source.where(F.col("flow_published_at") <= F.lit(until))
    candidates = written_once(E.extract_candidates(E.incremental_scan(source, watermark)))
    return stamped(C.match_cascade(candidates, d, threshold, protect_npk), run_id, clock)


def stamped(decisions: DataFrame, run_id: str, clock: dt.datetime) -> DataFrame:
    """Decisions as rows of the decision log."""
    return decisions.withColumns({"run_id": F.lit(run_id), "decided_at": F.lit(clock).cast("timestamp")}).select(*DECISION_COLUMNS)


def queue_rows(decisions: DataFrame, clock: dt.datetime) -> DataFrame:
    """Review-queue rows for the unmatched decisions, open and unassigned."""
    return decisions.where(F.col("match_method") == "no_match").select(
        "feature_id", "flow_published_at", "raw_product_name", "run_id",
        F.lit(clock).cast("timestamp").alias("queued_at"),
        F.lit(False).alias("resolved"),
        F.lit(None).cast("timestamp").alias("resolved_at"),
        F.lit(None).cast("string").alias("resolved_by"),
        F.lit(None).cast("string").alias("resolution_note"),
    )


def summarize(decisions: DataFrame) -> dict:
    """Run counts as Python values: one small aggregate row."""
    row = R.run_summary(decisions.withColumn("is_resolved", ~F.col("match_method").isin("junk", "no_match"))).first()
    return row.asDict()


def run_log_row(spark: SparkSession, run_id: str, start: dt.datetime | None, end: dt.datetime | None,
                counts: dict, duration: float, status: str, error: str | None, clock: dt.datetime) -> DataFrame:
    row = (
        run_id, start, end, counts.get("total_candidates"), counts.get("resolved"), counts.get("queued_for_review"),
        counts.get("junk"), round(duration, 3), status, error, clock,
    )
    return spark.createDataFrame([row], RUN_LOG_SCHEMA)


#: The stages of a run, in order; each may fail.
STAGES = ("load_dictionaries", "read_watermark", "extract", "match", "write_decisions", "write_queue", "write_watermark")


def incremental_run(inputs: Inputs, store: Store, run_id: str, clock: dt.datetime, pipeline: str = DAILY,
                    dry_run: bool = False, threshold: float = C.DEFAULT_THRESHOLD,
                    after_step: Callable[[str], None] | None = None,
                    until: dt.datetime | None = None,
                    before_stage: Callable[[str], None] | None = None) -> tuple[DataFrame, dict]:
    """Run the job once; returns its decision rows and summary counts.

    The stages, in order: load the dictionaries; read the job's current
    watermark; extract the candidates, which are written once and counted;
    match them; write decisions; write queue rows; append the watermark row
    (the commit).  A run-log row comes last.  With no candidates the run logs
    ``no_new_data`` and leaves the watermark.  A failure at any stage logs
    ``error`` with its message and all that was known by then, and is
    re-raised.  A ``run_id`` that is already committed is not decided again:
    its decisions are returned, and its run-log row is added if it is missing.
    With ``dry_run`` no table of the store is written.  ``before_stage`` is
    called with each stage's name as it begins, ``after_step`` with each
    table's once it is written; ``until`` hides records published after it.
    """
    spark = inputs.spark
    started = time.monotonic()
    begin, notify = before_stage or (lambda stage: None), after_step or (lambda step: None)
    start, end = clock, None
    counts = dict.fromkeys(("total_candidates", "resolved", "queued_for_review", "junk"), 0)

    def add_log_row(status: str, error: str | None = None) -> None:
        row = run_log_row(spark, run_id, start, end, counts, time.monotonic() - started, status, error, clock)
        store.append("run_log", row)

    def log(status: str) -> None:
        add_log_row(status)
        notify("run_log")

    try:
        begin("load_dictionaries")
        dictionaries = inputs.dictionaries()
        begin("read_watermark")
        start = store.watermark(pipeline, besides=run_id)
        committed = None if dry_run else store.watermarks().where(F.col("run_id") == run_id).first()
        if committed is not None:
            written = store.decisions_of(run_id)
            counts, end = summarize(written), as_utc(committed.watermark_ts)
            if store.run_log().where((F.col("run_id") == run_id) & (F.col("status") == "success")).isEmpty():
                log("success")
            return written, counts
        begin("extract")
        source = inputs.source()
        if until is not None:
            source = source.where(F.col("flow_published_at") <= F.lit(until))
        candidates = written_once(E.extract_candidates(E.incremental_scan(source, start)))
        total = candidates.count()
        if total:
            counts["total_candidates"] = total
            begin("match")
        decisions = stamped(C.match_cascade(candidates, dictionaries, threshold), run_id, clock)
        if dry_run:
            decisions = decisions.checkpoint()
            return decisions, summarize(decisions)
        if total:
            begin("write_decisions")
        store.write_run("decisions", decisions, run_id)
        written = store.decisions_of(run_id)
        notify("decisions")
        if total:
            begin("write_queue")
        store.write_run("review_queue", queue_rows(written, clock), run_id)
        notify("review_queue")
        if not total:
            log("no_new_data")
            return written, counts
        counts = summarize(written)
        end = as_utc(written.agg(F.max("flow_published_at")).first()[0])
        begin("write_watermark")
        store.write_run("watermarks", spark.createDataFrame([(pipeline, end, clock, run_id)], WATERMARK_SCHEMA), run_id)
        notify("watermark")
        log("success")
        return written, counts
    except Exception as exc:
        if dry_run:
            raise
        add_log_row("error", str(exc))
        raise


def rewind(store: Store, pipeline: str, to: dt.datetime, clock: dt.datetime, run_id: str) -> None:
    """Append a watermark row that moves ``pipeline`` back to ``to``."""
    mark = store.spark.createDataFrame([(pipeline, to, clock, run_id)], WATERMARK_SCHEMA)
    store.write_run("watermarks", mark, run_id)


def decision_log_counts(written: DataFrame, run_id: str) -> DataFrame:
    """Rows written for a run, with junk and unmatched counts."""
    method = F.col("match_method")
    counts = written.agg(
        F.count(F.lit(1)).alias("rows_written"),
        F.count_if(method == "junk").alias("junk_rows"),
        F.count_if(method == "no_match").alias("no_match_rows"),
    )
    return counts.select(F.lit(run_id).alias("run_id"), "*")
