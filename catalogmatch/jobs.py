"""Ready-to-run jobs: each takes a Spark session and the folder of input tables.

Every job reads the Parquet tables it needs from ``folder`` (one
``<table>.parquet`` per table), builds its plan with the operators of this
package and returns the result as a DataFrame.  Jobs that keep state (the
daily run, streams, merges) write to a fresh folder under the session's
shared folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogmatch import session as S
from catalogmatch.functions.text import strip_ws
from catalogmatch.operators import cascade as C
from catalogmatch.operators import dictionaries as D
from catalogmatch.operators import extract as E
from catalogmatch.operators import fuzzy as Z
from catalogmatch.operators import steps as ST
from catalogmatch.plans import approximate as A
from catalogmatch.plans import cycle as CY
from catalogmatch.plans import dictionary_use as U
from catalogmatch.plans import field_use as FU
from catalogmatch.plans import recovery as RC
from catalogmatch.plans import reports as R
from catalogmatch.plans import review as V
from catalogmatch.plans import run_history as H
from catalogmatch.plans import runs as RN
from catalogmatch.plans import source_quality as Q
from catalogmatch.plans import suggestions as SG
from catalogmatch.sources.tables import SOURCE, Tables, stream_path
from catalogmatch.streaming import stream as ST_

DEFAULT_CLOCK = dt.datetime(2025, 11, 1, 6, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_RUN_ID = RN.new_run_id(DEFAULT_CLOCK)
REWIND_TO = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)


def _tables(spark: SparkSession, folder: str) -> Tables:
    S.configure(spark)
    S.ship_package(spark)
    return Tables(spark, folder)


def _dicts(t: Tables) -> C.Dictionaries:
    return C.Dictionaries(t.product_catalog, t.abbreviation_dictionary, t.exact_mapping, t.custom_rules)


def _candidates(t: Tables, watermark: dt.datetime | None = None) -> DataFrame:
    return E.extract_candidates(E.incremental_scan(t.spray_features, watermark))


def _decisions(t: Tables, protect_npk: bool = False) -> DataFrame:
    return C.match_cascade(_candidates(t), _dicts(t), protect_npk=protect_npk)


# Extraction ------------------------------------------------------------------


def incremental_scan(spark: SparkSession, folder: str) -> DataFrame:
    return E.incremental_scan(_tables(spark, folder).spray_features)


def extract_product(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_product(incremental_scan(spark, folder))


def extract_tank_mix(spark: SparkSession, folder: str) -> DataFrame:
    return E.extract_tank_mix(incremental_scan(spark, folder))


def extract_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return _candidates(_tables(spark, folder))


def dedup_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return E.dedup_candidates(E.name_occurrences(incremental_scan(spark, folder)))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return E.high_water_mark(extract_candidates(spark, folder))


def _set_apart(spark: SparkSession, source: DataFrame) -> tuple[DataFrame, DataFrame, str]:
    """Write valid records as they are, and those with bad payloads apart with their reason; also returns the folder."""
    path = S.new_folder(spark, "checked-records")
    checked = source.withColumn("reason", E.payload_problem(F.col("features")))
    checked.where("reason IS NULL").drop("reason").write.parquet(f"{path}/valid")
    checked.where("reason IS NOT NULL").write.parquet(f"{path}/bad")
    valid = spark.read.schema(source.schema).parquet(f"{path}/valid")
    return valid, spark.read.schema(checked.schema).parquet(f"{path}/bad"), path


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set records with bad payloads apart; returns them with their reason."""
    bad = _set_apart(spark, _tables(spark, folder).spray_features)[1]
    return bad.select(F.col("id").alias("feature_id"), "flow_published_at", "received_at", "reason")


# Dictionaries ------------------------------------------------------------------


def catalog_index(spark: SparkSession, folder: str) -> DataFrame:
    return D.catalog_index(_tables(spark, folder).product_catalog)


def abbreviation_index(spark: SparkSession, folder: str) -> DataFrame:
    return D.abbreviation_index(_tables(spark, folder).abbreviation_dictionary)


def alias_index(spark: SparkSession, folder: str) -> DataFrame:
    return D.alias_index(_tables(spark, folder).exact_mapping)


def active_rules(spark: SparkSession, folder: str) -> DataFrame:
    return D.active_rules(_tables(spark, folder).custom_rules)


def invalid_rules(spark: SparkSession, folder: str) -> DataFrame:
    return D.invalid_rules(_tables(spark, folder).custom_rules)


def catalog_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return D.catalog_name_conflicts(_tables(spark, folder).product_catalog)


def dictionary_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return D.dictionary_key_conflicts(t.abbreviation_dictionary, t.exact_mapping)


def alias_orphans(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return D.alias_orphans(t.exact_mapping, t.product_catalog)


def abbreviation_unreachable_keys(spark: SparkSession, folder: str) -> DataFrame:
    return D.abbreviation_unreachable_keys(_tables(spark, folder).abbreviation_dictionary)


def dictionary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each dictionary into an empty stored table twice; the second merge adds nothing."""
    t = _tables(spark, folder)
    root = S.new_folder(spark, "dictionaries")
    specs = [
        ("abbreviation", t.abbreviation_dictionary, F.upper("abbreviation"), "expansion"),
        ("alias", t.exact_mapping, F.upper("raw_text"), "normalized_name"),
        ("rule", t.custom_rules, F.col("pattern"), "normalized_name"),
    ]
    out = None
    for name, rows, key, target in specs:
        keyed = rows.withColumn("merge_key", key)
        path = f"{root}/{name}"
        keyed.limit(0).write.parquet(path)
        for _ in range(2):
            existing = spark.read.parquet(path)
            D.dictionary_merge(existing, keyed, "merge_key").write.mode("append").parquet(path)
        stored = spark.read.parquet(path).select(
            F.lit(name).alias("dictionary"), "merge_key", F.col("id").cast("int"), F.col(target).alias("target")
        )
        out = stored if out is None else out.unionByName(stored)
    return out


# Matching steps ------------------------------------------------------------------


def junk_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ST.junk_filter(extract_candidates(spark, folder))


def exact_map_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ST.exact_map_match(_candidates(t), t.exact_mapping)


def catalog_exact_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ST.catalog_exact_match(_candidates(t), t.product_catalog)


def abbreviation_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ST.abbreviation_match(_candidates(t), t.abbreviation_dictionary, t.product_catalog)


def npk_match(spark: SparkSession, folder: str) -> DataFrame:
    return ST.npk_match(extract_candidates(spark, folder))


def two_four_d_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ST.two_four_d_match(_candidates(t), t.product_catalog)


def custom_rule_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ST.custom_rule_match(_candidates(t), t.custom_rules)


def fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return ST.fuzzy_step_match(_candidates(t), t.product_catalog)


def match_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(_tables(spark, folder)).select(*C.CASCADE_COLUMNS)


def match_cascade_protect_npk(spark: SparkSession, folder: str) -> DataFrame:
    return _decisions(_tables(spark, folder), protect_npk=True).select(*C.CASCADE_COLUMNS)


def unmatched_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return R.unmatched(_decisions(_tables(spark, folder)))


# Reports over decisions ------------------------------------------------------------------


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.run_summary(_decisions(_tables(spark, folder)))


def method_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return R.method_breakdown(_decisions(_tables(spark, folder)))


def match_rate_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return R.match_rate_by_day(_decisions(_tables(spark, folder)))


def match_rate_by_grower(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.match_rate_by_grower(_decisions(t), t.spray_features)


def top_unmatched_names(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_unmatched_names(_decisions(_tables(spark, folder)))


def product_usage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_usage_counts(_decisions(_tables(spark, folder)))


def category_by_month(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.category_by_month(_decisions(t), t.spray_features)


def tank_mix_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return R.tank_mix_pairs(_decisions(_tables(spark, folder)))


def tank_mix_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.tank_mix_size_histogram(extract_candidates(spark, folder))


def npk_usage(spark: SparkSession, folder: str) -> DataFrame:
    return R.npk_usage(_decisions(_tables(spark, folder)))


def grower_daily_products(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.grower_daily_products(_decisions(t), t.spray_features)


def product_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_first_last_seen(_decisions(_tables(spark, folder)))


def rule_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    cands = _candidates(t)
    decisions = C.match_cascade(cands, _dicts(t))
    return R.rule_hit_counts(decisions, D.active_rules(t.custom_rules), ST.rule_matches_alone(cands, t.custom_rules))


def new_unmatched_names(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return R.new_unmatched_names(_decisions(t), t.review_queue)


# Source quality ------------------------------------------------------------------


def source_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Q.source_daily_profile(t.spray_features, _candidates(t))


def republished_records(spark: SparkSession, folder: str) -> DataFrame:
    return Q.republished_records(_tables(spark, folder).spray_features)


def late_arrivals_behind_watermark(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return Q.late_arrivals_behind_watermark(t.spray_features, t.pipeline_watermark)


def quarantine_clearance(spark: SparkSession, folder: str) -> DataFrame:
    """Report which records with bad payloads were cleared.

    Writes the valid rows as they are, and the bad ones apart with their reason
    and ``cleared_at``.
    """
    valid, bad, path = _set_apart(spark, _tables(spark, folder).spray_features)
    report = Q.quarantine_clearance(bad.unionByName(valid, allowMissingColumns=True))
    Q.marked_quarantine(bad, report).write.parquet(f"{path}/quarantine")
    return report


# Use of the dictionaries ------------------------------------------------------------------


def alias_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.alias_effectiveness(_candidates(t), t.exact_mapping, V.promote_accepted_reviews(t.review_decisions, t.exact_mapping))


def rule_overlap_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.rule_overlap_report(_candidates(t), t.custom_rules)


def catalog_coverage_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage per category; the products not in use are written to the shared folder."""
    t = _tables(spark, folder)
    path = S.new_folder(spark, "catalog-use")
    U.catalog_use(_decisions(t), t.product_catalog).write.parquet(f"{path}/all")
    used = spark.read.parquet(f"{path}/all")
    used.where("NOT used").select("product_id", "product_name", "category").write.parquet(f"{path}/unused")
    return U.catalog_coverage_by_category(used)


def fuzzy_margin_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return U.fuzzy_margin_report(_decisions(t), t.product_catalog)


def field_application_report(spark: SparkSession, folder: str) -> DataFrame:
    """Products applied to each field over the season."""
    t = _tables(spark, folder)
    return FU.field_application_report(t.spray_features, t.record_fields, _dicts(t))


# Run history ------------------------------------------------------------------


def current_watermark(spark: SparkSession, folder: str) -> DataFrame:
    return H.current_watermark(_tables(spark, folder).pipeline_watermark)


def recent_runs(spark: SparkSession, folder: str) -> DataFrame:
    return H.recent_runs(_tables(spark, folder).run_log)


def run_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_duration_stats(_tables(spark, folder).run_log)


def failed_runs_report(spark: SparkSession, folder: str) -> DataFrame:
    return H.failed_runs_report(_tables(spark, folder).run_log)


def run_log_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return H.run_log_consistency(_tables(spark, folder).run_log)


def watermark_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    return H.watermark_rewinds(_tables(spark, folder).pipeline_watermark)


# Review ------------------------------------------------------------------


def open_review_items(spark: SparkSession, folder: str) -> DataFrame:
    """Export the open items as JSON for reviewers; returns the exported items."""
    queue = _tables(spark, folder).review_queue
    path = S.new_folder(spark, "open-items")
    V.export_open_items(queue, path)
    return spark.read.schema(V.OPEN_ITEM_SCHEMA).json(path)


def reviewer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return V.reviewer_scorecard(_tables(spark, folder).review_votes)


def _take_in_reviews(spark: SparkSession, folder: str, files: str) -> str:
    """Take in reviewers' decision files, one decision a line: write the queue's new state and each decision's outcome."""
    queue = _tables(spark, folder).review_queue
    decisions = V.read_decisions(spark, files, multi_line=False)
    root = S.new_folder(spark, "review-ingest")
    V.apply_review_decisions(queue, decisions).write.parquet(f"{root}/queue_state")
    V.decision_outcomes(queue, decisions).write.parquet(f"{root}/outcomes")
    return root


def ingest_review_files(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """The outcome of every decision in reviewers' files, decisions on unknown items included."""
    return spark.read.parquet(f"{_take_in_reviews(spark, folder, files)}/outcomes")


def apply_review_files(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """The review queue's state after the decisions in reviewers' files."""
    return spark.read.parquet(f"{_take_in_reviews(spark, folder, files)}/queue_state")


def review_queue_collapsed(spark: SparkSession, folder: str) -> DataFrame:
    return V.review_queue_collapsed(_tables(spark, folder).review_queue)


def review_backlog_age(spark: SparkSession, folder: str) -> DataFrame:
    return V.review_backlog_age(_tables(spark, folder).review_queue)


def review_decision_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return V.review_decision_conflicts(_tables(spark, folder).review_decisions)


def review_throughput_daily(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return V.review_throughput_daily(t.review_decisions, t.review_queue)


def promote_accepted_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Merge accepted reviews into a table of promoted aliases; returns what was promoted."""
    t = _tables(spark, folder)
    RC.merge_accepted_reviews(t.review_decisions, t.exact_mapping, S.new_folder(spark, "promoted-aliases"))
    return V.promote_accepted_reviews(t.review_decisions, t.exact_mapping)


def queue_vs_cascade_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    open_names = V.open_queue_names(t.review_queue)
    resolved = C.resolve_names(
        open_names.select(F.col("stripped_name").alias("raw_product_name")).distinct(), _dicts(t)
    )
    return V.queue_vs_cascade_drift(open_names, resolved)


# Suggestions ------------------------------------------------------------------


def fuzzy_top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    names = R.unmatched(_decisions(t)).select(strip_ws(F.col("raw_product_name")).alias("raw_product_name"))
    return Z.top_candidates(names, t.product_catalog, 3)


def fuzzy_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return SG.fuzzy_threshold_sweep(_decisions(t), t.product_catalog)


def similar_catalog_names(spark: SparkSession, folder: str) -> DataFrame:
    return Z.similar_catalog_names(_tables(spark, folder).product_catalog, 95.0)


def unmatched_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return SG.unmatched_name_clusters(R.unmatched(_decisions(_tables(spark, folder))))


def category_guess_for_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    decisions = _decisions(_tables(spark, folder)).checkpoint()
    return SG.category_guess_for_unmatched(decisions, R.unmatched(decisions))


# Approximate reports ------------------------------------------------------------------


def approx_distinct_names_daily(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_names_daily(extract_candidates(spark, folder))


def approx_heavy_unmatched_names(spark: SparkSession, folder: str) -> DataFrame:
    unmatched = R.unmatched(_decisions(_tables(spark, folder))).checkpoint()
    return A.heavy_hitters(unmatched, "raw_product_name")


def approx_confidence_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_confidence_quantiles(_decisions(_tables(spark, folder)))


def audit_sample_by_method(spark: SparkSession, folder: str) -> DataFrame:
    decisions = _decisions(_tables(spark, folder)).checkpoint()
    return A.audit_sample_by_method(decisions)


# The daily job and its sinks ------------------------------------------------------------------


def _store(spark: SparkSession, folder: str) -> RN.Store:
    return RN.Store(spark, S.new_folder(spark, "store"), base=folder)


def _run(spark: SparkSession, folder: str, pipeline: str = RN.DAILY, **kw) -> tuple[RN.Store, DataFrame, dict]:
    _tables(spark, folder)
    store = _store(spark, folder)
    written, counts = RN.incremental_run(RN.Inputs(spark, folder), store, DEFAULT_RUN_ID, DEFAULT_CLOCK,
                                         pipeline, **kw)
    return store, written, counts


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job from the daily pipeline's current watermark; returns the decisions written."""
    return _run(spark, folder)[1]


def dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily job's decisions without writing anything."""
    return _run(spark, folder, dry_run=True)[1]


def backfill_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history under the backfill pipeline's own watermark."""
    return _run(spark, folder, RN.BACKFILL)[1]


def rewind_and_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Rewind the daily watermark to 2025-08-01, then run the daily job from there."""
    _tables(spark, folder)
    store = _store(spark, folder)
    latest = RN.as_utc(store.watermarks().agg(F.max("updated_at")).first()[0])
    clock = max(DEFAULT_CLOCK, latest + dt.timedelta(seconds=1)) if latest else DEFAULT_CLOCK
    RN.rewind(store, RN.DAILY, REWIND_TO, clock - dt.timedelta(microseconds=1), RN.new_run_id(clock, "rewind"))
    written, _ = RN.incremental_run(RN.Inputs(spark, folder), store, DEFAULT_RUN_ID, clock)
    return written.select(
        "run_id", "feature_id", "flow_published_at", "raw_product_name", "match_method", "normalized_name",
        "product_id", "confidence", "decided_at",
    )


def late_record_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Decide the records that landed behind the daily watermark and that no daily run reads."""
    _tables(spark, folder)
    written = RC.recover_late_records(RN.Inputs(spark, folder), _store(spark, folder), RN.new_run_id(DEFAULT_CLOCK, pipeline=RC.RECOVERY), DEFAULT_CLOCK)
    return written.select(
        "feature_id", "flow_published_at", "raw_product_name", "match_method", "normalized_name", "product_id", "category", "npk_analysis", "confidence"
    )


def redecide_after_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """Make accepted reviews aliases, decide history since 2025-08-01 again, and report what changed."""
    t = _tables(spark, folder)
    store = RN.Store(spark, S.new_folder(spark, "store"))
    inputs = RN.Inputs(spark, folder, extra_aliases=store.path("promoted_aliases"))
    return RC.redecide_after_promotion(inputs, store, t.review_decisions, REWIND_TO, DEFAULT_CLOCK)


def decision_log(spark: SparkSession, folder: str) -> DataFrame:
    """Write every candidate's decision under one run id; report the rows written."""
    t = _tables(spark, folder)
    store = _store(spark, folder)
    decisions = RN.decide(t.spray_features, _dicts(t), RN.DEFAULT_WATERMARK, DEFAULT_RUN_ID, DEFAULT_CLOCK)
    store.write_run("decisions", decisions, DEFAULT_RUN_ID)
    return RN.decision_log_counts(store.decisions_of(DEFAULT_RUN_ID), DEFAULT_RUN_ID)


def review_queue_append(spark: SparkSession, folder: str) -> DataFrame:
    """Queue the unmatched candidates of a run as open items; returns the rows queued."""
    t = _tables(spark, folder)
    store = _store(spark, folder)
    decisions = RN.decide(t.spray_features, _dicts(t), RN.DEFAULT_WATERMARK, DEFAULT_RUN_ID, DEFAULT_CLOCK)
    store.write_run("review_queue", RN.queue_rows(decisions, DEFAULT_CLOCK), DEFAULT_RUN_ID)
    return spark.read.parquet(store.path("review_queue")).select(*RN.QUEUE_COLUMNS)


def daily_cycle_with_review_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly daily-job runs with review decisions applied and accepted answers promoted between them."""
    t = _tables(spark, folder)
    return CY.daily_cycle(spark, folder, _store(spark, folder), t.review_decisions, CY.default_clocks())


def run_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """The run-log row of one daily run."""
    store = _run(spark, folder)[0]
    return store.run_log().where(F.col("run_id") == DEFAULT_RUN_ID)


# Streams ------------------------------------------------------------------


def _stream_paths(spark: SparkSession) -> dict[str, str]:
    root = S.new_folder(spark, "stream")
    return {k: f"{root}/{k}" for k in ("store", "checkpoint", "late", "main")}


def stream_run(spark: SparkSession, folder: str) -> DataFrame:
    """The catch-up stream over the source; returns the deduplicated committed decisions."""
    _tables(spark, folder)
    paths = _stream_paths(spark)
    store = RN.Store(spark, paths["store"])
    source = stream_path(folder, SOURCE)
    ST_.stream_run(spark, source, RN.Inputs(spark, folder), store, paths["checkpoint"], clock=DEFAULT_CLOCK)
    return ST_.final_decisions(store)


def streaming_hourly_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly decision counts per method, kept batch by batch while the source is read as a stream."""
    _tables(spark, folder)
    paths = _stream_paths(spark)
    store = RN.Store(spark, paths["store"])
    source = stream_path(folder, SOURCE)
    ST_.stream_run(spark, source, RN.Inputs(spark, folder), store, paths["checkpoint"], clock=DEFAULT_CLOCK)
    return ST_.hourly_method_counts(store)


def streaming_late_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The late-data side table of a stream over the source."""
    _tables(spark, folder)
    paths = _stream_paths(spark)
    source = stream_path(folder, SOURCE)
    ST_.quarantine_late_rows(spark, source, paths["main"], paths["late"], paths["checkpoint"])
    return spark.read.parquet(paths["late"]).drop("batch_id")
