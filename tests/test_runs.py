"""The daily job's stored state: consecutive runs, dry runs, retries, rewinds and streams."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from catalogmatch import jobs
from catalogmatch import session as S
from catalogmatch.operators import cascade as C
from catalogmatch.operators import extract as E
from catalogmatch.plans import review as V
from catalogmatch.plans import runs as RN
from catalogmatch.sources.tables import SOURCE, Tables, stream_path
from catalogmatch.streaming import stream as ST

UTC = dt.timezone.utc
CLOCK = dt.datetime(2025, 11, 1, 6, tzinfo=UTC)


def _keys(df):
    return sorted((r.feature_id, r.raw_product_name) for r in df.select("feature_id", "raw_product_name").collect())


def _cascade_after(spark, folder, watermark):
    t = Tables(spark, folder)
    d = C.Dictionaries(t.product_catalog, t.abbreviation_dictionary, t.exact_mapping, t.custom_rules)
    return C.match_cascade(E.extract_candidates(E.incremental_scan(t.spray_features, watermark)), d)


def test_consecutive_runs_then_no_new_data(spark, small):
    store = RN.Store(spark, S.new_folder(spark, "t-store"), base=small)
    inputs = RN.Inputs(spark, small)
    start = store.watermark(RN.DAILY)
    written, counts = RN.incremental_run(inputs, store, "run_a", CLOCK)
    expected = _cascade_after(spark, small, start)
    assert _keys(written) == _keys(expected)
    assert counts["total_candidates"] == len(_keys(expected)) > 0
    queued = spark.read.parquet(store.path("review_queue")).where(F.col("run_id") == "run_a").count()
    assert queued == counts["queued_for_review"]
    end = RN.as_utc(written.agg(F.max("flow_published_at")).first()[0])
    assert store.watermark(RN.DAILY) == end

    later = CLOCK + dt.timedelta(days=1)
    written2, counts2 = RN.incremental_run(inputs, store, "run_b", later)
    assert written2.count() == 0 and counts2["total_candidates"] == 0
    assert store.watermark(RN.DAILY) == end
    log = {r.run_id: r.status for r in store.run_log().where(F.col("run_id").isin("run_a", "run_b")).collect()}
    assert log == {"run_a": "success", "run_b": "no_new_data"}


def test_dry_run_writes_nothing(spark, small):
    root = S.new_folder(spark, "t-dry")
    store = RN.Store(spark, root, base=small)
    written, counts = RN.incremental_run(RN.Inputs(spark, small), store, "run_dry", CLOCK, dry_run=True)
    assert written.count() == counts["total_candidates"] > 0
    assert not os.path.exists(root.removeprefix("file:"))


def test_retry_after_partial_write_leaves_one_clean_run(spark, small):
    store = RN.Store(spark, S.new_folder(spark, "t-retry"), base=small)
    inputs = RN.Inputs(spark, small)

    class Stop(RuntimeError):
        pass

    def stop_after_decisions(step):
        if step == "decisions":
            raise Stop("stopped")

    try:
        RN.incremental_run(inputs, store, "run_r", CLOCK, after_step=stop_after_decisions)
    except Stop:
        pass
    assert store.decisions().where(F.col("run_id") == "run_r").count() == 0
    written, counts = RN.incremental_run(inputs, store, "run_r", CLOCK)
    stored = store.decisions().where(F.col("run_id") == "run_r")
    assert stored.count() == stored.select("feature_id", "raw_product_name").distinct().count() == written.count()
    assert store.review_queue().where(F.col("run_id") == "run_r").count() == counts["queued_for_review"]
    assert store.watermarks().where(F.col("run_id") == "run_r").count() == 1
    statuses = sorted(r.status for r in store.run_log().where(F.col("run_id") == "run_r").collect())
    assert statuses == ["error", "success"]


@pytest.mark.parametrize("step", ["decisions", "review_queue", "watermark", "run_log"])
def test_retry_after_any_step_keeps_every_decision(spark, small, step):
    """A run that stops after a step and is tried again, with newer records there, leaves its decisions once."""
    store = RN.Store(spark, S.new_folder(spark, "t-step"), base=small)
    inputs = RN.Inputs(spark, small)
    until = dt.datetime(2025, 10, 25, tzinfo=UTC)

    def stop(done):
        if done == step:
            raise RuntimeError("stopped " + "x" * 3000)

    with pytest.raises(RuntimeError):
        RN.incremental_run(inputs, store, "run_s", CLOCK, after_step=stop, until=until)
    first = _keys(spark.read.parquet(store.path("decisions")))
    written, _ = RN.incremental_run(inputs, store, "run_s", CLOCK)
    stored = _keys(store.decisions().where("run_id = 'run_s'"))
    assert stored == _keys(written) and set(first) <= set(stored) and len(stored) == len(set(stored))
    log = store.run_log().where("run_id = 'run_s'").collect()
    assert [len(r.error_message) > 3000 for r in log if r.status == "error"] == [True]
    assert sum(r.status == "success" for r in log) == 1


def test_retry_without_rows_clears_partial_output_and_failures_are_logged(spark, small, monkeypatch):
    store = RN.Store(spark, S.new_folder(spark, "t-clear"), base=small)
    inputs = RN.Inputs(spark, small)
    old = store.decisions().limit(0).unionByName(spark.createDataFrame([("run_c", "old")], "run_id string, feature_id string"), allowMissingColumns=True)
    store.write_run("decisions", old, "run_c")
    written, counts = RN.incremental_run(inputs, store, "run_c", CLOCK, until=dt.datetime(2001, 1, 1, tzinfo=UTC))
    assert counts["total_candidates"] == written.count() == 0

    def fail(*args, **kwargs):
        raise ValueError("no match today")

    monkeypatch.setattr(RN.C, "match_cascade", fail)
    with pytest.raises(ValueError):
        RN.incremental_run(inputs, store, "run_f", CLOCK)
    assert [(r.status, r.error_message) for r in store.run_log().where("run_id = 'run_f'").collect()] == [("error", "no match today")]


def test_rewind_then_rerun(spark, small):
    store = RN.Store(spark, S.new_folder(spark, "t-rewind"), base=small)
    to = dt.datetime(2025, 8, 1, tzinfo=UTC)
    RN.rewind(store, RN.DAILY, to, CLOCK, "rewind_1")
    assert store.watermark(RN.DAILY) == to
    written, _ = RN.incremental_run(RN.Inputs(spark, small), store, "run_w", CLOCK + dt.timedelta(seconds=1))
    assert _keys(written) == _keys(_cascade_after(spark, small, to))


def test_backfill_leaves_daily_watermark(spark, small):
    store = RN.Store(spark, S.new_folder(spark, "t-backfill"), base=small)
    daily = store.watermark(RN.DAILY)
    written, _ = RN.incremental_run(RN.Inputs(spark, small), store, "run_bf", CLOCK, RN.BACKFILL)
    assert _keys(written) == _keys(jobs.match_cascade(spark, small))
    assert store.watermark(RN.DAILY) == daily


def test_stream_equals_batch_and_restart_reads_nothing_twice(spark, small):
    root = S.new_folder(spark, "t-stream")
    store = RN.Store(spark, f"{root}/store")
    inputs = RN.Inputs(spark, small)
    ST.stream_run(spark, stream_path(small, SOURCE), inputs, store, f"{root}/ck", clock=CLOCK)
    final = {(r.feature_id, r.raw_product_name): (r.match_method, r.product_id, r.flow_published_at)
             for r in ST.final_decisions(store).collect()}
    batch = {(r.feature_id, r.raw_product_name): (r.match_method, r.product_id, r.flow_published_at)
             for r in jobs.match_cascade(spark, small).collect()}
    assert final == batch
    before = store.decisions().count()
    ST.stream_run(spark, stream_path(small, SOURCE), inputs, store, f"{root}/ck", clock=CLOCK)
    assert store.decisions().count() == before


def test_review_decisions_from_exported_json(spark):
    # Made-up queue rows and reviewer decisions.
    folder = tempfile.mkdtemp(prefix="decisions-")
    decisions = [
        {"feature_id": "f1", "raw_product_name": "Rndup", "action": "skip", "normalized_name": None,
         "category": None, "reviewed_at": "2025-06-01T10:00:00Z"},
        {"feature_id": "f1", "raw_product_name": "Rndup", "action": "accept", "normalized_name": " Roundup ",
         "category": "", "reviewed_at": "2025-06-02T10:00:00Z"},
        {"feature_id": "f2", "raw_product_name": "zzz", "action": "junk", "normalized_name": None,
         "category": None, "reviewed_at": "2025-06-02T10:00:00Z"},
        {"feature_id": "f3", "raw_product_name": "abc", "action": "accept", "normalized_name": "  ",
         "category": None, "reviewed_at": "2025-06-02T10:00:00Z"},
        {"feature_id": "f9", "raw_product_name": "nothing", "action": "junk", "normalized_name": None,
         "category": None, "reviewed_at": "2025-06-02T10:00:00Z"},
    ]
    with open(os.path.join(folder, "decisions.json"), "w") as fh:
        json.dump(decisions, fh)
    read = V.read_decisions(spark, folder)
    ts = dt.datetime(2025, 5, 1)
    queue = spark.createDataFrame(
        [("f1", ts, "Rndup", "r1", ts, False, None, None, None), ("f1", ts, "Rndup", "r2", ts, False, None, None, None),
         ("f2", ts, "zzz", "r1", ts, True, ts, "x", "done"), ("f3", ts, "abc", "r1", ts, False, None, None, None)],
        "feature_id string, flow_published_at timestamp, raw_product_name string, run_id string, queued_at timestamp, "
        "resolved boolean, resolved_at timestamp, resolved_by string, resolution_note string",
    )
    state = {(r.feature_id, r.run_id): r for r in V.apply_review_decisions(queue, read).collect()}
    assert state[("f1", "r1")].resolved and state[("f1", "r2")].accepted_name == "Roundup"
    assert state[("f1", "r1")].accepted_category is None and state[("f1", "r1")].action == "accept"
    assert state[("f2", "r1")].action is None and state[("f2", "r1")].resolved_at == ts
    assert not state[("f3", "r1")].resolved
    assert [r.feature_id for r in V.unmatched_decisions(queue, read).collect()] == ["f9"]


@pytest.mark.parametrize("stage", RN.STAGES)
def test_a_failed_run_logs_what_was_known(spark, small, stage):
    store = RN.Store(spark, S.new_folder(spark, "t-fail"), base=small)
    inputs = RN.Inputs(spark, small)
    daily = store.watermark(RN.DAILY)

    def fail(now):
        if now == stage:
            raise RuntimeError(f"failed: {stage}")

    with pytest.raises(RuntimeError, match=stage):
        RN.incremental_run(inputs, store, "run_x", CLOCK, before_stage=fail)
    row = store.run_log().where("run_id = 'run_x'").collect()
    assert len(row) == 1 and store.watermark(RN.DAILY) == daily
    row, at = row[0], RN.STAGES.index(stage)
    candidates = RN.decide(inputs.source(), inputs.dictionaries(), daily, "x", CLOCK)
    total, queued = candidates.count(), candidates.where("match_method = 'no_match'").count()
    assert (row.status, row.error_message, RN.as_utc(row.watermark_start)) == ("error", f"failed: {stage}", CLOCK if at < 2 else daily)
    assert row.total_candidates == (total if at > 2 else 0)
    known = stage == "write_watermark"
    assert (row.queued_for_review, row.watermark_end is not None) == (queued if known else 0, known)


def test_a_replayed_batch_counts_once(spark, small):
    store = RN.Store(spark, S.new_folder(spark, "t-replay"))
    inputs = RN.Inputs(spark, small)
    halves = inputs.source().randomSplit([0.5, 0.5], 1)
    for batch_id, half in [(0, halves[0]), (1, halves[1])]:
        ST.decide_batch(half, batch_id, inputs, store, "s", CLOCK)
    once = sorted(tuple(r) for r in ST.hourly_method_counts(store).collect())
    ST.decide_batch(halves[1], 1, inputs, store, "s", CLOCK)
    assert sorted(tuple(r) for r in ST.hourly_method_counts(store).collect()) == once
    assert sum(r[2] for r in once) == store.decisions().count()


def test_hourly_counts_and_late_rows_from_streams(spark, small):
    counts = {(r.window_start, r.match_method): r.candidates
              for r in jobs.streaming_hourly_method_counts(spark, small).collect()}
    want = Counter(
        (r.flow_published_at.replace(minute=0, second=0, microsecond=0), r.match_method)
        for r in jobs.match_cascade(spark, small).collect()
    )
    assert counts == dict(want)
    late = Counter((r.feature_id, r.received_at) for r in jobs.streaming_late_row_quarantine(spark, small).collect())
    src = Tables(spark, small).spray_features.collect()
    expected = Counter(
        (r.id, r.received_at) for r in src
        if r.flow_published_at is not None and r.received_at - r.flow_published_at > dt.timedelta(days=1)
    )
    assert late == expected


def test_decisions_read_written_candidates_not_the_payloads_again(spark, small):
    inputs = RN.Inputs(spark, small)
    decided = RN.decide(inputs.source(), inputs.dictionaries(), RN.DEFAULT_WATERMARK, "x", CLOCK)
    assert decided.inputFiles() and not any("spray_features" in file for file in decided.inputFiles())
