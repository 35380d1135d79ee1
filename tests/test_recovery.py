"""Recovery of late records and decisions made again, over tables made up here and the smallest ones given."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from catalogmatch import jobs, session
from catalogmatch.plans import recovery, runs


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, hour, tzinfo=dt.timezone.utc)


def test_a_row_is_missed_only_if_every_later_mark_has_passed_it(spark):
    marks = spark.createDataFrame(
        [("name_resolution", at(2), at(3)), ("name_resolution", at(5), at(6)), ("name_resolution", at(4), at(7)), ("name_resolution", at(3), at(7)),
         ("name_resolution", at(9), at(10)), ("other", at(1), at(11))], "pipeline_name string, watermark_ts timestamp, updated_at timestamp")
    rows = [
        ("before any mark", at(1), at(2), False), ("behind all", at(2), at(3), True), ("behind the mark in force, read later", at(3), at(3, 5), False),
        ("saved by the rewind", at(5), at(6, 5), False), ("behind the rewind too", at(4), at(6, 5), True), ("at the last mark", at(9), at(25), True),
        ("after the last mark", at(9, 1), at(25), False), ("no time", None, at(25), None),
    ]
    source = spark.createDataFrame([(*r[:3], "{}") for r in rows], "id string, flow_published_at timestamp, received_at timestamp, features string")
    got = {r.id: r.missed for r in recovery.missed_for_good(source, marks).collect()}
    assert got == {r[0]: r[3] for r in rows if r[3] is not None}
    assert recovery.missed_for_good(source, marks.limit(0)).where("missed").count() == 0


def test_late_records_are_decided_once(spark, small):
    store = runs.Store(spark, session.new_folder(spark, "store"), base=small)
    inputs = runs.Inputs(spark, small)
    daily = store.watermark(runs.DAILY)
    first = recovery.recover_late_records(inputs, store, "r1", at(1))
    want = recovery.missed_candidates(inputs.source(), store.watermarks())
    assert first.count() == want.count() > 0
    assert want.join(first, ["feature_id", "flow_published_at", "raw_product_name"], "left_anti").count() == 0
    whole = {(r.feature_id, r.raw_product_name): (r.match_method, r.normalized_name) for r in jobs.match_cascade(spark, small).collect()}
    assert all(whole[r.feature_id, r.raw_product_name] == (r.match_method, r.normalized_name) for r in first.collect())
    queued = spark.read.parquet(store.path("review_queue")).count()
    assert queued == first.where("match_method = 'no_match'").count()
    assert recovery.recover_late_records(inputs, store, "r2", at(2)).count() == 0
    assert store.watermark(runs.DAILY) == daily and store.decisions().count() == first.count()


def test_only_promoted_aliases_change_decisions(spark, small):
    tables = jobs._tables(spark, small)
    store = runs.Store(spark, session.new_folder(spark, "store"))
    inputs = runs.Inputs(spark, small, extra_aliases=store.path("aliases"))
    rows = recovery.redecide_after_promotion(inputs, store, tables.review_decisions, jobs.REWIND_TO, jobs.DEFAULT_CLOCK).checkpoint()
    assert recovery.merge_accepted_reviews(tables.review_decisions, tables.exact_mapping, inputs.extra_aliases) == 0
    candidates = jobs.extract_candidates(spark, small)
    assert rows.count() == candidates.count() == rows.join(candidates, recovery.KEY, "left_semi").count()
    assert store.decisions().select("run_id").distinct().count() == 2
    promoted = {r.raw_text.upper() for r in spark.read.parquet(inputs.extra_aliases).collect()}
    changed = rows.where("changed").collect()
    assert changed and all(r.match_method == "exact_map" and r.raw_product_name.upper() in promoted for r in changed)
    assert rows.where(F.expr("previous_method = 'junk' AND match_method <> 'junk'")).count() == 0
    again = rows.where("times_decided = 2")
    assert again.count() == runs.decide(tables.spray_features, inputs.dictionaries(), jobs.REWIND_TO, "x", at(1)).count()
