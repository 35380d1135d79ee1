"""Reports on reviews, quarantine and dictionaries over small tables made up here."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from catalogmatch import jobs
from catalogmatch.operators import extract
from catalogmatch.operators.fuzzy import prepare_side, similarity_join
from catalogmatch.plans import dictionary_use, review, source_quality
from catalogmatch.plans.suggestions import connected_components
from scoring import token_set_ratio


def day(n: int) -> dt.datetime:
    return dt.datetime(2025, 5, n, 12)


def test_decisions_get_one_outcome_each_and_close_nothing_twice(spark):
    queue = spark.createDataFrame(
        [("a", "Zorvex", "r1", False, None), ("a", "Zorvex", "r2", False, None), ("b", "Quim", "r1", True, day(1)), ("c", "Plon", "r1", False, None)],
        "feature_id string, raw_product_name string, run_id string, resolved boolean, resolved_at timestamp")
    decisions = spark.createDataFrame(
        [("a", "Zorvex", "accept", "Zorvex Max", "", day(3)), ("a", "Zorvex", "accept", "Zorvex Max", "", day(3)),
         ("a", "Zorvex", "junk", None, None, day(3)), ("b", "Quim", "junk", None, None, day(2)),
         ("c", "Plon", "accept", " ", None, day(2)), ("d", "Rusk", "skip", None, None, day(2))], review.DECISION_SCHEMA)
    got = {(r.feature_id, r.action): (r.copies, r.outcome, r.closed_rows) for r in review.decision_outcomes(queue, decisions).collect()}
    assert got == {("a", "accept"): (2, "closed", 2), ("a", "junk"): (1, "superseded", 0), ("b", "junk"): (1, "already_closed", 0),
                   ("c", "accept"): (1, "no_effect", 0), ("d", "skip"): (1, "orphan", 0)}
    after = review.apply_review_decisions(queue, decisions)
    assert after.where("action IS NOT NULL").count() == 2
    assert review.decision_outcomes(after, decisions).where("closed_rows > 0").count() == 0


def test_reviewers_agree_by_their_last_votes(spark):
    votes = spark.createDataFrame(
        [("a", "x", "ann", "junk", None, day(1)), ("a", "x", "ann", "accept", "Plon ", day(2)), ("a", "x", "bo", "accept", "PLON", day(1)),
         ("a", "x", "cy", "skip", None, day(1)), ("b", "y", "cy", "junk", None, day(1)), ("c", "z", "di", "accept", None, day(4))],
        "feature_id string, raw_product_name string, reviewer_id string, action string, normalized_name string, reviewed_at timestamp")
    got = {r.reviewer_id: tuple(r)[1:] for r in review.reviewer_scorecard(votes).collect()}
    assert got == {"ann": (1, 1, 0, 0, 1, 2, 1, 0.5), "bo": (1, 1, 0, 0, 1, 2, 1, 0.5), "cy": (2, 0, 1, 1, 1, 2, 0, 0.0),
                   "di": (1, 1, 0, 0, 1, 0, 0, None)}


def test_a_later_valid_version_clears_a_bad_record(spark):
    rows = [("a", day(1), "invalid_json"), ("a", day(2), "not_object"), ("a", day(2), "bad_product"), ("a", day(2), None), ("a", day(4), None),
            ("a", day(3), None), ("b", day(5), "null_payload"), ("b", day(4), None), ("c", day(1), None)]
    checked = spark.createDataFrame(rows, "id string, received_at timestamp, reason string")
    got = sorted(tuple(r) for r in source_quality.quarantine_clearance(checked).collect())
    assert got == [("a", 3, day(2), "bad_product", day(3)), ("b", 1, day(5), "null_payload", None)]


def test_quarantine_marks_cleared_records(spark, small, tmp_path, monkeypatch):
    """One payload is broken for the test, and a valid version of its record lands later."""
    source = spark.read.parquet(f"{small}/spray_features.parquet")
    first = source.where(extract.payload_problem(F.col("features")).isNull()).limit(1).checkpoint()
    again = first.withColumn("id", F.lit("again"))
    broken = again.withColumn("features", F.lit("{").cast(source.schema["features"].dataType)).withColumn("received_at", F.expr("received_at - INTERVAL 1 DAY"))
    rows = source.union(again).union(broken)
    monkeypatch.setattr(jobs, "_tables", lambda *_: SimpleNamespace(spray_features=rows))
    monkeypatch.setattr(jobs.S, "new_folder", lambda *_: str(tmp_path / "out"))
    report = {r.feature_id: r for r in jobs.quarantine_clearance(spark, small).collect()}
    valid, marked = (spark.read.parquet(str(tmp_path / "out" / name)) for name in ("valid", "quarantine"))
    assert valid.columns == source.columns and valid.count() + marked.count() == rows.count()
    assert report["again"].cleared_at is not None
    assert all(r.reason and r.cleared_at == report[r.id].cleared_at for r in marked.collect() if r.id is not None)
    assert marked.count() == sum(r.bad_rows for r in report.values())


def test_aliases_count_only_later_candidates(spark):
    candidates = spark.createDataFrame(
        [("1", day(1), "zorv"), ("1", day(9), "ZORV"), ("2", day(9), " zorv"), ("3", day(2), "plon"), ("4", day(2), "n/a")],
        "feature_id string, flow_published_at timestamp, raw_product_name string")
    aliases = spark.createDataFrame(
        [(1, "Zorv", "old", day(8)), (2, "zorv", "new", day(5)), (3, "n/a", "none", None)],
        "id int, raw_text string, normalized_name string, created_at timestamp")
    promoted = spark.createDataFrame([("PLON", "Plon", day(2))], "lookup_key string, normalized_name string, reviewed_at timestamp")
    got = {r.lookup_key: (r.source, r.normalized_name, r.candidates, r.records, r.last_resolved_at)
           for r in dictionary_use.alias_effectiveness(candidates, aliases, promoted).collect()}
    assert got == {"ZORV": ("stored", "new", 2, 2, day(9)), "N/A": ("stored", "none", 0, 0, None), "PLON": ("promoted", "Plon", 0, 0, None)}


def test_coverage_counts_products_found_by_id_or_name(spark):
    decisions = spark.createDataFrame(
        [(True, "p1", "x"), (True, None, "plon"), (True, None, "gone"), (False, "p3", "Rusk")],
        "is_resolved boolean, product_id string, normalized_name string")
    catalog = spark.createDataFrame(
        [("p1", "Zorv", "Herbicide", None, 1), ("p2", "Plon", "herbicide ", None, 2), ("p3", "Rusk", "herbicide", None, 3), ("p4", None, None, None, 4)],
        "product_id string, product_name string, category string, npk_analysis string, ordinal long")
    used = dictionary_use.catalog_use(decisions, catalog)
    got = {r.category: (r.products, r.used_products, round(r.coverage, 4)) for r in dictionary_use.catalog_coverage_by_category(used).collect()}
    assert got == {"herbicide": (3, 2, 0.6667), None: (1, 0, 0.0)}


def test_components_of_a_chain_a_ring_and_single_nodes(spark):
    edges = [(f"n{i:02}", f"n{i + 1:02}") for i in range(20)] + [("x", "y"), ("y", "z"), ("z", "x"), ("q", "q")]
    nodes = spark.createDataFrame([(n,) for n in sorted({n for e in edges for n in e} | {"alone"})], "node string")
    got = dict(connected_components(nodes, spark.createDataFrame(edges, "src string, dst string")).collect())
    assert got == {n: "n00" if n[0] == "n" else "x" if n in "xyz" else n for (n,) in nodes.collect()}


def test_similarity_join_finds_all_pairs_whatever_the_block_size(spark, monkeypatch):
    from catalogmatch.operators import fuzzy

    names = ["Zorvex Max", "Zorvx", "Zorvex", "Plonar II", "Plonar", "Plnar", "Ünkel 5", "Unkel", "", "x" * 300]
    table = spark.createDataFrame([(n, 0) for n in names], "name string, ordinal int")
    want = {(a, b) for a in names for b in names if a and b and token_set_ratio(a, b) >= 60}
    for size in (3, 1000):
        monkeypatch.setattr(fuzzy, "NAMES_PER_BLOCK", size)
        monkeypatch.setattr(fuzzy, "ROWS_PER_BLOCK", size)
        found = similarity_join(prepare_side(table, "name", "name", "l"), prepare_side(table, "name", "name", "r", ["ordinal"]), 60.0).collect()
        assert len(found) == len(want) and {(r.l_key, r.r_key) for r in found} == want
