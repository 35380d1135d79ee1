"""Suggestions and approximate reports against brute force and their stated bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from catalogmatch import jobs
from catalogmatch.functions.similarity import lcs_length
from catalogmatch.plans.approximate import approx_distinct_names_daily
from scoring import token_set_ratio


def test_clusters_equal_union_find_over_all_pairs(spark, small):
    rows = jobs.unmatched_name_clusters(spark, small).collect()
    names = sorted({r.raw_product_name for r in rows})
    parent = {n: n for n in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if a.upper() == b.upper() or token_set_ratio(a, b, lcs_length) >= 90.0:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    members = Counter(find(n) for n in names)
    for r in rows:
        root = find(r.raw_product_name)
        assert r.cluster_id == min(n for n in names if find(n) == root)
        assert r.cluster_size == members[root]


def test_category_guess_reaches_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    guesses = jobs.category_guess_for_unmatched(spark, folder).where("held_out")
    decided = jobs.match_cascade(spark, folder).where(F.col("is_resolved") & F.col("category").isNotNull())
    labels = (
        decided.groupBy("raw_product_name", F.lower("category").alias("label")).count()
        .groupBy("raw_product_name")
        .agg(F.min_by("label", F.struct(-F.col("count"), F.col("label"))).alias("label"))
    )
    row = guesses.join(labels, "raw_product_name").agg(
        F.avg((F.col("predicted_category") == F.col("label")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert row.n > 100 and row.accuracy >= 0.55


def test_audit_sample_is_bounded_and_reproducible(spark, small):
    first = jobs.audit_sample_by_method(spark, small).collect()
    again = jobs.audit_sample_by_method(spark, small).collect()
    assert sorted(first) == sorted(again)
    sizes = Counter(r.match_method for r in jobs.match_cascade(spark, small).collect())
    got = Counter(r.match_method for r in first)
    assert got == Counter({m: min(25, n) for m, n in sizes.items()})
    assert len({(r.feature_id, r.raw_product_name) for r in first}) == len(first)


def test_heavy_unmatched_names_respect_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    counts = Counter(r.raw_product_name for r in jobs.unmatched_candidates(spark, folder).collect())
    total = sum(counts.values())
    got = {r.raw_product_name: r.estimated_count for r in jobs.approx_heavy_unmatched_names(spark, folder).collect()}
    for name, c in counts.items():
        if c >= 0.0022 * total:
            assert name in got
        if c < 0.0018 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - counts[name]) <= 0.1 * counts[name]


def test_daily_counts_keep_one_sketch_a_day_not_one_a_record(spark):
    rows = [(f"r{k % 40}", f"2025-05-0{1 + k % 2} 08:00:00", f"name {k % 30}") for k in range(240)] + [(None, "2025-05-01 09:00:00", "name 0")]
    candidates = spark.createDataFrame(rows, "feature_id string, at string, raw_product_name string").withColumn(
        "flow_published_at", F.col("at").cast("timestamp")
    )
    daily = approx_distinct_names_daily(candidates)
    got = {str(r.publish_date): (r.distinct_names, r.records) for r in daily.collect()}
    assert got == {"2025-05-01": (15, 20), "2025-05-02": (15, 20)}
    plan = daily._jdf.queryExecution().optimizedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and all("Aggregate [publish_date" in line for line in sketches)
    assert not any("Aggregate [publish_date" in line and "feature_id" in line.split("],")[0] for line in plan.splitlines())
