"""Reports over a run's decisions: how names were resolved, by whom and when.

Every report takes the decisions DataFrame of :func:`match_cascade` (one row
per candidate) and aggregates it with native grouped aggregates, so Spark
combines partial counts before each shuffle.  Distinct counts are exact;
Spark plans them as a two-level aggregate keyed first on (group, value), which
spreads a hot group such as one very large grower over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch.functions.text import strip_ws

EXACT_METHODS = ("exact_map", "catalog_exact", "abbreviation")
UNRESOLVED_METHODS = ("junk", "no_match")


def _count_if(cond) -> F.Column:
    return F.count_if(cond)


def run_summary(decisions: DataFrame) -> DataFrame:
    """Total, queued, resolved (junk included, as the run log counts it), junk, truly resolved, match rate."""
    method = F.col("match_method")
    counts = decisions.agg(
        F.count(F.lit(1)).alias("total_candidates"),
        _count_if(method == "no_match").alias("queued_for_review"),
        _count_if(method == "junk").alias("junk"),
        _count_if(~method.isin(*UNRESOLVED_METHODS)).alias("truly_resolved"),
    )
    resolved = F.col("total_candidates") - F.col("queued_for_review")
    return counts.select(
        "total_candidates", "queued_for_review", resolved.alias("resolved"), "junk", "truly_resolved",
        F.round(F.try_divide(F.lit(100.0) * resolved, F.col("total_candidates")), 1).alias("match_rate"),
    )


def method_breakdown(decisions: DataFrame) -> DataFrame:
    """Count, distinct names, share and mean confidence of resolved rows per match method."""
    method = F.col("match_method")
    per = decisions.groupBy("match_method").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("raw_product_name").alias("distinct_names"),
        F.avg(F.when(~method.isin(*UNRESOLVED_METHODS), F.col("confidence"))).alias("avg_confidence"),
    )
    # One row per method, so the total over the grouped rows is a tiny window.
    total = F.sum("candidates").over(Window.partitionBy())
    return per.select(
        "match_method", "candidates", "distinct_names",
        (F.col("candidates") / total).alias("share"), "avg_confidence",
    )


def match_rate_by_day(decisions: DataFrame) -> DataFrame:
    """Candidates, resolved, junk, queued and match rate per UTC publish date."""
    method = F.col("match_method")
    return (
        decisions.groupBy(F.to_date("flow_published_at").alias("publish_date"))
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            _count_if(F.col("is_resolved")).alias("resolved"),
            _count_if(method == "junk").alias("junk"),
            _count_if(method == "no_match").alias("queued"),
        )
        .withColumn("match_rate", F.col("resolved") / F.col("candidates"))
    )


def record_growers(source: DataFrame) -> DataFrame:
    """The grower of each record id: the row with the earliest publish time, then smallest grower."""
    return (
        source.where(F.col("flow_published_at").isNotNull())
        .groupBy(F.col("id").alias("feature_id"))
        .agg(F.min_by("grower_id", F.struct("flow_published_at", "grower_id")).alias("grower_id"))
    )


def with_grower(decisions: DataFrame, source: DataFrame) -> DataFrame:
    return decisions.join(record_growers(source), "feature_id", "left")


def match_rate_by_grower(decisions: DataFrame, source: DataFrame) -> DataFrame:
    """Candidates, records, resolved, queued and match rate per grower."""
    return (
        with_grower(decisions, source)
        .groupBy("grower_id")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.count_distinct("feature_id").alias("records"),
            _count_if(F.col("is_resolved")).alias("resolved"),
            _count_if(F.col("match_method") == "no_match").alias("queued"),
        )
        .withColumn("match_rate", F.col("resolved") / F.col("candidates"))
    )


def unmatched(decisions: DataFrame) -> DataFrame:
    """The candidates no step resolved."""
    return decisions.where(F.col("match_method") == "no_match").select(
        "feature_id", "flow_published_at", "raw_product_name"
    )


def top_unmatched_names(decisions: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent unmatched names, grouped case-insensitively."""
    grouped = unmatched(decisions).groupBy(F.upper("raw_product_name").alias("name_key")).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("feature_id").alias("records"),
        F.min("raw_product_name").alias("example"),
    )
    top = grouped.orderBy(F.desc("candidates"), F.asc("name_key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("candidates"), F.asc("name_key")))
    return top.select(rank.cast("int").alias("rank"), "name_key", "candidates", "records", "example")


def product_usage_counts(decisions: DataFrame) -> DataFrame:
    """Candidates and records per resolved product, split by method family."""
    method = F.col("match_method")
    hits = decisions.where(F.col("product_id").isNotNull())
    per = hits.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("feature_id").alias("records"),
        _count_if(method.isin(*EXACT_METHODS)).alias("exact_hits"),
        _count_if(method == "fuzzy").alias("fuzzy_hits"),
        _count_if(~method.isin(*EXACT_METHODS, "fuzzy")).alias("other_hits"),
    )
    names = (
        hits.groupBy("product_id", "normalized_name").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("product_id")
        .agg(F.min_by("normalized_name", F.struct(-F.col("_n"), F.col("normalized_name"))).alias("normalized_name"))
    )
    return per.join(names, "product_id").select(
        "product_id", "normalized_name", "candidates", "records", "exact_hits", "fuzzy_hits", "other_hits"
    )


def category_by_month(decisions: DataFrame, source: DataFrame) -> DataFrame:
    """Resolved candidates, records and growers per UTC month and cleaned category."""
    resolved = with_grower(decisions.where(F.col("is_resolved")), source)
    return resolved.groupBy(
        F.trunc(F.to_date("flow_published_at"), "month").alias("month"),
        F.lower(strip_ws(F.col("category"))).alias("category"),
    ).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("feature_id").alias("records"),
        F.count_distinct("grower_id").alias("growers"),
    )


def tank_mix_pairs(decisions: DataFrame, min_records: int = 2) -> DataFrame:
    """Records per unordered pair of distinct products resolved within one record.

    Pairs are formed by a self-join of (record, product) on the record id, so
    the work is proportional to the sum of squared mix sizes, bounded by the
    largest tank mix; pairs are counted with partial aggregation.
    """
    products = decisions.where(F.col("product_id").isNotNull()).select("feature_id", "product_id").distinct()
    a = products.select("feature_id", F.col("product_id").alias("product_a"))
    b = products.select("feature_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "feature_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") >= min_records)
    )


def tank_mix_size_histogram(candidates: DataFrame) -> DataFrame:
    """How many records carry each number of distinct candidate names."""
    per_record = candidates.groupBy("feature_id").agg(F.count(F.lit(1)).alias("names_per_record"))
    return per_record.groupBy("names_per_record").agg(F.count(F.lit(1)).alias("records"))


def npk_usage(decisions: DataFrame) -> DataFrame:
    """Candidates and records per N-P-K analysis, from the ratio pattern or from dictionaries."""
    hits = decisions.where(F.col("npk_analysis").isNotNull())
    from_pattern = F.col("match_method") == "npk"
    return hits.groupBy("npk_analysis").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("feature_id").alias("records"),
        _count_if(from_pattern).alias("from_pattern"),
        _count_if(~from_pattern).alias("from_catalog"),
    )


def grower_daily_products(decisions: DataFrame, source: DataFrame) -> DataFrame:
    """Records, distinct products and candidates per grower and UTC day."""
    hits = with_grower(decisions.where(F.col("product_id").isNotNull()), source)
    return hits.groupBy("grower_id", F.to_date("flow_published_at").alias("day")).agg(
        F.count_distinct("feature_id").alias("records"),
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("candidates"),
    )


def product_first_last_seen(decisions: DataFrame) -> DataFrame:
    """First and last publish time and active UTC days per resolved product."""
    return decisions.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("flow_published_at").alias("first_seen"),
        F.max("flow_published_at").alias("last_seen"),
        F.count_distinct(F.to_date("flow_published_at")).alias("active_days"),
    )


def rule_hit_counts(decisions: DataFrame, ranked_rules: DataFrame, matches_alone: DataFrame) -> DataFrame:
    """Wins in the cascade and lone matches over distinct names for every applied rule.

    ``decisions`` must carry ``rule_id``; ``matches_alone`` holds
    ``(id, raw_product_name)`` for every rule found in every name.
    """
    wins = (
        decisions.where(F.col("match_method") == "custom_rule")
        .groupBy(F.col("rule_id").alias("id"))
        .agg(F.count(F.lit(1)).alias("wins"))
    )
    alone = matches_alone.groupBy("id").agg(F.count_distinct("raw_product_name").alias("matches_alone"))
    return (
        ranked_rules.select("id", "priority")
        .join(wins, "id", "left")
        .join(alone, "id", "left")
        .select(
            "id", "priority",
            F.coalesce("wins", F.lit(0)).cast("long").alias("wins"),
            F.coalesce("matches_alone", F.lit(0)).cast("long").alias("matches_alone"),
        )
    )


def new_unmatched_names(decisions: DataFrame, queue: DataFrame) -> DataFrame:
    """Unmatched names no review-queue row has seen, compared upper-cased, with their counts."""
    seen = queue.select(F.upper("raw_product_name").alias("_key")).distinct()
    per = unmatched(decisions).groupBy("raw_product_name").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("feature_id").alias("records"),
        F.min("flow_published_at").alias("first_published_at"),
    )
    return per.join(seen, F.upper(per.raw_product_name) == seen._key, "left_anti")
