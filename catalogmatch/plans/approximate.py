"""Cheap approximate reports for dashboards, and a reproducible audit sample.

Each report is one grouped aggregate with a mergeable sketch (HyperLogLog++
for distinct counts, Greenwald-Khanna summaries for quantiles), so partial
sketches combine before the shuffle and no group's values are gathered in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Share of unmatched candidates a name must reach to count as heavy.
HEAVY_SHARE = 0.002


def approx_distinct_names_daily(candidates: DataFrame) -> DataFrame:
    """Estimated distinct names and exact distinct records per UTC publish date.

    A record counts at its first row of the date.  An exact distinct count in
    the same aggregate would keep one sketch for every record.
    """
    dated = candidates.select(F.to_date("flow_published_at").alias("publish_date"), "feature_id", "raw_product_name")
    place = F.row_number().over(Window.partitionBy("publish_date", "feature_id").orderBy("feature_id"))
    return dated.withColumn("_place", place).groupBy("publish_date").agg(
        F.approx_count_distinct("raw_product_name", DISTINCT_RSD).alias("distinct_names"),
        F.count_if((F.col("_place") == 1) & F.col("feature_id").isNotNull()).alias("records"),
    )


def heavy_hitters(rows: DataFrame, column: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Values making up at least ``share`` of ``rows``, with their counts.

    The counts come from one grouped aggregate with map-side combining, so the
    shuffle carries one row per distinct value and partition; the total is a
    global count of the same input.
    """
    total = rows.count()
    counts = rows.groupBy(column).agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.where(F.col("estimated_count") >= F.lit(share * total))


def approx_confidence_quantiles(decisions: DataFrame) -> DataFrame:
    """Approximate quartiles of fuzzy confidence per category, with exact row counts."""
    fuzzy = decisions.where(F.col("match_method") == "fuzzy")
    q = F.percentile_approx("confidence", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return fuzzy.groupBy("category").agg(F.count(F.lit(1)).alias("fuzzy_rows"), q.alias("_q")).select(
        "category", "fuzzy_rows",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def sample_per_group(rows: DataFrame, group: str, key: list[str], k: int = 25, seed: int = 42,
                     oversample: float = 4.0) -> DataFrame:
    """Up to ``k`` rows per ``group``, drawn at random but reproducibly.

    Each row's random draw is a seeded hash of its key, so the sample does not
    depend on partitioning.  A first pass keeps rows whose draw falls below a
    per-group cut-off sized for about ``oversample * k`` rows, so the final
    top-``k`` window only sees a few rows per group even when one group holds
    most of the table; if a cut-off happens to keep fewer than ``k`` rows it is
    raised and the pass repeated.
    """
    draw = (F.xxhash64(F.lit(seed), *[F.col(c) for c in key]).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    drawn = rows.withColumn("_draw", draw)
    sizes = {r[0]: r[1] for r in drawn.groupBy(group).agg(F.count(F.lit(1))).collect()}
    factor = oversample
    while True:
        cut = F.lit(1.0)
        for g, n in sizes.items():
            cut = F.when(F.col(group).eqNullSafe(F.lit(g)), F.lit(min(1.0, factor * k / n))).otherwise(cut)
        kept = drawn.where(F.col("_draw") <= cut)
        got = {r[0]: r[1] for r in kept.groupBy(group).agg(F.count(F.lit(1))).collect()}
        if all(got.get(g, 0) >= min(k, n) for g, n in sizes.items()):
            break
        factor *= 4
    ranked = kept.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(group).orderBy("_draw", *key))
    )
    return ranked.where(F.col("_rank") <= k).drop("_draw", "_rank")


def audit_sample_by_method(decisions: DataFrame, k: int = 25, seed: int = 42) -> DataFrame:
    """A reproducible random sample of up to ``k`` decisions per match method."""
    picked = sample_per_group(decisions, "match_method", ["feature_id", "raw_product_name"], k, seed)
    return picked.select("match_method", "feature_id", "raw_product_name", "normalized_name", "confidence")
