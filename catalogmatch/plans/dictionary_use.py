"""How well the dictionaries serve the names that growers type.

The reports find dead or clashing entries: aliases that resolve nothing,
rules that compete for the same names, catalog products nobody applies, and
fuzzy matches that two products could claim.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmatch.functions.text import is_junk, lookup_key, strip_ws
from catalogmatch.operators.dictionaries import active_rules, catalog_index
from catalogmatch.operators.fuzzy import top_candidates
from catalogmatch.operators.steps import rule_matches_alone
from catalogmatch.session import shared_dir


def alias_effectiveness(candidates: DataFrame, aliases: DataFrame, promoted: DataFrame) -> DataFrame:
    """Per alias, the candidates published after it was made that it resolves.

    ``promoted`` holds new aliases from reviews, whose keys ``aliases`` lacks.
    An alias without a creation time counts all candidates.
    """
    stored = aliases.groupBy(F.upper("raw_text").alias("lookup_key")).agg(
        F.max_by(F.struct("normalized_name", F.col("created_at").alias("since")), "id").alias("a")
    ).select("lookup_key", F.lit("stored").alias("source"), "a.*")
    fresh = promoted.select("lookup_key", F.lit("promoted").alias("source"), "normalized_name", F.col("reviewed_at").alias("since"))
    known = stored.unionByName(fresh)
    name = F.col("raw_product_name")
    typed = candidates.where(~is_junk(strip_ws(name))).select("feature_id", "flow_published_at", lookup_key(name).alias("lookup_key"))
    found = typed.join(known.select("lookup_key", "since"), "lookup_key").where(
        F.col("since").isNull() | (F.col("flow_published_at") > F.col("since"))
    ).groupBy("lookup_key").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_distinct("feature_id").alias("records"),
        F.max("flow_published_at").alias("last_resolved_at"),
    )
    return known.join(found, "lookup_key", "left").fillna(0, ["candidates", "records"])


def rule_overlap_report(candidates: DataFrame, rules: DataFrame) -> DataFrame:
    """Pairs of active rules with different targets that are found in the same names.

    ``rule_a`` is tried first.  Rules are few, so a name has few pairs.
    """
    ranked = active_rules(rules).select("id", "rank", "priority", F.col("normalized_name").alias("target"))
    found = rule_matches_alone(candidates, rules).join(ranked, "id")

    def side(suffix: str) -> DataFrame:
        return found.select("raw_product_name", F.col("rank").alias(f"rank_{suffix}"), F.col("id").alias(f"rule_{suffix}"),
                            F.col("priority").alias(f"priority_{suffix}"), F.col("target").alias(f"target_{suffix}"))

    pairs = side("a").join(side("b"), "raw_product_name").where("rank_a < rank_b AND NOT target_a <=> target_b")
    return pairs.groupBy(
        "rule_a", "rule_b", "priority_a", "priority_b",
        (F.col("priority_a") == F.col("priority_b")).alias("same_priority"), "target_a", "target_b",
    ).agg(F.count(F.lit(1)).alias("shared_names"))


def catalog_use(decisions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every catalog row with ``used``: whether any resolved candidate names the product.

    A decision without a product id counts for the product that its name finds
    in the catalog index.
    """
    targets = decisions.where("is_resolved").select("product_id", F.upper("normalized_name").alias("lookup_key")).distinct()
    by_name = targets.where("product_id IS NULL").select("lookup_key").join(catalog_index(catalog), "lookup_key").select("product_id")
    used = targets.where("product_id IS NOT NULL").select("product_id").union(by_name).distinct().withColumn("used", F.lit(True))
    return catalog.join(used, "product_id", "left").fillna(False, ["used"])


def catalog_coverage_by_category(used: DataFrame) -> DataFrame:
    """Share of products in use per category, from the rows of :func:`catalog_use`."""
    return used.groupBy(F.lower(strip_ws(F.col("category"))).alias("category")).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if("used").alias("used_products"),
        F.avg(F.col("used").cast("double")).alias("coverage"),
    )


def fuzzy_margin_report(decisions: DataFrame, catalog: DataFrame, margin: float = 5.0) -> DataFrame:
    """Fuzzy matches whose second-best product scores at most ``margin`` points less than the best."""
    shared_dir(decisions.sparkSession)
    # Written once, as both the scoring and the final join read the names.
    names = decisions.where("match_method = 'fuzzy'").groupBy("raw_product_name").agg(F.count(F.lit(1)).alias("candidates")).checkpoint()
    row = F.struct("product_id", "product_name", "score")
    best = top_candidates(names, catalog, 2).groupBy("raw_product_name").agg(
        F.max(F.when(F.col("rank") == 1, row)).alias("a"), F.max(F.when(F.col("rank") == 2, row)).alias("b")
    ).withColumn("margin", F.round(F.col("a.score") - F.col("b.score"), 6))
    return best.where(F.col("margin") <= margin).join(names, "raw_product_name").select(
        "raw_product_name",
        F.col("a.product_id").alias("best_product_id"), F.col("a.product_name").alias("best_name"), F.col("a.score").alias("best_score"),
        F.col("b.product_id").alias("second_product_id"), F.col("b.product_name").alias("second_name"), F.col("b.score").alias("second_score"),
        "margin", "candidates",
    )
