"""Help for reviewers and dictionary maintainers: suggestions, clusters, guesses.

* Top catalog suggestions per unmatched name and a sweep of the fuzzy
  threshold reuse the token-set similarity join.
* Near-duplicate catalog names are the same join of the catalog with itself.
* Spelling-variant clusters are connected components of a similarity graph,
  found by alternating large-star and small-star steps.
* Category guesses take the label of the most similar resolved name (the
  same similarity join), else a multinomial naive Bayes model over parts
  of words, trained and applied with grouped aggregates and joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmatch.functions.ordering import global_positions
from catalogmatch.functions.text import strip_ws, tokens
from catalogmatch.operators.components import connected_components
from catalogmatch.operators.fuzzy import best_scores, prepare_side, similarity_join
from catalogmatch.operators.spelling import spelling_links
from catalogmatch.session import shared_dir

SWEEP_THRESHOLDS = list(range(50, 101, 5))
CLUSTER_THRESHOLD = 90.0
# Smallest token-set score at which a labelled name lends its category.
KNN_THRESHOLD = 70.0


def fuzzy_threshold_sweep(decisions: DataFrame, catalog: DataFrame,
                          thresholds: list[int] = SWEEP_THRESHOLDS) -> DataFrame:
    """Names and candidates the fuzzy step would resolve at each threshold."""
    reaching = decisions.where(F.col("match_method").isin("fuzzy", "no_match"))
    shared_dir(decisions.sparkSession)
    # Written once, as both the scoring and the final join read the names.
    per_name = reaching.groupBy("raw_product_name").agg(F.count(F.lit(1)).alias("_cands")).checkpoint()
    floor = float(min(thresholds))
    best = best_scores(per_name.select(strip_ws(F.col("raw_product_name")).alias("raw_product_name")),
                       catalog, floor)
    scored = per_name.join(best, "raw_product_name", "left")
    aggs = []
    for t in thresholds:
        ok = (F.col("best") > 0) & (F.col("best") >= F.lit(float(t)))
        aggs += [F.count_if(ok).alias(f"n{t}"), F.coalesce(F.sum(F.when(ok, F.col("_cands"))), F.lit(0)).alias(f"c{t}")]
    wide = scored.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(t).alias("threshold"), F.col(f"n{t}").cast("long").alias("names_resolved"),
                 F.col(f"c{t}").cast("long").alias("candidates_resolved"))
        for t in thresholds
    ])
    return wide.select(F.inline(rows))


def _edges_same_upper(names: DataFrame) -> DataFrame:
    """Star edges linking every name to the smallest name with the same upper case."""
    key = F.upper("raw_product_name")
    smallest = names.groupBy(key.alias("_k")).agg(F.min("raw_product_name").alias("dst"))
    return names.join(smallest, key == F.col("_k")).select(F.col("raw_product_name").alias("src"), "dst").where(
        F.col("src") != F.col("dst")
    )


def unmatched_name_clusters(unmatched: DataFrame, threshold: float = CLUSTER_THRESHOLD) -> DataFrame:
    """Cluster unmatched names that differ only in case or score at least ``threshold``."""
    shared_dir(unmatched.sparkSession)
    per_name = unmatched.groupBy("raw_product_name").agg(F.count(F.lit(1)).alias("candidates")).checkpoint()
    names = per_name.select("raw_product_name")
    edges = _edges_same_upper(names).unionByName(spelling_links(names, threshold))
    comps = connected_components(names.select(F.col("raw_product_name").alias("node")), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        comps.join(sizes, "component")
        .join(per_name, comps.node == per_name.raw_product_name)
        .select("raw_product_name", F.col("component").alias("cluster_id"), "cluster_size", "candidates")
    )


def word_parts(text: F.Column) -> F.Column:
    """All runs of four letters in each upper-cased word, repeats kept; a shorter word is one part.

    Most of them survive a typo or another suffix.
    """
    def parts(word):
        last = F.greatest(F.length(word) - 3, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda i: F.substr(word, i, F.lit(4)))

    return F.flatten(F.transform(tokens(F.upper(text)), parts))


def naive_bayes_train(labelled: DataFrame) -> tuple[DataFrame, dict[str, tuple[float, float]]]:
    """Feature weights ``(gram, label, log(count + 1))`` and per-label ``(log prior, log denominator)``.

    Labels are a small fixed vocabulary of categories, so their statistics are
    brought to the driver; the gram table stays distributed.
    """
    grams = labelled.select("label", F.explode(word_parts(F.col("raw_product_name"))).alias("gram"))
    counts = grams.groupBy("gram", "label").agg(F.count(F.lit(1)).alias("c"))
    vocab = counts.select("gram").distinct().count()
    per_label = {r[0]: r[1] for r in counts.groupBy("label").agg(F.sum("c")).collect()}
    docs = {r[0]: r[1] for r in labelled.groupBy("label").agg(F.count(F.lit(1))).collect()}
    total_docs = sum(docs.values())
    stats = {
        label: (math.log(docs[label] / total_docs), math.log(per_label.get(label, 0) + vocab))
        for label in docs
    }
    weights = counts.select("gram", "label", F.log(F.col("c") + F.lit(1.0)).alias("w"))
    return weights, stats


def naive_bayes_predict(names: DataFrame, weights: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """The most likely label per name (ties to the smallest label)."""
    grams = names.select("raw_product_name", F.explode(word_parts(F.col("raw_product_name"))).alias("gram"))
    sizes = grams.groupBy("raw_product_name").agg(F.count(F.lit(1)).alias("_n"))
    hit = grams.join(weights, "gram")
    labels = sorted(stats)
    sums = hit.groupBy("raw_product_name").agg(
        *[F.sum(F.when(F.col("label") == F.lit(lbl), F.col("w"))).alias(f"_s{i}") for i, lbl in enumerate(labels)]
    )
    scored = sizes.join(sums, "raw_product_name", "left")
    options = [
        F.struct(
            (F.lit(stats[lbl][0]) - F.col("_n") * F.lit(stats[lbl][1]) + F.coalesce(F.col(f"_s{i}"), F.lit(0.0)))
            .alias("score"),
            F.lit(-i).alias("tie"),
            F.lit(lbl).alias("label"),
        )
        for i, lbl in enumerate(labels)
    ]
    return scored.select("raw_product_name", F.greatest(*options)["label"].alias("predicted_category"))


def nearest_labels(targets: DataFrame, training: DataFrame, threshold: float = KNN_THRESHOLD) -> DataFrame:
    """The label of each target's most similar training name, when it scores at least ``threshold``.

    ``training`` carries each name's ``rank`` in binary order; the last of equally similar names counts.
    """
    left = prepare_side(targets, "raw_product_name", "raw_product_name", "l")
    right = prepare_side(training.withColumn("ordinal", -F.col("rank")), "raw_product_name",
                         "raw_product_name", "r", keep=["ordinal", "label"])
    hits = similarity_join(left, right, threshold, top_k=1)
    labels = right.select("r_key", "r_label")
    return hits.join(labels, "r_key").groupBy(F.col("l_key").alias("raw_product_name")).agg(
        F.max_by("r_label", F.struct("score", "r_key")).alias("nearest")
    )


def category_guess_for_unmatched(decisions: DataFrame, unmatched: DataFrame, holdout_every: int = 5) -> DataFrame:
    """Predicted category for each unmatched name and each held-out labelled name.

    Labels are learned from names the cascade resolved.  A name takes the
    label of its most similar labelled name (token-set score at least 70);
    names with no such neighbour fall back to a multinomial naive Bayes model
    over parts of words.
    """
    cat = F.lower(F.col("category"))
    labelled = (
        decisions.where(F.col("is_resolved") & F.col("category").isNotNull())
        .groupBy("raw_product_name", cat.alias("label"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("raw_product_name")
        .agg(F.min_by("label", F.struct(-F.col("_n"), F.col("label"))).alias("label"))
    )
    ranked = global_positions(labelled, [F.asc("raw_product_name")], "_rank")
    held = (F.col("_rank") % holdout_every) == 0
    training = ranked.where(~held).select("raw_product_name", "label", F.col("_rank").alias("rank"))
    weights, stats = naive_bayes_train(training)
    held_out = ranked.where(held).select("raw_product_name", F.lit(True).alias("held_out"))
    open_names = unmatched.select("raw_product_name").distinct().join(
        held_out.select("raw_product_name"), "raw_product_name", "left_anti"
    ).select("raw_product_name", F.lit(False).alias("held_out"))
    targets = held_out.unionByName(open_names)
    names = targets.select("raw_product_name")
    predicted = naive_bayes_predict(names, weights, stats)
    nearest = nearest_labels(names, training)
    return (
        targets.join(predicted, "raw_product_name")
        .join(nearest, "raw_product_name", "left")
        .select("raw_product_name", "held_out",
                F.coalesce("nearest", "predicted_category").alias("predicted_category"))
    )
