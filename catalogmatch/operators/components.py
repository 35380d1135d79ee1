"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogmatch.session import shared_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("root"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("root").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("root"))
    moved = links.join(smallest, "u").where("v != root").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("root", "v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node reachable from it.

    Large-star and small-star steps alternate until the links no longer
    change; then each links a node to its component.  The links are
    checkpointed to the shared folder after every round.
    """
    shared_dir(nodes.sparkSession)
    links = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before:
            break
        before = now
        links = _small_star(_large_star(links)).checkpoint()
    return nodes.join(links, nodes.node == links.u, "left").select("node", F.coalesce("v", "node").alias("component"))
