"""Nearest vectors by inner product, with a vantage-point tree for each shard.

One more coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance, and the triangle inequality can rule
out parts of a tree.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogmatch import session
from catalogmatch.llm.frames import stored

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 1024, 128


class VantageTree:
    """Vectors of one shard. Equal vectors are one point with all their ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        order = np.lexsort((ids, *vectors.T[::-1]))
        self.ids, self.vectors, self.longest = ids[order], vectors[order], longest
        new = np.any(self.vectors[1:] != self.vectors[:-1], axis=1)
        self.first = np.concatenate([[0], np.flatnonzero(new) + 1, [len(ids)]])
        self.points = self.vectors[self.first[:-1]].astype(np.float64)
        del self.vectors
        self.root = self._node(np.arange(len(self.points)), np.random.default_rng(7))

    def _distance(self, squared: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, squared + self.longest**2 - 2 * products))

    def _node(self, points: np.ndarray, rng: np.random.Generator):
        """A leaf is an array of points; a node its vantage point, its radius and what lies within and beyond."""
        if len(points) <= LEAF_ROWS:
            return points
        vantage = self.points[rng.choice(points)]
        lift = lambda x: np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(axis=-1)))
        away = np.sqrt(((self.points[points] - vantage) ** 2).sum(axis=1) + (lift(self.points[points]) - lift(vantage)) ** 2)
        order = np.argsort(away, kind="stable")
        half = len(points) // 2
        return vantage, away[order[half - 1]], self._node(points[order[:half]], rng), self._node(points[order[half:]], rng)

    def search(self, ids: np.ndarray, queries: np.ndarray, count: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``count`` nearest to each query, nearest first; missing ones have -inf."""
        self.best = np.full((len(ids), count), -np.inf)
        self.found = np.full((len(ids), count), np.iinfo(np.int64).max)
        self.query = ids, queries, (queries**2).sum(axis=1)
        self._visit(self.root, np.arange(len(ids)), factor)
        return self.found, self.best

    def _visit(self, node, at: np.ndarray, factor: float) -> None:
        if not len(at):
            return
        ids, queries, squared = self.query
        if isinstance(node, np.ndarray):
            return self._leaf(node, at)
        vantage, radius, within, beyond = node
        margin = self._distance(squared[at], queries[at] @ vantage) - radius
        # The likelier side first; the other one only if the border is no further than the worst result so far.
        inside = margin <= 0
        for side, near, far in ((inside, within, beyond), (~inside, beyond, within)):
            self._visit(near, at[side], factor)
            reach = self._distance(squared[at], self.best[at, -1])
            self._visit(far, at[side & (np.abs(margin) * factor <= reach)], factor)

    def _leaf(self, points: np.ndarray, at: np.ndarray) -> None:
        ids, queries, _ = self.query
        count = self.best.shape[1]
        rough = queries[at] @ self.points[points].T
        row, column = np.nonzero(rough >= self.best[at, -1][:, None] - 1e-9 * (1 + np.abs(rough)))
        if not len(row):
            return
        # Equal vectors get equal products, whatever the leaf; of their ids, the smallest come first.
        exact = np.einsum("ij,ij->i", queries[at[row]], self.points[points[column]])
        first, last = self.first[points[column]], self.first[points[column] + 1]
        copies = np.minimum(last - first, count + 1)
        entry = np.repeat(np.arange(len(row)), copies)
        member = self.ids[first[entry] + np.arange(len(entry)) - np.repeat(np.cumsum(copies) - copies, copies)]
        owner = at[row[entry]]
        other = member != ids[owner]
        touched = np.unique(owner)
        owner = np.concatenate([owner[other], np.repeat(touched, count)])
        score = np.concatenate([exact[entry][other], self.best[touched].ravel()])
        member = np.concatenate([member[other], self.found[touched].ravel()])
        order = np.lexsort((member, -score, owner))
        owner, score, member = owner[order], score[order], member[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        top = place < count
        self.best[owner[top], place[top]] = score[top]
        self.found[owner[top], place[top]] = member[top]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def nearest(
    vectors: DataFrame, is_query: Column, count: int = 20, factor: float = 1.0, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors with the largest inner product with each query row, itself excepted.

    Returns query_id, rank (from 1), the id and the score, ties to the smaller
    id. A ``factor`` of 1 searches exactly; a larger one rules out more of each
    tree. Null, zero or non-finite vectors, those with null components and rows
    without an id take no part; of rows that repeat an id, one counts. All
    vectors have the same length. Other input columns are not read.
    """
    spark = vectors.sparkSession
    session.ship_package(spark)
    v = F.col("vector")
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = (
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query"))
        .where(F.col("id").isNotNull() & v.isNotNull()).where(F.coalesce(sound, F.lit(False)))
        .groupBy("id").agg(F.min("vector").alias("vector"), F.max("query").alias("query"))
    )
    rows = stored(rows, "vectors")
    squares = F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x)
    size = rows.agg(F.count("*").alias("all"), F.count_if("query").alias("queries"), F.max(squares).alias("longest")).first()
    shards, parts = 1 + size["all"] // SHARD_ROWS, 1 + size["queries"] // QUERY_ROWS
    longest = float(size["longest"] or 0) ** 0.5

    def plant(shard: pa.Table) -> pa.Table:
        tree = VantageTree(shard["id"].to_numpy(), _matrix(shard["vector"]), longest)
        return pa.table({"shard": shard["shard"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    def pack(part: pa.Table) -> pa.Table:
        queries = part["id"].to_numpy(), _matrix(part["vector"])
        return pa.table({"part": part["part"][:1], "queries": pa.array([pickle.dumps(queries)], pa.binary())})

    def search(pair: pa.Table) -> pa.Table:
        tree, (ids, queries) = pickle.loads(pair["tree"][0].as_py()), pickle.loads(pair["queries"][0].as_py())
        found, scores = tree.search(ids, queries, count, factor)
        real = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(ids, count).reshape(found.shape)[real], "id": found[real], "score": scores[real]})

    trees = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", "vector")
    trees = stored(trees.groupBy("shard").applyInArrow(plant, "shard long, tree binary"), "trees")
    queries = rows.where("query").select(F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"), "id", "vector")
    queries = queries.groupBy("part").applyInArrow(pack, "part long, queries binary")
    # Every block of queries meets every shard, one pair to a task at a time.
    pairs = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).join(trees, "shard")
    found = pairs.groupBy("shard", "part").applyInArrow(search, "query_id long, id long, score double")
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= count)
        .select("query_id", "rank", F.col("id").alias(id_column), "score")
    )
