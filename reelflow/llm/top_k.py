"""Exact inner-product search with ball trees, shard by shard."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.llm.vectors import is_finite

#: Vectors of a shard, queries that search it together, and vectors of a tree's leaf.
SHARD_ROWS, BLOCK_QUERIES, LEAF = 20_000, 1_000, 256


class BallTree:
    """Vectors in nested balls.

    No vector in a ball has an inner product with a query q above q . centre + |q| radius.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.centre = vectors.mean(axis=0)
        self.radius = np.sqrt(((vectors - self.centre) ** 2).sum(axis=1).max())
        self.ids, self.vectors, self.children = ids, vectors, ()
        if len(ids) > LEAF and self.radius > 0:
            # Split between the vector farthest from the centre and the one farthest from it.
            one = vectors[np.argmax(((vectors - self.centre) ** 2).sum(axis=1))]
            other = vectors[np.argmax(((vectors - one) ** 2).sum(axis=1))]
            order = np.argsort(vectors @ (other - one), kind="stable")
            halves = order[: len(order) // 2], order[len(order) // 2 :]
            self.children = tuple(BallTree(ids[half], vectors[half]) for half in halves)


class Search:
    """Branch and bound for many queries at once; each has its own k best so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        self.ids, self.queries, self.floor = ids, queries, floor
        self.norms = np.sqrt((queries**2).sum(axis=1))
        self.best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.best = np.full((len(ids), k), -np.inf)

    def bound(self, ball: BallTree, rows: np.ndarray) -> np.ndarray:
        bound = self.queries[rows] @ ball.centre + self.norms[rows] * ball.radius
        return bound + 1e-9 * (1 + np.abs(bound))  # rounding never hides a vector

    def visit(self, ball: BallTree, rows: np.ndarray) -> None:
        """Search a ball for those queries that could still find a better vector there."""
        rows = rows[self.bound(ball, rows) >= np.maximum(self.best[rows, -1], self.floor[rows])]
        if not len(rows):
            return
        if ball.children:
            # Each query goes to the child with the higher bound first.
            left, right = ball.children
            to_left = self.bound(left, rows) >= self.bound(right, rows)
            for child, part in ((left, to_left), (right, ~to_left), (right, to_left), (left, ~to_left)):
                self.visit(child, rows[part])
            return
        scores = self.queries[rows] @ ball.vectors.T
        scores[self.ids[rows][:, None] == ball.ids] = -np.inf
        ids = np.concatenate([self.best_ids[rows], np.broadcast_to(ball.ids, scores.shape)], axis=1)
        scores = np.concatenate([self.best[rows], scores], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.best.shape[1]]
        self.best_ids[rows], self.best[rows] = np.take_along_axis(ids, order, axis=1), np.take_along_axis(scores, order, axis=1)


def _search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def run(queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or shard.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        search = Search(queries["query_id"].to_numpy(), np.stack(queries["vector"]), queries["floor"].to_numpy(), k)
        search.visit(BallTree(shard["id"].to_numpy(), np.stack(shard["vector"])), np.arange(len(queries)))
        found = np.isfinite(search.best) & (search.best >= search.floor[:, None])
        rows, _ = np.nonzero(found)
        return pd.DataFrame({"query_id": search.ids[rows], "id": search.best_ids[found], "score": search.best[found]})

    return run


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product, ties to smaller keys.

    Returns ``query_id``, ``rank`` (from 1), ``key`` and ``score``; fewer than ``k`` rows
    where there are fewer vectors.  A query never finds rows of its own key.  Vectors that
    are null, empty or hold a null or non-finite component take no part, nor do rows with
    a null key.  All vectors need the same length.  Equal rows count once each.

    Vectors are dealt into shards and queries into blocks; a task searches one shard's
    ball tree for one block.  Every block searches one shard first.  The k-th score found
    there goes with each query to all other shards, which prune by it from the start.
    """
    vectors = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    queries = queries.select(F.col(key).cast("long").alias("query_id"), F.col(vector).cast("array<double>").alias("vector"))
    vectors = vectors.where(is_finite(F.col("vector")) & F.col("id").isNotNull())
    queries = queries.where(is_finite(F.col("vector")) & F.col("query_id").isNotNull()).dropDuplicates(["query_id"])
    n_shards, n_blocks = -(-vectors.count() // SHARD_ROWS) or 1, -(-queries.count() // BLOCK_QUERIES) or 1
    block = F.pmod(F.xxhash64(F.lit("block"), "query_id"), F.lit(n_blocks)).cast("int")
    queries = queries.withColumn("block", block)
    shards = vectors.withColumn("shard", F.pmod(F.xxhash64(F.lit("shard"), "id"), F.lit(n_shards)).cast("int"))
    first_shard = F.pmod("block", F.lit(n_shards)).cast("int")

    def searched(asked: DataFrame, there: DataFrame) -> DataFrame:
        return asked.groupBy("shard", "block").cogroup(there.groupBy("shard", "block")).applyInPandas(_search(k), "query_id long, id long, score double")

    dealt = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    first = searched(queries.select("*", first_shard.alias("shard"), F.lit(float("-inf")).alias("floor")), dealt.where(F.col("shard") == first_shard))
    if n_shards > 1:
        first = first.checkpoint()
        floors = first.groupBy("query_id").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"))
        asked = queries.join(floors, "query_id", "left").fillna(float("-inf"), ["floor"])
        asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        first = first.union(searched(asked.where(F.col("shard") != first_shard), dealt.where(F.col("shard") != first_shard)))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return first.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
