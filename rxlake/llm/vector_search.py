"""Exact search for the vectors with the largest inner products, with KD-trees per shard.

Every shard of the vectors builds a KD-tree by median splits and keeps a tight box around
each node.  A query visits boxes best first: the largest inner product that a box allows
bounds all vectors in it, so the search ends once that is below the query's k-th score.
Scores found in a first shard are handed on as bounds to all others.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rxlake.llm.storage import saved
from rxlake.tables import read_table

TOP = 10
SCALE = 1024
#: Vectors of a shard on average, and queries that search a shard together.
SHARD_ROWS = 8192
QUERY_BLOCK = 1024
_LEAF_ROWS = 512


class BoxTree:
    """Median splits of a shard, down to leaves of a few hundred vectors, with tight boxes."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.children: list[tuple[int, int] | None] = []
        self.spans: list[tuple[int, int]] = []
        low, high = [], []
        waiting = [(0, len(vectors), -1, 0)]
        while waiting:
            begin, end, parent, side = waiting.pop()
            rows = vectors[self.order[begin:end]]
            node = len(self.spans)
            self.spans.append((begin, end))
            self.children.append(None)
            low.append(rows.min(axis=0))
            high.append(rows.max(axis=0))
            if parent >= 0:
                pair = list(self.children[parent] or (-1, -1))
                pair[side] = node
                self.children[parent] = tuple(pair)
            if end - begin > _LEAF_ROWS:
                widest, middle = int(np.argmax(high[-1] - low[-1])), (end - begin) // 2
                parted = np.argpartition(rows[:, widest], middle)
                self.order[begin:end] = self.order[begin:end][parted]
                waiting += [(begin, begin + middle, node, 0), (begin + middle, end, node, 1)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Largest inner product each query can have in each node: queries x nodes."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def _search(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
            known: np.ndarray, top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(query row, ids, scores)`` of the best vectors that reach each query's known bound."""
    tree = BoxTree(vectors)
    bounds = tree.bounds(queries)
    for at, query in enumerate(queries):
        best_ids, best, least = np.zeros(0, np.int64), np.zeros(0), known[at]
        waiting = [(-bounds[at, 0], 0)]
        while waiting and -waiting[0][0] >= least:
            _, node = heapq.heappop(waiting)
            if tree.children[node]:
                for child in tree.children[node]:
                    if bounds[at, child] >= least:
                        heapq.heappush(waiting, (-bounds[at, child], child))
                continue
            begin, end = tree.spans[node]
            rows = tree.order[begin:end]
            scores = vectors[rows] @ query
            use = (scores >= least) & (ids[rows] != own[at])
            best_ids, best = np.concatenate([best_ids, ids[rows[use]]]), np.concatenate([best, scores[use]])
            keep = np.lexsort((best_ids, -best))[:top]
            best_ids, best = best_ids[keep], best[keep]
            if len(best) == top:
                least = max(least, best[-1])
        yield at, best_ids, best


def _grouped_search(rows: DataFrame, top: int) -> DataFrame:
    """Search each ``shard`` with each ``block`` of queries; rows with ``asks`` are the queries."""
    def search(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids, asks = table["vec_id"].to_numpy(), table["asks"].to_numpy(zero_copy_only=False)
        known = table["least"].to_numpy()
        vectors = np.stack(table["vector"].to_numpy(zero_copy_only=False)).astype(np.float64)
        if asks.all() or not asks.any():
            return
        for at, found, scores in _search(vectors[~asks], ids[~asks], vectors[asks], ids[asks], known[asks], top):
            if len(found):
                yield pa.RecordBatch.from_pydict({
                    "query_id": np.full(len(found), ids[asks][at]), "vec_id": found,
                    "score": scores.astype(np.int64)})

    return rows.groupBy("shard", "block").applyInArrow(search, "query_id long, vec_id long, score long")


def top_products(vectors: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best rows of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score.

    Both have ``vec_id`` and ``vector`` (whole numbers as doubles, equally many).  A query's
    own vec_id is no answer.  Equal scores rank by smaller vec_id; with fewer rows than
    ``top``, all are returned.  Null vectors must be left out before.
    """
    total = vectors.count()
    shards = max(1, -(-total // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    sharded = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"))
    asked = queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", F.lit(5)), F.lit(blocks)).alias("block"))

    def searched(first: int, last: int, bounds: DataFrame) -> DataFrame:
        every_block = F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")
        every_shard = F.explode(F.expr(f"sequence({first}L, {last}L)")).alias("shard")
        there = sharded.where(F.col("shard").between(first, last)).select(
            "vec_id", "vector", F.lit(False).alias("asks"), F.lit(-np.inf).alias("least"), "shard", every_block)
        return _grouped_search(there.unionByName(
            asked.join(bounds, F.col("vec_id") == F.col("query_id"), "left").select(
                "vec_id", "vector", F.lit(True).alias("asks"),
                F.coalesce("least", F.lit(-np.inf)).alias("least"), "block", every_shard)), top)

    none = vectors.sparkSession.createDataFrame([], "query_id long, least double")
    found = saved(searched(0, 0, none), "first-shard")
    if shards > 1:
        # a bound needs `top` scores behind it
        kth = found.groupBy("query_id").agg(F.min("score").cast("double").alias("least"), F.count("*").alias("n"))
        found = found.unionByName(searched(1, shards - 1, kth.where(F.col("n") >= top).select("query_id", "least")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def usable(vector: str) -> F.Column:
    """Vectors that are given and hold only finite numbers."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def most_similar_vectors(spark, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding of a table folder, in whole numbers."""
    vectors = saved(
        read_table(spark, folder, "embeddings").where("vec_id is not null").where(usable("embedding"))
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
                .alias("vector")), "whole-vectors")
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
