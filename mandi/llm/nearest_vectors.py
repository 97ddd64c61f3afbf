"""Approximate nearest neighbours by a forest of random-projection trees.

Every row is indexed. Rows are dealt into shards, and each block of queries
visits each shard in a task of its own. There, all trees share one priority
queue of branches, ordered by how far the query lies from the splits passed;
leaves are taken from it until enough candidates are seen. Single precision
sorts out the clearly worse ones, and the rest are ranked exactly. Spark
merges the shards' best.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.llm.vectors import matrix, usable

SHARD = 16_384
TREES = 8
LEAF = 256


class Forest:
    """Random-projection trees over the rows of a matrix, with each leaf's vectors side by side."""

    def __init__(self, points: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 5) -> None:
        self.exact, self.trees = points, trees
        # One more coordinate makes all norms equal, so near directions mean large inner products.
        scaled = points / np.abs(points).max()
        norms = (scaled**2).sum(axis=1)
        self.points = np.column_stack((scaled, np.sqrt(np.maximum(0, norms.max() - norms)))).astype(np.float32)
        self.slack = 1e-5 * float(norms.max()) ** 0.5  # far beyond the rounding of single precision
        self.random, self.leaf = np.random.default_rng(seed), leaf
        self.normals: list[np.ndarray] = []
        self.splits: list[tuple] = []  # threshold, below, above; or where a leaf's rows begin and end
        self.leaves: list[np.ndarray] = []
        self.held = 0
        self.roots = [self._grow(np.arange(len(points))) for _ in range(trees)]
        self.planes = np.array(self.normals, dtype=np.float32).reshape(len(self.normals), self.points.shape[1])
        self.rows = np.concatenate(self.leaves)
        self.packed = self.points[self.rows]

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.splits)
        self.splits.append(())
        self.normals.append(np.zeros(self.points.shape[1], dtype=np.float32))
        if len(rows) <= self.leaf:
            self.splits[node] = (self.held, self.held + len(rows))
            self.leaves.append(rows)
            self.held += len(rows)
            return node
        a, b = self.points[self.random.choice(rows, 2, replace=False)]
        normal = a - b if np.any(a != b) else self.random.normal(size=len(a)).astype(np.float32)
        normal /= np.linalg.norm(normal)
        along = self.points[rows] @ normal
        order = np.argsort(along, kind="stable")
        half = len(rows) // 2
        self.normals[node] = normal
        self.splits[node] = (float(along[order[half]]), self._grow(rows[order[:half]]), self._grow(rows[order[half:]]))
        return node

    def nearest(self, query: np.ndarray, count: int, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the largest inner products among the most promising leaves, and these products.

        Leaves are taken over all trees until they hold ``enough`` rows,
        repeats included. At least ``count`` rows come back if the leaves hold
        so many, with all that tie with the last of them.
        """
        size = np.abs(query).max()
        short = np.append(query / size, 0).astype(np.float32)
        along = (self.planes @ short).tolist()
        queue = [(-float("inf"), root) for root in self.roots]
        spans, total = [], 0
        while queue and total < enough:
            doubt, node = heapq.heappop(queue)
            while len(split := self.splits[node]) == 3:
                side = along[node] - split[0]
                heapq.heappush(queue, (max(doubt, abs(side)), split[1] if side >= 0 else split[2]))
                node = split[2] if side >= 0 else split[1]
            spans.append(split)
            total += split[1] - split[0]
        rough = np.concatenate([self.packed[a:b] @ short for a, b in spans])
        rows = np.concatenate([self.rows[a:b] for a, b in spans])
        if len(rough) > (most := count * self.trees):  # a row lies in one leaf of each tree
            least = np.partition(rough, len(rough) - most)[len(rough) - most]
            rows = rows[rough >= least - self.slack * np.linalg.norm(short)]
        rows = np.unique(rows)
        scores = (self.exact[rows] * query).sum(axis=1)
        if len(rows) > count:
            best = scores >= np.partition(scores, len(rows) - count)[len(rows) - count]
            rows, scores = rows[best], scores[best]
        return rows, scores


def _search(table: pa.Table, count: int, effort: float) -> pa.Table:
    """The best neighbours of a block's queries within one shard."""
    is_query = table["is_query"].to_numpy()
    ids, all_points = table["vec_id"].to_numpy(), matrix(table["embedding"])
    rows = np.flatnonzero(~is_query)
    rows = rows[np.argsort(ids[rows])]
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(rows) and is_query.any():
        # Equal vectors share one entry. Only its smallest ids can be among the nearest.
        points, entry = np.unique(all_points[rows], axis=0, return_inverse=True)
        order = np.argsort(entry, kind="stable")
        first = np.searchsorted(entry[order], np.arange(len(points) + 1))
        copies = [ids[rows[order[a: min(z, a + count + 1)]]] for a, z in zip(first[:-1], first[1:], strict=True)]
        forest = Forest(points)
        enough = int(TREES * max(effort * len(points), 20 * count))
        for q in np.flatnonzero(is_query):
            found, scores = forest.nearest(all_points[q], count + 1, enough)
            near = sorted((-s, v) for s, i in zip(scores.tolist(), found.tolist(), strict=True)
                          for v in copies[i].tolist() if v != ids[q])[:count]
            out["query_id"] += [ids[q]] * len(near)
            out["vec_id"] += [v for _, v in near]
            out["score"] += [-s for s, _ in near]
    return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                     "score": pa.array(out["score"], pa.float64())})


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 20, effort: float = 0.12) -> DataFrame:
    """The ``count`` rows with the largest inner product for each query row, itself excluded.

    Reads ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``. Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal
    scores go to the smaller vec_id. ``effort`` is the share of each shard that
    a query looks at per tree: more finds more of the true neighbours. Rows
    with a null vec_id, or a vector that is null, zero, or has null or
    non-finite components, take no part; of rows that repeat a vec_id, the one
    with the smallest vector does. Vectors meet only those of equal length.
    """
    rows = (vectors.where(F.col("vec_id").isNotNull() & usable("embedding")).groupBy("vec_id")
            .agg(F.min("embedding").alias("embedding")).withColumn("width", F.size("embedding")))
    total = vectors.count()
    shards, blocks = total // SHARD + 1, vectors.where(is_query).count() // SHARD + 1

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    indexed = rows.withColumn("is_query", F.lit(False)).withColumn("shard", own(shards)).withColumn("block", every(blocks))
    asked = (rows.where(is_query).withColumn("is_query", F.lit(True))
             .withColumn("shard", every(shards)).withColumn("block", own(blocks)))
    found = indexed.unionByName(asked).groupBy("width", "shard", "block").applyInArrow(
        lambda t: _search(t, count, effort), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
