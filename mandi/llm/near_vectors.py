"""Exact near-duplicate embeddings by dual traversal of cover trees.

Equal vectors are counted once. The distinct vectors of a label are dealt into
blocks, and every pair of blocks meets in a task that builds a cover tree of
each: nested levels of centres whose radii halve. A pair of nodes is dropped
when their centres lie further apart than both covering radii and the
threshold together; what remains is compared exactly. A task returns link
counts and a spanning set of links, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.llm.graph import connected_components
from mandi.llm.vectors import matrix, usable
from mandi.session import materialize

BLOCK = 8192
LEAF = 16
MOST_TASKS = 100_000


@dataclass
class Node:
    """A centre, the largest distance to a point below it, and its children or points."""

    centre: int
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(unit: np.ndarray, points: np.ndarray, radius: float = 2.0) -> Node:
    """Cover ``points`` (rows of ``unit``) by balls of half the radius, and so on below each."""
    away = np.linalg.norm(unit[points] - unit[points[0]], axis=1)
    node = Node(int(points[0]), float(away.max()), points)
    if len(points) <= LEAF or node.radius == 0:
        return node
    while radius / 2 >= node.radius:
        radius /= 2
    rest = points
    while len(rest):
        near = unit[rest] @ unit[rest[0]] >= 1 - radius * radius / 8
        near[0] = True
        node.children.append(cover_tree(unit, rest[near], radius / 2))
        rest = rest[~near]
    return node


def close_pairs(unit: np.ndarray, one: Node, two: Node, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Index pairs with a cosine of ``least`` or more; within one tree each pair comes once."""
    found, reach, stack = [], (2 - 2 * least) ** 0.5 + 1e-9, [(one, two)]
    while stack:
        one, two = stack.pop()
        if not one.children and not two.children:
            a, b = np.nonzero(unit[one.points] @ unit[two.points].T >= least - 1e-9)
            a, b = one.points[a], two.points[b]
            if one is two:
                a, b = a[a < b], b[a < b]
            exact = (unit[a] * unit[b]).sum(axis=1) >= least
            found.append((a[exact], b[exact]))
            continue
        left, right = one.children or [one], two.children or [two]
        centres = unit[[n.centre for n in right]]
        radii = np.array([n.radius for n in right])
        for at in range(0, len(left), 512):
            some = left[at: at + 512]
            gap = np.sqrt(np.maximum(0, 2 - 2 * unit[[n.centre for n in some]] @ centres.T))
            near = gap <= np.array([n.radius for n in some])[:, None] + radii + reach
            for i, j in np.argwhere(near).tolist():
                if one is not two or at + i < j or at + i == j and len(some[i].points) > 1:
                    stack.append((some[i], right[j]))
    return found


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links of one pair of blocks: per vector the rows it links to, and a spanning set of links."""
    nodes, copies, side = (table[c].to_numpy() for c in ("node", "copies", "side"))
    unit = matrix(table["embedding"])
    unit /= np.linalg.norm(unit / np.abs(unit).max(axis=1, keepdims=True), axis=1, keepdims=True) * np.abs(unit).max(axis=1, keepdims=True)
    trees = [cover_tree(unit, np.flatnonzero(side == s)) for s in np.unique(side)]
    links, part = np.zeros(len(nodes), dtype=np.int64), np.arange(len(nodes))
    a, b = (np.concatenate(x) for x in zip(*close_pairs(unit, trees[0], trees[-1], least), (part[:0], part[:0]), strict=True))
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    spanning = []
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        if part[i] != part[j]:
            part[part == part[j]] = part[i]
            spanning.append((nodes[i], nodes[j], 0))
    rows = spanning + [(n, n, k) for n, k in zip(nodes[links > 0], links[links > 0], strict=True)]
    return pa.table({c: pa.array([int(r[i]) for r in rows], pa.int64()) for i, c in enumerate(("a", "b", "links"))})


def block_pairs(nodes: DataFrame) -> DataFrame:
    """Deal the distinct vectors of each label and width into blocks, and send every pair of blocks to a group of its own.

    A row travels once for each block that its own meets. The pairs are spread
    by a given number of partitions: by default Spark would keep a whole label
    in one task, as the join with the block counts has put it there.
    """
    blocks = nodes.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    pairs = blocks.agg(F.sum(F.expr("blocks * (blocks + 1) div 2"))).first()[0] or 1
    return (nodes.join(blocks, ["label", "width"])
            .withColumn("side", F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
            .withColumn("one", F.least("side", "other")).withColumn("two", F.greatest("side", "other"))
            .select("label", "width", "one", "two", "side", "node", "copies", "embedding")
            .repartition(min(2 * pairs, MOST_TASKS), "label", "width", "one", "two"))


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link embeddings of equal label whose cosine is ``least`` or more.

    Reads ``vec_id``, ``embedding`` and ``label``; returns per row ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (smallest vec_id
    reachable, its own included) and ``kept`` (that id is its own). Rows with a
    null label, or a vector that is null, zero, or has null or non-finite
    components, link with nothing; so do vectors of different lengths. Rows
    that repeat a vec_id count as rows of their own.
    """
    rows = materialize(vectors.select("vec_id", "embedding", "label").withColumn(
        "node", F.when(usable("embedding") & F.col("label").isNotNull(), F.xxhash64("label", "embedding"))))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("least"), F.min(F.struct("label", "embedding")).alias("at")
    ).select("node", "copies", "least", "at.*").withColumn("width", F.size("embedding"))
    nodes = materialize(nodes)
    links = materialize(block_pairs(nodes).groupBy("label", "width", "one", "two")
                        .applyInArrow(lambda t: _compare(t, least), "a bigint, b bigint, links bigint"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    parts = connected_components(links.select("a", "b"))
    known = (nodes.select("node", "copies", "least").join(counts, "node", "left").join(parts, "node", "left")
             .withColumn("part", F.coalesce("component", "node")))
    first = known.groupBy("part").agg(F.min("least").alias("component_id"))
    known = known.join(first, "part").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(known, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
