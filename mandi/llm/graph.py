"""Connected components of a table of links, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mandi.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Returns ``node`` and ``component`` for each node
    that has a link to another one; an empty table gives an empty one.

    Each pass points nodes at the smallest node of their neighbourhood, first
    from larger to smaller neighbours and then back ("large star, small
    star"), until nothing changes. The number of passes grows with the
    logarithm of the longest path. Minima are combined inside each task before
    a shuffle, and every pass is cut from its lineage in the shared folder.
    """
    edges = materialize(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(low, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(small.union(low.select("u", F.col("m").alias("v"))).distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Count and order-free fingerprint of the edges, to see whether a pass changed them."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
