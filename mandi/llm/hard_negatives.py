"""Hard negatives by exact scores from small-prime matrix products.

Vectors are rounded down to integers. Their inner products would not fit the
24 exact bits of single precision, so the matrices are taken modulo several
small primes, multiplied in single precision one prime at a time, and the true
scores are put together from the remainders (Chinese remaindering). As many
primes are used as the largest possible score of a tile needs.

Anchors meet rows tile by tile: a block of anchors and a shard of rows per
task. A first pass finds each anchor's positives, a second the best rows of
other labels inside each positive's window of scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.session import materialize

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)
SUM = 1024  # so many products of remainders, each at most 125 squared, are exact in single precision
TILE = 16_384
AT_ONCE = 4_000_000  # scores held at a time
LONGEST = 2.0**28  # so 100 times a score fits 64 bits
NONE = np.iinfo(np.int64).min
_NEAR = "anchor_id bigint, positive_id bigint, positive_score bigint"
_HARD = _NEAR + ", negative_id bigint, negative_score bigint"


def _remainder(x: np.ndarray, prime: int) -> np.ndarray:
    """Integers modulo ``prime``, between plus and minus half of it."""
    return x - prime * np.rint(x / prime)


def primes_for(vectors: np.ndarray) -> tuple[int, ...]:
    """Enough primes to tell apart all scores that the rows of ``vectors`` can have with each other."""
    largest, product = int(2 * (np.linalg.norm(vectors, axis=1).max(initial=0) + 1) ** 2), 1
    for used, prime in enumerate(PRIMES):
        if product > largest:
            return PRIMES[:used]
        product *= prime
    return PRIMES


def remainders(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """A single-precision matrix for each prime."""
    return [_remainder(vectors, p).astype(np.float32) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of two sets of integer vectors, given by their remainders, as 64-bit integers."""
    total, weight = np.zeros((len(left[0]), len(right[0])), dtype=np.int64), 1
    digits: list[tuple[np.ndarray, int]] = []
    for prime, a, b in zip(primes, left, right, strict=True):
        rest = np.zeros(total.shape, dtype=np.float32)
        for at in range(0, a.shape[1], SUM):
            # Taken twice, as the first quotient may be rounded to the wrong side of a half.
            rest = _remainder(rest + _remainder(a[:, at: at + SUM] @ b[:, at: at + SUM].T, prime), prime)
        # The score is digit 0 + digit 1 * prime 0 + digit 2 * prime 0 * prime 1 and so on.
        for digit, known in digits:
            rest = _remainder(rest - digit * np.float32(known % prime), prime)
        rest = _remainder(rest * np.float32(pow(weight, -1, prime)), prime)
        total += rest.astype(np.int64) * weight
        digits.append((rest, weight))
        weight *= prime
    return total


def _best(scores: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Column and score of each row's best, then next best, and so on; ties go to the first column."""
    rows = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        at = scores.argmax(axis=1)
        yield at, scores[rows, at]
        scores[rows, at] = NONE


class _Tile:
    """The anchors and rows of a tile by rising id, and the exact scores between them."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("vec_id").combine_chunks()
        is_anchor = table["is_anchor"].to_numpy()
        ids, labels = table["vec_id"].to_numpy(), table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
        vectors = flat.reshape(len(ids), len(flat) // len(ids))
        self.anchor_ids, self.ids = ids[is_anchor], ids[~is_anchor]
        self.anchor_labels, self.labels = labels[is_anchor], labels[~is_anchor]
        self.positives = table["positives"].filter(table["is_anchor"]).to_pylist()
        self.primes = primes_for(vectors)
        self.anchors, self.rows = (remainders(vectors[side], self.primes) for side in (is_anchor, ~is_anchor))
        self.step = max(1, AT_ONCE // max(1, len(self.ids)))

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        return exact_products([a[anchors] for a in self.anchors], self.rows, self.primes)


def _positives(table: pa.Table, most: int) -> pa.Table:
    """Each anchor's best rows of its own label within a tile of that label."""
    tile, found = _Tile(table), []
    for at in range(0, len(tile.anchor_ids), tile.step):
        own = np.arange(at, min(at + tile.step, len(tile.anchor_ids)))
        scores, ids = tile.scores(own), tile.anchor_ids[own]
        scores[ids[:, None] == tile.ids] = NONE
        found += [(ids[s > NONE], tile.ids[c[s > NONE]], s[s > NONE]) for c, s in _best(scores, most)]
    return _columns(found, _NEAR)


def _negatives(table: pa.Table, most: int, low: int, high: int) -> pa.Table:
    """For each anchor and positive, the best rows of other labels within a tile and the window."""
    tile, found = _Tile(table), []
    pairs = np.array([(i, p["positive_id"], p["positive_score"]) for i, near in enumerate(tile.positives) for p in near], dtype=np.int64)
    for at in range(0, len(pairs), tile.step):
        anchor, positive, score = pairs[at: at + tile.step].T
        own, which = np.unique(anchor, return_inverse=True)
        scores = tile.scores(own)
        scores[tile.anchor_labels[own, None] == tile.labels] = NONE
        scores = scores[which]
        scores[scores > (high * score // 100)[:, None]] = NONE
        least = -(-low * score // 100)
        for column, s in _best(scores, most):
            good = (s >= least) & (s > NONE)
            found.append((tile.anchor_ids[anchor[good]], positive[good], score[good], tile.ids[column[good]], s[good]))
    return _columns(found, _HARD)


def _columns(parts: list[tuple[np.ndarray, ...]], schema: str) -> pa.Table:
    names = [x.split()[0] for x in schema.split(", ")]
    return pa.table({n: np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts)]) for i, n in enumerate(names)})


def _tiles(rows: DataFrame, anchors: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """Pair every block of anchors with every shard of rows that agree in ``keys``; and the number of tiles."""
    sizes = (rows.groupBy(*keys).agg(F.ceil(F.count("*") / TILE).alias("shards"))
             .join(anchors.groupBy(*keys).agg(F.ceil(F.count("*") / TILE).alias("blocks")), keys))
    sizes = materialize(sizes)
    tiles = sizes.agg(F.sum(F.col("shards") * F.col("blocks"))).first()[0] or 1

    def dealt(side: DataFrame, own: str, number: str, other: str, others: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1))
        return (side.join(sizes, keys).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(number))).withColumn(other, every)
                .drop(number, others))

    both = (dealt(rows.withColumns({"is_anchor": F.lit(False), "positives": F.lit(None).cast(anchors.schema["positives"].dataType)}),
                  "shard", "shards", "block", "blocks")
            .unionByName(dealt(anchors.withColumn("is_anchor", F.lit(True)), "block", "blocks", "shard", "shards")))
    return both, tiles


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Rows of other labels that an anchor scores nearly as high as rows of its own.

    Reads ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition
    on them. A component x counts as floor(``scale`` * x) and a score is the
    integer inner product with the anchor; ties go to the smaller vec_id. For
    each anchor and each of its best ``positives`` other rows of equal label,
    returns the best ``negatives`` rows of other labels that score ``low`` to
    ``high`` percent of the positive: ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``.

    Rows with a null vec_id, label, vector or component, or a component that
    isn't finite, take no part; nor do vectors longer than 2**28 after scaling,
    whose scores could pass 64 bits. Of rows that repeat a vec_id the one with
    the smallest label and vector counts. Vectors meet only those of equal size.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).try_cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = materialize(
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
        .withColumn("is_anchor", F.coalesce(is_anchor, F.lit(False)))
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct("label", "embedding", "is_anchor")).alias("row"))
        .select("vec_id", "row.*").withColumn("vector", whole).where(length < LONGEST**2)
        .select("vec_id", "label", "vector", F.size("vector").alias("width"), "is_anchor"))
    found = "array<struct<positive_id: bigint, positive_score: bigint>>"
    anchors = rows.where("is_anchor").withColumn("positives", F.lit(None).cast(found))

    tiles, number = _tiles(rows, anchors, ["width", "label"])
    near = _each_tile(tiles, number, ["width", "label"], partial(_positives, most=positives),
                      _NEAR)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = (near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
            .groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    anchors = materialize(anchors.drop("positives").join(near, "vec_id"))

    tiles, number = _tiles(rows, anchors, ["width"])
    hard = _each_tile(tiles, number, ["width"], partial(_negatives, most=negatives, low=low, high=high),
                      _HARD)
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _each_tile(tiles: DataFrame, number: int, keys: list[str], compare: partial, schema: str) -> DataFrame:
    """Compare every tile in a task of its own; the given number keeps Spark from merging the tasks."""
    by = [*keys, "shard", "block"]
    return tiles.repartition(int(number), *by).groupBy(*by).applyInArrow(lambda t: compare(t), schema)
