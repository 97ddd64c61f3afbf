"""Hard negatives against plain Python integers."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from mandi.llm import hard_negatives
from mandi.llm.hard_negatives import exact_products, primes_for, remainders

SCHEMA = "vec_id bigint, embedding array<float>, label int, shard int, positives string"


@pytest.mark.parametrize("largest, width", [(3, 5), (260, 64), (2**20, 64), (300, 3000), (2**27, 1), (5, 0)])
def test_products_are_exact(largest, width):
    random_ = np.random.default_rng(3)
    a, b = (random_.integers(-largest, largest + 1, (n, width)) for n in (17, 29))
    a[0], b[0] = largest, -largest
    primes = primes_for(np.concatenate((a, b)).astype(float))
    got = exact_products(remainders(a.astype(float), primes), remainders(b.astype(float), primes), primes)
    assert got.tolist() == (a.astype(object) @ b.astype(object).T).tolist() if width else not got.any()


def plain(rows, low, high, is_anchor):
    """Every anchor, positive and negative by sorting all scores."""
    ints = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows}
    out = set()
    for a in filter(is_anchor, ints):
        def ranked(same):
            score = {i: sum(x * y for x, y in zip(ints[a][0], v, strict=True)) for i, (v, label) in ints.items()
                     if i != a and (label == ints[a][1]) == same and len(v) == len(ints[a][0])}
            return sorted(score.items(), key=lambda x: (-x[1], x[0]))

        for positive, best in ranked(True)[:5]:
            fits = [(i, s) for i, s in ranked(False) if low * best <= 100 * s <= high * best]
            out |= {(a, positive, r, i, best, s) for r, (i, s) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("tile", [16_384, 20])
def test_hard_negatives(spark, tile, monkeypatch):
    """Made-up vectors with ties, copies and rows that take no part, in one tile and in many."""
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    random_ = random.Random(5)
    rows = [(i, [float(np.float32(random_.gauss(0.1, 0.2))) for _ in range(4)], i % 3) for i in range(160)]
    rows += [(i, rows[i % 3][1], i % 2) for i in range(160, 200)]  # copies of three vectors
    rows += [(200, [0.0] * 4, 1), (201, [0.5] * 3, 1), (202, [0.5] * 3, 1), (203, [0.3] * 3, 2), (-5, [0.4] * 4, 0)]
    bad = [(300, None, 1), (301, [0.5, None, 0.5, 0.5], 1), (302, [0.5, math.nan, 0.5, 0.5], 1), (303, [0.5] * 4, None),
           (304, [math.inf] + [0.5] * 3, 2), (305, [1e30] * 4, 2), (None, [0.5] * 4, 1)]
    data = [(*r, 7, "x") for r in rows + bad + rows[:30]]
    vectors = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    want = plain(rows, 50, 95, lambda i: i % 5 == 0)
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") % 5 == 0).count() == 0
    alone = spark.createDataFrame([(0, [1.0], 1, 1, ""), (1, [1.0], 2, 1, "")], SCHEMA)
    assert hard_negatives.hard_negatives(alone, F.col("vec_id") == 0).count() == 0  # an anchor without a positive
