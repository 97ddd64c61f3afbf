"""Tiles from cut keys, and customers' moves between segments."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from mandi.operators import customers, ranking
from mandi.schema import LANDED_SCHEMA
from tests.test_edge import D, order


@pytest.mark.parametrize("rows, skeleton", [(0, 4096), (1, 4096), (4, 4096), (7, 4096), (503, 4096), (503, 7), (500, 1)])
def test_tiles_equal_the_window(spark, monkeypatch, rows, skeleton):
    """Made-up keys with many ties and NULLs; a small skeleton leaves the exact keys to the second look."""
    monkeypatch.setattr(ranking, "SKELETON", skeleton)
    random_ = random.Random(rows)
    data = [(random_.choice([None, 1, 2]), random_.choice([None, D("0.10"), D("-3.00")]), f"c{i:04d}") for i in range(rows)]
    df = spark.createDataFrame(data, "a int, b decimal(38,2), id string").repartition(3)
    for tiles in (5, 3):
        want = ranking.window_ntile(df, [F.asc_nulls_first(c) for c in ("a", "b", "id")], tiles, "want")
        got = want.withColumn("got", ranking.ascending_tile(df, ["a", "b", "id"], tiles))
        assert got.where("got <> want").count() == 0 and got.where("got is null").count() == 0


def test_moves_between_segments(spark):
    """Five customers; 100 days later C1 has bought much more, and C6 is new."""
    start, later = dt.date(2022, 1, 1), dt.date(2022, 4, 20)
    rows = [order(f"O{k}-{i}", start + dt.timedelta(k), f"C{k}", sales_amount="10.00") for k in range(1, 6) for i in range(k)]
    rows += [order(f"N{i}", later, "C1", sales_amount="10.00") for i in range(9)] + [order("M", later - dt.timedelta(1), "C6", sales_amount="1.00")]
    rows += [order("R", later - dt.timedelta(30), "C9", returned=1), order("U", None, "C2", sales_amount="0.00")]
    table = spark.createDataFrame(rows, LANDED_SCHEMA)
    moves = {(r.previous_segment, r.segment): (r.customers, r.pct_of_previous) for r in customers.rfm_segment_moves(table).collect()}
    before = {"C5": "Champions", "C4": "Champions", "C3": "Needs Attention", "C2": "Churned / Lost", "C1": "Churned / Lost"}
    now = {r.Customer_ID: r.segment for r in customers.rfm_segments(table).collect()}
    assert now["C1"] == "Champions" and set(now) == {"C1", "C2", "C3", "C4", "C5", "C6"}
    assert moves["Churned / Lost", "Champions"] == (1, D("50.0"))
    assert moves[None, now["C6"]] == (1, D("100.0"))
    assert sum(n for n, _ in moves.values()) == 6
    for customer, segment in before.items():
        assert (segment, now[customer]) in moves
    assert customers.rfm_segment_moves(table.limit(0)).count() == 0
