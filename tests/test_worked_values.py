"""Reports over small made-up orders, against results worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mandi.operators import customers, explore, requests, views
from mandi.schema import FILTER_REQUEST_SCHEMA, LANDED_SCHEMA
from tests.helpers import assert_same, duck
from tests.test_edge import D, order

DAY = dt.date


def _table(spark, rows):
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_growth_skips_missing_months_and_has_none_from_zero(spark):
    rows = [order("O1", DAY(2022, 1, 5), "C1", sales_amount="100.00"), order("O2", DAY(2022, 3, 5), "C1", sales_amount="0.00"),
            order("O3", DAY(2022, 4, 5), "C1", sales_amount="50.00"), order("O4", DAY(2022, 2, 5), "C1", returned=1)]
    assert [tuple(r) for r in customers.mom_growth(_table(spark, rows)).collect()] == [
        ("2022-01", D("100.00"), None, None), ("2022-03", D("0.00"), D("100.00"), D("-100.0")),
        ("2022-04", D("50.00"), D("0.00"), None)]


def test_segment_rules_in_order(spark):
    cases = [(5, 4, 4, "Champions"), (4, 3, 5, "Loyal Customers"), (4, 5, 3, "Loyal Customers"), (4, 2, 5, "New Customers"),
             (2, 4, 4, "At Risk (High Value)"), (2, 2, 5, "Churned / Lost"), (2, 4, 3, "Needs Attention"),
             (1, 3, 5, "Needs Attention"), (3, 5, 5, "Needs Attention")]
    scores = spark.createDataFrame(cases, "r int, f int, m int, wanted string")
    label = customers.segment_label(F.col("r"), F.col("f"), F.col("m"))
    assert scores.where(label != F.col("wanted")).count() == 0


def test_rfm_scores_of_five_customers(spark):
    # Customer k places k orders, all on day k, so it scores k on every measure.
    rows = [order(f"O{k}-{i}", DAY(2022, 1, k), f"C{k}", sales_amount="10.00") for k in range(1, 6) for i in range(k)]
    got = customers.rfm_segments(_table(spark, rows)).select("Customer_ID", "recency_days", "rfm_total", "segment").collect()
    assert [tuple(r) for r in got] == [
        ("C5", 0, 15, "Champions"), ("C4", 1, 12, "Champions"), ("C3", 2, 9, "Needs Attention"),
        ("C2", 3, 6, "Churned / Lost"), ("C1", 4, 3, "Churned / Lost")]


def test_festive_figures_round_half_up(spark):
    # 1 of 400 is 0.25 %, and the mean of 0.1 and 0.2 is 0.15.
    rows = [order("O1", DAY(2022, 10, 1), "C1", sales_amount="1.00", disc="0.1"),
            order("O2", DAY(2022, 11, 30), "C1", sales_amount="0.00", disc="0.2"),
            order("O3", DAY(2022, 12, 1), "C1", sales_amount="399.00", disc="5.0")]
    assert tuple(explore.festive_share(_table(spark, rows)).first()) == (D("0.3"), D("0.2"), D("5.0"))


def test_repeat_buyers(spark):
    rows = [order("O1", DAY(2022, 1, 1), "C1", sales_amount="100.00"), order("O2", DAY(2022, 1, 2), "C1", sales_amount="200.00"),
            order("O3", DAY(2022, 1, 3), "C2", sales_amount="100.00"), order("O4", DAY(2022, 1, 4), "C3", sales_amount="50.00")]
    assert tuple(explore.repeat_buyer_summary(_table(spark, rows)).first()) == (D("33.3"), D("4.0"))


def test_tied_margins_go_to_the_first_name(spark):
    rows = [order(name, DAY(2022, 1, 1), "C1", cat=name, profit=profit)
            for name, profit in (("Toys", "10.00"), ("Books", "10.00"), ("Zinc", "-5.00"), ("Art", "-5.00"))]
    assert tuple(views.margin_extremes(_table(spark, rows)).first()) == ("Books", D("10.00"), "Art", D("-5.00"))


def test_labels_of_a_loss(spark):
    rows = [order("O1", DAY(2022, 1, 1), "C1", sales_amount="100000000.00", profit="-12345678.90")]
    assert tuple(views.kpi_labels(_table(spark, rows)).first()) == ("₹10.00 Cr", "₹-1.23 Cr", "-12.3%", "₹100,000,000", "0.0%")


def test_a_stray_date_adds_only_its_own_month(spark):
    orders = _table(spark, [order("O1", DAY(1, 3, 5), "C1"), order("O2", DAY(2022, 1, 5), "C1"), order("O3", DAY(2022, 1, 6), "C1")])
    at = dt.datetime(2024, 1, 1)
    asked = spark.createDataFrame([(1, at, None, None, None, None, None), (2, at, DAY(2022, 1, 6), DAY(2022, 3, 1), None, None, None),
                                   (3, at, DAY(2022, 1, 9), DAY(2022, 1, 2), None, None, None)], FILTER_REQUEST_SCHEMA)
    got = requests.filtered_monthly_revenue_per_request(orders, asked).collect()
    assert {tuple(r) for r in got} == {(1, "0001-03", D("100.00")), (1, "2022-01", D("200.00")), (2, "2022-01", D("100.00"))}


def test_segment_moves_come_from_one_grouping_of_the_orders(spark, tmp_path, monkeypatch):
    """Some orders have records before and after the cut, some customers and records lack a date or an amount."""
    n = F.col("id")
    day = F.when(n % 13 > 0, F.date_add(F.lit("2023-01-01").cast("date"), (n * 37 % 400).cast("int")))
    values = {"Order_ID": (n * 7 % 700).cast("string"), "Order_Date": day, "Customer_ID": F.when(n % 17 > 0, (n * n % 83).cast("string")),
              "Sales_Amount": F.when(n % 11 > 0, n % 50), "Returned": (n % 9 == 0).cast("int")}
    orders = spark.range(1_000).select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in LANDED_SCHEMA])
    orders.write.parquet(f"{tmp_path}/shop_orders.parquet")
    kept, materialize = [], customers.materialize
    monkeypatch.setattr(customers, "materialize", lambda df: kept.append(df) or materialize(df))
    moves = customers.rfm_segment_moves(spark.read.parquet(f"{tmp_path}/shop_orders.parquet"))
    assert_same(moves, duck(str(tmp_path)), customers.RFM_SEGMENT_MOVES_SQL)
    assert len(kept) == 1
