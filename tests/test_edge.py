"""Small hand-built tables: empty input, NULLs, ties, rounding and filter rules."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from mandi.functions.exact import exact_ratio
from mandi.operators import customers, ranking, requests, sales, views
from mandi.schema import FILTER_REQUEST_SCHEMA, LANDED_SCHEMA

D = Decimal


def order(oid, date, cust, city="Alpha", tier="Tier 1", cat="Toys", seg="Consumer", qty=1,
          price="100.00", disc="0.0", sales_amount="100.00", profit="10.00", pay="UPI",
          days=2, rating="4.0", returned=0, at=None, state="North", sub="Blocks"):
    return (oid, date, cust, city, state, tier, cat, sub, qty, D(price), D(disc), D(sales_amount),
            D(profit), seg, pay, days, None if rating is None else D(rating), returned,
            at or dt.datetime(2024, 1, 1), "landing/file.csv")


@pytest.fixture(scope="module")
def small(spark):
    d = dt.date
    rows = [
        order("O1", d(2022, 1, 5), "C1", sales_amount="100.00", profit="10.00"),
        order("O2", d(2022, 1, 20), "C1", cat="Books", sales_amount="50.00", profit="-5.00"),
        order("O3", d(2022, 2, 3), "C2", tier="Tier 2", city="Beta", seg="SMB",
              sales_amount="200.00", profit="40.00", returned=1),
        order("O3", d(2022, 2, 3), "C2", tier="Tier 2", city="Beta", seg="SMB",
              sales_amount="200.00", profit="40.00", returned=1),
        order("O4", None, "C3", cat=None, sales_amount="0.00", profit="0.00", rating=None),
        order("O5", d(2022, 10, 9), None, days=None, sales_amount="30.05", profit="3.01"),
        order("O6", d(2022, 11, 30), "C4", city="Alpha ", tier=None, seg=None,
              sales_amount="70.00", profit="7.00", rating="0.0"),
    ]
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def test_exact_ratio_matches_decimal_half_up(spark):
    rnd = random.Random(7)
    pairs = [(rnd.randint(-10**9, 10**9), rnd.randint(1, 10**7)) for _ in range(300)]
    pairs += [(1005, 1000), (-1005, 1000), (2125, 100), (5, 2), (-5, 2), (0, 3)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select(exact_ratio(F.col("a"), F.col("b"), 2).alias("r")).collect()
    for (a, b), r in zip(pairs, got):
        want = (D(a) / D(b)).quantize(D("0.01"), rounding=ROUND_HALF_UP)
        assert r.r == want, (a, b)


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(1, 0)], "a long, b long")
    assert df.select(exact_ratio(F.col("a"), F.col("b"), 2)).first()[0] is None


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_ntile_equals_window_ntile(spark, parts):
    rnd = random.Random(parts)
    rows = [(f"K{i:04d}", rnd.randint(0, 20)) for i in range(257)]
    df = spark.createDataFrame(rows, "k string, v int")
    order = [F.col("v").asc(), F.col("k").asc()]
    got = ranking.global_ntile(df, order, 5, "t", partitions=parts)
    want = ranking.window_ntile(df, order, 5, "t")
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 11])
def test_global_ntile_small_counts(spark, n):
    df = spark.createDataFrame([(f"K{i}", i) for i in range(n)], "k string, v int")
    order = [F.col("v").asc(), F.col("k").asc()]
    got = ranking.global_ntile(df, order, 5, "t", partitions=3)
    want = ranking.window_ntile(df, order, 5, "t")
    assert sorted(got.collect()) == sorted(want.collect())


def test_empty_table(spark):
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    assert views.kpi_summary(empty).count() == 0
    assert views.kpi_labels(empty).count() == 0
    assert sales.category_margin(empty).count() == 0
    cov = views.filter_coverage(empty).first()
    assert (cov.matched_orders, cov.total_orders, cov.is_empty) == (0, 0, True)
    assert customers.cohort_retention(empty).count() == 0


def test_category_margin_keeps_null_group(small):
    rows = {r.Category: r for r in sales.category_margin(small).collect()}
    assert rows[None].orders == 1 and rows[None].margin_pct is None
    assert rows["Toys"].orders == 5
    assert rows["Books"].margin_pct == D("-10.00")


def test_views_drop_null_keys(small):
    cats = [r.Category for r in views.slice_category_margin(small).collect()]
    assert None not in cats
    tiers = [r.City_Tier for r in views.slice_tier_revenue(small).collect()]
    assert sorted(tiers) == ["Tier 1", "Tier 2"]


def test_slice_rules(small):
    def kept(**kw):
        return sorted(r.Order_ID for r in views.filter_orders(small, **kw).collect())

    assert kept() == ["O1", "O2", "O3", "O3", "O4", "O5", "O6"]
    assert kept(date_range=("2022-01-01", "2022-01-31")) == ["O1", "O2"]
    assert kept(date_range=("2022-01-31", "2022-01-01")) == []
    assert kept(date_range=("2022-01-01", None)) == kept()
    assert kept(categories=[]) == []
    assert kept(categories=["Toys", "Toys"]) == ["O1", "O3", "O3", "O5", "O6"]
    assert kept(tiers=["tier 1"]) == []
    assert kept(segments=["SMB", "Consumer"]) == ["O1", "O2", "O3", "O3", "O4", "O5"]


def test_requests_match_single_filters(spark, small):
    """Each request's KPI row equals the single-slice KPIs with the same filter."""
    reqs = [
        (1, dt.datetime(2024, 1, 1), None, None, None, None, None),
        (2, dt.datetime(2024, 1, 2), dt.date(2022, 1, 1), dt.date(2022, 2, 28), ["Toys"], None,
         None),
        (3, dt.datetime(2024, 1, 3), dt.date(2022, 3, 1), dt.date(2022, 1, 1), None, None, None),
        (4, dt.datetime(2024, 1, 4), None, dt.date(2022, 1, 1), [], None, None),
        (5, dt.datetime(2024, 1, 5), dt.date(2021, 1, 1), dt.date(2030, 1, 1), None,
         ["Tier 1", "Tier 1", "Tier 9"], ["Consumer", None]),
    ]
    frame = spark.createDataFrame(reqs, FILTER_REQUEST_SCHEMA)
    got = {r.request_id: r for r in requests.filtered_kpis_per_request(small, frame).collect()}
    for rid, _, lo, hi, cats, tiers, segs in reqs:
        one = views.filter_coverage(small, (lo, hi), cats, tiers, segs).first()
        assert got[rid].matched_orders == one.matched_orders
        assert got[rid].total_orders == 7
        kpi = views.kpi_summary(views.filter_orders(small, (lo, hi), cats, tiers, segs)).first()
        if kpi is None:
            assert got[rid].is_empty and got[rid].total_revenue == D("0.00")
            assert got[rid].avg_order_value is None
        else:
            assert got[rid].total_revenue == kpi.total_revenue
            assert got[rid].margin_pct == kpi.margin_pct
            assert got[rid].return_rate_pct == kpi.return_rate_pct


def test_churn_boundary(spark):
    d = dt.date
    rows = [order("A", d(2022, 1, 1), "C1"), order("B", d(2022, 4, 1), "C2"),
            order("C", d(2022, 3, 31), "C3"), order("Z", d(2022, 6, 30), "C4", returned=1)]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    # As of 2022-06-30: C2 is 90 days back (kept), C3 is 91 (churned), C1 churned.
    got = {r.Customer_Segment: r for r in customers.churn_by_customer_segment(df).collect()}
    assert (got["Consumer"].total_customers, got["Consumer"].churned) == (3, 2)


def test_rfm_frequency_counts_distinct_orders(small):
    got = {r.Customer_ID: r for r in customers.rfm_measures(small).collect()}
    assert got["C1"].frequency == 2
    assert "C2" not in got  # only returned rows
    assert got["C3"].recency_days is None
    assert None not in got


def test_rows_survive_partitioning(spark, small):
    a = sorted(sales.monthly_revenue(small.repartition(1)).collect(), key=str)
    b = sorted(sales.monthly_revenue(small.repartition(5)).collect(), key=str)
    assert a == b
