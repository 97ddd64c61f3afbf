"""Sketch-based analyses against their exact counterparts, within the stated error."""

from __future__ import annotations

import bisect
import os

import pytest

from mandi import jobs
from tests.helpers import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_monthly_active_customers(spark, folder):
    got = {r.month: r.active_customers
           for r in jobs.approx_monthly_active_customers(spark, folder).collect()}
    want = dict(duck(folder).execute("""
        SELECT strftime(Order_Date, '%Y-%m'), count(DISTINCT Customer_ID) FROM shop_orders
        WHERE Returned = 0 AND Customer_ID IS NOT NULL AND Order_Date IS NOT NULL GROUP BY 1
    """).fetchall())
    assert set(got) == set(want)
    for month, exact in want.items():
        assert abs(got[month] - exact) <= 0.05 * exact


def test_cohort_retention_close_to_exact(spark, folder):
    exact = {(r.cohort_month, r.month_number): r
             for r in jobs.cohort_retention(spark, folder).collect()}
    approx = {(r.cohort_month, r.month_number): r
              for r in jobs.approx_cohort_retention(spark, folder).collect()}
    assert set(exact) == set(approx)
    for key, e in exact.items():
        a = approx[key]
        assert abs(a.active_customers - e.active_customers) <= 0.05 * e.active_customers
        assert abs(a.cohort_size - e.cohort_size) <= 0.05 * e.cohort_size


def test_spend_quintile_bounds_ranks(spark, folder):
    spends = sorted(v for (v,) in duck(folder).execute("""
        SELECT sum(Sales_Amount) FROM shop_orders
        WHERE Returned = 0 AND Customer_ID IS NOT NULL GROUP BY Customer_ID
    """).fetchall())
    n = len(spends)
    cuts = sorted((r.q, r.spend_cut) for r in jobs.approx_spend_quintile_bounds(spark, folder)
                  .collect())
    assert [q for q, _ in cuts] == [1, 2, 3, 4]
    assert all(a[1] <= b[1] for a, b in zip(cuts, cuts[1:]))
    for q, cut in cuts:
        lo = bisect.bisect_left(spends, cut) + 1
        hi = bisect.bisect_right(spends, cut)
        assert lo <= hi, "the cut is some customer's spend"
        target = q * n / 5
        nearest = min(max(target, lo), hi)
        assert abs(nearest - target) <= 0.01 * n


def test_rfm_scores_keep_ties_together(spark, folder):
    rows = jobs.approx_rfm_scores(spark, folder).collect()
    exact = jobs.rfm_segments(spark, folder).count()
    assert len(rows) == exact
    by_value = {}
    for r in rows:
        by_value.setdefault(("m", r.monetary), set()).add(r.m_score)
        by_value.setdefault(("f", r.frequency), set()).add(r.f_score)
        by_value.setdefault(("r", r.recency_days), set()).add(r.r_score)
        assert r.rfm_total == r.r_score + r.f_score + r.m_score
    assert all(len(s) == 1 for s in by_value.values())
    sizes = {}
    for r in rows:
        sizes[r.m_score] = sizes.get(r.m_score, 0) + 1
    assert all(abs(c - len(rows) / 5) <= 0.05 * len(rows) for c in sizes.values())
