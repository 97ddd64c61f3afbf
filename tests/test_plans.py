"""Plans: every analysis stays in the JVM, and filters and projections reach the scan."""

from __future__ import annotations

import os

import pytest

from mandi import jobs
from mandi.operators import sales
from mandi.plans import reports

LAZY_JOBS = [
    jobs.business_snapshot, jobs.monthly_revenue, jobs.category_margin, jobs.tier_contribution,
    jobs.top_cities, jobs.segment_behavior, jobs.payment_mode_profile, jobs.delivery_rating,
    jobs.category_returns, jobs.top_subcategories, jobs.repeat_customer_value,
    jobs.festive_lift, jobs.cohort_retention, jobs.mom_growth, jobs.churn_by_customer_segment,
    jobs.approx_monthly_active_customers, jobs.approx_cohort_retention,
    jobs.approx_spend_quintile_bounds, jobs.approx_rfm_scores, jobs.dataset_overview,
    jobs.missing_values, jobs.duplicate_keys, jobs.festive_share, jobs.category_share_margin,
    jobs.tier_share, jobs.delivery_rating_corr, jobs.rating_at_delivery_days,
    jobs.customer_type_ltv, jobs.repeat_buyer_summary, jobs.filter_options, jobs.filter_orders,
    jobs.filter_coverage, jobs.kpi_summary, jobs.kpi_labels, jobs.slice_monthly_revenue,
    jobs.slice_tier_revenue, jobs.slice_category_margin, jobs.margin_extremes,
    jobs.slice_delivery_rating, jobs.slice_top_cities, jobs.slice_segment_mix,
    jobs.slice_returns, jobs.validate_orders, jobs.conform_headers, jobs.rfm_segments,
    jobs.spend_pareto, jobs.filtered_kpis_per_request, jobs.filtered_top_cities_per_request,
    jobs.cohort_revenue_retention, jobs.landing_delay_profile,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_in_plan(spark, data_root, job):
    plan = _plan(job(spark, os.path.join(data_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_slice_filters_reach_the_scan(spark, data_root):
    plan = _plan(jobs.filter_orders(spark, os.path.join(data_root, "sf0.001")))
    assert "In(Category" in plan and "In(City_Tier" in plan
    assert "GreaterThanOrEqual(Order_Date" in plan


def test_reports_read_only_their_columns(spark, data_root):
    plan = _plan(jobs.kpi_summary(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<Sales_Amount:decimal(18,2),Profit:decimal(18,2),Returned:int>" \
        in plan


def test_sales_reports_never_sort_the_orders(spark, data_root, monkeypatch):
    monkeypatch.setattr(reports, "materialize", lambda df: df)
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    assert "HashAggregate" in _plan(reports.sales_cube(orders)) and "SortAggregate" not in _plan(reports.sales_cube(orders))
    by_state = orders.groupBy("City", "State").agg(*sales.report_measures())
    assert "SortAggregate" not in _plan(by_state)
