"""Laws that tie the analyses together on the same table."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mandi import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_revenue_adds_up(spark, folder):
    total = jobs.business_snapshot(spark, folder).first().total_revenue
    assert sum(r.revenue for r in jobs.monthly_revenue(spark, folder).collect()) == total
    assert sum(r.revenue for r in jobs.category_margin(spark, folder).collect()) == total
    assert sum(r.total_revenue for r in jobs.segment_behavior(spark, folder).collect()) == total
    lost = sum(r.revenue_lost_to_returns for r in jobs.category_returns(spark, folder).collect())
    kept = sum(r.quintile_revenue for r in jobs.spend_pareto(spark, folder).collect())
    # Kept revenue of customers: everything not returned, less orders without a customer.
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    no_customer = orders.where((F.col("Returned") == 0) & F.col("Customer_ID").isNull()) \
        .agg(F.coalesce(F.sum("Sales_Amount"), F.lit(0))).first()[0]
    assert total - lost - no_customer == kept


def test_customer_counts_agree(spark, folder):
    rfm = jobs.rfm_segments(spark, folder).count()
    assert sum(r.num_customers for r in jobs.spend_pareto(spark, folder).collect()) == rfm
    assert sum(r.total_customers for r in jobs.churn_by_rfm_segment(spark, folder).collect()) == rfm
    cohorts = {r.cohort_month: r.cohort_size for r in jobs.cohort_retention(spark, folder).collect()}
    dated = spark.read.parquet(f"{folder}/shop_orders.parquet").where(
        "Returned = 0 AND Customer_ID IS NOT NULL AND Order_Date IS NOT NULL") \
        .select("Customer_ID").distinct().count()
    assert sum(cohorts.values()) == dated


def test_offset_zero_keeps_everyone(spark, folder):
    for r in jobs.cohort_retention(spark, folder).collect():
        if r.month_number == 0:
            assert r.active_customers == r.cohort_size and str(r.retention_pct) == "100.0"


def test_views_follow_the_reports(spark, folder):
    slices = {r.Category: r for r in jobs.slice_category_margin(spark, folder).collect()}
    for r in jobs.category_margin(spark, folder).collect():
        if r.Category is not None:
            assert slices[r.Category].Revenue == r.revenue
            assert slices[r.Category].Margin_Pct == r.margin_pct
