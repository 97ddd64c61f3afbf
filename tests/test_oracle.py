"""Every analysis with a SQL statement of its result, against DuckDB over the same tables."""

from __future__ import annotations

import pytest

from mandi import jobs
from mandi.operators import activity, customers, explore, history, quality, requests, sales, views
from tests.helpers import _key, assert_same, duck, duck_rows, spark_rows

CASES = [
    (jobs.business_snapshot, sales.BUSINESS_SNAPSHOT_SQL),
    (jobs.monthly_revenue, sales.MONTHLY_REVENUE_SQL),
    (jobs.category_margin, sales.CATEGORY_MARGIN_SQL),
    (jobs.tier_contribution, sales.TIER_CONTRIBUTION_SQL),
    (jobs.top_cities, sales.TOP_CITIES_SQL),
    (jobs.segment_behavior, sales.SEGMENT_BEHAVIOR_SQL),
    (jobs.payment_mode_profile, sales.PAYMENT_MODE_PROFILE_SQL),
    (jobs.delivery_rating, sales.DELIVERY_RATING_SQL),
    (jobs.category_returns, sales.CATEGORY_RETURNS_SQL),
    (jobs.top_subcategories, sales.TOP_SUBCATEGORIES_SQL),
    (jobs.repeat_customer_value, sales.REPEAT_CUSTOMER_VALUE_SQL),
    (jobs.festive_lift, sales.FESTIVE_LIFT_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.rfm_segments, customers.RFM_SEGMENTS_SQL),
    (jobs.rfm_segment_moves, customers.RFM_SEGMENT_MOVES_SQL),
    (jobs.rolling_active_customers, activity.ROLLING_ACTIVE_CUSTOMERS_SQL),
    (jobs.customer_order_history, history.CUSTOMER_ORDER_HISTORY_SQL),
    (jobs.mom_growth, customers.MOM_GROWTH_SQL),
    (jobs.churn_by_rfm_segment, customers.CHURN_BY_RFM_SEGMENT_SQL),
    (jobs.spend_pareto, customers.SPEND_PARETO_SQL),
    (jobs.churn_by_customer_segment, customers.CHURN_BY_CUSTOMER_SEGMENT_SQL),
    (jobs.dataset_overview, explore.DATASET_OVERVIEW_SQL),
    (jobs.missing_values, explore.MISSING_VALUES_SQL),
    (jobs.duplicate_keys, explore.DUPLICATE_KEYS_SQL),
    (jobs.festive_share, explore.FESTIVE_SHARE_SQL),
    (jobs.category_share_margin, explore.CATEGORY_SHARE_MARGIN_SQL),
    (jobs.tier_share, explore.TIER_SHARE_SQL),
    (jobs.delivery_rating_corr, explore.DELIVERY_RATING_CORR_SQL),
    (jobs.rating_at_delivery_days, explore.RATING_AT_DELIVERY_DAYS_SQL),
    (jobs.customer_type_ltv, explore.CUSTOMER_TYPE_LTV_SQL),
    (jobs.repeat_buyer_summary, explore.REPEAT_BUYER_SUMMARY_SQL),
    (jobs.exploratory_report, explore.EXPLORATORY_SUMMARY_SQL),
    (jobs.filter_options, views.FILTER_OPTIONS_SQL),
    (jobs.filter_orders, jobs.FILTER_ORDERS_SQL),
    (jobs.filter_coverage, jobs.FILTER_COVERAGE_SQL),
    (jobs.kpi_summary, views.KPI_SUMMARY_SQL),
    (jobs.kpi_labels, views.KPI_LABELS_SQL),
    (jobs.slice_monthly_revenue, views.SLICE_MONTHLY_REVENUE_SQL),
    (jobs.slice_tier_revenue, views.SLICE_TIER_REVENUE_SQL),
    (jobs.slice_category_margin, views.SLICE_CATEGORY_MARGIN_SQL),
    (jobs.margin_extremes, views.MARGIN_EXTREMES_SQL),
    (jobs.slice_delivery_rating, views.SLICE_DELIVERY_RATING_SQL),
    (jobs.slice_top_cities, views.SLICE_TOP_CITIES_SQL),
    (jobs.slice_segment_mix, views.SLICE_SEGMENT_MIX_SQL),
    (jobs.slice_returns, views.SLICE_RETURNS_SQL),
    (jobs.filtered_kpis_per_request, requests.FILTERED_KPIS_PER_REQUEST_SQL),
    (jobs.filtered_monthly_revenue_per_request,
     requests.FILTERED_MONTHLY_REVENUE_PER_REQUEST_SQL),
    (jobs.filtered_tier_revenue_per_request, requests.FILTERED_TIER_REVENUE_PER_REQUEST_SQL),
    (jobs.filtered_category_margin_per_request,
     requests.FILTERED_CATEGORY_MARGIN_PER_REQUEST_SQL),
    (jobs.filtered_margin_extremes_per_request,
     requests.FILTERED_MARGIN_EXTREMES_PER_REQUEST_SQL),
    (jobs.filtered_delivery_rating_per_request,
     requests.FILTERED_DELIVERY_RATING_PER_REQUEST_SQL),
    (jobs.filtered_segment_mix_per_request, requests.FILTERED_SEGMENT_MIX_PER_REQUEST_SQL),
    (jobs.filtered_returns_per_request, requests.FILTERED_RETURNS_PER_REQUEST_SQL),
    (jobs.validate_orders, quality.VALIDATE_ORDERS_SQL),
    (jobs.latest_order_versions, quality.LATEST_ORDER_VERSIONS_SQL),
    (jobs.sql_over_orders, jobs.SQL_OVER_ORDERS_SQL),
    (jobs.cohort_revenue_retention, customers.COHORT_REVENUE_RETENTION_SQL),
    (jobs.landing_delay_profile, quality.LANDING_DELAY_PROFILE_SQL),
]

ORDERED = {jobs.monthly_revenue, jobs.cohort_retention, jobs.mom_growth, jobs.spend_pareto,
           jobs.filter_options, jobs.slice_monthly_revenue, jobs.slice_delivery_rating,
           jobs.slice_top_cities}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    import os
    folder = os.path.join(data_root, request.param)
    return folder, duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same(job(spark, folder), con, sql, ordered=job in ORDERED)


def test_top_cities_per_request_within_ties(spark, tables):
    """The tenth place may go to any of exactly tied cities; amounts must agree."""
    folder, con = tables
    got = spark_rows(jobs.filtered_top_cities_per_request(spark, folder))
    allowed = set(duck_rows(con, requests.FILTERED_TOP_CITIES_PER_REQUEST_SQL))
    assert set(got) <= allowed
    per_request = {}
    for r in allowed:
        per_request.setdefault(r[0], []).append(r)
    for rid, rows in per_request.items():
        assert sum(1 for g in got if g[0] == rid) == min(10, len(rows))


def test_export_round_trip(spark, tables):
    folder, con = tables
    got = sorted(spark_rows(jobs.export_orders_csv(spark, folder)), key=_key)
    from mandi.plans.tables import EXPORT_ORDERS_CSV_SQL
    want = sorted(duck_rows(con, EXPORT_ORDERS_CSV_SQL), key=_key)
    assert got == want


def test_exploratory_summary_gathers_the_parts(spark, tables):
    from mandi.operators import explore
    folder, _ = tables
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    row = explore.exploratory_summary(orders).first().asDict()
    parts = {}
    for part in (explore.dataset_overview, explore.missing_values, explore.duplicate_keys,
                 explore.festive_share, explore.delivery_rating_corr,
                 explore.repeat_buyer_summary):
        parts.update(part(orders).first().asDict())
    ratings = {r.Delivery_Days: r.avg_rating
               for r in explore.rating_at_delivery_days(orders).collect()}
    parts["rating_1_day"], parts["rating_8_days"] = ratings.get(1), ratings.get(8)
    assert row == parts
