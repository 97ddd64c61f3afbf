"""One entry point per analysis: ``job(spark, tables_dir) -> DataFrame``.

Each reads the named Parquet tables from ``tables_dir`` and runs one analysis
with its default parameters. Jobs that write outputs put them in a fresh
folder below the cluster's shared folder (``spark.checkpoint.dir``) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mandi.operators import activity, customers, explore, forecast, generate, quality, requests, sales, views
from mandi.plans import onboarding, reports, tables
from mandi.session import new_output_dir
from mandi.sources import csv_lines
from mandi.sources import sql as order_sql
from mandi.sources.files import write_table
from mandi.sources.tables import read_orders as read_stored_orders
from mandi.sources.tables import read_shop_orders, read_table

# A typical dashboard selection, answered by the filter_orders and filter_coverage jobs.
EXAMPLE_SLICE = {
    "date_range": ("2022-09-15", "2023-03-31"),
    "categories": ["Electronics", "Apparel", "Groceries"],
    "tiers": ["Tier 1", "Tier 3"],
    "segments": None,
}


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_shop_orders(spark, tables_dir)


# Sales reports.

def business_snapshot(spark, tables_dir):
    return sales.business_snapshot(_orders(spark, tables_dir))


def monthly_revenue(spark, tables_dir):
    return sales.monthly_revenue(_orders(spark, tables_dir))


def category_margin(spark, tables_dir):
    return sales.category_margin(_orders(spark, tables_dir))


def tier_contribution(spark, tables_dir):
    return sales.tier_contribution(_orders(spark, tables_dir))


def top_cities(spark, tables_dir):
    return sales.top_cities(_orders(spark, tables_dir))


def segment_behavior(spark, tables_dir):
    return sales.segment_behavior(_orders(spark, tables_dir))


def payment_mode_profile(spark, tables_dir):
    return sales.payment_mode_profile(_orders(spark, tables_dir))


def delivery_rating(spark, tables_dir):
    return sales.delivery_rating(_orders(spark, tables_dir))


def category_returns(spark, tables_dir):
    return sales.category_returns(_orders(spark, tables_dir))


def top_subcategories(spark, tables_dir):
    return sales.top_subcategories(_orders(spark, tables_dir))


def repeat_customer_value(spark, tables_dir):
    return sales.repeat_customer_value(_orders(spark, tables_dir))


def festive_lift(spark, tables_dir):
    return sales.festive_lift(_orders(spark, tables_dir))


# Customer analytics.

def cohort_retention(spark, tables_dir):
    return customers.cohort_retention(_orders(spark, tables_dir))


def rfm_segments(spark, tables_dir):
    return customers.rfm_segments(_orders(spark, tables_dir))


def rfm_segment_moves(spark, tables_dir):
    return customers.rfm_segment_moves(_orders(spark, tables_dir))


def mom_growth(spark, tables_dir):
    return customers.mom_growth(_orders(spark, tables_dir))


def churn_by_rfm_segment(spark, tables_dir):
    return customers.churn_by_rfm_segment(_orders(spark, tables_dir))


def spend_pareto(spark, tables_dir):
    return customers.spend_pareto(_orders(spark, tables_dir))


def churn_by_customer_segment(spark, tables_dir):
    return customers.churn_by_customer_segment(_orders(spark, tables_dir))


def approx_monthly_active_customers(spark, tables_dir):
    return customers.approx_monthly_active_customers(_orders(spark, tables_dir))


def approx_cohort_retention(spark, tables_dir):
    return customers.approx_cohort_retention(_orders(spark, tables_dir))


def approx_spend_quintile_bounds(spark, tables_dir):
    return customers.approx_spend_quintile_bounds(_orders(spark, tables_dir))


def approx_rfm_scores(spark, tables_dir):
    return customers.approx_rfm_scores(_orders(spark, tables_dir))


# Exploratory statistics.

def dataset_overview(spark, tables_dir):
    return explore.dataset_overview(_orders(spark, tables_dir))


def missing_values(spark, tables_dir):
    return explore.missing_values(_orders(spark, tables_dir))


def duplicate_keys(spark, tables_dir):
    return explore.duplicate_keys(_orders(spark, tables_dir))


def festive_share(spark, tables_dir):
    return explore.festive_share(_orders(spark, tables_dir))


def category_share_margin(spark, tables_dir):
    return explore.category_share_margin(_orders(spark, tables_dir))


def tier_share(spark, tables_dir):
    return explore.tier_share(_orders(spark, tables_dir))


def delivery_rating_corr(spark, tables_dir):
    return explore.delivery_rating_corr(_orders(spark, tables_dir))


def rating_at_delivery_days(spark, tables_dir):
    return explore.rating_at_delivery_days(_orders(spark, tables_dir))


def customer_type_ltv(spark, tables_dir):
    return explore.customer_type_ltv(_orders(spark, tables_dir))


def repeat_buyer_summary(spark, tables_dir):
    return explore.repeat_buyer_summary(_orders(spark, tables_dir))


# Dashboard, unfiltered view and the demonstration filter.

def filter_options(spark, tables_dir):
    return views.filter_options(_orders(spark, tables_dir))


def filter_orders(spark, tables_dir):
    return views.filter_orders(_orders(spark, tables_dir), **EXAMPLE_SLICE)


FILTER_ORDERS_SQL = """
SELECT * FROM shop_orders
WHERE Order_Date IS NOT NULL AND Order_Date BETWEEN DATE '2022-09-15' AND DATE '2023-03-31'
  AND Category IN ('Electronics', 'Apparel', 'Groceries') AND City_Tier IN ('Tier 1', 'Tier 3')
"""


def filter_coverage(spark, tables_dir):
    return views.filter_coverage(_orders(spark, tables_dir), **EXAMPLE_SLICE)


FILTER_COVERAGE_SQL = """
SELECT count(*) FILTER (WHERE Order_Date BETWEEN DATE '2022-09-15' AND DATE '2023-03-31'
         AND Category IN ('Electronics', 'Apparel', 'Groceries')
         AND City_Tier IN ('Tier 1', 'Tier 3'))::BIGINT AS matched_orders,
       count(*)::BIGINT AS total_orders,
       count(*) FILTER (WHERE Order_Date BETWEEN DATE '2022-09-15' AND DATE '2023-03-31'
         AND Category IN ('Electronics', 'Apparel', 'Groceries')
         AND City_Tier IN ('Tier 1', 'Tier 3')) = 0 AS is_empty
FROM shop_orders
"""


def kpi_summary(spark, tables_dir):
    return views.kpi_summary(_orders(spark, tables_dir))


def kpi_labels(spark, tables_dir):
    return views.kpi_labels(_orders(spark, tables_dir))


def slice_monthly_revenue(spark, tables_dir):
    return views.slice_monthly_revenue(_orders(spark, tables_dir))


def slice_tier_revenue(spark, tables_dir):
    return views.slice_tier_revenue(_orders(spark, tables_dir))


def slice_category_margin(spark, tables_dir):
    return views.slice_category_margin(_orders(spark, tables_dir))


def margin_extremes(spark, tables_dir):
    return views.margin_extremes(_orders(spark, tables_dir))


def slice_delivery_rating(spark, tables_dir):
    return views.slice_delivery_rating(_orders(spark, tables_dir))


def slice_top_cities(spark, tables_dir):
    return views.slice_top_cities(_orders(spark, tables_dir))


def slice_segment_mix(spark, tables_dir):
    return views.slice_segment_mix(_orders(spark, tables_dir))


def slice_returns(spark, tables_dir):
    return views.slice_returns(_orders(spark, tables_dir))


# Every recorded dashboard filter request at once.

def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dashboard_filters")


def filtered_kpis_per_request(spark, tables_dir):
    return requests.filtered_kpis_per_request(_orders(spark, tables_dir),
                                              _requests(spark, tables_dir))


def filtered_monthly_revenue_per_request(spark, tables_dir):
    return requests.filtered_monthly_revenue_per_request(_orders(spark, tables_dir),
                                                         _requests(spark, tables_dir))


def filtered_tier_revenue_per_request(spark, tables_dir):
    return requests.filtered_tier_revenue_per_request(_orders(spark, tables_dir),
                                                      _requests(spark, tables_dir))


def filtered_category_margin_per_request(spark, tables_dir):
    return requests.filtered_category_margin_per_request(_orders(spark, tables_dir),
                                                         _requests(spark, tables_dir))


def filtered_margin_extremes_per_request(spark, tables_dir):
    return requests.filtered_margin_extremes_per_request(_orders(spark, tables_dir),
                                                         _requests(spark, tables_dir))


def filtered_delivery_rating_per_request(spark, tables_dir):
    return requests.filtered_delivery_rating_per_request(_orders(spark, tables_dir),
                                                         _requests(spark, tables_dir))


def filtered_top_cities_per_request(spark, tables_dir):
    return requests.filtered_top_cities_per_request(_orders(spark, tables_dir),
                                                    _requests(spark, tables_dir))


def filtered_segment_mix_per_request(spark, tables_dir):
    return requests.filtered_segment_mix_per_request(_orders(spark, tables_dir),
                                                     _requests(spark, tables_dir))


def filtered_returns_per_request(spark, tables_dir):
    return requests.filtered_returns_per_request(_orders(spark, tables_dir),
                                                 _requests(spark, tables_dir))


# Landing, quality and exchange.

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_csv_lines")


def _column_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "column_map")


def conform_headers(spark, tables_dir):
    return csv_lines.conform_headers(_lines(spark, tables_dir), _column_map(spark, tables_dir))


def load_orders_csv(spark, tables_dir):
    """Ingest the CSV lines into a new folder; return the good rows as written."""
    paths = tables.ingest_csv_lines(_lines(spark, tables_dir), _column_map(spark, tables_dir),
                                    new_output_dir(spark, "csv-ingest"))
    return spark.read.parquet(paths[tables.GOOD_ROWS])


def quarantine_csv_rows(spark, tables_dir):
    """Ingest the CSV lines into a new folder; return the quarantined lines as written."""
    paths = tables.ingest_csv_lines(_lines(spark, tables_dir), _column_map(spark, tables_dir),
                                    new_output_dir(spark, "csv-ingest"))
    return spark.read.parquet(paths[tables.QUARANTINE])


def validate_orders(spark, tables_dir):
    return quality.validate_orders(_orders(spark, tables_dir),
                                   read_table(spark, tables_dir, "city_tiers"))


def latest_order_versions(spark, tables_dir):
    """Upsert all landed records into a new current-orders table and return it."""
    path = tables.upsert_current_orders(spark, new_output_dir(spark, "current-orders"),
                                        _orders(spark, tables_dir))
    return spark.read.parquet(path)


def export_orders_csv(spark, tables_dir):
    return tables.export_orders_csv(_orders(spark, tables_dir),
                                    new_output_dir(spark, "orders-csv"))


# Report sets and snapshots, each written to a new folder below the shared folder.

def write_sales_reports(spark, tables_dir):
    return reports.write_sales_reports(_orders(spark, tables_dir),
                                       new_output_dir(spark, "sales-reports"))


def write_customer_reports(spark, tables_dir):
    return reports.write_customer_reports(_orders(spark, tables_dir),
                                          new_output_dir(spark, "customer-reports"))


def exploratory_report(spark, tables_dir):
    path = reports.write_exploratory_report(_orders(spark, tables_dir),
                                            new_output_dir(spark, "exploratory-report"))
    return spark.read.parquet(path)


def dashboard_snapshot(spark, tables_dir):
    return reports.write_dashboard_snapshot(_orders(spark, tables_dir),
                                            new_output_dir(spark, "dashboard"))


# Generation and ad-hoc SQL.

def generate_orders(spark, tables_dir):
    """Generate as many synthetic orders as the stored table holds, from its lookup tables."""
    n = _orders(spark, tables_dir).count()
    generated = generate.generate_orders(spark, n, read_table(spark, tables_dir, "category_catalog"),
                                         read_table(spark, tables_dir, "city_tiers"))
    path = new_output_dir(spark, "generated-orders")
    write_table(generated, path, sort_by="Order_Date")
    return spark.read.parquet(path)


# A statement a user might submit: orders, revenue, profit and returns per tier and category.
EXAMPLE_STATEMENT = """
SELECT City_Tier, Category, count(*) AS orders, sum(Sales_Amount) AS revenue,
       sum(Profit) AS profit, CAST(sum(Returned) AS BIGINT) AS returned_orders
FROM sales
WHERE Order_Date >= DATE '2022-01-01'
GROUP BY City_Tier, Category
ORDER BY revenue DESC
"""


def sql_over_orders(spark, tables_dir):
    return order_sql.sql_over_orders(_orders(spark, tables_dir), EXAMPLE_STATEMENT)


SQL_OVER_ORDERS_SQL = EXAMPLE_STATEMENT.replace("FROM sales", "FROM shop_orders")


# Added analyses: revenue retention of cohorts and how late records land.

def cohort_revenue_retention(spark, tables_dir):
    return customers.cohort_revenue_retention(_orders(spark, tables_dir))


def landing_delay_profile(spark, tables_dir):
    return quality.landing_delay_profile(_orders(spark, tables_dir))


def read_orders(spark, tables_dir):
    """Every stored order record, typed, as all analyses start from it."""
    return read_stored_orders(spark, f"{tables_dir}/shop_orders.parquet")


def _csv_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The marketplace's own export files and those of single sellers."""
    return {name: read_table(spark, tables_dir, name) for name in ("order_csv_lines", "seller_csv_lines")}


def validate_csv_rows(spark, tables_dir):
    """Rules that the good rows of the marketplace's and the sellers' CSV files break."""
    paths = tables.validate_csv_rows(
        _csv_sources(spark, tables_dir), _column_map(spark, tables_dir), read_table(spark, tables_dir, "city_tiers"),
        new_output_dir(spark, "csv-validation"))
    return spark.read.parquet(paths["broken_rules"]).select("file_name", "line_no", "broken_rule")


def onboard_csv_exports(spark, tables_dir):
    """Take all CSV files through ingest, checks and reports in a new folder; return the account of each file."""
    files = onboarding.onboard_csv_exports(
        _csv_sources(spark, tables_dir), _column_map(spark, tables_dir), read_table(spark, tables_dir, "city_tiers"),
        new_output_dir(spark, "onboarding"))
    return files.drop("source")


def rolling_active_customers(spark, tables_dir):
    """Write the summary of activity gaps to a new folder and count each day's active customers from it."""
    path = new_output_dir(spark, "activity-gaps")
    write_table(activity.activity_gaps(_orders(spark, tables_dir)), path)
    return activity.rolling_active_customers(spark.read.parquet(path))


def customer_order_history(spark, tables_dir):
    """Store all kept orders by customer in a new folder, each placed in its buyer's history."""
    return tables.write_customer_history(_orders(spark, tables_dir), new_output_dir(spark, "customer-history"))


def clean_orders(spark, tables_dir):
    """Clean all landed records into a new order table and return it."""
    return tables.write_clean_orders(_orders(spark, tables_dir), read_table(spark, tables_dir, "city_tiers"),
                                     new_output_dir(spark, "clean-orders"))


def forecast_revenue(spark, tables_dir):
    return forecast.forecast_revenue(_orders(spark, tables_dir))


__all__ = [name for name in dir() if not name.startswith("_")]
