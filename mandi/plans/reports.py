"""Report sets: run many analyses over one order table and write each full result.

Each result is written to its own folder and committed by a marker written
last. A report that fails is recorded with its error, its partial folder is
removed, and the remaining reports still run. Rerunning into the same output
folder skips reports that are already committed, so a run stopped part-way
ends, once resumed, with the same outputs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.operators import customers, explore, sales, views
from mandi.functions.dates import month_key
from mandi.session import delete_path, materialize
from mandi.sources.files import is_committed, write_table

Report = Callable[[DataFrame], DataFrame]

SALES_REPORTS: dict[str, Report] = {
    "business_snapshot": sales.business_snapshot,
    "monthly_revenue": sales.monthly_revenue,
    "category_margin": sales.category_margin,
    "tier_contribution": sales.tier_contribution,
    "top_cities": sales.top_cities,
    "segment_behavior": sales.segment_behavior,
    "payment_mode_profile": sales.payment_mode_profile,
    "delivery_rating": sales.delivery_rating,
    "category_returns": sales.category_returns,
    "top_subcategories": sales.top_subcategories,
    "repeat_customer_value": sales.repeat_customer_value,
    "festive_lift": sales.festive_lift,
}

CUSTOMER_REPORTS: dict[str, Report] = {
    "cohort_retention": customers.cohort_retention,
    "rfm_segments": customers.rfm_segments,
    "mom_growth": customers.mom_growth,
    "churn_by_rfm_segment": customers.churn_by_rfm_segment,
    "spend_pareto": customers.spend_pareto,
    "churn_by_customer_segment": customers.churn_by_customer_segment,
}

STATUS_SCHEMA = T.StructType([
    T.StructField("report", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("error", T.StringType(), True),
])

VIEW_SCHEMA = T.StructType([
    T.StructField("view_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _written_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()


def write_reports(orders: DataFrame, reports: dict[str, Report], out_dir: str) -> DataFrame:
    """Run every report over ``orders``, write each under ``out_dir/<name>``, return status rows."""
    spark = orders.sparkSession
    rows = []
    for name, report in reports.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        if is_committed(spark, path):
            rows.append((name, "ok", _written_rows(spark, path), None))
            continue
        try:
            write_table(report(orders), path)
            rows.append((name, "ok", _written_rows(spark, path), None))
        except Exception as exc:  # one failing report must not stop the others
            delete_path(spark, path)
            rows.append((name, "failed", None, str(exc)))
    return spark.createDataFrame(rows, STATUS_SCHEMA)


# Grouping sets of the sales reports that share one scan, named by their keys.
SALES_SETS = ("", "month", "Category", "City_Tier", "City,State", "Customer_Segment",
              "Payment_Mode", "Delivery_Days", "Category,Sub_Category", "period")
_SALES_KEYS = ("month", "Category", "City_Tier", "City", "State", "Customer_Segment",
               "Payment_Mode", "Delivery_Days", "Sub_Category", "period")


def sales_cube(orders: DataFrame) -> DataFrame:
    """The measures of eleven sales reports from one scan, one grouping set per report key.

    ``_set`` names the keys a row groups by (comma-separated, '' for the
    whole table). NULL key values stay their own groups within a set, as the
    reports keep them. The result has one row per distinct key value per set
    and is checkpointed so every report reads it without rescanning.
    """
    keyed = orders.withColumn("month", month_key(F.col("Order_Date"))) \
        .withColumn("period", sales.festive_period())
    sets = [[k for k in name.split(",") if k] for name in SALES_SETS]
    cube = keyed.groupingSets(sets, *_SALES_KEYS).agg(
        *sales.report_measures(), *[F.grouping(k).alias(f"_g_{k}") for k in _SALES_KEYS])
    label = F.concat_ws(",", *[F.when(F.col(f"_g_{k}") == 0, F.lit(k)) for k in _SALES_KEYS])
    return materialize(cube.withColumn("_set", label))


def sales_reports(orders: DataFrame) -> dict[str, Report]:
    """The twelve sales reports; eleven are finished from one shared :func:`sales_cube`.

    The cube is built when the first report needs it, so a failure there is
    reported by that report. Repeat-customer value groups by customer and
    reads the orders itself.
    """
    shared: dict[str, DataFrame] = {}

    def cube() -> DataFrame:
        if "cube" not in shared:
            shared["cube"] = sales_cube(orders)
        return shared["cube"]

    def by(name: str) -> DataFrame:
        return cube().where(F.col("_set") == name)

    def snapshot(_: DataFrame) -> DataFrame:
        # A global aggregate over the (at most one) total row keeps one row on an empty table.
        totals = by("").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.sum("rev").alias("rev"),
            F.sum("pr").alias("pr"), F.coalesce(F.sum("n_sales"), F.lit(0)).alias("n_sales"))
        return sales.snapshot_from(totals)

    return {
        "business_snapshot": snapshot,
        "monthly_revenue": lambda _: sales.monthly_from(by("month")),
        "category_margin": lambda _: sales.category_margin_from(by("Category")),
        "tier_contribution": lambda _: sales.tier_contribution_from(by("City_Tier")),
        "top_cities": lambda _: sales.top_cities_from(by("City,State")),
        "segment_behavior": lambda _: sales.segment_behavior_from(by("Customer_Segment")),
        "payment_mode_profile": lambda _: sales.payment_mode_from(by("Payment_Mode")),
        "delivery_rating": lambda _: sales.delivery_rating_from(by("Delivery_Days")),
        "category_returns": lambda _: sales.category_returns_from(by("Category")),
        "top_subcategories": lambda _: sales.top_subcategories_from(by("Category,Sub_Category")),
        "repeat_customer_value": sales.repeat_customer_value,
        "festive_lift": lambda _: sales.festive_lift_from(by("period")),
    }


def write_sales_reports(orders: DataFrame, out_dir: str) -> DataFrame:
    """The twelve sales reports, each written in full, from two scans of the orders."""
    return write_reports(orders, sales_reports(orders), out_dir)


def customer_reports(orders: DataFrame) -> dict[str, Report]:
    """The six customer analyses; churn by RFM segment reuses the RFM scores of the set.

    The scores are ranked once (their rankings are the costly part) and
    checkpointed; the churn table is then a grouping of those rows.
    """
    shared: dict[str, DataFrame] = {}

    def rfm(_: DataFrame) -> DataFrame:
        if "rfm" not in shared:
            shared["rfm"] = materialize(customers.rfm_segments(orders))
        return shared["rfm"]

    return {
        "cohort_retention": customers.cohort_retention,
        "rfm_segments": rfm,
        "mom_growth": customers.mom_growth,
        "churn_by_rfm_segment": lambda df: customers.churn_by_rfm_segment(df, rfm=rfm(df)),
        "spend_pareto": customers.spend_pareto,
        "churn_by_customer_segment": customers.churn_by_customer_segment,
    }


def write_customer_reports(orders: DataFrame, out_dir: str) -> DataFrame:
    """The six customer analyses, each written in full."""
    return write_reports(orders, customer_reports(orders), out_dir)


EXPLORATORY_TABLES: dict[str, Report] = {
    "category_share_margin": explore.category_share_margin,
    "tier_share": explore.tier_share,
    "customer_type_ltv": explore.customer_type_ltv,
}
EXPLORATORY_SUMMARY = "exploratory_summary"


def exploratory_tables(orders: DataFrame) -> dict[str, DataFrame]:
    """The exploratory report's three tables; the two share tables come from one scan."""
    shares = orders.groupingSets([["Category"], ["City_Tier"]], "Category", "City_Tier").agg(
        *explore.share_measures(), F.grouping("Category").alias("_g_cat"))
    shares = materialize(shares)
    return {
        "category_share_margin": explore.category_share_from(shares.where("_g_cat = 0")),
        "tier_share": explore.tier_share_from(shares.where("_g_cat = 1")),
        "customer_type_ltv": explore.customer_type_ltv(orders),
    }


def write_exploratory_report(orders: DataFrame, out_dir: str) -> str:
    """Write the one-row exploratory summary and its three tables; return the summary's path."""
    spark = orders.sparkSession
    for name, table in exploratory_tables(orders).items():
        path = f"{out_dir}/{name}"
        if not is_committed(spark, path):
            write_table(table, path)
    path = f"{out_dir}/{EXPLORATORY_SUMMARY}"
    if not is_committed(spark, path):
        write_table(explore.exploratory_summary(orders), path)
    return path


# The grouping keys of the dashboard's views; one grouping set each, plus the whole table.
VIEW_KEYS = ("Month", "City_Tier", "Category", "Delivery_Days", "City", "Customer_Segment")


def dashboard_cube(orders: DataFrame) -> DataFrame:
    """Every view's measures from one scan: one grouping set per view key, plus the whole table.

    Spark expands each row once per grouping set and aggregates partially
    inside each task, so ten views cost one scan and one small shuffle. The
    result holds one row per distinct key value per set (and one total row),
    and is checkpointed so each view reads it without rescanning the orders.
    ``_set`` names the key a row groups by ('' for the total row).
    """
    keyed = orders.withColumn("Month", month_key(F.col("Order_Date")))
    sets = [[k] for k in VIEW_KEYS] + [[]]
    cube = keyed.groupingSets(sets, *VIEW_KEYS).agg(
        *views.view_measures(),
        F.min("Order_Date").alias("lo"),
        F.max("Order_Date").alias("hi"),
        *[F.grouping(k).alias(f"_g_{k}") for k in VIEW_KEYS],
    )
    label = F.lit("")
    for k in VIEW_KEYS:
        label = F.when(F.col(f"_g_{k}") == 0, F.lit(k)).otherwise(label)
    return materialize(cube.withColumn("_set", label))


def _by(cube: DataFrame, key: str) -> DataFrame:
    return cube.where(F.col("_set") == key)


def _options_from(cube: DataFrame) -> DataFrame:
    """Filter options from the cube: date bounds and each dimension's sorted values."""
    total = _by(cube, "")
    bounds = total.select(F.explode(F.array(
        F.struct(F.lit("date_min").alias("dimension"), F.date_format("lo", "yyyy-MM-dd")
                 .alias("value")),
        F.struct(F.lit("date_max").alias("dimension"), F.date_format("hi", "yyyy-MM-dd")
                 .alias("value")),
    )).alias("p")).select("p.dimension", F.lit(1).cast("int").alias("value_rank"), "p.value")
    values = None
    for dim in views.FILTER_DIMENSIONS:
        part = _by(cube, dim).select(F.lit(dim).alias("dimension"), F.col(dim).alias("value"))
        values = part if values is None else values.unionByName(part)
    ranked = values.where(F.col("value").isNotNull()).select(
        "dimension",
        F.row_number().over(Window.partitionBy("dimension").orderBy("value")).cast("int")
        .alias("value_rank"),
        "value",
    )
    return bounds.where(F.col("value").isNotNull()).unionByName(ranked) \
        .orderBy("dimension", "value_rank")


def dashboard_views(orders: DataFrame) -> dict[str, DataFrame]:
    """The unfiltered dashboard's outputs, all finished from one :func:`dashboard_cube`."""
    cube = dashboard_cube(orders)
    total = _by(cube, "")
    categories = views.category_margin_from(_by(cube, "Category"))
    return {
        "filter_options": _options_from(cube),
        # A global aggregate keeps one row even when the table is empty.
        "filter_coverage": total.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
            F.col("n").alias("matched_orders"), F.col("n").alias("total_orders"),
            (F.col("n") == 0).alias("is_empty")),
        "kpi_summary": views.kpis_from(total),
        "kpi_labels": views.labels_from(total),
        "slice_monthly_revenue": views.monthly_from(_by(cube, "Month")),
        "slice_tier_revenue": views.tier_from(_by(cube, "City_Tier")),
        "slice_category_margin": categories,
        "margin_extremes": views.margin_extremes_of(categories),
        "slice_delivery_rating": views.delivery_from(_by(cube, "Delivery_Days")),
        "slice_top_cities": views.top_cities_from(_by(cube, "City")),
        "slice_segment_mix": views.segment_mix_from(_by(cube, "Customer_Segment")),
        "slice_returns": views.returns_from(_by(cube, "Category")),
    }


def write_dashboard_snapshot(orders: DataFrame, out_dir: str) -> DataFrame:
    """Write the unfiltered dashboard: options, coverage, then (if any order) KPIs and views.

    All outputs come from one scan of the orders (:func:`dashboard_cube`).
    Returns one row per written output with its row count. As on the
    dashboard, nothing after the coverage is produced when no order matches.
    """
    spark = orders.sparkSession
    outputs = dashboard_views(orders)
    written = []

    def put(name: str) -> None:
        path = f"{out_dir.rstrip('/')}/{name}"
        if not is_committed(spark, path):
            write_table(outputs[name], path)
        written.append((name, _written_rows(spark, path)))

    put("filter_options")
    put("filter_coverage")
    coverage = spark.read.parquet(f"{out_dir.rstrip('/')}/filter_coverage").first()
    if coverage is not None and not coverage["is_empty"]:
        for name in outputs:
            if name not in ("filter_options", "filter_coverage"):
                put(name)
    return spark.createDataFrame(written, VIEW_SCHEMA)


__all__ = [
    "CUSTOMER_REPORTS",
    "VIEW_KEYS",
    "dashboard_cube",
    "dashboard_views",
    "EXPLORATORY_TABLES",
    "SALES_REPORTS",
    "write_customer_reports",
    "write_dashboard_snapshot",
    "write_exploratory_report",
    "write_reports",
    "write_sales_reports",
    "sales_cube",
    "sales_reports",
    "customer_reports",
    "exploratory_tables",
]
