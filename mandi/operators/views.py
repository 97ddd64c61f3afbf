"""The dashboard's data work: filter choices, the filtered slice, KPIs and grouped views.

Views take the (optionally filtered) order rows and return small grouped
results. Group keys that are NULL are dropped in these views, as a chart has
no slot for them. Filters compare the raw columns with literals, so a Parquet
scan receives them as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.functions.dates import day_key, month_key
from mandi.functions.exact import exact_mean, exact_ratio, money, sql_mean, sql_ratio

MAX_DELIVERY_DAYS = 10
TOP_CITIES = 10
FILTER_DIMENSIONS = ("Category", "City_Tier", "Customer_Segment")


def filter_options(df: DataFrame) -> DataFrame:
    """Date bounds and the sorted distinct categories, tiers and segments, in long form.

    One scan: each row contributes (dimension, value) pairs, which partial
    aggregation deduplicates inside each task; ranks are computed over the
    few distinct values of each dimension.
    """
    pairs = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(dim).alias("value"))
        for dim in FILTER_DIMENSIONS
    ])
    values = (
        df.select(F.explode(pairs).alias("p"))
        .select("p.dimension", "p.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    ranked = values.select(
        "dimension",
        F.row_number().over(
            Window.partitionBy("dimension")
            .orderBy("value")).cast("int").alias("value_rank"),
        "value",
    )
    bounds = df.agg(F.min("Order_Date").alias("lo"), F.max("Order_Date").alias("hi")).select(
        F.explode(F.array(
            F.struct(F.lit("date_min").alias("dimension"), day_key(F.col("lo")).alias("value")),
            F.struct(F.lit("date_max").alias("dimension"), day_key(F.col("hi")).alias("value")),
        )).alias("p")
    ).select("p.dimension", F.lit(1).cast("int").alias("value_rank"), "p.value").where(
        F.col("value").isNotNull())
    return bounds.unionByName(ranked).orderBy("dimension", "value_rank")


FILTER_OPTIONS_SQL = """
WITH v AS (
  SELECT DISTINCT 'Category' AS dimension, Category AS value FROM shop_orders WHERE Category IS NOT NULL
  UNION SELECT DISTINCT 'City_Tier', City_Tier FROM shop_orders WHERE City_Tier IS NOT NULL
  UNION SELECT DISTINCT 'Customer_Segment', Customer_Segment FROM shop_orders
        WHERE Customer_Segment IS NOT NULL)
SELECT * FROM (
  SELECT 'date_min' AS dimension, 1 AS value_rank, strftime(min(Order_Date), '%Y-%m-%d') AS value
  FROM shop_orders
  UNION ALL
  SELECT 'date_max', 1, strftime(max(Order_Date), '%Y-%m-%d') FROM shop_orders
  UNION ALL
  SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER),
         value FROM v)
WHERE value IS NOT NULL ORDER BY dimension, value_rank
"""


def slice_predicate(
    date_range: tuple[dt.date | str | None, dt.date | str | None] | None = None,
    categories: Sequence[str] | None = None,
    tiers: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> Column:
    """The dashboard's keep rule as one predicate.

    A range with both ends keeps non-NULL dates inside it, inclusive (reversed
    keeps nothing); a range lacking an end imposes nothing. ``None`` for a list
    imposes nothing; otherwise the value must equal one element exactly, so an
    empty list keeps nothing.
    """
    pred = F.lit(True)
    if date_range is not None and date_range[0] is not None and date_range[1] is not None:
        lo = F.lit(date_range[0]).cast("date")
        hi = F.lit(date_range[1]).cast("date")
        pred = pred & F.col("Order_Date").isNotNull() & (F.col("Order_Date") >= lo) & (
            F.col("Order_Date") <= hi)
    for column, chosen in zip(FILTER_DIMENSIONS, (categories, tiers, segments)):
        if chosen is None:
            continue
        values = [v for v in dict.fromkeys(chosen) if v is not None]
        if not values:
            pred = pred & F.lit(False)
        else:
            # A NULL value makes the comparison NULL, which drops the row just
            # like false; the plain IN reaches the Parquet scan as a pushed filter.
            pred = pred & F.col(column).isin(*values)
    return pred


def filter_orders(df: DataFrame, date_range=None, categories=None, tiers=None,
                  segments=None) -> DataFrame:
    """The dashboard slice: rows passing the date rule and the three list rules, unchanged."""
    return df.where(slice_predicate(date_range, categories, tiers, segments))


def filter_coverage(df: DataFrame, date_range=None, categories=None, tiers=None,
                    segments=None) -> DataFrame:
    """Rows kept by the slice, rows in the table, and whether the slice is empty."""
    pred = slice_predicate(date_range, categories, tiers, segments)
    return df.agg(
        F.count_if(pred).alias("matched_orders"), F.count(F.lit(1)).alias("total_orders")
    ).withColumn("is_empty", F.col("matched_orders") == 0)


def view_measures() -> list[Column]:
    """The aggregates every dashboard view is finished from, under fixed names.

    A view is these measures grouped by its key (or over the whole slice),
    then finished by one of the ``*_from`` functions. Aggregates a view does
    not use are pruned by Catalyst, so the scan still reads only its columns.
    """
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("Sales_Amount").alias("rev"),
        F.sum("Profit").alias("pr"),
        F.count("Sales_Amount").alias("n_sales"),
        F.sum("Returned").alias("ret"),
        F.count("Returned").alias("n_ret"),
        F.sum("Rating").alias("rt"),
        F.count("Rating").alias("n_rt"),
        F.sum(F.when(F.col("Returned") == 1, F.col("Sales_Amount")).otherwise(F.lit(0)))
        .alias("lost"),
        F.count("Order_ID").alias("ids"),
    ]


def kpis_from(totals: DataFrame) -> DataFrame:
    """The five KPIs from whole-slice measures; no row when the slice is empty."""
    return totals.where(F.col("n") > 0).select(
        money(F.col("rev")).alias("total_revenue"),
        money(F.col("pr")).alias("total_profit"),
        F.coalesce(exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100),
                   F.lit(0).cast("decimal(38,2)")).alias("margin_pct"),
        exact_mean(F.col("rev"), F.col("n_sales"), 2, 2).alias("avg_order_value"),
        exact_mean(F.col("ret"), F.col("n_ret"), 2, 0, 100).alias("return_rate_pct"),
    )


def kpi_summary(df: DataFrame) -> DataFrame:
    """Revenue, profit, margin (0 on zero revenue), mean order value, return rate; no row if empty."""
    return kpis_from(df.agg(*view_measures()))


KPI_SUMMARY_SQL = f"""
SELECT sum(Sales_Amount)::DECIMAL(38,2) AS total_revenue, sum(Profit)::DECIMAL(38,2) AS total_profit,
       coalesce({sql_ratio('sum(Profit)', 'sum(Sales_Amount)', 2, 2, 2, 100)}, 0) AS margin_pct,
       {sql_mean('sum(Sales_Amount)', 'count(Sales_Amount)', 2, 2)} AS avg_order_value,
       {sql_mean('sum(Returned)', 'count(Returned)', 2, 0, 100)} AS return_rate_pct
FROM shop_orders HAVING count(*) > 0
"""


def _grouped_number(c: Column, dp: int) -> Column:
    """Exactly rounded decimal shown with thousands separators; '-' before the digits."""
    return F.format_number(c, dp)


def labels_from(totals: DataFrame) -> DataFrame:
    """The KPI tiles' text from whole-slice measures."""
    crore = 10_000_000
    parts = totals.where(F.col("n") > 0)
    rev_cr = exact_ratio(F.col("rev"), F.lit(crore), 2, 2, 0)
    pr_cr = exact_ratio(F.col("pr"), F.lit(crore), 2, 2, 0)
    margin = F.coalesce(exact_ratio(F.col("pr"), F.col("rev"), 1, 2, 2, 100),
                        F.lit(0).cast("decimal(38,1)"))
    aov = exact_mean(F.col("rev"), F.col("n_sales"), 0, 2)
    ret = exact_mean(F.col("ret"), F.col("n_ret"), 1, 0, 100)
    rupee = "₹"
    return parts.select(
        F.concat(F.lit(rupee), _grouped_number(rev_cr, 2), F.lit(" Cr")).alias("total_revenue"),
        F.concat(F.lit(rupee), _grouped_number(pr_cr, 2), F.lit(" Cr")).alias("total_profit"),
        F.concat(_grouped_number(margin, 1), F.lit("%")).alias("margin_pct"),
        F.concat(F.lit(rupee), _grouped_number(aov, 0)).alias("avg_order_value"),
        F.concat(_grouped_number(ret, 1), F.lit("%")).alias("return_rate_pct"),
    )


def kpi_labels(df: DataFrame) -> DataFrame:
    """The KPI tiles' text: crore revenue and profit, percents at 1 dp, order value in rupees."""
    return labels_from(df.agg(*view_measures()))


def monthly_from(grouped: DataFrame) -> DataFrame:
    """Revenue per month ('Month' key) with a date, ascending."""
    return grouped.where(F.col("Month").isNotNull()).select(
        "Month", money(F.col("rev")).alias("Sales_Amount")).orderBy("Month")


def slice_monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue per month with a date, ascending."""
    return monthly_from(df.groupBy(month_key(F.col("Order_Date")).alias("Month"))
                        .agg(*view_measures()))


SLICE_MONTHLY_REVENUE_SQL = """
SELECT strftime(Order_Date, '%Y-%m') AS Month, sum(Sales_Amount)::DECIMAL(38,2) AS Sales_Amount
FROM shop_orders WHERE Order_Date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def tier_from(grouped: DataFrame) -> DataFrame:
    """Revenue per non-NULL city tier."""
    return grouped.where(F.col("City_Tier").isNotNull()).select(
        "City_Tier", money(F.col("rev")).alias("Sales_Amount"))


def slice_tier_revenue(df: DataFrame) -> DataFrame:
    """Revenue per non-NULL city tier."""
    return tier_from(df.groupBy("City_Tier").agg(*view_measures()))


SLICE_TIER_REVENUE_SQL = """
SELECT City_Tier, sum(Sales_Amount)::DECIMAL(38,2) AS Sales_Amount FROM shop_orders
WHERE City_Tier IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def category_margin_from(grouped: DataFrame) -> DataFrame:
    """Revenue, profit and margin per non-NULL category; revenue ascending."""
    return (
        grouped.where(F.col("Category").isNotNull())
        .select("Category", money(F.col("rev")).alias("Revenue"),
                money(F.col("pr")).alias("Profit"),
                exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100).alias("Margin_Pct"))
        .orderBy(F.col("Revenue").asc(), F.col("Category"))
    )


def slice_category_margin(df: DataFrame) -> DataFrame:
    """Revenue, profit and margin per non-NULL category; revenue ascending."""
    return category_margin_from(df.groupBy("Category").agg(*view_measures()))


SLICE_CATEGORY_MARGIN_SQL = f"""
SELECT Category, sum(Sales_Amount)::DECIMAL(38,2) AS Revenue, sum(Profit)::DECIMAL(38,2) AS Profit,
       {sql_ratio('sum(Profit)', 'sum(Sales_Amount)', 2, 2, 2, 100)} AS Margin_Pct
FROM shop_orders WHERE Category IS NOT NULL GROUP BY 1 ORDER BY Revenue, Category
"""


def margin_extremes_of(margins: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Best and worst category by rounded margin (ties to the first category in code-point order)."""
    rows = margins.where(F.col("Margin_Pct").isNotNull())
    top = F.min(F.struct((-F.col("Margin_Pct")).alias("k"), F.col("Category").alias("c")))
    low = F.min(F.struct(F.col("Margin_Pct").alias("k"), F.col("Category").alias("c")))
    grouped = rows.groupBy(*keys) if keys else rows
    return grouped.agg(top.alias("top"), low.alias("low")).select(
        *keys,
        F.col("top.c").alias("top_category"),
        (-F.col("top.k")).cast("decimal(38,2)").alias("top_margin_pct"),
        F.col("low.c").alias("low_category"),
        F.col("low.k").cast("decimal(38,2)").alias("low_margin_pct"),
    ).where(F.col("top_category").isNotNull())


def margin_extremes(df: DataFrame) -> DataFrame:
    """The categories with the greatest and least rounded margin; no row when none has one."""
    return margin_extremes_of(slice_category_margin(df))


MARGIN_EXTREMES_SQL = f"""
WITH m AS (SELECT Category, {sql_ratio('sum(Profit)', 'sum(Sales_Amount)', 2, 2, 2, 100)} AS mp
           FROM shop_orders WHERE Category IS NOT NULL GROUP BY 1),
k AS (SELECT * FROM m WHERE mp IS NOT NULL)
SELECT (SELECT Category FROM k ORDER BY mp DESC, Category LIMIT 1) AS top_category,
       (SELECT max(mp) FROM k) AS top_margin_pct,
       (SELECT Category FROM k ORDER BY mp, Category LIMIT 1) AS low_category,
       (SELECT min(mp) FROM k) AS low_margin_pct
WHERE (SELECT count(*) FROM k) > 0
"""


def delivery_from(grouped: DataFrame, max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Mean rating per delivery time up to ``max_days`` inclusive, 4 dp."""
    return (
        grouped.where(F.col("Delivery_Days") <= max_days)
        .select("Delivery_Days", exact_mean(F.col("rt"), F.col("n_rt"), 4, 1).alias("Rating"))
        .orderBy("Delivery_Days")
    )


def slice_delivery_rating(df: DataFrame, max_days: int = MAX_DELIVERY_DAYS) -> DataFrame:
    """Mean rating per delivery time up to ``max_days`` inclusive, 4 dp."""
    return delivery_from(df.groupBy("Delivery_Days").agg(*view_measures()), max_days)


SLICE_DELIVERY_RATING_SQL = f"""
SELECT Delivery_Days, {sql_mean('sum(Rating)', 'count(Rating)', 4, 1)} AS Rating
FROM shop_orders WHERE Delivery_Days <= 10 GROUP BY 1 ORDER BY 1
"""


def top_cities_from(grouped: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    """The ``k`` non-NULL cities with the greatest revenue, listed smallest first."""
    top = (
        grouped.where(F.col("City").isNotNull())
        .select("City", money(F.col("rev")).alias("Sales_Amount"))
        .orderBy(F.col("Sales_Amount").desc(), F.col("City")).limit(k)
    )
    return top.orderBy(F.col("Sales_Amount").asc(), F.col("City").desc())


def slice_top_cities(df: DataFrame, k: int = TOP_CITIES) -> DataFrame:
    """The ``k`` non-NULL cities with the greatest revenue, listed smallest first."""
    return top_cities_from(df.groupBy("City").agg(*view_measures()), k)


SLICE_TOP_CITIES_SQL = """
SELECT * FROM (SELECT City, sum(Sales_Amount)::DECIMAL(38,2) AS Sales_Amount FROM shop_orders
               WHERE City IS NOT NULL GROUP BY 1 ORDER BY Sales_Amount DESC, City LIMIT 10)
ORDER BY Sales_Amount, City DESC
"""


def segment_mix_from(grouped: DataFrame) -> DataFrame:
    """Revenue, mean order value and orders per non-NULL customer segment."""
    return grouped.where(F.col("Customer_Segment").isNotNull()).select(
        "Customer_Segment", money(F.col("rev")).alias("Revenue"),
        exact_mean(F.col("rev"), F.col("n_sales"), 2, 2).alias("AOV"),
        F.col("ids").alias("Orders"))


def slice_segment_mix(df: DataFrame) -> DataFrame:
    """Revenue, mean order value and orders per non-NULL customer segment."""
    return segment_mix_from(df.groupBy("Customer_Segment").agg(*view_measures()))


SLICE_SEGMENT_MIX_SQL = f"""
SELECT Customer_Segment, sum(Sales_Amount)::DECIMAL(38,2) AS Revenue,
       {sql_mean('sum(Sales_Amount)', 'count(Sales_Amount)', 2, 2)} AS AOV,
       count(Order_ID)::BIGINT AS Orders
FROM shop_orders WHERE Customer_Segment IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def returns_from(grouped: DataFrame) -> DataFrame:
    """Orders, returns, return rate and revenue lost to returns per non-NULL category."""
    returned = F.coalesce(F.col("ret"), F.lit(0)).cast("bigint")
    return (
        grouped.where(F.col("Category").isNotNull())
        .select("Category", F.col("ids").alias("Orders"), returned.alias("Returned"),
                exact_ratio(returned, F.col("ids"), 2, 0, 0, 100).alias("Return_Rate_Pct"),
                money(F.coalesce(F.col("lost"), F.lit(0))).alias("Revenue_Lost"))
        .orderBy(F.col("Return_Rate_Pct").desc(), F.col("Category"))
    )


def slice_returns(df: DataFrame) -> DataFrame:
    """Orders, returns, return rate and revenue lost to returns per non-NULL category."""
    return returns_from(df.groupBy("Category").agg(*view_measures()))


SLICE_RETURNS_SQL = f"""
SELECT Category, count(Order_ID)::BIGINT AS Orders, coalesce(sum(Returned), 0)::BIGINT AS Returned,
       {sql_ratio('coalesce(sum(Returned), 0)', 'count(Order_ID)', 2, 0, 0, 100)} AS Return_Rate_Pct,
       coalesce(sum(CASE WHEN Returned = 1 THEN Sales_Amount ELSE 0 END), 0)::DECIMAL(38,2)
         AS Revenue_Lost
FROM shop_orders WHERE Category IS NOT NULL GROUP BY 1 ORDER BY Return_Rate_Pct DESC, Category
"""


def _sql_label(value: str, dp: int, prefix: str = "", suffix: str = "") -> str:
    fmt = "{:,." + str(dp) + "f}"
    return f"'{prefix}' || format('{fmt}', {value}) || '{suffix}'"


KPI_LABELS_SQL = f"""
WITH k AS (SELECT count(*) AS n, sum(Sales_Amount) AS rev, sum(Profit) AS pr,
                  count(Sales_Amount) AS n_sales, sum(Returned) AS ret, count(Returned) AS n_ret
           FROM shop_orders)
SELECT {_sql_label(sql_ratio('rev', '10000000', 2, 2, 0), 2, '₹', ' Cr')} AS total_revenue,
       {_sql_label(sql_ratio('pr', '10000000', 2, 2, 0), 2, '₹', ' Cr')} AS total_profit,
       {_sql_label(f"coalesce({sql_ratio('pr', 'rev', 1, 2, 2, 100)}, 0)", 1, '', '%')}
         AS margin_pct,
       {_sql_label(sql_mean('rev', 'n_sales', 0, 2), 0, '₹')} AS avg_order_value,
       {_sql_label(sql_mean('ret', 'n_ret', 1, 0, 100), 1, '', '%')} AS return_rate_pct
FROM k WHERE n > 0
"""
