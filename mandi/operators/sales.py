"""Sales reports over every stored order row, returned orders included.

Each report is one grouped aggregation with map-side partial aggregation, so
only one small partial row per group and task crosses the shuffle; hot keys
(one city or customer holding a large share of rows) are absorbed before the
exchange. Sums stay exact decimals and every ratio or mean is rounded half away
from zero with :func:`mandi.functions.exact.exact_ratio`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.functions.dates import month_key
from mandi.functions.exact import exact_mean, exact_ratio, money, sql_mean, sql_ratio
from mandi.functions.measures import FESTIVE_LABEL, FESTIVE_MONTHS, REGULAR_LABEL, is_festive



def _rev():
    return F.sum("Sales_Amount")


def _profit():
    return F.sum("Profit")


def report_measures() -> list[Column]:
    """The aggregates every sales report is finished from, under fixed names.

    A report is these measures grouped by its key (or over the whole table),
    then finished by one of the ``*_from`` functions. Aggregates a report
    does not use are pruned by Catalyst, so its scan reads only its columns.
    All are numbers, which Spark aggregates in place; the least of a text
    column would make it sort every row first.
    """
    return [
        F.count(F.lit(1)).alias("n"),
        _rev().alias("rev"),
        _profit().alias("pr"),
        F.count("Sales_Amount").alias("n_sales"),
        F.sum("Discount_Percent").alias("disc"),
        F.count("Discount_Percent").alias("n_disc"),
        F.sum("Delivery_Days").alias("dd"),
        F.count("Delivery_Days").alias("n_dd"),
        F.sum("Rating").alias("rt"),
        F.count("Rating").alias("n_rt"),
        F.sum("Returned").alias("ret"),
        F.sum(F.when(F.col("Returned") == 1, F.col("Sales_Amount")).otherwise(F.lit(0)))
        .alias("lost"),
    ]


def festive_period(months: tuple[int, ...] = FESTIVE_MONTHS) -> Column:
    """'Festive (Oct-Nov)' for orders in the festive months, else 'Regular' (NULL dates too)."""
    return F.when(is_festive(months), F.lit(FESTIVE_LABEL)).otherwise(F.lit(REGULAR_LABEL))


def snapshot_from(totals: DataFrame) -> DataFrame:
    """Order count, revenue, profit, overall margin and mean order value from table totals."""
    return totals.select(
        F.col("n").alias("total_orders"),
        money(F.col("rev")).alias("total_revenue"),
        money(F.col("pr")).alias("total_profit"),
        exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100).alias("overall_margin_pct"),
        exact_mean(F.col("rev"), F.col("n_sales"), 2, 2).alias("avg_order_value"),
    )


def business_snapshot(df: DataFrame) -> DataFrame:
    """One row: order count, revenue, profit, overall margin and mean order value."""
    return snapshot_from(df.agg(*report_measures()))


BUSINESS_SNAPSHOT_SQL = f"""
SELECT count(*)::BIGINT AS total_orders,
       sum(Sales_Amount)::DECIMAL(38,2) AS total_revenue,
       sum(Profit)::DECIMAL(38,2) AS total_profit,
       {sql_ratio('sum(Profit)', 'sum(Sales_Amount)', 2, 2, 2, 100)} AS overall_margin_pct,
       {sql_mean('sum(Sales_Amount)', 'count(Sales_Amount)', 2, 2)} AS avg_order_value
FROM shop_orders
"""


def monthly_from(grouped: DataFrame) -> DataFrame:
    """Revenue and order count per 'month' key, NULL month first."""
    return grouped.select("month", money(F.col("rev")).alias("revenue"),
                          F.col("n").alias("orders")).orderBy(F.col("month").asc_nulls_first())


def monthly_revenue(df: DataFrame) -> DataFrame:
    """Revenue and order count per calendar month ('yyyy-MM'), NULL month first."""
    return monthly_from(df.groupBy(month_key(F.col("Order_Date")).alias("month"))
                        .agg(*report_measures()))


MONTHLY_REVENUE_SQL = """
SELECT strftime(Order_Date, '%Y-%m') AS month,
       sum(Sales_Amount)::DECIMAL(38,2) AS revenue,
       count(*)::BIGINT AS orders
FROM shop_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def category_margin_from(grouped: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin per Category group; revenue descending."""
    return grouped.select(
        "Category",
        F.col("n").alias("orders"),
        money(F.col("rev")).alias("revenue"),
        money(F.col("pr")).alias("profit"),
        exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100).alias("margin_pct"),
    ).orderBy(F.col("revenue").desc(), F.col("Category").asc_nulls_first())


def category_margin(df: DataFrame) -> DataFrame:
    """Orders, revenue, profit and margin (ratio of sums) per category; revenue descending."""
    return category_margin_from(df.groupBy("Category").agg(*report_measures()))


CATEGORY_MARGIN_SQL = f"""
SELECT Category, count(*)::BIGINT AS orders,
       sum(Sales_Amount)::DECIMAL(38,2) AS revenue,
       sum(Profit)::DECIMAL(38,2) AS profit,
       {sql_ratio('sum(Profit)', 'sum(Sales_Amount)', 2, 2, 2, 100)} AS margin_pct
FROM shop_orders GROUP BY Category ORDER BY revenue DESC, Category NULLS FIRST
"""


def tier_contribution_from(grouped: DataFrame) -> DataFrame:
    """Orders, revenue and share of all revenue per City_Tier group; revenue descending.

    The grand total is a window over the grouped rows (a handful), not a
    second scan of the table.
    """
    total = F.sum("rev").over(Window.partitionBy())
    return grouped.select(
        "City_Tier",
        F.col("n").alias("orders"),
        money(F.col("rev")).alias("revenue"),
        exact_ratio(F.col("rev"), total, 2, 2, 2, 100).alias("pct_of_total_revenue"),
    ).orderBy(F.col("revenue").desc(), F.col("City_Tier").asc_nulls_first())


def tier_contribution(df: DataFrame) -> DataFrame:
    """Orders, revenue and share of all revenue per city tier; revenue descending."""
    return tier_contribution_from(df.groupBy("City_Tier").agg(*report_measures()))


TIER_CONTRIBUTION_SQL = f"""
WITH g AS (SELECT City_Tier, count(*) AS orders, sum(Sales_Amount) AS rev
           FROM shop_orders GROUP BY City_Tier)
SELECT City_Tier, orders::BIGINT AS orders, rev::DECIMAL(38,2) AS revenue,
       {sql_ratio('rev', '(SELECT sum(rev) FROM g)', 2, 2, 2, 100)} AS pct_of_total_revenue
FROM g ORDER BY revenue DESC, City_Tier NULLS FIRST
"""


def top_cities_from(grouped: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the greatest revenue, each with its least state, from (City, State) groups."""
    cities = grouped.groupBy("City").agg(
        F.min("State").alias("State"), F.sum("rev").alias("rev"), F.sum("n").alias("n"))
    return cities.select(
        "City", "State", money(F.col("rev")).alias("revenue"), F.col("n").alias("orders"),
    ).orderBy(F.col("revenue").desc(), F.col("City").asc_nulls_first()).limit(k)


def top_cities(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` cities with the greatest revenue, grouped by City alone, with one of its states."""
    return top_cities_from(df.groupBy("City", "State").agg(*report_measures()), k)


TOP_CITIES_SQL = """
SELECT City, min(State) AS State, sum(Sales_Amount)::DECIMAL(38,2) AS revenue,
       count(*)::BIGINT AS orders
FROM shop_orders GROUP BY City ORDER BY revenue DESC, City NULLS FIRST LIMIT 10
"""


def segment_behavior_from(grouped: DataFrame) -> DataFrame:
    """Orders, mean order value, revenue and mean discount per Customer_Segment group."""
    return grouped.select(
        "Customer_Segment",
        F.col("n").alias("orders"),
        exact_mean(F.col("rev"), F.col("n_sales"), 2, 2).alias("avg_order_value"),
        money(F.col("rev")).alias("total_revenue"),
        exact_mean(F.col("disc"), F.col("n_disc"), 2, 1).alias("avg_discount_pct"),
    ).orderBy(F.col("total_revenue").desc(), F.col("Customer_Segment").asc_nulls_first())


def segment_behavior(df: DataFrame) -> DataFrame:
    """Orders, mean order value, revenue and unweighted mean discount per segment."""
    return segment_behavior_from(df.groupBy("Customer_Segment").agg(*report_measures()))


SEGMENT_BEHAVIOR_SQL = f"""
SELECT Customer_Segment, count(*)::BIGINT AS orders,
       {sql_mean('sum(Sales_Amount)', 'count(Sales_Amount)', 2, 2)} AS avg_order_value,
       sum(Sales_Amount)::DECIMAL(38,2) AS total_revenue,
       {sql_mean('sum(Discount_Percent)', 'count(Discount_Percent)', 2, 1)} AS avg_discount_pct
FROM shop_orders GROUP BY Customer_Segment
ORDER BY total_revenue DESC, Customer_Segment NULLS FIRST
"""


def payment_mode_from(grouped: DataFrame) -> DataFrame:
    """Orders, mean delivery days, mean rating and return rate per Payment_Mode group."""
    return grouped.select(
        "Payment_Mode",
        F.col("n").alias("orders"),
        exact_mean(F.col("dd"), F.col("n_dd"), 2, 0).alias("avg_delivery_days"),
        exact_mean(F.col("rt"), F.col("n_rt"), 2, 1).alias("avg_rating"),
        exact_ratio(F.col("ret"), F.col("n"), 2, 0, 0, 100).alias("return_rate_pct"),
    ).orderBy(F.col("orders").desc(), F.col("Payment_Mode").asc_nulls_first())


def payment_mode_profile(df: DataFrame) -> DataFrame:
    """Per payment mode: orders, mean delivery days, mean rating, return rate; orders descending."""
    return payment_mode_from(df.groupBy("Payment_Mode").agg(*report_measures()))


PAYMENT_MODE_PROFILE_SQL = f"""
SELECT Payment_Mode, count(*)::BIGINT AS orders,
       {sql_mean('sum(Delivery_Days)', 'count(Delivery_Days)', 2, 0)} AS avg_delivery_days,
       {sql_mean('sum(Rating)', 'count(Rating)', 2, 1)} AS avg_rating,
       {sql_ratio('sum(Returned)', 'count(*)', 2, 0, 0, 100)} AS return_rate_pct
FROM shop_orders GROUP BY Payment_Mode ORDER BY orders DESC, Payment_Mode NULLS FIRST
"""


def delivery_rating_from(grouped: DataFrame) -> DataFrame:
    """Orders and mean rating per Delivery_Days group, days ascending with NULL first."""
    return grouped.select(
        "Delivery_Days", F.col("n").alias("orders"),
        exact_mean(F.col("rt"), F.col("n_rt"), 2, 1).alias("avg_rating"),
    ).orderBy(F.col("Delivery_Days").asc_nulls_first())


def delivery_rating(df: DataFrame) -> DataFrame:
    """Orders and mean rating per delivery time in days, uncapped; days ascending, NULL first."""
    return delivery_rating_from(df.groupBy("Delivery_Days").agg(*report_measures()))


DELIVERY_RATING_SQL = f"""
SELECT Delivery_Days, count(*)::BIGINT AS orders,
       {sql_mean('sum(Rating)', 'count(Rating)', 2, 1)} AS avg_rating
FROM shop_orders GROUP BY Delivery_Days ORDER BY Delivery_Days NULLS FIRST
"""


def category_returns_from(grouped: DataFrame) -> DataFrame:
    """Returned orders, return rate and revenue lost to returns per Category group."""
    returned = F.coalesce(F.col("ret"), F.lit(0)).cast("bigint")
    return grouped.select(
        "Category",
        F.col("n").alias("orders"),
        returned.alias("returned_orders"),
        exact_ratio(returned, F.col("n"), 2, 0, 0, 100).alias("return_rate_pct"),
        money(F.coalesce(F.col("lost"), F.lit(0))).alias("revenue_lost_to_returns"),
    ).orderBy(F.col("return_rate_pct").desc(), F.col("Category").asc_nulls_first())


def category_returns(df: DataFrame) -> DataFrame:
    """Returned orders, return rate and revenue lost to returns per category; rate descending."""
    return category_returns_from(df.groupBy("Category").agg(*report_measures()))


CATEGORY_RETURNS_SQL = f"""
SELECT Category, count(*)::BIGINT AS orders,
       coalesce(sum(Returned), 0)::BIGINT AS returned_orders,
       {sql_ratio('coalesce(sum(Returned), 0)', 'count(*)', 2, 0, 0, 100)} AS return_rate_pct,
       coalesce(sum(CASE WHEN Returned = 1 THEN Sales_Amount ELSE 0 END), 0)::DECIMAL(38,2)
         AS revenue_lost_to_returns
FROM shop_orders GROUP BY Category ORDER BY return_rate_pct DESC, Category NULLS FIRST
"""


def top_subcategories_from(grouped: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (Category, Sub_Category) groups with the greatest profit."""
    return grouped.select(
        "Category",
        "Sub_Category",
        money(F.col("pr")).alias("total_profit"),
        money(F.col("rev")).alias("total_revenue"),
        exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100).alias("margin_pct"),
    ).orderBy(F.col("total_profit").desc(), F.col("Category").asc_nulls_first(),
              F.col("Sub_Category").asc_nulls_first()).limit(k)


def top_subcategories(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` (Category, Sub_Category) pairs with the greatest profit overall."""
    return top_subcategories_from(df.groupBy("Category", "Sub_Category").agg(*report_measures()),
                                  k)


TOP_SUBCATEGORIES_SQL = f"""
SELECT Category, Sub_Category, sum(Profit)::DECIMAL(38,2) AS total_profit,
       sum(Sales_Amount)::DECIMAL(38,2) AS total_revenue,
       {sql_ratio('sum(Profit)', 'sum(Sales_Amount)', 2, 2, 2, 100)} AS margin_pct
FROM shop_orders GROUP BY Category, Sub_Category
ORDER BY total_profit DESC, Category NULLS FIRST, Sub_Category NULLS FIRST LIMIT 5
"""


def customer_spend(df: DataFrame, count_col: str | None = None) -> DataFrame:
    """One row per non-NULL customer: its row count (or non-NULL ``count_col`` count) and spend."""
    counted = F.count(F.lit(1)) if count_col is None else F.count(count_col)
    return (
        df.where(F.col("Customer_ID").isNotNull())
        .groupBy("Customer_ID")
        .agg(counted.alias("n_orders"), F.sum("Sales_Amount").alias("spend"))
    )


def repeat_customer_value(df: DataFrame) -> DataFrame:
    """Count and mean lifetime spend of one-time (exactly one row) against repeat customers."""
    per_customer = customer_spend(df).withColumn(
        "customer_type",
        F.when(F.col("n_orders") == 1, F.lit("One-time")).otherwise(F.lit("Repeat")),
    )
    return (
        per_customer.groupBy("customer_type")
        .agg(F.count(F.lit(1)).alias("num_customers"), F.sum("spend").alias("ltv"),
             F.count("spend").alias("n_ltv"))
        .select("customer_type", "num_customers",
                exact_mean(F.col("ltv"), F.col("n_ltv"), 2, 2).alias("avg_lifetime_value"))
    )


REPEAT_CUSTOMER_VALUE_SQL = f"""
WITH c AS (SELECT Customer_ID, count(*) AS n, sum(Sales_Amount) AS spend
           FROM shop_orders WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID)
SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type,
       count(*)::BIGINT AS num_customers,
       {sql_mean('sum(spend)', 'count(spend)', 2, 2)} AS avg_lifetime_value
FROM c GROUP BY 1 ORDER BY 1
"""


def festive_lift_from(grouped: DataFrame) -> DataFrame:
    """Orders, revenue and mean discount per 'period' group."""
    return grouped.select(
        "period", F.col("n").alias("orders"), money(F.col("rev")).alias("revenue"),
        exact_mean(F.col("disc"), F.col("n_disc"), 2, 1).alias("avg_discount_pct"))


def festive_lift(df: DataFrame, months: tuple[int, ...] = FESTIVE_MONTHS) -> DataFrame:
    """Orders, revenue and mean discount of festive months against the rest, years pooled."""
    return festive_lift_from(df.groupBy(festive_period(months).alias("period"))
                             .agg(*report_measures()))


FESTIVE_LIFT_SQL = f"""
SELECT CASE WHEN coalesce(month(Order_Date) IN (10, 11), false)
            THEN 'Festive (Oct-Nov)' ELSE 'Regular' END AS period,
       count(*)::BIGINT AS orders, sum(Sales_Amount)::DECIMAL(38,2) AS revenue,
       {sql_mean('sum(Discount_Percent)', 'count(Discount_Percent)', 2, 1)} AS avg_discount_pct
FROM shop_orders GROUP BY 1 ORDER BY 1
"""
