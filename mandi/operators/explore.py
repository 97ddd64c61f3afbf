"""Exploratory statistics: data profile, festive lift, delivery-rating link, repeat buyers.

Whole-table figures are single aggregates (one scan each, partial aggregation
per task). The one-row report combines them through scalar subqueries, not
joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mandi.functions.exact import exact_mean, exact_ratio, money, sql_mean, sql_ratio
from mandi.functions.measures import FESTIVE_MONTHS, is_festive
from mandi.operators.sales import customer_spend


def dataset_overview(df: DataFrame) -> DataFrame:
    """Row count, column count and the span of order dates."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.min("Order_Date").alias("first_date"),
        F.max("Order_Date").alias("last_date"),
    )


DATASET_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS n_rows, 20::INTEGER AS n_columns,
       min(Order_Date) AS first_date, max(Order_Date) AS last_date FROM shop_orders
"""


def missing_cells(df: DataFrame) -> Column:
    """Aggregate: NULL cells (and NaN cells of floating-point columns) over all of ``df``."""
    terms = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
            missing = missing | F.isnan(c)
        terms.append(F.count_if(missing))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("bigint")


def missing_values(df: DataFrame) -> DataFrame:
    """Number of NULL cells (and NaN cells of floating-point columns) over the whole table."""
    return df.agg(missing_cells(df).alias("missing_cells"))


MISSING_VALUES_SQL = """
SELECT (count(*) * 20 - (count(Order_ID) + count(Order_Date) + count(Customer_ID) + count(City)
        + count(State) + count(City_Tier) + count(Category) + count(Sub_Category)
        + count(Quantity) + count(Unit_Price) + count(Discount_Percent) + count(Sales_Amount)
        + count(Profit) + count(Customer_Segment) + count(Payment_Mode) + count(Delivery_Days)
        + count(Rating) + count(Returned) + count(ingested_at) + count(source_file)))::BIGINT
       AS missing_cells
FROM shop_orders
"""


def duplicate_keys(df: DataFrame, key: str = "Order_ID") -> DataFrame:
    """Rows beyond the first for each key value (NULL is one value)."""
    return (
        df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))
    )


DUPLICATE_KEYS_SQL = """
SELECT coalesce(sum(n - 1), 0)::BIGINT AS duplicates
FROM (SELECT Order_ID, count(*) AS n FROM shop_orders GROUP BY Order_ID)
"""


def festive_share(df: DataFrame, months: tuple[int, ...] = FESTIVE_MONTHS) -> DataFrame:
    """Festive share of revenue and the mean discount of festive and regular rows."""
    fest = is_festive(months)
    agg = df.agg(
        F.sum(F.when(fest, F.col("Sales_Amount"))).alias("fest_rev"),
        F.sum("Sales_Amount").alias("rev"),
        F.sum(F.when(fest, F.col("Discount_Percent"))).alias("fest_disc"),
        F.count(F.when(fest, F.col("Discount_Percent"))).alias("n_fest"),
        F.sum(F.when(~fest, F.col("Discount_Percent"))).alias("reg_disc"),
        F.count(F.when(~fest, F.col("Discount_Percent"))).alias("n_reg"),
    )
    return agg.select(
        exact_ratio(F.coalesce(F.col("fest_rev"), F.lit(0)), F.col("rev"), 1, 2, 2, 100)
        .alias("festive_share_pct"),
        exact_mean(F.col("fest_disc"), F.col("n_fest"), 1, 1).alias("festive_avg_discount"),
        exact_mean(F.col("reg_disc"), F.col("n_reg"), 1, 1).alias("regular_avg_discount"),
    )


_FEST = "coalesce(month(Order_Date) IN (10, 11), false)"
FESTIVE_SHARE_SQL = f"""
SELECT {sql_ratio(f'coalesce(sum(CASE WHEN {_FEST} THEN Sales_Amount END), 0)',
                  'sum(Sales_Amount)', 1, 2, 2, 100)} AS festive_share_pct,
       {sql_mean(f'sum(CASE WHEN {_FEST} THEN Discount_Percent END)',
                 f'count(CASE WHEN {_FEST} THEN Discount_Percent END)', 1, 1)}
         AS festive_avg_discount,
       {sql_mean(f'sum(CASE WHEN NOT {_FEST} THEN Discount_Percent END)',
                 f'count(CASE WHEN NOT {_FEST} THEN Discount_Percent END)', 1, 1)}
         AS regular_avg_discount
FROM shop_orders
"""


def share_measures() -> list:
    """Revenue, profit and row count under the names the share tables are finished from."""
    return [F.sum("Sales_Amount").alias("rev"), F.sum("Profit").alias("pr"),
            F.count(F.lit(1)).alias("n")]


def category_share_from(grouped: DataFrame) -> DataFrame:
    """Category shares from :func:`share_measures` per Category; NULL categories left out."""
    kept = grouped.where(F.col("Category").isNotNull())
    total = F.sum("rev").over(Window.partitionBy())
    return kept.select(
        "Category",
        money(F.col("rev")).alias("Revenue"),
        money(F.col("pr")).alias("Profit"),
        F.col("n").alias("Orders"),
        exact_ratio(F.col("pr"), F.col("rev"), 2, 2, 2, 100).alias("Margin_Pct"),
        exact_ratio(F.col("rev"), total, 2, 2, 2, 100).alias("Revenue_Share_Pct"),
    ).orderBy(F.col("Revenue").desc(), F.col("Category"))


def category_share_margin(df: DataFrame) -> DataFrame:
    """Per non-NULL category: revenue, profit, orders, margin and share of revenue."""
    return category_share_from(df.groupBy("Category").agg(*share_measures()))


CATEGORY_SHARE_MARGIN_SQL = f"""
WITH g AS (SELECT Category, sum(Sales_Amount) AS rev, sum(Profit) AS pr, count(*) AS n
           FROM shop_orders WHERE Category IS NOT NULL GROUP BY Category)
SELECT Category, rev::DECIMAL(38,2) AS Revenue, pr::DECIMAL(38,2) AS Profit, n::BIGINT AS Orders,
       {sql_ratio('pr', 'rev', 2, 2, 2, 100)} AS Margin_Pct,
       {sql_ratio('rev', '(SELECT sum(rev) FROM g)', 2, 2, 2, 100)} AS Revenue_Share_Pct
FROM g ORDER BY Revenue DESC, Category
"""


def tier_share_from(grouped: DataFrame) -> DataFrame:
    """Tier shares from :func:`share_measures` per City_Tier; NULL tiers left out."""
    kept = grouped.where(F.col("City_Tier").isNotNull())
    total = F.sum("rev").over(Window.partitionBy())
    return kept.select(
        "City_Tier", exact_ratio(F.col("rev"), total, 2, 2, 2, 100).alias("share_pct")
    ).orderBy("City_Tier")


def tier_share(df: DataFrame) -> DataFrame:
    """Each non-NULL city tier's share of revenue; tier ascending."""
    return tier_share_from(df.groupBy("City_Tier").agg(*share_measures()))


TIER_SHARE_SQL = f"""
WITH g AS (SELECT City_Tier, sum(Sales_Amount) AS rev FROM shop_orders
           WHERE City_Tier IS NOT NULL GROUP BY City_Tier)
SELECT City_Tier, {sql_ratio('rev', '(SELECT sum(rev) FROM g)', 2, 2, 2, 100)} AS share_pct
FROM g ORDER BY City_Tier
"""


def _varies(x):
    """Whether a column holds two different values; exact, unlike a deviation merged from parts."""
    return F.min(x) < F.max(x)


def _pearson(x: str, y: str):
    """Pearson correlation that is NULL (not an error) for fewer than two rows or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    denom = F.stddev_samp(xv) * F.stddev_samp(yv)
    return F.when(_varies(xv) & _varies(yv), F.try_divide(F.covar_samp(xv, yv), F.nullif(denom, F.lit(0.0))))


def delivery_rating_corr(df: DataFrame) -> DataFrame:
    """Pearson correlation of delivery days and rating over individual orders, 2 dp."""
    return df.agg(F.round(_pearson("Delivery_Days", "Rating"), 2).alias("correlation"))


DELIVERY_RATING_CORR_SQL = """
SELECT round(CASE WHEN count(*) FILTER (WHERE Delivery_Days IS NOT NULL AND Rating IS NOT NULL) > 1
                   AND stddev_samp(Delivery_Days) FILTER (WHERE Rating IS NOT NULL) > 0
                   AND stddev_samp(Rating::DOUBLE) FILTER (WHERE Delivery_Days IS NOT NULL) > 0
              THEN corr(Rating::DOUBLE, Delivery_Days::DOUBLE) END, 2) AS correlation
FROM shop_orders
"""


def rating_at_delivery_days(df: DataFrame, days: tuple[int, ...] = (1, 8)) -> DataFrame:
    """Mean rating at chosen delivery times; days that never occur give no row."""
    return (
        df.where(F.col("Delivery_Days").isin(*days))
        .groupBy("Delivery_Days")
        .agg(F.sum("Rating").alias("rt"), F.count("Rating").alias("n"))
        .select("Delivery_Days", exact_mean(F.col("rt"), F.col("n"), 2, 1).alias("avg_rating"))
        .orderBy("Delivery_Days")
    )


RATING_AT_DELIVERY_DAYS_SQL = f"""
SELECT Delivery_Days, {sql_mean('sum(Rating)', 'count(Rating)', 2, 1)} AS avg_rating
FROM shop_orders WHERE Delivery_Days IN (1, 8) GROUP BY Delivery_Days ORDER BY Delivery_Days
"""


def customer_types(df: DataFrame) -> DataFrame:
    """Per customer: Orders (non-NULL Order_ID rows), Spend and Type (One-time or Repeat)."""
    return customer_spend(df, count_col="Order_ID").withColumn(
        "Type", F.when(F.col("n_orders") == 1, F.lit("One-time")).otherwise(F.lit("Repeat")))


def customer_type_ltv(df: DataFrame) -> DataFrame:
    """Customer count and mean lifetime spend of one-time and repeat customers."""
    return (
        customer_types(df).groupBy("Type")
        .agg(F.count(F.lit(1)).alias("Customers"), F.sum("spend").alias("ltv"),
             F.count("spend").alias("n"))
        .select("Type", "Customers", exact_mean(F.col("ltv"), F.col("n"), 2, 2).alias("Avg_LTV"))
    )


CUSTOMER_TYPE_LTV_SQL = f"""
WITH c AS (SELECT Customer_ID, count(Order_ID) AS n, sum(Sales_Amount) AS spend FROM shop_orders
           WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID)
SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Repeat' END AS Type, count(*)::BIGINT AS Customers,
       {sql_mean('sum(spend)', 'count(spend)', 2, 2)} AS Avg_LTV
FROM c GROUP BY 1 ORDER BY 1
"""


def repeat_buyer_summary(df: DataFrame) -> DataFrame:
    """Percent of customers who repeat, and their mean spend over one-time buyers' mean spend."""
    rep = F.col("Type") == "Repeat"
    agg = customer_types(df).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(rep).alias("n_rep"),
        F.count_if(~rep).alias("n_one"),
        F.sum(F.when(rep, F.col("spend"))).alias("s_rep"),
        F.sum(F.when(~rep, F.col("spend"))).alias("s_one"),
    )
    # (s_rep / n_rep) / (s_one / n_one) = (s_rep × n_one) / (s_one × n_rep), exactly.
    multiple = exact_ratio(
        F.col("s_rep").cast("decimal(38,2)") * F.col("n_one").cast("decimal(20,0)"),
        F.col("s_one").cast("decimal(38,2)") * F.col("n_rep").cast("decimal(20,0)"),
        1, 2, 2)
    return agg.select(
        exact_ratio(F.col("n_rep"), F.col("n"), 1, 0, 0, 100).alias("repeat_pct"),
        F.when((F.col("n_rep") > 0) & (F.col("n_one") > 0), multiple).alias("ltv_multiple"),
    )


REPEAT_BUYER_SUMMARY_SQL = f"""
WITH c AS (SELECT Customer_ID, count(Order_ID) AS n, sum(Sales_Amount) AS spend FROM shop_orders
           WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID),
a AS (SELECT count(*) AS n, count(*) FILTER (WHERE n > 1) AS n_rep,
             count(*) FILTER (WHERE n = 1) AS n_one,
             sum(spend) FILTER (WHERE n > 1) AS s_rep, sum(spend) FILTER (WHERE n = 1) AS s_one
      FROM c)
SELECT {sql_ratio('n_rep', 'n', 1, 0, 0, 100)} AS repeat_pct,
       CASE WHEN n_rep > 0 AND n_one > 0 THEN
         {sql_ratio('s_rep * n_one', 's_one * n_rep', 1, 2, 2)} END AS ltv_multiple
FROM a
"""


def exploratory_summary(df: DataFrame) -> DataFrame:
    """The exploratory report's one row, gathering the profile and insight figures.

    Three scans: one aggregate computes every whole-table figure (shape, date
    span, missing cells, festive sums, correlation moments, ratings at one
    and eight days); duplicate keys and the repeat-buyer figures need their
    own grouping and are attached as scalar subqueries, so no join is planned.
    """
    fest = is_festive()
    both = F.col("Delivery_Days").isNotNull() & F.col("Rating").isNotNull()
    xv = F.when(both, F.col("Delivery_Days").cast("double"))
    yv = F.when(both, F.col("Rating").cast("double"))

    def rating_at(day: int):
        return F.when(F.col("Delivery_Days") == day, F.col("Rating"))

    parts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("Order_Date").alias("first_date"),
        F.max("Order_Date").alias("last_date"),
        missing_cells(df).alias("missing_cells"),
        F.sum(F.when(fest, F.col("Sales_Amount"))).alias("fest_rev"),
        F.sum("Sales_Amount").alias("rev"),
        F.sum(F.when(fest, F.col("Discount_Percent"))).alias("fest_disc"),
        F.count(F.when(fest, F.col("Discount_Percent"))).alias("n_fest"),
        F.sum(F.when(~fest, F.col("Discount_Percent"))).alias("reg_disc"),
        F.count(F.when(~fest, F.col("Discount_Percent"))).alias("n_reg"),
        F.when(_varies(xv) & _varies(yv), F.covar_samp(xv, yv)).alias("cov"),
        (F.stddev_samp(xv) * F.stddev_samp(yv)).alias("sd"),
        F.sum(rating_at(1)).alias("r1"), F.count(rating_at(1)).alias("n1"),
        F.sum(rating_at(8)).alias("r8"), F.count(rating_at(8)).alias("n8"),
    )
    duplicates = duplicate_keys(df).scalar()
    repeat = repeat_buyer_summary(df).select(
        F.struct("repeat_pct", "ltv_multiple").alias("r")).scalar()
    return parts.select(
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "first_date",
        "last_date",
        "missing_cells",
        duplicates.alias("duplicates"),
        exact_ratio(F.coalesce(F.col("fest_rev"), F.lit(0)), F.col("rev"), 1, 2, 2, 100)
        .alias("festive_share_pct"),
        exact_mean(F.col("fest_disc"), F.col("n_fest"), 1, 1).alias("festive_avg_discount"),
        exact_mean(F.col("reg_disc"), F.col("n_reg"), 1, 1).alias("regular_avg_discount"),
        F.round(F.try_divide(F.col("cov"), F.nullif(F.col("sd"), F.lit(0.0))), 2)
        .alias("correlation"),
        exact_mean(F.col("r1"), F.col("n1"), 2, 1).alias("rating_1_day"),
        exact_mean(F.col("r8"), F.col("n8"), 2, 1).alias("rating_8_days"),
        repeat.getField("repeat_pct").alias("repeat_pct"),
        repeat.getField("ltv_multiple").alias("ltv_multiple"),
    )


EXPLORATORY_SUMMARY_SQL = f"""
WITH r AS ({RATING_AT_DELIVERY_DAYS_SQL})
SELECT o.n_rows, o.n_columns, o.first_date, o.last_date, m.missing_cells, d.duplicates,
       f.festive_share_pct, f.festive_avg_discount, f.regular_avg_discount, c.correlation,
       (SELECT avg_rating FROM r WHERE Delivery_Days = 1) AS rating_1_day,
       (SELECT avg_rating FROM r WHERE Delivery_Days = 8) AS rating_8_days,
       b.repeat_pct, b.ltv_multiple
FROM ({DATASET_OVERVIEW_SQL}) o, ({MISSING_VALUES_SQL}) m, ({DUPLICATE_KEYS_SQL}) d,
     ({FESTIVE_SHARE_SQL}) f, ({DELIVERY_RATING_CORR_SQL}) c, ({REPEAT_BUYER_SUMMARY_SQL}) b
"""
