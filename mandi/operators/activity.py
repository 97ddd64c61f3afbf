"""Distinct active customers of any period, from a summary that doesn't grow with the customers.

A customer is active in a period exactly once as someone who orders on a day of
it and ordered last before it. So it is enough to know how many customers
ordered on each day and last before that on each earlier day. These gaps are
at most one row per pair of days, and counts from them are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mandi.functions.measures import kept_orders
from mandi.operators.customers import CHURN_DAYS


def activity_gaps(orders: DataFrame) -> DataFrame:
    """How many customers have a kept order on ``day`` and their last one before it on ``previous_day``.

    ``previous_day`` is NULL for a customer's first day. Repeated orders of a
    customer and day count once; they are removed inside each task first, so
    a customer sends at most one row per day and task.
    """
    days = kept_orders(orders).where(F.col("Order_Date").isNotNull()).select("Customer_ID", F.col("Order_Date").alias("day")).distinct()
    previous = F.lag("day").over(Window.partitionBy("Customer_ID").orderBy("day"))
    return days.withColumn("previous_day", previous).groupBy("day", "previous_day").agg(F.count("*").alias("customers"))


def active_customers(gaps: DataFrame, first: dt.date, last: dt.date) -> int:
    """The distinct customers with a kept order from ``first`` to ``last``, both included."""
    new = F.col("day").between(first, last) & F.coalesce(F.col("previous_day") < F.lit(first), F.lit(True))
    return gaps.where(new).agg(F.coalesce(F.sum("customers"), F.lit(0))).first()[0]


def rolling_active_customers(gaps: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last: distinct active customers up to and including it.

    ``active_7_days`` and ``active_30_days`` count the last 7 and 30 days,
    ``not_churned`` those without more than 90 days since an order, and
    ``retained_30_days`` customers active in the last 30 days and in the 30
    days before. All steps but the first work on one row per day.
    """
    widths = (7, 30, 60, CHURN_DAYS + 1)

    def starts(width: int) -> Column:
        """The first day on which a period of so many days has this order day, but not the previous one."""
        return F.greatest("day", F.date_add("previous_day", width))

    steps = F.array(*[F.struct(F.lit(w).alias("width"), at.alias("at"), (F.col("customers") * sign).alias("change"))
                      for w in widths for at, sign in ((starts(w), 1), (F.date_add("day", w), -1))])
    changes = gaps.select(F.explode(steps).alias("step")).groupBy("step.at").agg(
        *[F.sum(F.when(F.col("step.width") == w, F.col("step.change"))).alias(f"w{w}") for w in widths])
    span = gaps.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row per calendar day
    active = calendar.join(changes, F.col("day") == F.col("at"), "left").select(
        "day", *[F.coalesce(F.sum(f"w{w}").over(so_far), F.lit(0)).alias(f"w{w}") for w in widths])
    before = F.coalesce(F.lag("w30", 30).over(so_far), F.lit(0))
    return active.select("day", F.col("w7").alias("active_7_days"), F.col("w30").alias("active_30_days"),
                         F.col(f"w{CHURN_DAYS + 1}").alias("not_churned"),
                         (F.col("w30") + before - F.col("w60")).alias("retained_30_days"))


ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH k AS (SELECT DISTINCT Customer_ID AS c, Order_Date AS d FROM shop_orders
           WHERE Returned = 0 AND Customer_ID IS NOT NULL AND Order_Date IS NOT NULL),
days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM k),
a AS (SELECT day, c, max(d) AS latest, bool_or(d <= day - 30 AND d >= day - 59) AS earlier
      FROM days JOIN k ON d BETWEEN day - 90 AND day GROUP BY day, c)
SELECT day, count(*) FILTER (WHERE latest >= day - 6)::BIGINT AS active_7_days,
       count(*) FILTER (WHERE latest >= day - 29)::BIGINT AS active_30_days, count(c)::BIGINT AS not_churned,
       count(*) FILTER (WHERE latest >= day - 29 AND earlier)::BIGINT AS retained_30_days
FROM days LEFT JOIN a USING (day) GROUP BY day
"""
