"""Monthly revenue forecasts per category, with a backtest of the same method.

A forecast is a category's mean over the last three months, lifted by what
the same months did a year before: all categories' revenue in that month
against their mean over the three months that the forecast would have started
from. Seasons are shared, so one lift over the whole table is steadier than
one per category. Without a full year of history the lift is 1, which leaves
the plain moving average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandi.functions.dates import month_index, month_key_from_index
from mandi.functions.exact import money

WINDOW = 3
HORIZON = 3
YEAR = 12


def _sum_if(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("revenue"))), F.lit(0))


def forecast_revenue(orders: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Revenue per category for the next ``horizon`` months, and for the last ones as if not yet known.

    Takes all orders with a date, returns included; a category without orders
    in a month had revenue 0. One row per category and month: ``kind`` is
    'backtest' up to the latest order month, with the month's
    ``actual_revenue``, and 'forecast' after it. A backtest month is forecast
    from the orders before the first backtest month only. An empty table gives
    no rows.

    The orders are grouped once by category and month; the rest works on that
    small table, and no step gathers all categories in one task.
    """
    monthly = (orders.where(F.col("Order_Date").isNotNull())
               .groupBy("Category", month_index(F.col("Order_Date")).alias("at")).agg(F.sum("Sales_Amount").alias("revenue")))
    span = monthly.agg(F.struct(F.min("at").alias("first"), F.max("at").alias("last"))).scalar()
    steps = monthly.withColumn("span", span).withColumn("step", F.explode(F.sequence(F.lit(1 - horizon), F.lit(horizon))))
    month = F.col("span.last") + F.col("step")
    known = F.when(F.col("step") > 0, F.col("span.last")).otherwise(F.col("span.last") - horizon)  # last month used
    steps = steps.withColumns({"month": month, "known": known, "full_year": F.col("span.first") <= known - YEAR - WINDOW + 1})
    at = F.col("at")
    series = steps.groupBy("Category", "month", "step", "full_year").agg(
        F.sum(F.when(at == F.col("month"), F.col("revenue"))).alias("actual"),
        _sum_if(at.between(F.col("known") - WINDOW + 1, F.col("known"))).alias("recent"),
        _sum_if(at == F.col("month") - YEAR).alias("year_ago"),
        _sum_if(at.between(F.col("known") - YEAR - WINDOW + 1, F.col("known") - YEAR)).alias("before_it"))
    seasons = series.groupBy("step").agg(F.sum("year_ago").cast("double").alias("season"),
                                         (F.sum("before_it").cast("double") / WINDOW).alias("usual"))
    lift = F.when(F.col("full_year") & (F.col("usual") > 0), F.col("season") / F.col("usual")).otherwise(1.0)
    actual = F.when(F.col("step") <= 0, money(F.coalesce("actual", F.lit(0))))
    return series.join(seasons, "step").select(
        "Category", month_key_from_index(F.col("month")).alias("month"),
        F.when(F.col("step") > 0, "forecast").otherwise("backtest").alias("kind"), actual.alias("actual_revenue"),
        money(F.round(F.col("recent").cast("double") / WINDOW * lift, 2)).alias("forecast_revenue"))
