"""Revenue forecasts: worked values, and the error of the backtest on whole tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mandi.operators.forecast import forecast_revenue

SCHEMA = "Category string, Order_Date date, Sales_Amount decimal(18,2)"


def months(category, values, first=(2022, 1)):
    """Two orders in each month that has revenue."""
    index = first[0] * 12 + first[1] - 1
    return [(category, dt.date((index + i) // 12, (index + i) % 12 + 1, day), Decimal(v) / 2)
            for i, v in enumerate(values) for day in (3, 20) if v]


def test_seasons_lift_the_moving_average(spark):
    """Revenue triples each October. Known up to September, A has sold 200 a month and B nothing since July."""
    a = [100] * 9 + [300, 100, 100] + [200] * 9 + [500, 260, 220]
    b = [100] * 9 + [300, 100, 100] + [100] * 6 + [90, 0, 0] + [0, 0, 60]
    orders = spark.createDataFrame(months("A", a) + months(None, b) + [("A", None, Decimal(999))], SCHEMA)
    got = {(r.Category, r.month): (r.kind, r.actual_revenue, r.forecast_revenue) for r in forecast_revenue(orders).collect()}
    assert len(got) == 12
    assert got["A", "2023-10"] == ("backtest", 500, 600) and got["A", "2023-12"] == ("backtest", 220, 200)
    assert got[None, "2023-10"] == ("backtest", 0, 90) and got[None, "2023-11"] == ("backtest", 0, 30)
    # From October to December, January is a year ago at 200 of a mean of 1000 / 3.
    third = Decimal("0.01")
    assert got["A", "2024-01"] == ("forecast", None, (Decimal(980) / 3 * 300 / (Decimal(1000) / 3)).quantize(third))
    assert got[None, "2024-03"] == ("forecast", None, (Decimal(60) / 3 * 300 / (Decimal(1000) / 3)).quantize(third))


def test_short_history_gives_the_moving_average(spark):
    orders = spark.createDataFrame(months("A", [30, 60, 90, 5, 6, 7]) + months("B", [9], first=(2022, 6)), SCHEMA)
    got = {(r.Category, r.month): r.forecast_revenue for r in forecast_revenue(orders).collect()}
    assert {v for (c, m), v in got.items() if c == "A"} == {Decimal(60), Decimal(6)}
    assert {v for (c, m), v in got.items() if c == "B"} == {Decimal(0), Decimal(3)}
    assert forecast_revenue(orders.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_beats_the_moving_average(spark, data_root, folder):
    orders = spark.read.parquet(os.path.join(data_root, folder, "shop_orders.parquet"))
    back = forecast_revenue(orders).where("kind = 'backtest'")
    (last,) = orders.agg(F.trunc(F.max("Order_Date"), "month")).first()
    mean = (orders.where(F.col("Order_Date").between(F.add_months(F.lit(last), -5), F.date_sub(F.add_months(F.lit(last), -2), 1)))
            .groupBy(F.col("Category").alias("c")).agg((F.sum("Sales_Amount") / 3).alias("mean")))
    error, plain = back.join(mean, F.col("Category").eqNullSafe(F.col("c")), "left").agg(
        F.sum(F.abs(F.col("forecast_revenue") - F.col("actual_revenue"))),
        F.sum(F.abs(F.coalesce("mean", F.lit(0)) - F.col("actual_revenue")))).first()
    assert error < Decimal("0.5") * plain

    # Later orders don't change what the backtest forecasts.
    known = orders.where(F.col("Order_Date") < F.add_months(F.lit(last), -2))
    changed = known.select("Category", "Order_Date", "Sales_Amount").unionByName(
        orders.where(F.col("Order_Date") >= F.add_months(F.lit(last), -2)).select("Category", "Order_Date", (F.col("Sales_Amount") * 3).cast("decimal(18,2)").alias("Sales_Amount")))
    again = forecast_revenue(changed).where("kind = 'backtest'").select("Category", "month", "forecast_revenue")
    assert sorted(map(str, again.collect())) == sorted(map(str, back.select("Category", "month", "forecast_revenue").collect()))
