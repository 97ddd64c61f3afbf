"""The order generator: exact row rules, repeatability and the intended distributions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mandi.operators.generate import generate_orders
from mandi.operators.quality import expected_sales_amount


@pytest.fixture(scope="module")
def lookups(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    return (spark.read.parquet(f"{base}/category_catalog.parquet"),
            spark.read.parquet(f"{base}/city_tiers.parquet"))


@pytest.fixture(scope="module")
def table(spark, lookups):
    return generate_orders(spark, 40000, *lookups).cache()


def test_row_rules(table, lookups):
    catalog, cities = lookups
    assert table.count() == 40000
    assert table.select("Order_ID").distinct().count() == 40000
    nulls = table.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns]).first()
    assert all(v == 0 for v in nulls)
    assert table.join(cities, ["City", "State", "City_Tier"], "left_anti").count() == 0
    assert table.join(catalog, ["Category", "Sub_Category"], "left_anti").count() == 0
    assert table.where(F.col("Sales_Amount") != expected_sales_amount()).count() == 0
    bad = table.where(
        (F.col("Quantity") < 1) | (F.col("Quantity") > 3) | (F.col("Delivery_Days") < 1)
        | (F.col("Rating") < 1) | (F.col("Rating") > 5) | ~F.col("Returned").isin(0, 1)
        | (F.col("Order_Date") < "2022-01-01") | (F.col("Order_Date") > "2023-12-31"))
    assert bad.count() == 0
    priced = table.join(catalog, ["Category", "Sub_Category"])
    assert priced.where((F.col("Unit_Price") < F.col("price_min") - 0.01)
                        | (F.col("Unit_Price") > F.col("price_max") + 0.01)).count() == 0


def test_independent_of_partitioning(spark, lookups):
    a = generate_orders(spark, 2000, *lookups, partitions=1).collect()
    b = generate_orders(spark, 2000, *lookups, partitions=7).collect()
    assert sorted(a) == sorted(b)
    c = generate_orders(spark, 2000, *lookups, seed=7).collect()
    assert sorted(a) != sorted(c)


def test_distributions(table):
    n = table.count()
    tiers = {r.City_Tier: r["count"] / n for r in table.groupBy("City_Tier").count().collect()}
    # Five, seven and eight cities weighted 3.0, 1.6 and 1.0.
    assert tiers["Tier 1"] == pytest.approx(15 / 34.2, abs=0.015)
    assert tiers["Tier 3"] == pytest.approx(8 / 34.2, abs=0.015)
    festive = F.month("Order_Date").isin(10, 11)
    row = table.agg(
        F.avg(festive.cast("int")).alias("festive"),
        F.avg(F.when(festive, F.col("Discount_Percent"))).alias("fd"),
        F.avg(F.when(~festive, F.col("Discount_Percent"))).alias("rd"),
        F.avg("Quantity").alias("q"),
        F.corr("Delivery_Days", F.col("Rating").cast("double")).alias("corr"),
    ).first()
    assert row.festive == pytest.approx(0.252, abs=0.01)
    assert float(row.fd) == pytest.approx(22.5, abs=0.3)
    assert float(row.rd) == pytest.approx(7.5, abs=0.2)
    assert row.q == pytest.approx(1.24, abs=0.02)
    assert row.corr < -0.1
