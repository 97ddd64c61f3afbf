"""The cleaned order table: made-up spellings of customers and cities with known outcomes."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mandi.operators.cleaning import CLEAN_ORDERS_SQL, clean_orders
from mandi.plans.tables import write_clean_orders
from mandi.schema import LANDED_SCHEMA
from mandi.sources import files
from tests.helpers import assert_same, duck

TIERS = [("Śivāli", "North", "Tier 2"), ("Sivali", "South", "Tier 3"), ("Pune", "West", "Tier 1"), ("PUNE", "Elsewhere", "Tier 3")]
DECOMPOSED = "Śivāli"


def order(order_id, customer="CUST1", city="Pune", rating="4.0", day=1):
    return (order_id, dt.date(2023, 1, 1), customer, city, "stored state", "stored tier", "Apparel", "Shirts", 1, Decimal("10.00"),
            Decimal("0.0"), Decimal("10.00"), Decimal("1.00"), "Consumer", "UPI", 2, rating and Decimal(rating), 0,
            dt.datetime(2023, 1, day), "f")


@pytest.fixture(scope="module")
def tiers(spark):
    return spark.createDataFrame(TIERS, "City string, State string, City_Tier string")


@pytest.mark.parametrize("stored, city", [
    ("Śivāli", "Śivāli"), (DECOMPOSED, "Śivāli"), (DECOMPOSED.upper() + " \t", "Śivāli"), (" śIVĀLI", "Śivāli"),
    ("Sivali", "Sivali"), ("SIVALI ", "Sivali"), ("Sivāli", None), ("pune", "PUNE"), ("Pune", "PUNE"),
    ("Pu ne", None), ("Pu­ne", None), ("", None), (None, None)])
def test_city(spark, tiers, stored, city):
    """Accents tell cities apart; case, outer space and composition don't; of two fitting rows the first by code point wins."""
    (got,) = clean_orders(spark.createDataFrame([order("1", city=stored)], LANDED_SCHEMA), tiers).collect()
    want = next(((c, s, t) for c, s, t in TIERS if c == city), (stored, "stored state", "stored tier"))
    assert (got.City, got.State, got.City_Tier) == want


def test_customers_ratings_and_versions(spark, tiers):
    rows = [order("a", " cust7\n", rating="0.0"), order("b", "Cust7", rating="1.0"), order("c", None, rating="5.5"),
            order("d", "x", rating=None), order("e", "x", rating="5.0"), order("e", "y ", rating="3.0", day=2), order("b", "Cust7", rating="1.0")]
    records = spark.createDataFrame(rows, LANDED_SCHEMA)
    once = clean_orders(records, tiers)
    assert once.columns == records.columns and once.dtypes == records.dtypes
    got = {r.Order_ID: (r.Customer_ID, r.Rating) for r in once.collect()}
    assert got == {"a": ("CUST7", None), "b": ("CUST7", Decimal(1)), "c": (None, None), "d": ("X", None), "e": ("Y", Decimal(3))}
    assert once.count() == 5
    assert sorted(map(str, clean_orders(once, tiers).collect())) == sorted(map(str, once.collect()))
    assert clean_orders(records.limit(0), tiers).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    cleaned = clean_orders(spark.read.parquet(f"{path}/shop_orders.parquet"), spark.read.parquet(f"{path}/city_tiers.parquet"))
    assert_same(cleaned, duck(path), CLEAN_ORDERS_SQL)


def test_orders_are_not_shuffled_by_city(spark, tiers, tmp_path):
    spark.createDataFrame([order("1")], LANDED_SCHEMA).write.parquet(f"{tmp_path}/records")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as if the tables were large
    try:
        plan = clean_orders(spark.read.parquet(f"{tmp_path}/records"), tiers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [City" in plan


def test_written_by_date_in_one_pass(spark, tiers, tmp_path, monkeypatch):
    """Half the orders are of one day, some have no date or city, and each record comes twice."""
    monkeypatch.setattr(files, "ROWS_PER_RANGE", 100)
    row = spark.createDataFrame([order("1", " cust1", "pune ")], LANDED_SCHEMA)
    day = F.when(F.col("id") % 2 == 0, F.col("Order_Date")).when(F.col("id") % 5 > 0, F.date_add("Order_Date", (F.col("id") % 31 - 15).cast("int")))
    orders = spark.range(600).join(row).withColumns({
        "Order_ID": F.col("id").cast("string"), "Order_Date": day, "City": F.when(F.col("id") % 3 > 0, F.col("City"))}).drop("id")
    records = orders.union(orders)
    written = write_clean_orders(records, tiers, f"{tmp_path}/clean")
    assert sorted(map(str, written.collect())) == sorted(map(str, clean_orders(records, tiers).collect()))
    assert write_clean_orders(records.limit(0), tiers, f"{tmp_path}/none").count() == 0

    counts = records.groupBy("Order_Date").agg(F.count("*").alias("rows"))
    found = files.sorted_by_date(orders, "Order_Date", "Order_ID", counts)
    assert "rangepartitioning" not in found._jdf.queryExecution().executedPlan().toString()
    parts = [[r.Order_Date or dt.date.max for r in part] for part in found.rdd.glom().collect()]
    days = sum(parts, [])
    assert days == sorted(days) and len(days) == 600 and max(map(len, parts)) < 150
