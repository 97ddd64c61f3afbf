"""Customers' order histories: worked values and how they are stored."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from mandi.operators.history import customer_order_history
from mandi.plans.tables import write_customer_history
from mandi.schema import LANDED_SCHEMA
from tests.test_edge import D, order


def test_places_in_the_history(spark, workdir):
    day = dt.date(2022, 3, 1)
    rows = [order("O2", day, "C1", sales_amount="2.00"), order("O10", day, "C1", sales_amount="1.00"),
            order("O1", day + dt.timedelta(9), "C1", sales_amount="4.00"), order("O3", day, "C2", sales_amount="8.00"),
            order("O4", day, "C1", returned=1), order("O5", None, "C1"), order("O6", day, None)]
    got = write_customer_history(spark.createDataFrame(rows + rows[:2], LANDED_SCHEMA), workdir)
    assert {tuple(r)[:2] + tuple(r)[4:] for r in got.collect()} == {
        ("C1", "O10", 1, None, D("1.00")), ("C1", "O2", 2, 0, D("3.00")), ("C1", "O1", 3, 9, D("7.00")), ("C2", "O3", 1, None, D("8.00"))}


def test_files_hold_consecutive_customers(spark, workdir):
    rows = [order(f"O{i}", dt.date(2022, 3, 1 + i % 9), f"C{i % 300:03d}") for i in range(3000)]
    got = write_customer_history(spark.createDataFrame(rows, LANDED_SCHEMA), workdir)
    spans = got.groupBy(F.input_file_name()).agg(F.min("Customer_ID"), F.max("Customer_ID")).collect()
    ordered = sorted(tuple(s)[1:] for s in spans)
    assert all(last <= first for (_, last), (first, _) in zip(ordered, ordered[1:], strict=False))
    assert got.where("Customer_ID = 'C007'").count() == 10


def test_history_reads_only_its_columns(spark, workdir):
    path = f"{workdir}/records"
    spark.createDataFrame([order("O1", dt.date(2022, 3, 1), "C1")], LANDED_SCHEMA).write.parquet(path)
    plan = customer_order_history(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert "Sales_Amount" in plan and "source_file" not in plan and "Category" not in plan
