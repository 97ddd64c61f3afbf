"""Input that once broke a job: odd CSV files, busy days, constant columns, other time zones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mandi.operators import explore, generate, quality
from mandi.plans import reports, tables
from mandi.sources import csv_lines, files
from mandi.sources.tables import read_orders
from mandi.schema import ORDER_COLUMNS, ORDER_FIELDS, ORDER_SCHEMA

HEADER = ",".join(ORDER_COLUMNS)
GOOD = "ORD1,2023-01-05,CUST00001,Pune,Maharashtra,Tier 1,Toys,Blocks,1,10.00,0.0,10.00,2.00,Consumer,UPI,2,4.5,0"


def _lines(spark, files_):
    """Made-up CSV files as rows of text lines."""
    return spark.createDataFrame([(name, i + 1, line) for name, lines in files_.items() for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")


@pytest.fixture()
def aliases(spark):
    return spark.createDataFrame([("qty", "Quantity", "partner")], "alias string, column_name string, layout string")


def test_repeated_header_names_quarantine_only_their_file(spark, aliases):
    lines = _lines(spark, {"alias": ["Quantity,qty", "1,2"], "twice": ["what,what", "1,2"], "good": [HEADER, GOOD]})
    kept = csv_lines.load_orders_csv(lines, aliases).select("file_name").collect()
    refused = csv_lines.quarantine_csv_rows(lines, aliases).select("file_name", "reason").distinct().collect()
    assert [r.file_name for r in kept] == ["good"]
    assert {tuple(r) for r in refused} == {("alias", "unknown_header"), ("twice", "unknown_header")}


def test_many_quotes_and_carriage_returns(spark, aliases):
    quoted = '"' + '""' * 50_000 + '"'
    lines = _lines(spark, {"f": [HEADER, GOOD.replace("Pune", quoted), GOOD.replace(",1,10.00", ",1\r,10.00", 1), GOOD + "\r\r", GOOD + "\r"]})
    kept = {r.line_no: r.City for r in csv_lines.load_orders_csv(lines, aliases).collect()}
    assert kept == {2: '"' * 50_000, 5: "Pune"}


def _orders(spark, n, **changed):
    values = {"Order_Date": F.lit(dt.date(2023, 1, 5)), "Rating": F.lit(Decimal("3.7")), "Delivery_Days": F.col("id") % 9 + 1} | changed
    return spark.range(n).select(*(
        values.get(name, F.concat(F.lit("x"), "id") if kind.typeName() == "string" else F.lit(1)).cast(kind).alias(name)
        for name, kind in ORDER_FIELDS))


def test_a_busy_day_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files.write_table(_orders(spark, 20_000), str(tmp_path / "out"), sort_by="Order_Date")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    counts = spark.read.parquet(str(tmp_path / "out")).groupBy(F.input_file_name()).count().collect()
    assert len(counts) > 2 and max(r["count"] for r in counts) < 12_000


def test_a_table_is_sorted_by_its_column_alone(spark):
    day = F.when(F.col("id") % 10 > 0, F.date_add(F.lit(dt.date(2023, 1, 1)), (F.col("id") * 7 % 50).cast("int")))
    orders = _orders(spark, 2_000, Order_Date=day)
    orders = orders.union(orders)
    found = files.sorted_in_ranges(orders, "Order_Date")
    plan = found._jdf.queryExecution().executedPlan().toString()
    (sort,) = [line for line in plan.splitlines() if "Sort [" in line]
    assert "Order_Date" in sort and "xxhash64" not in sort
    rows = found.collect()
    days = [r.Order_Date or dt.date.max for r in rows]
    assert days == sorted(days) and sorted(map(str, rows)) == sorted(map(str, orders.collect()))


@pytest.mark.parametrize("rows, parts, rating", [(1000, 7, "3.7"), (999, 3, "4.1"), (10, 1, "1.1"), (1, 1, "2.0")])
def test_a_constant_column_has_no_correlation(spark, rows, parts, rating):
    orders = _orders(spark, rows, Rating=F.lit(Decimal(rating))).repartition(parts)
    assert explore.delivery_rating_corr(orders).first()[0] is None


def test_a_failed_report_keeps_its_whole_message(spark, tmp_path):
    message = "made-up failure " * 400

    def fails(orders):
        raise ValueError(message)

    status = reports.write_reports(_orders(spark, 1), {"bad": fails}, str(tmp_path)).first()
    assert (status["status"], status["error"]) == ("failed", message)


def test_landing_delays_are_utc_in_any_session(spark):
    records = spark.sql("SELECT DATE '2022-05-30' AS Order_Date, timestamp_seconds(1654023600) AS ingested_at")  # 31 May, 19:00 UTC
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        row = quality.landing_delay_profile(records).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.landing_month, row.delay_band) == ("2022-05", "0-2 days")


def test_cash_orders_keep_their_extra_delivery_day(spark):
    catalog = spark.createDataFrame([("Blocks", "Toys", 1.0, Decimal("10.00"), Decimal("20.00"), 0.1, 0.2, 0.1)], """
        Sub_Category string, Category string, category_weight double, price_min decimal(18,2), price_max decimal(18,2),
        margin_min double, margin_max double, return_rate double""")
    cities = spark.createDataFrame([("Pune", "Maharashtra", "Tier 1")], "City string, State string, City_Tier string")
    days = generate.generate_orders(spark, 20_000, catalog, cities).groupBy(
        (F.col("Payment_Mode") == "Cash on Delivery").alias("cash")).agg(F.avg("Delivery_Days").alias("days")).collect()
    mean = {r.cash: r.days for r in days}
    assert 0.42 < mean[True] - mean[False] < 0.58


def test_stored_orders_read_alike_from_files_and_catalog(spark, tmp_path):
    orders = _orders(spark, 5)
    orders.write.parquet(str(tmp_path / "typed"))
    orders.withColumn("Order_Date", F.col("Order_Date").cast("string")).write.parquet(str(tmp_path / "text"))
    orders.createOrReplaceTempView("stored_orders")
    want = sorted(orders.collect())
    for found in (read_orders(spark, str(tmp_path / "typed")), read_orders(spark, str(tmp_path / "text")),
                  read_orders(spark, "stored_orders", format="table")):
        assert found.schema["Order_Date"].dataType == ORDER_SCHEMA["Order_Date"].dataType
        assert sorted(found.collect()) == want


def test_csv_rows_are_checked_per_source(spark, aliases, tmp_path):
    cities = spark.createDataFrame([("Pune", "Maharashtra", "Tier 1")], "City string, State string, City_Tier string")
    one = _lines(spark, {"f": [HEADER, GOOD, GOOD.replace("Pune", "Poona")]})
    two = _lines(spark, {"f": [HEADER, GOOD.replace(",0.0,10.00", ",0.0,9.99"), GOOD.replace(",UPI,2,", ",,0,")]})
    paths = tables.validate_csv_rows({"market": one, "sellers": two}, aliases, cities, str(tmp_path))
    found = {tuple(r) for r in spark.read.parquet(paths["broken_rules"]).collect()}
    assert found == {("market", "f", 3, "city_unknown"), ("sellers", "f", 2, "amount_mismatch"),
                     ("sellers", "f", 3, "out_of_range"), ("sellers", "f", 3, "missing_value")}
    assert spark.read.parquet(paths["summary"]).count() == 4
