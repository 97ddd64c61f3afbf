"""Current-order upserts, report sets and CSV export: laws of the written tables."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mandi.operators import quality
from mandi.operators.quality import latest_order_versions
from mandi.plans import reports, tables
from mandi.schema import LANDED_SCHEMA, ORDER_COLUMNS
from mandi.sources.files import is_committed, read_orders_csv, write_orders_csv
from mandi.sources.tables import conform


def record(oid, at, returned=0, city="Alpha"):
    return (oid, dt.date(2022, 5, 1), "C1", city, "North", "Tier 1", "Toys", "Blocks", 1,
            Decimal("10.00"), Decimal("0.0"), Decimal("10.00"), Decimal("1.00"), "SMB", "UPI",
            2, Decimal("4.5"), returned, at, "landing/x.csv")


def test_latest_versions_laws(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [record("A", t1), record("A", t2, returned=1), record("A", t2, returned=1),
            record("B", t1), record("B", t1)]
    df = spark.createDataFrame(rows, LANDED_SCHEMA)
    out = latest_order_versions(df)
    got = sorted((r.Order_ID, r.Returned) for r in out.collect())
    assert got == [("A", 1), ("B", 0)]
    again = latest_order_versions(out.unionByName(df)).collect()
    assert sorted(again) == sorted(out.collect())


def test_orders_with_one_record_are_not_shuffled(spark):
    rows = [(*record(f"O{i}", dt.datetime(2024, 1, 1))[:-1], f"landing/{i // 100}.csv") for i in range(400)]
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), LANDED_SCHEMA)
    places = latest_order_versions(df).select("source_file", F.spark_partition_id().alias("p")).distinct().collect()
    assert len(places) == len({r.p for r in places}) == 4


def test_latest_versions_when_orders_share_filter_bits(spark, monkeypatch):
    monkeypatch.setattr(quality, "FILTER_WORDS", 1)
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [record(f"O{i}", t1) for i in range(300)] + [record(f"O{i}", t2, returned=1) for i in range(0, 300, 7)]
    got = latest_order_versions(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()
    assert sorted((r.Order_ID, r.Returned) for r in got) == sorted((f"O{i}", int(i % 7 == 0)) for i in range(300))


def test_upsert_versions(spark, workdir):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    folder = os.path.join(workdir, "current")
    first = spark.createDataFrame([record("A", t2, returned=1), record("B", t1)], LANDED_SCHEMA)
    tables.upsert_current_orders(spark, folder, first)
    late = spark.createDataFrame([record("A", t1), record("C", t1)], LANDED_SCHEMA)
    path = tables.upsert_current_orders(spark, folder, late)
    got = sorted((r.Order_ID, r.Returned) for r in spark.read.parquet(path).collect())
    assert got == [("A", 1), ("B", 0), ("C", 0)]
    assert tables.current_version(spark, folder) == path


def test_report_failure_is_contained(spark, workdir, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))

    def broken(df):
        return df.select(F.col("no_such_column"))

    todo = {"category_margin": reports.SALES_REPORTS["category_margin"], "broken": broken,
            "festive_lift": reports.SALES_REPORTS["festive_lift"]}
    out = os.path.join(workdir, "reports")
    status = {r.report: r for r in reports.write_reports(orders, todo, out).collect()}
    assert status["broken"].status == "failed" and status["broken"].row_count is None
    assert "no_such_column" in status["broken"].error
    assert not os.path.exists(os.path.join(out, "broken"))
    assert status["festive_lift"].status == "ok" and status["festive_lift"].row_count == 2
    assert is_committed(spark, os.path.join(out, "category_margin"))
    rerun = {r.report: r for r in reports.write_reports(orders, todo, out).collect()}
    assert rerun["category_margin"].row_count == status["category_margin"].row_count


def test_csv_export_round_trip(spark, workdir):
    odd = record("Q,1", dt.datetime(2024, 1, 1), city='Say "hi" ')
    plain = record("Q2", dt.datetime(2024, 1, 1), city="")
    broken = record("Q4", dt.datetime(2024, 1, 1), city="two\nlines")
    undated = ("Q3", None) + record("Q3", dt.datetime(2024, 1, 1))[2:]
    df = spark.createDataFrame([odd, plain, undated, broken], LANDED_SCHEMA)
    folder = os.path.join(workdir, "export")
    write_orders_csv(df, folder)
    back = read_orders_csv(spark, folder)
    assert back.columns == ORDER_COLUMNS
    assert sorted(back.collect(), key=str) == sorted(df.select(*ORDER_COLUMNS).collect(), key=str)
    text = "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder))
                   if f.endswith(".csv"))
    assert '"Q,1"' in text and '"Say ""hi"" "' in text and '"two\nlines"' in text
    dates = []
    for name in sorted(os.listdir(folder)):
        if name.endswith(".csv"):
            rows = list(csv.reader(io.StringIO(open(os.path.join(folder, name)).read())))
            assert rows[0] == ORDER_COLUMNS
            dates += [r[1] for r in rows[1:]]
    dated = [d for d in dates if d]
    assert dated == sorted(dated) and dates[len(dated):] == [""] * (len(dates) - len(dated))





def test_conform_foreign_table(spark):
    from mandi.schema import ORDER_SCHEMA
    # A made-up partner extract with other names, text numbers and a column too many.
    df = spark.createDataFrame(
        [("O1", "2022-01-05", "3", "12.50", "x")],
        "order_no string, ORDER_DATE string, qty string, net_sales string, extra string")
    out = conform(df, {"order_no": "Order_ID", "qty": "Quantity", "net_sales": "Sales_Amount"})
    assert out.schema == ORDER_SCHEMA
    row = out.first()
    assert (row.Order_ID, row.Order_Date, row.Quantity, row.Sales_Amount) == (
        "O1", dt.date(2022, 1, 5), 3, Decimal("12.50"))
    assert row.City is None


def test_dashboard_snapshot_stops_on_empty_table(spark, workdir, data_root):
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    got = {r.view_name: r.row_count
           for r in reports.write_dashboard_snapshot(empty, os.path.join(workdir, "e")).collect()}
    assert got == {"filter_options": 0, "filter_coverage": 1}
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    full = {r.view_name: r.row_count
            for r in reports.write_dashboard_snapshot(orders, os.path.join(workdir, "f")).collect()}
    assert len(full) == 12 and full["kpi_summary"] == 1 and full["margin_extremes"] == 1


def test_exploratory_report_writes_its_tables(spark, workdir, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    out = os.path.join(workdir, "explore")
    path = reports.write_exploratory_report(orders, out)
    assert spark.read.parquet(path).count() == 1
    for name in reports.EXPLORATORY_TABLES:
        assert is_committed(spark, os.path.join(out, name))


@pytest.mark.parametrize("which", ["sales", "customers"])
def test_report_sets_write_every_row(spark, workdir, data_root, which):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_orders.parquet"))
    todo = reports.SALES_REPORTS if which == "sales" else reports.CUSTOMER_REPORTS
    write = reports.write_sales_reports if which == "sales" else reports.write_customer_reports
    status = {r.report: r for r in write(orders, os.path.join(workdir, which)).collect()}
    assert set(status) == set(todo)
    for name, report in todo.items():
        assert status[name].status == "ok" and status[name].error is None
        assert status[name].row_count == report(orders).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_dashboard_equals_each_view(spark, data_root, folder):
    from mandi.operators import views
    orders = spark.read.parquet(os.path.join(data_root, folder, "shop_orders.parquet"))
    outputs = reports.dashboard_views(orders)
    single = {
        "filter_options": views.filter_options(orders),
        "filter_coverage": views.filter_coverage(orders),
        "kpi_summary": views.kpi_summary(orders),
        "kpi_labels": views.kpi_labels(orders),
        "slice_monthly_revenue": views.slice_monthly_revenue(orders),
        "slice_tier_revenue": views.slice_tier_revenue(orders),
        "slice_category_margin": views.slice_category_margin(orders),
        "margin_extremes": views.margin_extremes(orders),
        "slice_delivery_rating": views.slice_delivery_rating(orders),
        "slice_top_cities": views.slice_top_cities(orders),
        "slice_segment_mix": views.slice_segment_mix(orders),
        "slice_returns": views.slice_returns(orders),
    }
    assert set(outputs) == set(single)
    for name, df in single.items():
        assert outputs[name].columns == df.columns, name
        got, want = outputs[name].collect(), df.collect()
        if name in ("slice_tier_revenue", "slice_segment_mix"):
            got, want = sorted(got, key=str), sorted(want, key=str)
        assert got == want, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_pass_sales_reports_equal_each_report(spark, data_root, folder):
    orders = spark.read.parquet(os.path.join(data_root, folder, "shop_orders.parquet"))
    shared = reports.sales_reports(orders)
    assert set(shared) == set(reports.SALES_REPORTS)
    for name, report in reports.SALES_REPORTS.items():
        got, want = shared[name](orders), report(orders)
        assert got.columns == want.columns, name
        rows_got, rows_want = got.collect(), want.collect()
        if name in ("repeat_customer_value", "festive_lift"):
            rows_got, rows_want = sorted(rows_got, key=str), sorted(rows_want, key=str)
        assert rows_got == rows_want, name


def test_one_pass_sales_reports_on_empty_table(spark):
    empty = spark.createDataFrame([], LANDED_SCHEMA)
    shared = reports.sales_reports(empty)
    snap = shared["business_snapshot"](empty).collect()
    assert len(snap) == 1 and snap[0].total_orders == 0
    assert shared["monthly_revenue"](empty).count() == 0


def test_customer_set_churn_equals_stand_alone(spark, data_root):
    from mandi.operators import customers
    orders = spark.read.parquet(os.path.join(data_root, "sf0.01", "shop_orders.parquet"))
    shared = reports.customer_reports(orders)
    got = shared["churn_by_rfm_segment"](orders).collect()
    assert got == customers.churn_by_rfm_segment(orders).collect()
    assert shared["rfm_segments"](orders).count() == customers.rfm_segments(orders).count()


def test_exploratory_tables_equal_stand_alone(spark, data_root):
    orders = spark.read.parquet(os.path.join(data_root, "odd", "shop_orders.parquet"))
    shared = reports.exploratory_tables(orders)
    assert set(shared) == set(reports.EXPLORATORY_TABLES)
    for name, report in reports.EXPLORATORY_TABLES.items():
        got, want = shared[name].collect(), report(orders).collect()
        if name == "customer_type_ltv":
            got, want = sorted(got, key=str), sorted(want, key=str)
        assert got == want, name


def test_values_that_do_not_convert(spark):
    """Made-up foreign rows with text in a date and a number too large for its column."""
    rows = [("O1", "2023-01-05", "3", "x"), ("O2", "soon", "99999999999", "y"), (None, None, None, None)]
    foreign = spark.createDataFrame(rows, "id string, Order_Date string, QUANTITY string, failed_columns string")
    got = conform(foreign, {"id": "Order_ID"}, failed="report").select("Order_ID", "Quantity", "failed_columns").collect()
    assert [tuple(r) for r in got] == [("O1", 3, []), ("O2", None, ["Order_Date", "Quantity"]), (None, None, [])]
    assert conform(foreign, {"id": "Order_ID"}, failed="refuse").where("Order_ID = 'O1'").count() == 1
    with pytest.raises(Exception, match="Order_Date does not convert: soon"):
        conform(foreign, {"id": "Order_ID"}, failed="refuse").collect()
    with pytest.raises(ValueError, match="null, report or refuse"):
        conform(foreign, failed="ignore")


def test_odd_texts_survive_the_csv_round_trip(spark, workdir):
    """NULL, empty text, one NUL character, quotes and line ends, each in its own order."""
    texts = [None, "", "\x00", '""', '"', ",", "\n", " x ", "\\"]
    rows = spark.createDataFrame([(f"O{i}", t) for i, t in enumerate(texts)], "Order_ID string, City string")
    write_orders_csv(conform(rows), workdir)
    assert {r.Order_ID: r.City for r in read_orders_csv(spark, workdir).collect()} == {f"O{i}": t for i, t in enumerate(texts)}
