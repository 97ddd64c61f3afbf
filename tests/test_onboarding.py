"""Onboarding of CSV exports: made-up files with known accounts, and runs that stop half-way."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mandi.operators.quality import validate_orders
from mandi.plans import onboarding, reports
from mandi.session import materialize
from mandi.sources import csv_lines, files
from mandi.sources.tables import read_table

HEADER = "Order_ID,Order_Date,Customer_ID,City,Category,Quantity,Sales_Amount,Returned"
LINES = "file_name string, line_no bigint, line string"


def numbered(name, *lines):
    return [(name, i, line) for i, line in enumerate(lines, 1)]


@pytest.fixture(scope="module")
def inputs(spark):
    own = numbered("a.csv", HEADER, "O1,2023-01-01,C1,Pune,Apparel,1,10.50,0", "O1,2023-01-01,C1,Pune,Apparel,1,10.50,0\r", "", "\r",
                   "O2,2023-02-01,C2,Nowhere,Apparel,0,,1", "O3,2023-13-01,C2,Pune,Apparel,1,1.00,0", "too,short")
    own += numbered("bad.csv", "Order_ID,Colour", "O9,red", "") + [("late.csv", 2, "O9,2023-01-01")] + numbered("empty.csv", HEADER)
    seller = numbered("a.csv", HEADER, ",2023-03-01,C1,Pune,Apparel,2,4.00,0")
    tiers = spark.createDataFrame([("Pune", "West", "Tier 1")], "City string, State string, City_Tier string")
    aliases = spark.createDataFrame([("order_no", "Order_ID", "partner")], "alias string, column_name string, layout string")
    return {"own": spark.createDataFrame(own, LINES), "seller": spark.createDataFrame(seller, LINES)}, aliases, tiers


@pytest.fixture(scope="module")
def whole(inputs):
    """The output folder of a run that nothing stopped."""
    folder = tempfile.mkdtemp(prefix="mandi-test-")
    onboarding.onboard_csv_exports(*inputs, folder)
    return folder


def test_accounts(spark, whole):
    got = spark.read.parquet(f"{whole}/files").collect()
    assert sorted(map(tuple, got)) == [
        ("own", "a.csv", True, 3, 2, 3, 2, Decimal("21.00")),  # all good lines lack a segment and payment mode
        ("own", "bad.csv", False, 0, 2, 0, 0, Decimal("0.00")),
        ("own", "empty.csv", True, 0, 0, 0, 0, Decimal("0.00")),
        ("own", "late.csv", False, 0, 1, 0, 0, Decimal("0.00")),
        ("seller", "a.csv", True, 1, 0, 1, 0, Decimal("4.00"))]
    assert spark.read.parquet(f"{whole}/orders").count() == 4
    assert spark.read.parquet(f"{whole}/reports/business_snapshot").first()["total_revenue"] == Decimal("25.00")
    assert len(onboarding.finished_steps(spark, whole)) == 6 + 18


class Stopped(BaseException):
    """Stands for a lost driver; not an Exception, so that no report counts as failed."""


def outputs(spark, folder):
    return {name: sorted(map(str, spark.read.parquet(f"{folder}/{name}").collect())) for name in onboarding.finished_steps(spark, folder)}


def test_a_stopped_run_continues(spark, inputs, whole, workdir, monkeypatch):
    want, write = outputs(spark, whole), files.write_table
    for step in ("orders", "reports/category_margin"):
        def stop(df, path, sort_by=None, step=step):
            if path.endswith(step):
                df.write.mode("overwrite").parquet(path)  # written, but not yet marked as finished
                raise Stopped
            write(df, path, sort_by)

        for module in (onboarding, reports):
            monkeypatch.setattr(module, "write_table", stop)
        with pytest.raises(Stopped):
            onboarding.onboard_csv_exports(*inputs, f"{workdir}/stopped")
    done = onboarding.finished_steps(spark, f"{workdir}/stopped")
    marks = {name: open(f"{workdir}/stopped/{name}/{files.COMMIT_MARKER}").read() for name in done}
    assert "orders" in done and "reports/business_snapshot" in done and "files" not in done
    for module in (onboarding, reports):
        monkeypatch.setattr(module, "write_table", write)
    onboarding.onboard_csv_exports(*inputs, f"{workdir}/stopped")
    assert outputs(spark, f"{workdir}/stopped") == want
    # Finished steps were not done again.
    assert marks == {name: open(f"{workdir}/stopped/{name}/{files.COMMIT_MARKER}").read() for name in done}


def test_a_failing_report_stops_nothing(spark, inputs, workdir, monkeypatch):
    def fail(_):
        raise ValueError("made to fail")

    monkeypatch.setattr(reports, "sales_reports", lambda _: {"monthly_revenue": fail})
    monkeypatch.setattr(reports, "customer_reports", lambda _: {"mom_growth": reports.customers.mom_growth})
    assert onboarding.onboard_csv_exports(*inputs, workdir).count() == 5
    status = spark.read.parquet(f"{workdir}/report_status").collect()
    assert {(r.report, r.status) for r in status} == {("monthly_revenue", "failed"), ("mom_growth", "ok")}


def test_accounts_agree_with_the_single_steps(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    sources = {n: read_table(spark, folder, n) for n in ("order_csv_lines", "seller_csv_lines")}
    column_map = read_table(spark, folder, "column_map")
    lines = materialize(onboarding.parsed_lines(sources, column_map))
    broken = materialize(validate_orders(lines.where("_keep"), read_table(spark, folder, "city_tiers"), keys=onboarding.LINE_KEY))
    got = onboarding.file_accounts(lines, broken)
    totals = got.agg(F.sum("good_lines"), F.sum("rejected_lines"), F.sum("flagged_lines"), F.count("*")).first()
    good = sum(csv_lines.load_orders_csv(s, column_map).count() for s in sources.values())
    bad = sum(csv_lines.quarantine_csv_rows(s, column_map).where("regexp_replace(line, '\r', '') <> ''").count() for s in sources.values())
    n_files = sum(s.select("file_name").distinct().count() for s in sources.values())
    assert tuple(totals) == (good, bad, broken.select(*onboarding.LINE_KEY).distinct().count(), n_files)
    assert got.where("not usable and good_lines > 0").count() == 0
