"""Streaming jobs: final tables equal the batch analyses, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from mandi.operators import quality, sales, views
from mandi.schema import CSV_LINES_SCHEMA, LANDED_SCHEMA, ORDER_COLUMNS
from mandi.sources import csv_lines
from mandi.streaming import orders as S


def record(oid, day, at, cat="Toys", amount="10.00", returned=0):
    return (oid, day, "C1", "Alpha", "North", "Tier 1", cat, "Blocks", 1, Decimal(amount),
            Decimal("0.0"), Decimal(amount), Decimal("1.00"), "SMB", "UPI", 2, Decimal("4.5"),
            returned, at, "landing/x.csv")


def land(spark, folder, rows, schema=LANDED_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def batches(spark):
    t = dt.datetime
    d = dt.date
    return [
        [record("A", d(2022, 1, 3), t(2022, 1, 3)), record("B", d(2022, 1, 9), t(2022, 1, 9))],
        [record("C", d(2022, 2, 1), t(2022, 2, 2), cat=None),
         record("A", d(2022, 1, 3), t(2022, 3, 1), returned=1)],
        # A late record (over a year after its order date) and an exact repeat.
        [record("D", d(2021, 1, 5), t(2022, 4, 1), amount="5.05"),
         record("B", d(2022, 1, 9), t(2022, 1, 9)), record("E", None, t(2022, 4, 2))],
    ]


def test_aggregates_survive_restart(spark, workdir):
    landing = os.path.join(workdir, "landing")
    parts = batches(spark)
    jobs = [(S.stream_monthly_revenue, sales.monthly_revenue),
            (S.stream_category_margin, sales.category_margin),
            (S.stream_kpi_summary, views.kpi_summary)]
    for rows in parts[:2]:
        land(spark, landing, rows)
    for job, _ in jobs:
        name = job.__name__
        job(S.landing_stream(spark, landing), os.path.join(workdir, name),
            os.path.join(workdir, name + "-ckpt"))
    land(spark, landing, parts[2])
    everything = spark.createDataFrame([r for rows in parts for r in rows], LANDED_SCHEMA)
    for job, batch in jobs:
        name = job.__name__
        job(S.landing_stream(spark, landing), os.path.join(workdir, name),
            os.path.join(workdir, name + "-ckpt"))
        got = S.read_current(spark, os.path.join(workdir, name)).collect()
        assert sorted(got, key=str) == sorted(batch(everything).collect(), key=str), name


def test_current_orders_upsert(spark, workdir):
    landing = os.path.join(workdir, "landing-current")
    parts = batches(spark)
    table = os.path.join(workdir, "current")
    for rows in parts:
        land(spark, landing, rows)
        S.stream_current_orders(S.landing_stream(spark, landing), table,
                                os.path.join(workdir, "current-ckpt"), compact_every=2)
    # Replaying every record again changes nothing.
    land(spark, landing, [r for rows in parts for r in rows])
    S.stream_current_orders(S.landing_stream(spark, landing), table,
                            os.path.join(workdir, "current-ckpt"), compact_every=2)
    everything = spark.createDataFrame([r for rows in parts for r in rows], LANDED_SCHEMA)
    assert os.path.isdir(os.path.join(table, S.BASE))
    got = S.read_current_orders(spark, table).collect()
    assert sorted(got, key=str) == sorted(
        quality.latest_order_versions(everything).collect(), key=str)


def test_csv_lines_wait_for_header(spark, workdir):
    # Made-up export lines for the test; the data lines land before their header.
    lines = [
        ("f.csv", 1, "Order_ID,Order_Date,Quantity"),
        ("f.csv", 2, "O1,2022-01-01,1"),
        ("f.csv", 3, "O2,2022-13-01,1"),
        ("f.csv", 4, "O3,2022-01-02"),
        ("g.csv", 1, "Order_ID,When"),
        ("g.csv", 2, "O4,2022-01-01"),
    ]
    landing = os.path.join(workdir, "landing-lines")
    out = os.path.join(workdir, "ingest")
    ckpt = os.path.join(workdir, "ingest-ckpt")
    cmap = spark.createDataFrame([], "alias string, column_name string, layout string")
    for part in ([lines[1], lines[3], lines[5]], [lines[2]], [lines[0], lines[4]]):
        land(spark, landing, part, CSV_LINES_SCHEMA)
        S.stream_csv_ingest(S.landing_stream(spark, landing, schema=CSV_LINES_SCHEMA), cmap,
                            out, ckpt)
    all_lines = spark.createDataFrame(lines, CSV_LINES_SCHEMA)
    good_schema = csv_lines.load_orders_csv(all_lines, cmap).schema
    got = S.read_batches(spark, os.path.join(out, S.GOOD_ROWS), good_schema).select(
        *ORDER_COLUMNS, "file_name", "line_no").collect()
    assert sorted(got, key=str) == sorted(csv_lines.load_orders_csv(all_lines, cmap).collect(),
                                          key=str)
    bad_schema = "file_name string, line_no bigint, line string, reason string"
    bad = S.read_batches(spark, os.path.join(out, S.QUARANTINE), bad_schema).collect()
    want = csv_lines.quarantine_csv_rows(all_lines, cmap).collect()
    assert sorted(bad, key=str) == sorted(want, key=str)


def test_late_batches_open_few_layout_folders(spark, workdir, monkeypatch):
    # Made-up export lines for the test; each batch brings a new file's header and a line of the first file.
    parts = [[(f"f{i}.csv", 1, "Order_ID,Quantity"), ("f0.csv", i + 2, f"O{i},1")] for i in range(6)]
    landing, out = os.path.join(workdir, "landing-layouts"), os.path.join(workdir, "layouts-ingest")
    for part in parts:
        land(spark, landing, part, CSV_LINES_SCHEMA)
    add_layouts, opened = S._add_layouts, []

    def counted(*args):
        layouts = add_layouts(*args)
        opened.append((len({os.path.dirname(f) for f in layouts.inputFiles()}), layouts.count()))
        return layouts

    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    monkeypatch.setattr(S, "_add_layouts", counted)
    cmap = spark.createDataFrame([], "alias string, column_name string, layout string")
    S.stream_csv_ingest(S.landing_stream(spark, landing, schema=CSV_LINES_SCHEMA), cmap, out, os.path.join(workdir, "layouts-ckpt"))
    assert [files for _, files in opened] == [1, 2, 3, 4, 5, 6]
    assert max(folders for folders, _ in opened) <= 3
    good = S.read_batches(spark, os.path.join(out, S.GOOD_ROWS), "Order_ID string").collect()
    assert sorted(r.Order_ID for r in good) == [f"O{i}" for i in range(6)]


def test_request_kpis_follow_the_stream(spark, workdir):
    from mandi.operators import requests as requests_ops
    from mandi.schema import FILTER_REQUEST_SCHEMA
    reqs = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1), None, None, None, None, None),
        (2, dt.datetime(2024, 1, 2), dt.date(2022, 1, 1), dt.date(2022, 1, 31), ["Toys"], None,
         None),
        (3, dt.datetime(2024, 1, 3), None, None, [], None, None),
    ], FILTER_REQUEST_SCHEMA)
    landing = os.path.join(workdir, "landing-requests")
    table = os.path.join(workdir, "request-kpis")
    parts = batches(spark)
    for rows in parts:
        land(spark, landing, rows)
        S.stream_request_kpis(S.landing_stream(spark, landing), reqs, table,
                              os.path.join(workdir, "request-kpis-ckpt"))
    everything = spark.createDataFrame([r for rows in parts for r in rows], LANDED_SCHEMA)
    got = S.read_current(spark, table).collect()
    want = requests_ops.filtered_kpis_per_request(everything, reqs).collect()
    assert sorted(got, key=str) == sorted(want, key=str)


def test_many_batches_leave_few_folders(spark, workdir):
    landing, rows = os.path.join(workdir, "landing-many"), [r for part in batches(spark) for r in part]
    for _ in range(8):
        land(spark, landing, rows)
    S.stream_monthly_revenue(S.landing_stream(spark, landing), os.path.join(workdir, "many"), os.path.join(workdir, "many-ckpt"))
    assert len([d for d in os.listdir(os.path.join(workdir, "many")) if d.startswith("version=")]) == 3
    table = os.path.join(workdir, "many-current")
    S.stream_current_orders(S.landing_stream(spark, landing), table, os.path.join(workdir, "many-current-ckpt"), compact_every=2)
    assert [len(os.listdir(os.path.join(table, kind))) for kind in (S.BASE, S.DELTA)] == [2, 2]
    want = quality.latest_order_versions(spark.createDataFrame(rows, LANDED_SCHEMA)).collect()
    assert sorted(S.read_current_orders(spark, table).collect(), key=str) == sorted(want, key=str)


def test_growing_table_is_merged_when_it_has_doubled(spark, workdir):
    landing, table = os.path.join(workdir, "landing-growing"), os.path.join(workdir, "growing")
    at = dt.datetime(2022, 1, 1)
    rows = [record(f"O{i * 7919 % 100003}", at.date(), at + dt.timedelta(seconds=i)) for i in range(24000)]
    merges = []
    for i in range(12):
        land(spark, landing, rows[i * 2000:(i + 1) * 2000])
    write = S.write_table
    S.write_table = lambda df, path: (merges.append(path) if f"/{S.BASE}/" in path else None, write(df, path))
    try:
        S.stream_current_orders(S.landing_stream(spark, landing), table, os.path.join(workdir, "growing-ckpt"), compact_every=1)
    finally:
        S.write_table = write
    assert 2 <= len(merges) <= 6
    assert S.read_current_orders(spark, table).count() == len(rows)


def test_small_state_has_few_partitions(spark, workdir):
    landing, ckpt = os.path.join(workdir, "landing-state"), os.path.join(workdir, "state-ckpt")
    land(spark, landing, batches(spark)[0])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "20")
    try:
        S.stream_monthly_revenue(S.landing_stream(spark, landing), os.path.join(workdir, "state"), ckpt)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "20"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([d for d in os.listdir(os.path.join(ckpt, "state", "0")) if d.isdigit()]) == S.STATE_PARTITIONS


def test_requests_are_answered_adaptively(spark, workdir, monkeypatch):
    from mandi.schema import FILTER_REQUEST_SCHEMA
    landing, answer, seen = os.path.join(workdir, "landing-adaptive"), S.requests_ops.kpis_from_cells, []

    def noted(cells, requests):
        seen.append(cells.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return answer(cells, requests)

    monkeypatch.setattr(S.requests_ops, "kpis_from_cells", noted)
    land(spark, landing, batches(spark)[0])
    reqs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), None, None, None, None, None)], FILTER_REQUEST_SCHEMA)
    S.stream_request_kpis(S.landing_stream(spark, landing), reqs, os.path.join(workdir, "adaptive"), os.path.join(workdir, "adaptive-ckpt"))
    assert seen == ["true"]
