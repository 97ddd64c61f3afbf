"""CSV line ingest against a plain-Python parse of the same lines, plus odd hand-built files."""

from __future__ import annotations

import datetime as dt
import os
import re
import time
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mandi.schema import CSV_LINES_SCHEMA, ORDER_FIELDS
from mandi.sources import csv_lines

ORDER_NAMES = [n for n, _ in ORDER_FIELDS]
TYPES = {n: t.simpleString() for n, t in ORDER_FIELDS}


def split_line(text):
    """Fields of one line, or None when a quote never closes."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    if quoted:
        return None
    fields.append("".join(cur))
    return fields


def parse_value(text, kind):
    """(ok, value) for one field."""
    if text == "":
        return True, None
    if kind == "string":
        return True, text
    if kind == "date":
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
            return False, None
        try:
            return True, dt.date.fromisoformat(text)
        except ValueError:
            return False, None
    if kind == "int":
        if not re.fullmatch(r"[+-]?\d+", text):
            return False, None
        v = int(text)
        return (-2**31 <= v < 2**31), v
    p, s = map(int, re.fullmatch(r"decimal\((\d+),(\d+)\)", kind).groups())
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text):
        return False, None
    frac = text.split(".")[1] if "." in text else ""
    if len(frac) > s:
        return False, None
    try:
        v = Decimal(text).quantize(Decimal(1).scaleb(-s))
    except InvalidOperation:
        return False, None
    if len(v.as_tuple().digits) - (-v.as_tuple().exponent) > p - s and v != 0:
        return False, None
    return True, v


def brute_force(lines, aliases):
    files = {}
    for f, n, line in lines:
        files.setdefault(f, {})[n] = line
    good, bad = [], []
    for f, by_no in files.items():
        header = by_no.get(1)
        names = None
        if header is not None:
            text = header.removesuffix("\r").removeprefix("\ufeff")
            raw = split_line(text) or []
            names = []
            for h in (x.strip() for x in raw):
                own = [c for c in ORDER_NAMES if c.lower() == h.lower()]
                names.append(own[0] if own else aliases.get(h.lower()))
            if None in names or len(set(names)) != len(names):
                names = None
        for n, line in sorted(by_no.items()):
            if names is None:
                bad.append((f, n, line, "unknown_header"))
                continue
            text = line.removesuffix("\r")
            if n == 1 or text == "":
                continue
            fields = split_line(text)
            if fields is None or len(fields) != len(names):
                bad.append((f, n, line, "field_count"))
                continue
            row, ok = dict.fromkeys(ORDER_NAMES), True
            for name, value in zip(names, fields):
                good_value, parsed = parse_value(value, TYPES[name])
                ok = ok and good_value
                row[name] = parsed
            if ok:
                good.append(tuple(row[c] for c in ORDER_NAMES) + (f, n))
            else:
                bad.append((f, n, line, "bad_value"))
    return good, bad


def _table_rows(path, cols):
    t = pq.read_table(path, columns=cols).to_pylist()
    return [tuple(r[c] for c in cols) for r in t]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_parse(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = spark.read.parquet(f"{base}/order_csv_lines.parquet")
    cmap = spark.read.parquet(f"{base}/column_map.parquet")
    raw = _table_rows(f"{base}/order_csv_lines.parquet", ["file_name", "line_no", "line"])
    aliases = {a.lower(): c for a, c in _table_rows(f"{base}/column_map.parquet",
                                                     ["alias", "column_name"])}
    want_good, want_bad = brute_force(raw, aliases)
    got_good = [tuple(r) for r in csv_lines.load_orders_csv(lines, cmap).collect()]
    got_bad = [tuple(r) for r in csv_lines.quarantine_csv_rows(lines, cmap).collect()]
    assert sorted(got_good, key=str) == sorted(want_good, key=str)
    assert sorted(got_bad, key=str) == sorted(want_bad, key=str)


def test_odd_files(spark):
    # Made-up export files for the test: BOM, carriage returns, quoting, a bad header.
    header = "\ufeffOrder_ID, order_date ,Qty,City\r"
    rows = [
        ("a.csv", 1, header),
        ("a.csv", 2, 'O1,2022-01-05,2,"Alpha, North"\r'),
        ("a.csv", 3, 'O2,2022-02-30,1,Beta\r'),
        ("a.csv", 4, '\r'),
        ("a.csv", 5, 'O3,2022-03-01,1,"say ""hi"""\r'),
        ("a.csv", 6, 'O4,2022-03-01,1,"open\r'),
        ("a.csv", 7, 'O5,2022-03-01,two,Beta\r'),
        ("a.csv", 8, 'O6,2022-03-01,1\r'),
        ("a.csv", 9, "Order_ID,order_date,Qty,City\r"),
        ("b.csv", 1, "Order_ID,Ordr_Date"),
        ("b.csv", 2, "O9,2022-01-01"),
        ("c.csv", 2, "O10,2022-01-01"),
    ]
    lines = spark.createDataFrame(rows, CSV_LINES_SCHEMA)
    cmap = spark.createDataFrame([("qty", "Quantity", "partner")],
                                 "alias string, column_name string, layout string")
    good = {r.line_no: r for r in csv_lines.load_orders_csv(lines, cmap).collect()}
    assert sorted(good) == [2, 5]
    assert good[2].City == "Alpha, North" and good[2].Quantity == 2
    assert good[5].City == 'say "hi"' and good[5].Profit is None
    bad = {(r.file_name, r.line_no): r.reason
           for r in csv_lines.quarantine_csv_rows(lines, cmap).collect()}
    assert bad == {
        ("a.csv", 3): "bad_value", ("a.csv", 6): "field_count", ("a.csv", 7): "bad_value",
        ("a.csv", 8): "field_count", ("a.csv", 9): "bad_value",
        ("b.csv", 1): "unknown_header", ("b.csv", 2): "unknown_header",
        ("c.csv", 2): "unknown_header",
    }
    heads = {(r.file_name, r.header_position): (r.header, r.column_name, r.usable)
             for r in csv_lines.conform_headers(lines, cmap).collect()}
    assert heads[("a.csv", 2)] == ("order_date", "Order_Date", True)
    assert heads[("a.csv", 3)] == ("Qty", "Quantity", True)
    assert heads[("b.csv", 2)] == ("Ordr_Date", None, False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_headers_match_plain_resolution(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lines = spark.read.parquet(f"{base}/order_csv_lines.parquet")
    cmap = spark.read.parquet(f"{base}/column_map.parquet")
    raw = _table_rows(f"{base}/order_csv_lines.parquet", ["file_name", "line_no", "line"])
    aliases = {a.lower(): c for a, c in _table_rows(f"{base}/column_map.parquet",
                                                     ["alias", "column_name"])}
    want = []
    for f, n, line in raw:
        if n != 1:
            continue
        names = [x.strip() for x in split_line(line.removesuffix("\r").removeprefix("\ufeff"))]
        cols = []
        for h in names:
            own = [c for c in ORDER_NAMES if c.lower() == h.lower()]
            cols.append(own[0] if own else aliases.get(h.lower()))
        usable = None not in cols and len(set(cols)) == len(cols)
        want += [(f, i + 1, h, c, usable) for i, (h, c) in enumerate(zip(names, cols))]
    got = [tuple(r) for r in csv_lines.conform_headers(lines, cmap).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("line, fields", [
    ('a,"' + "," * 100_000 + '",b', 3), ('"' * 200_000 + ",x", 2), (",".join(['"a""b"'] * 50_000), 50_000)], ids=["commas", "quotes", "fields"])
def test_long_quoted_lines_take_linear_time(spark, line, fields):
    """A split that looks ahead from every comma would take minutes here."""
    lines = spark.createDataFrame([(line,)], "line string")
    start = time.monotonic()
    (found,) = lines.select(csv_lines.split_fields(F.col("line"))).first()
    assert found == split_line(line) and len(found) == fields
    assert time.monotonic() - start < 10
