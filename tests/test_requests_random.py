"""Every-request answers against a plain-Python evaluation of random requests on random orders."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from mandi.operators import requests
from mandi.schema import FILTER_REQUEST_SCHEMA, LANDED_SCHEMA

CATS = ["Toys", "Books", "toys", None]
TIERS = ["Tier 1", "Tier 2", "Tier 3 ", None]
SEGS = ["SMB", "Consumer", None]


def random_orders(rnd, n):
    rows = []
    for i in range(n):
        day = None if rnd.random() < 0.05 else dt.date(2022, 1, 1) + dt.timedelta(rnd.randint(0, 120))
        amount = Decimal(rnd.randint(0, 50000)) / 100
        rows.append((f"O{i}", day, f"C{rnd.randint(1, 30)}", "X", "Y", rnd.choice(TIERS),
                     rnd.choice(CATS), "S", 1, amount, Decimal("0.0"), amount,
                     Decimal(rnd.randint(-500, 5000)) / 100, rnd.choice(SEGS), "UPI", 2,
                     Decimal("4.0"), rnd.randint(0, 1), dt.datetime(2024, 1, 1), "f"))
    return rows


def random_list(rnd, values):
    r = rnd.random()
    if r < 0.35:
        return None
    if r < 0.45:
        return []
    return [rnd.choice(values + ["Nope"]) for _ in range(rnd.randint(1, 4))]


def random_requests(rnd, n):
    out = []
    for i in range(n):
        a = dt.date(2021, 12, 20) + dt.timedelta(rnd.randint(0, 150))
        b = dt.date(2021, 12, 20) + dt.timedelta(rnd.randint(0, 150))
        lo, hi = rnd.choice([(a, b), (min(a, b), max(a, b)), (None, b), (a, None), (None, None)])
        out.append((i, dt.datetime(2024, 1, 1), lo, hi,
                    random_list(rnd, [c for c in CATS if c]),
                    random_list(rnd, [t for t in TIERS if t]),
                    random_list(rnd, [s for s in SEGS if s])))
    return out


def keeps(req, row):
    _, _, lo, hi, cats, tiers, segs = req
    date, tier, cat, seg = row[1], row[5], row[6], row[13]
    if lo is not None and hi is not None and not (date is not None and lo <= date <= hi):
        return False
    for chosen, value in ((cats, cat), (tiers, tier), (segs, seg)):
        if chosen is not None and (value is None or value not in chosen):
            return False
    return True


def test_random_requests(spark):
    rnd = random.Random(11)
    orders = random_orders(rnd, 400)
    reqs = random_requests(rnd, 40)
    odf = spark.createDataFrame(orders, LANDED_SCHEMA)
    rdf = spark.createDataFrame(reqs, FILTER_REQUEST_SCHEMA)
    kpis = {r.request_id: r for r in requests.filtered_kpis_per_request(odf, rdf).collect()}
    monthly = defaultdict(dict)
    for r in requests.filtered_monthly_revenue_per_request(odf, rdf).collect():
        monthly[r.request_id][r.Month] = r.Sales_Amount
    tiers = defaultdict(dict)
    for r in requests.filtered_tier_revenue_per_request(odf, rdf).collect():
        tiers[r.request_id][r.City_Tier] = r.Sales_Amount
    for req in reqs:
        kept = [row for row in orders if keeps(req, row)]
        got = kpis[req[0]]
        assert got.matched_orders == len(kept)
        assert got.total_orders == len(orders)
        assert got.total_revenue == sum((row[11] for row in kept), Decimal("0.00"))
        assert got.total_profit == sum((row[12] for row in kept), Decimal("0.00"))
        want_month = defaultdict(Decimal)
        want_tier = defaultdict(Decimal)
        for row in kept:
            if row[1] is not None:
                want_month[row[1].strftime("%Y-%m")] += row[11]
            if row[5] is not None:
                want_tier[row[5]] += row[11]
        assert monthly[req[0]] == dict(want_month)
        assert tiers[req[0]] == dict(want_tier)
