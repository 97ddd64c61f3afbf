"""Active customers of any period, against sets of made-up order days."""

from __future__ import annotations

import datetime as dt
import random

from mandi.operators.activity import active_customers, activity_gaps, rolling_active_customers

SCHEMA = "Customer_ID string, Order_Date date, Returned int"
START = dt.date(2023, 1, 1)


def test_every_period_is_exact(spark):
    random_ = random.Random(4)
    days = {(f"C{random_.randint(1, 25)}", random_.choice([*range(60), *range(150, 260)])) for _ in range(160)}
    days |= {("BULK", d) for d in range(0, 260, 2)}
    rows = [(c, START + dt.timedelta(d), 0) for c, d in days] * 2
    rows += [("C1", START + dt.timedelta(400), 1), (None, START, 0), ("C1", None, 0)]
    gaps = activity_gaps(spark.createDataFrame(rows, SCHEMA)).cache()

    def active(first, last):
        return {c for c, d in days if first <= d <= last}

    for first, last in [(0, 0), (3, 17), (59, 150), (61, 149), (100, 100), (0, 400), (-50, 10), (200, 100)]:
        got = active_customers(gaps, START + dt.timedelta(first), START + dt.timedelta(last))
        assert got == len(active(first, last)), (first, last)
    rolling = {(r.day - START).days: tuple(r)[1:] for r in rolling_active_customers(gaps).collect()}
    assert rolling == {d: (len(active(d - 6, d)), len(active(d - 29, d)), len(active(d - 90, d)),
                           len(active(d - 29, d) & active(d - 59, d - 30))) for d in range(max(d for _, d in days) + 1)}


def test_no_orders(spark):
    gaps = activity_gaps(spark.createDataFrame([], SCHEMA))
    assert rolling_active_customers(gaps).count() == 0 and active_customers(gaps, START, START) == 0
