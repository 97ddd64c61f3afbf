"""Calendar keys: 'yyyy-MM' month text and whole-month indexes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(d: Column) -> Column:
    """The month of a date as 'yyyy-MM' text (NULL for a NULL date)."""
    return F.date_format(d, "yyyy-MM")


def day_key(d: Column) -> Column:
    """A date as 'yyyy-MM-dd' text."""
    return F.date_format(d, "yyyy-MM-dd")


def month_index(d: Column) -> Column:
    """Months since year 0: ``year × 12 + month − 1``; differences are calendar-month offsets."""
    return F.year(d) * 12 + F.month(d) - 1


def month_key_from_index(i: Column) -> Column:
    """The 'yyyy-MM' text of a month index made by :func:`month_index`."""
    return month_key(F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))
