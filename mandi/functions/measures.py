"""Shared row sets and measures of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FESTIVE_MONTHS = (10, 11)
FESTIVE_LABEL = "Festive (Oct-Nov)"
REGULAR_LABEL = "Regular"


def kept_orders(df: DataFrame) -> DataFrame:
    """Orders that were not returned and have a customer: the base of customer analytics."""
    return df.where((F.col("Returned") == 0) & F.col("Customer_ID").isNotNull())


def is_festive(months: tuple[int, ...] = FESTIVE_MONTHS):
    """True when the order month is one of ``months``; NULL dates are not festive."""
    return F.coalesce(F.month("Order_Date").isin(*months), F.lit(False))
