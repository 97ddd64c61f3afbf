"""Shared column expressions: exact rounding, month keys and order measures."""

from mandi.functions.dates import day_key, month_index, month_key, month_key_from_index
from mandi.functions.exact import exact_mean, exact_ratio, money
from mandi.functions.measures import kept_orders

__all__ = [
    "day_key",
    "exact_mean",
    "exact_ratio",
    "kept_orders",
    "money",
    "month_index",
    "month_key",
    "month_key_from_index",
]
