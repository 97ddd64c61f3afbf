"""Exact ratios and means of decimal sums, rounded half away from zero.

Spark's decimal division rounds its quotient to a fixed scale first, so rounding
that quotient again can be off by one in the last digit (double rounding), and
doubles drift with summation order. Here a ratio ``a / b`` of exact sums is
rounded in integers instead: with both sides scaled to whole units,
``(2|a|·10^dp + |b|) div 2|b|`` is the half-away-from-zero rounding of
``|a / b|`` at ``dp`` places, and the sign is put back. Inputs are widened to
``decimal(38,0)`` so large sums do not overflow.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _units(c: Column, scale: int) -> Column:
    """The column as a whole number of its smallest units, as decimal(38,0)."""
    if scale:
        return (c * F.lit(Decimal(10) ** scale)).cast(_WIDE)
    return c.cast(_WIDE)


def _const(v: int) -> Column:
    return F.lit(Decimal(v)).cast(_WIDE)


def exact_ratio(
    num: Column,
    den: Column,
    dp: int,
    num_scale: int = 0,
    den_scale: int = 0,
    scale_by: int = 1,
) -> Column:
    """``scale_by × num / den`` rounded half away from zero to ``dp`` places.

    ``num`` and ``den`` are exact numbers (decimals or integers) with
    ``num_scale`` and ``den_scale`` fraction digits. The result is
    ``decimal(38, dp)``, NULL when ``den`` is 0 or either side is NULL.
    """
    n = _units(num, num_scale)
    d = _units(den, den_scale)
    big_n = F.abs(n) * _const(scale_by * 10 ** (dp + den_scale))
    big_d = F.abs(d) * _const(10**num_scale)
    q = F.call_function("div", big_n * _const(2) + big_d, big_d * _const(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    if dp:
        value = signed.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-dp))
    else:
        value = signed.cast("decimal(20,0)")
    return F.when(d != 0, value.cast(f"decimal(38,{dp})"))


def exact_mean(total: Column, count: Column, dp: int, scale: int, scale_by: int = 1) -> Column:
    """Mean ``total / count`` of a decimal with ``scale`` digits, rounded exactly."""
    return exact_ratio(total, count, dp, num_scale=scale, den_scale=0, scale_by=scale_by)


def money(c: Column) -> Column:
    """An exact sum of 2-dp money as ``decimal(38,2)``."""
    return c.cast("decimal(38,2)")


# DuckDB forms of the same arithmetic, for the SQL statements the tests compare against.


def sql_ratio(num: str, den: str, dp: int, num_scale: int = 0, den_scale: int = 0,
              scale_by: int = 1) -> str:
    """DuckDB SQL for :func:`exact_ratio` over SQL expressions ``num`` and ``den``."""
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    big_n = f"(abs({n}) * {scale_by * 10 ** (dp + den_scale)}::HUGEINT)"
    big_d = f"(abs({d}) * {10 ** num_scale}::HUGEINT)"
    q = f"((2 * {big_n} + {big_d}) // (2 * {big_d}))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{q} ELSE {q} END)"
    if dp:
        unit = "0." + "0" * (dp - 1) + "1"
        value = f"CAST(CAST({signed} AS DECIMAL(18,0)) * {unit} AS DECIMAL(38,{dp}))"
    else:
        value = f"CAST({signed} AS DECIMAL(38,0))"
    return f"(CASE WHEN ({den}) <> 0 THEN {value} END)"


def sql_mean(total: str, count: str, dp: int, scale: int, scale_by: int = 1) -> str:
    """DuckDB SQL for :func:`exact_mean`."""
    return sql_ratio(total, count, dp, num_scale=scale, scale_by=scale_by)
