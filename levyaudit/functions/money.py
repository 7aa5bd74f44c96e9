"""Exact decimal arithmetic for money and ratios.

All amounts stay decimals end to end. Spark rounds decimals half away from
zero (``HALF_UP``), which is the rounding the reports specify.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levyaudit.sources.schemas import MONEY

WIDE_MONEY = T.DecimalType(28, 2)
EXACT_TAX = T.DecimalType(28, 8)


def money(c: Column) -> Column:
    """Round to cents, half away from zero, as ``decimal(18,2)``."""
    return F.round(c, 2).cast(MONEY)


def wide_money(c: Column) -> Column:
    """Round to cents as ``decimal(28,2)``, for running totals."""
    return F.round(c, 2).cast(WIDE_MONEY)


def amount(quantity: Column, unit_price: Column) -> Column:
    """Exact ``quantity × unit_price`` as ``decimal(18,2)``."""
    return (quantity * unit_price).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def ratio(numerator: Column, denominator: Column, scale: int, precision: int = 10) -> Column:
    """``numerator ÷ denominator`` rounded to ``scale`` places; NULL on a zero denominator.

    The operands are narrowed first so Spark keeps at least 14 fractional digits
    in the quotient before the final rounding.
    """
    q = F.try_divide(numerator.cast(T.DecimalType(30, 8)), denominator.cast(T.DecimalType(20, 2)))
    return F.round(q, scale).cast(T.DecimalType(precision, scale))


def percent(part: Column, whole: Column, scale: int = 1, precision: int = 5) -> Column:
    """``100 × part ÷ whole`` rounded to ``scale`` places; NULL when ``whole`` is 0."""
    return ratio(part * 100, whole, scale, precision)
