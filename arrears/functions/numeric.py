"""Exact decimal ratios with half-up rounding.

Spark divides decimals at a reduced scale (six places once precision runs
out) and rounds there; rounding that result again to two places can differ
from rounding the exact quotient. These helpers instead compute
``round_half_up(num * factor / den, scale)`` with the integral ``div``
operator, which truncates the exact quotient, so every digit is right.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def ratio_half_up(num: Column, den: Column, scale: int, factor: int = 1,
                  precision: int = 20) -> Column:
    """``num * factor / den`` rounded half away from zero to ``scale``
    places, as DECIMAL(precision, scale); NULL when ``den`` is 0 or NULL."""
    scaled = num * F.lit(factor * 10 ** scale)
    magnitude = F.call_function("div", F.abs(scaled) * 2 + F.abs(den), F.abs(den) * 2)
    signed = F.when((scaled < 0) != (den < 0), -magnitude).otherwise(magnitude)
    value = (signed.cast(DecimalType(38, 0)) / F.lit(10 ** scale)) \
        .cast(DecimalType(precision, scale))
    return F.when(den != 0, value)


def percent_half_up(num: Column, den: Column, scale: int = 2, precision: int = 20) -> Column:
    """``num / den * 100`` half-up to ``scale`` places; NULL on a zero base."""
    return ratio_half_up(num, den, scale, factor=100, precision=precision)


def mean_half_up(total: Column, count: Column, scale: int = 6, precision: int = 22) -> Column:
    """Mean from a sum and a count of non-NULL values, half-up to ``scale``
    places (the DECIMAL(22,6) that a DECIMAL(18,2) average has)."""
    return ratio_half_up(total, count, scale, precision=precision)
