"""Exact decimal means and rounding.

Spark's ``avg`` of a ``decimal(10,2)`` column keeps only a few extra places
before the final rounding, which can move the last reported digit. Reported
averages are therefore computed from exact sums and counts: the sum is divided
as ``decimal(20,2)`` by the count cast to ``decimal(18,0)``, which keeps twenty
places of the quotient, and only then rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, places: int, precision: int = 20) -> Column:
    """``round(total / count, places)`` half away from zero; null when count is 0.

    ``total`` is a decimal or integral sum and ``count`` the number of values in
    it. The result has type ``decimal(precision, places)``.
    """
    quotient = F.try_divide(total.cast("decimal(20,2)"), count.cast("decimal(18,0)"))
    return F.round(quotient, places).cast(f"decimal({precision},{places})")


def ratio_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to an integer, in exact arithmetic.

    Both arguments are non-negative counts; uses ``(200 * part + whole) div (2 * whole)``.
    """
    numerator = (part * F.lit(200) + whole).cast("decimal(30,0)")
    denominator = (whole * F.lit(2)).cast("decimal(30,0)")
    return F.floor(F.try_divide(numerator, denominator)).cast("int")
