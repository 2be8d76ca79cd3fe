"""Exact half-to-even rounding of integer ratios.

Floating-point ``round`` disagrees between engines on values such as 0.125; the figures here are
ratios of counts, so they are rounded in integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_quotient(num: Column, den: Column) -> Column:
    """``round(num / den)`` to an integer, ties to even; ``den`` must be positive."""
    n = num.cast("long")
    d = den.cast("long")
    m = F.pmod(n, d)
    q = F.call_function("div", n - m, d)
    bump = (m * 2 > d) | ((m * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    return q + F.when(bump, 1).otherwise(0)


def half_even_ratio(num: Column, den: Column, digits: int = 2) -> Column:
    """``num / den`` rounded half to even to ``digits`` decimals, as a double."""
    scale = 10**digits
    return half_even_quotient(num.cast("long") * scale, den).cast("double") / scale


def half_even_hundredths(num: Column, den: Column) -> Column:
    """``num / den`` in whole hundredths (integer), rounded half to even."""
    return half_even_quotient(num.cast("long") * 100, den)
