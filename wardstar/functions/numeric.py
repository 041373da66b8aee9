"""Exact decimal ratios.

Spark's decimal division keeps a precision-dependent number of digits and
rounds there, so rounding the quotient a second time can be off by one unit
on values that end in ...4999. These helpers round once, in integer
arithmetic: ``round_half_up(n / d) = (2 |n| 10^s + d) div (2 d)``, with the
sign put back afterwards (half away from zero, as Spark's ``round`` does).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _quotient(a: Column, b: Column) -> Column:
    """Truncated quotient of two non-negative whole numbers, exactly."""
    return ((a - F.pmod(a, b)) / b).cast(_EXACT)


def ratio_half_up(num: Column, den: Column, scale: int, precision: int = 38) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` decimals, as
    ``decimal(precision, scale)``. ``num`` is an integer or a decimal whose
    scale is at most ``scale``; the result is null when ``den`` is 0 or null."""
    magnitude = (F.abs(num) * F.lit(2 * 10**scale)).cast(_EXACT)
    den_exact = den.cast(_EXACT)
    units = _quotient(magnitude + den_exact, den_exact * F.lit(2))
    signed = F.when(num < 0, -units).otherwise(units)
    value = signed / F.lit(10**scale).cast(_EXACT)
    return F.when(den.isNull() | (den == 0), F.lit(None)).otherwise(value).cast(
        f"decimal({precision},{scale})"
    )


def percent_half_up(part: Column, whole: Column, scale: int = 2, precision: int = 10) -> Column:
    """``100 * part / whole`` rounded half up to ``scale`` decimals."""
    return ratio_half_up(part.cast(_EXACT) * F.lit(100), whole, scale, precision)
