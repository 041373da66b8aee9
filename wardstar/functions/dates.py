"""Calendar and age expressions, all built from JVM-side functions.

Every helper returns a Column, so it stays inside whole-stage code generation
and is pushed wherever Catalyst moves the projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bounds of the age bands, in completed years, with their labels; an age
# above the last bound, or an unknown age, falls into the open-ended band.
AGE_BANDS = [(17, "0-17"), (35, "18-35"), (55, "36-55"), (70, "56-70")]
OPEN_AGE_BAND = "70+"


def as_column(value) -> Column:
    """A literal date for Python dates and ISO strings, else the value as given."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def date_key(ts: Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp; null stays null."""
    d = F.to_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def month_name(ts: Column) -> Column:
    """Full English month name (``January``)."""
    return F.date_format(ts, "MMMM")


def day_name(ts: Column) -> Column:
    """Full English day name (``Monday``)."""
    return F.date_format(ts, "EEEE")


def calendar_days(start: Column, end: Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``.

    Times of day are ignored, so 23:00 to 01:00 the next day is one day. The
    result is negative when ``end`` falls on an earlier date.
    """
    return F.datediff(F.to_date(end), F.to_date(start))


def completed_years(born: Column, as_of) -> Column:
    """Whole years from ``born`` to ``as_of``; a year completes on the same
    month and day. Negative for any birth after ``as_of``. Null when ``born``
    is null.
    """
    on = as_column(as_of)
    years = F.year(on) - F.year(born)
    on_md = F.month(on) * 100 + F.dayofmonth(on)
    born_md = F.month(born) * 100 + F.dayofmonth(born)
    adjust = F.when(on_md < born_md, F.lit(-1)).otherwise(F.lit(0))
    return (years + adjust).cast("int")


def age_band(age: Column) -> Column:
    """Age band label; ages below 18 (negative included) are ``0-17`` and an
    unknown age falls into the open-ended band."""
    expr = None
    for upper, label in AGE_BANDS:
        cond = age <= F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OPEN_AGE_BAND))


def day_start(value) -> Column:
    """Midnight at the start of a date, as a zone-less timestamp."""
    return as_column(value).cast("timestamp_ntz")
