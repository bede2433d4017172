"""Scalar and window column expressions.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value, infinities included, is kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def pct_change(current: Column, previous: Column) -> Column:
    """``(current / previous - 1) * 100``; NULL when previous is NULL or 0."""
    return (F.try_divide(current, previous) - F.lit(1.0)) * F.lit(100.0)


def pct_diff(current: Column, base: Column) -> Column:
    """``(current - base) / base * 100``; NULL when base is NULL or 0."""
    return F.try_divide(current - base, base) * F.lit(100.0)


def billions(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c / F.lit(1e9)


def full_window_stddev(value: Column | str, window: WindowSpec, rows: int) -> Column:
    """Sample standard deviation over the last ``rows`` rows of ``window``.

    NULL unless the frame is full and every value in it is non-NULL, which
    is how a row-counted rolling deviation behaves in pandas.  Spark would
    otherwise aggregate the partial frames at the start of each partition.
    """
    value = F.col(value) if isinstance(value, str) else value
    frame = window.rowsBetween(-(rows - 1), Window.currentRow)
    return F.when(F.count(value).over(frame) == rows, F.stddev_samp(value).over(frame))


def week_label(d: Column | str) -> Column:
    """``YYYY-Www`` with Monday-started weeks; days before the first Monday are week 00.

    This is C's ``%W``, not the ISO week: 2024-12-30 is 2024-W53,
    2025-01-01 is 2025-W00 and 2025-01-06 is 2025-W01.  Spark's ``weekday``
    is 0 for Monday.
    """
    d = F.col(d) if isinstance(d, str) else d
    week = F.floor((F.dayofyear(d) + F.lit(6) - F.weekday(d)) / F.lit(7)).cast("int")
    return F.format_string("%04d-W%02d", F.year(d), week)


def as_date(value: Column | str | _dt.date | None) -> Column:
    """A date column from a Column, a ``datetime.date``, ISO text, or None (today, UTC)."""
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        return F.lit(value)
    return F.to_date(F.lit(str(value)))
