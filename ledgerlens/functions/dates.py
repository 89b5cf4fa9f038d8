"""Calendar helpers: months, closed and complete months, the as-of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_lit(as_of) -> Column:
    """A date literal for ``as_of`` (a ``date`` or ``YYYY-MM-DD`` text)."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    if isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.to_date(F.lit(str(as_of)))


def month_of(col) -> Column:
    """First day of the column's month."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def year_month(col) -> Column:
    """``YYYY-MM`` text of a date."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, "yyyy-MM")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def closed_month_cutoff(as_of) -> Column:
    """First day of as_of's month: months strictly before it are closed."""
    return F.trunc(as_of_lit(as_of), "month")
