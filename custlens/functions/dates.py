"""Calendar expressions. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def month_start(col: Column) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col, "month")


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(end, start)


def utc_date(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def year_range(year: int) -> tuple[dt.date, dt.date]:
    """[Jan 1 of year, Jan 1 of year + 1): lets Parquet skip row groups,
    which a ``year(d) = y`` test cannot."""
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def in_year(col: Column, year: int) -> Column:
    lo, hi = year_range(year)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def month_start_series(first: Column, last: Column) -> Column:
    """Array of month starts from ``first``'s month to ``last``'s month.

    Steps over month starts (stepping over month ends drifts: 29 Feb + 1
    month is 29 Mar) and always includes ``first``'s month, even when
    ``last`` lies before it. Apply ``last_day`` after exploding to get month
    ends; the bounds may be scalar subqueries.
    """
    lo = month_start(first)
    hi = F.greatest(lo, month_start(last))
    return F.sequence(lo, hi, F.expr("interval 1 month"))

