"""Column expressions shared by the operators."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


# Order of a passenger's legs: date, flight, origin, dest, each ascending
# with nulls first.  Strings compare by code point (Spark compares UTF-8
# bytes), so ``UK`` sorts before ``uk`` and a leading blank sorts first.
LEG_ORDER = ["flight_date", "flight_id", "origin", "dest"]


def is_country(column: str | Column, country: str) -> Column:
    """Exact, null-safe match: case and blanks matter and a null never matches."""
    col = F.col(column) if isinstance(column, str) else column
    return col.eqNullSafe(F.lit(country))


def parse_day(value: str | _dt.date) -> _dt.date:
    """A ``yyyy-MM-dd`` bound as a date; malformed bounds raise ``ValueError``."""
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def in_date_range(column: str, start: str | _dt.date, end: str | _dt.date) -> Column:
    """Inclusive date range test; a null date is outside every range."""
    return F.col(column).between(F.lit(parse_day(start)), F.lit(parse_day(end)))
