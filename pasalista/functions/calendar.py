"""Date expressions: academic terms, weekdays and months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_year(d: Column) -> Column:
    """Calendar year of the date; January keeps its own year."""
    return F.year(d)


def term_number(d: Column) -> Column:
    """Term 2 for February to July, term 1 for August to January."""
    return F.when(F.month(d).between(2, 7), F.lit(2)).otherwise(F.lit(1))


def term_of(as_of: dt.date) -> tuple[int, int]:
    """(anio, periodo) of a Python date, by the same rule as the column form."""
    return as_of.year, 2 if 2 <= as_of.month <= 7 else 1


def weekday_monday0(d: Column) -> Column:
    """Weekday with Monday 0 to Sunday 6."""
    return F.weekday(d)


def week_start(d: Column) -> Column:
    """Monday of the date's week."""
    return F.trunc(d, "week")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def lookback_cutoff(as_of: dt.date, days: int) -> dt.date:
    """First session date of the look-back window (inclusive)."""
    return as_of - dt.timedelta(days=days)
