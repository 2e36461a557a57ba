"""Rates and conditional counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as DOUBLE, NULL (never NaN, never an error) for 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true, as BIGINT (0 on no rows)."""
    return F.count(F.when(cond, F.lit(1)))


def is_one(flag: Column | str) -> Column:
    """True only when a validation flag equals 1; NULL flags are false."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return F.coalesce(c == 1, F.lit(False))
