"""Rounding and money helpers used across the analyses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int = 0) -> Column:
    """Round half to even at ``places`` decimals, as NumPy does on doubles."""
    scale = 10.0 ** places
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_half_up(c: Column, places: int = 0) -> Column:
    """Round half up at ``places`` decimals (shares and displayed means)."""
    scale = 10.0 ** places
    return F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def money_sum(c: Column) -> Column:
    """Total of an amount column; nulls are ignored, all-null gives null."""
    return F.sum(c).cast("double")


def money_mean(c: Column) -> Column:
    """Mean amount: the total divided by the number of non-null amounts."""
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def pct(part: Column, whole: Column) -> Column:
    """100 * part / whole, null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))
