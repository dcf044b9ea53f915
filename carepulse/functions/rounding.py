"""Rounding and division with the conventions the indicators are published in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled to an integer grid first, so the decision is taken on
    the binary value itself (0.285 is stored just below the half and rounds to
    0.28), the way analytical SQL engines round doubles.
    """
    if places == 0:
        return F.round(c)
    scale = float(10**places)
    return F.round(c * scale) / scale


def round_half_even(c: Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, halves to even (banker's rounding)."""
    scale = float(10**places)
    return F.rint(c * scale) / scale


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Floating division that gives NULL when the divisor is zero or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
