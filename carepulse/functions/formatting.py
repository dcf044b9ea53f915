"""Labels for charts and reports."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.config import MONTH_LABELS


def month_label(c: Column) -> Column:
    """Short month name for '01'..'12'; NULL for anything else."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(MONTH_LABELS.items())])
    return F.try_element_at(mapping, c)


def thousands_dot(c: Column) -> Column:
    """A whole number in digits with '.' between thousands (1234567 -> '1.234.567')."""
    return F.translate(F.format_number(c, 0), ",", ".")
