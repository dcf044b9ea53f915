"""Tolerant parsing of the text fields delivered by the admission and bed files.

Every parser returns NULL instead of failing, so one malformed row never
aborts a run, and each works the same whether ANSI mode is on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carepulse.config import SEX_FEMALE, SEX_MALE, SEX_UNKNOWN

_WHITESPACE = " \t\n\r\f\v"

# Characters a plain dot-decimal number may use: '12', '-1.00', '.5', '1e2'.
_NUMBER_CHARS = "0123456789.eE+-"
_DIGITS = "0123456789"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without surrounding white space."""
    return F.trim(_col(c), F.lit(_WHITESPACE))


def _only_number_chars(t: Column) -> Column:
    """True when the text uses only ASCII digits, '.', 'e', 'E', '+' and '-'."""
    return F.length(F.translate(t, _NUMBER_CHARS, "")) == 0


def parse_int(c: Column | str) -> Column:
    """Text to a 32-bit integer, or NULL.

    Surrounding white space is ignored and leading zeros drop, which is what
    lines up facility ids written with and without zero padding.  A decimal or
    exponent form rounds half away from zero ('12.5' -> 13, '3.0' -> 3,
    '1e2' -> 100).  Empty, non-numeric or out-of-range text gives NULL.
    """
    t = trimmed(c)
    # The decimal fallback only sees plain ASCII number text ('１２' is not a number here).
    as_decimal = F.when(_only_number_chars(t), t.try_cast("decimal(38,18)"))
    return F.coalesce(t.try_cast("int"), F.round(as_decimal, 0).try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Dot-decimal text to a finite double, or NULL ('1234,56', 'NaN', '' give NULL)."""
    t = trimmed(c)
    v = t.try_cast("double")
    # The cast alone also accepts 'NaN', 'Infinity' and '1.5d'; none of them is
    # made of number characters only.  Overflow ('1e999') is caught as infinite.
    return F.when(_only_number_chars(t) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_date(c: Column | str) -> Column:
    """Compact ``yyyyMMdd`` text naming a real calendar date, else NULL."""
    t = trimmed(c)
    eight_digits = (F.length(t) == 8) & (F.length(F.translate(t, _DIGITS, "")) == 0)
    return F.when(eight_digits & ~t.startswith("0000"), F.try_to_date(t, "yyyyMMdd"))


def decode_sex(c: Column | str) -> Column:
    """'1' -> Masculino, '3' -> Feminino, anything else (NULL included) -> Ignorado."""
    c = _col(c)
    return F.when(c == "1", SEX_MALE).when(c == "3", SEX_FEMALE).otherwise(SEX_UNKNOWN)


def state_prefix(c: Column | str) -> Column:
    """The state part of a municipality code: its first two characters."""
    return F.substring(_col(c), 1, 2)
