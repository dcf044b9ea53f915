"""Column expressions shared by every layer: parsing, rounding, labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from carepulse.functions.formatting import month_label, thousands_dot
from carepulse.functions.parsing import (
    decode_sex,
    parse_date,
    parse_double,
    parse_int,
    state_prefix,
)
from carepulse.functions.rounding import round_half_away, round_half_even, safe_ratio

__all__ = [
    "decode_sex",
    "month_label",
    "parse_date",
    "parse_double",
    "parse_int",
    "round_half_away",
    "round_half_even",
    "safe_ratio",
    "state_prefix",
    "thousands_dot",
]
