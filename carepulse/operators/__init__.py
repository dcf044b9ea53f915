"""Reusable operators composed from built-in DataFrame operations."""

from carepulse.operators.flatten import flatten_struct
from carepulse.operators.histogram import equal_width_histogram
from carepulse.operators.latest import latest_per_key
from carepulse.operators.quantiles import exact_quantiles
from carepulse.operators.ranking import top_k, value_counts
from carepulse.operators.sampling import exact_sample, exact_split
from carepulse.operators.standardize import zscores

__all__ = [
    "equal_width_histogram",
    "exact_quantiles",
    "exact_sample",
    "exact_split",
    "flatten_struct",
    "latest_per_key",
    "top_k",
    "value_counts",
    "zscores",
]
