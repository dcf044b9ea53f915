"""Pearson's coefficient of every pair of columns, in one aggregate."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.rounding import safe_ratio


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(a, b, rows, correlation) of each pair of ``columns``, the earlier one as ``a``.

    A pair counts the ``rows`` where both are non-NULL.  The coefficient is NULL when there are fewer than two of them
    or one of the two does not vary among them.
    """
    pairs = []
    for a, b in combinations(columns, 2):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = (F.when(both, F.col(name).cast("double")) for name in (a, b))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        ratio = safe_ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        pairs.append(F.struct(
            F.lit(a).alias("a"), F.lit(b).alias("b"), F.count(x).alias("rows"),
            F.when(varies, F.least(F.greatest(ratio, F.lit(-1.0)), F.lit(1.0))).alias("correlation")))
    return df.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
