"""Exact quantiles of a discrete, low-cardinality column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranked_value_counts(df: DataFrame, value: Column) -> DataFrame:
    """(v, count, cum, n): each distinct non-NULL value, its rows, rows <= v, and all rows.

    The rows are first reduced to one (value, count) pair per distinct value,
    pre-aggregated on the map side; the running count is then taken over that
    small table.  This suits columns whose distinct values are bounded by
    their domain (days of stay, ages), not free-form measures.
    """
    counts = df.select(value.alias("v")).filter(F.col("v").isNotNull()).groupBy("v").count()
    by_value = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    return counts.select(
        "v",
        "count",
        F.sum("count").over(by_value).alias("cum"),
        F.sum("count").over(everything).alias("n"),
    )


def quantile_picks(qs: Sequence[float], names: Sequence[str]) -> list[Column]:
    """Aggregates over :func:`ranked_value_counts` giving the exact quantiles."""
    picks = []
    for q, name in zip(qs, names):
        needed = F.greatest(F.ceil(F.lit(float(q)) * F.col("n")), F.lit(1))
        picks.append(F.min(F.when(F.col("cum") >= needed, F.col("v"))).alias(name))
    return picks


def exact_quantiles(df: DataFrame, value: Column, qs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row: for each q, the smallest value v with at least ceil(q*n) rows <= v."""
    return ranked_value_counts(df, value).agg(*quantile_picks(qs, names))
