"""Top-k reports with a position column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], position_col: str = "posicao") -> DataFrame:
    """The first ``k`` rows under ``order`` (which must break every tie), numbered from 1.

    Spark plans ``orderBy(...).limit(k)`` as a per-partition top-k followed by
    one merge of at most ``k`` rows per partition, so no full sort happens;
    the numbering then runs over those ``k`` rows only.
    """
    best = df.orderBy(*order).limit(k)
    numbered = best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position_col, *[c for c in best.columns]).orderBy(position_col)


def value_counts(df: DataFrame, column: str, count_col: str = "count") -> DataFrame:
    """Rows per value of ``column``, most frequent first, ties by value (NULL is one value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col)).orderBy(
        F.desc(count_col), F.asc_nulls_last(column)
    )
