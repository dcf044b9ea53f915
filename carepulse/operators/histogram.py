"""Equal-width histograms computed where the data lives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame, value: Column, bins: int = 30, few_distinct_values: bool = False
) -> DataFrame:
    """Counts of ``value`` in ``bins`` equal-width bins over its observed range.

    With ``lo``/``hi`` the minimum and maximum, bin ``b`` holds
    ``lo + b*w <= x < lo + (b+1)*w`` and the last bin also holds ``hi``.  A
    constant column widens the range by 0.5 each way, so every value lands in
    the middle bin.  Empty bins are returned with count 0; NULLs are ignored.

    In general two passes run over the data: one aggregate for the range (two
    numbers reach the driver) and one grouped count by bin, which Spark
    pre-aggregates on the map side, so only ``bins`` rows per task are
    shuffled.  With ``few_distinct_values`` (a capped integer such as days of
    stay) the data is scanned once: it is reduced to (value, count) pairs,
    which are stored in the shared checkpoint folder and binned from there.
    """
    spark = df.sparkSession
    x = df.select(value.cast("double").alias("x")).filter(F.col("x").isNotNull())
    if few_distinct_values:
        x = x.groupBy("x").agg(F.count(F.lit(1)).alias("w")).checkpoint(eager=True)
        weight = F.col("w")
    else:
        weight = F.lit(1)
    lo, hi = x.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        lo, hi = 0.0, 0.0
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    bin_of = F.least(F.floor((F.col("x") - F.lit(lo)) * F.lit(float(bins)) / F.lit(hi - lo)), F.lit(bins - 1))
    counts = x.groupBy(bin_of.cast("int").alias("bin")).agg(F.sum(weight).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lo"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
        .orderBy("bin")
    )
