"""Keep one current version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order`` (put the winning row first).

    Planned as a window with ``row_number() = 1``; Spark also applies the
    group limit before the shuffle, so every task sends at most one row per
    key even when one key holds a large share of the rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


KEY_GROUPS = 65_536
CROWDED_ROWS = 200_000  # in one group of keys


def latest_of_many(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The result of :func:`latest_per_key` for large tables, most of whose keys have few rows.

    Sorting every input split to drop its few older versions takes memory for the whole split.  Here the rows are sorted
    only after the shuffle, in partitions of moderate size.  Keys are first counted in groups by their hash; only the
    rows of crowded groups, which may hold a key with a large share of all rows, are also thinned out before the shuffle.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    group = F.pmod("_hash", F.lit(KEY_GROUPS)).alias("_group")
    crowded = F.broadcast(
        hashed.groupBy(group).agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") > CROWDED_ROWS).select("_group"))
    grouped = hashed.select("*", group)
    others = grouped.join(crowded, "_group", "left_anti").repartition(*keys)
    thinned = grouped.join(crowded, "_group", "left_semi")
    # Hashes are told apart faster than keys that begin alike.
    first, second = (latest_per_key(rows.drop("_group"), ["_hash", *keys], order) for rows in (others, thinned))
    return first.unionByName(second).drop("_hash")
