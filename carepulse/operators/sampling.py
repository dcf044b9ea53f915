"""Exact-size uniform samples and seeded splits, without a global sort of the input."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAFETY_SIGMAS = 6.0


def _threshold(k: int, n: int) -> float:
    """A key cut-off under which about k of n uniform keys fall, with a wide margin."""
    p = k / n
    return min(1.0, p + _SAFETY_SIGMAS * math.sqrt(p * (1 - p) / n) + 10.0 / n)


def _smallest_keys(keyed: DataFrame, key: Column, k: int, n: int) -> DataFrame:
    """The k rows with the smallest keys, stored in the shared checkpoint folder.

    A filter keeps only rows under a cut-off chosen so that at least k
    survive with overwhelming probability; only that thin slice reaches the
    final top-k, so no task ever holds more than about k rows.  The result
    (k rows) is checkpointed and counted; in the rare case that fewer than k
    survived, the cut-off is widened and the pass repeated.
    """
    t = _threshold(k, n)
    while True:
        thin = keyed.filter(key <= F.lit(t)) if t < 1.0 else keyed
        picked = thin.orderBy(key).limit(k).checkpoint(eager=True)
        if t >= 1.0 or picked.count() >= k:
            return picked
        t = min(1.0, t * 2)


def _uniform_key(seed: int, key_cols: list[str] | None) -> Column:
    if key_cols:
        h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
        # Map the 64-bit hash to [0, 1).
        return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)).alias("_u")
    return F.rand(seed)


def exact_sample(df: DataFrame, k: int, seed: int = 42, key_cols: list[str] | None = None) -> DataFrame:
    """Exactly min(k, n) rows, every subset of that size equally likely.

    Each row gets an independent uniform key and the k smallest keys win; a
    row repeated m times is m rows with their own keys.  With ``key_cols`` the
    key is a seeded hash of those columns (repeatable on any cluster layout);
    otherwise it is ``rand(seed)``, repeatable for the same input files and
    settings.
    """
    n = df.count()
    if n <= k:
        return df
    u = _uniform_key(seed, key_cols)
    keyed = df.withColumn("_u", u)
    return _smallest_keys(keyed, F.col("_u"), k, n).drop("_u")


def exact_split(
    df: DataFrame, key_cols: list[str], test_fraction: float = 0.2, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Seeded split into (train, test) with exactly ceil(test_fraction * n) test rows.

    Rows are ranked by a seeded hash of ``key_cols`` (ties broken by the key
    itself), so the split is the same for the same seed and keys on any
    cluster; train is the anti-join of test.
    """
    n = df.count()
    k = math.ceil(test_fraction * n)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    keyed = df.withColumn("_u", F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    if k == 0:
        return df, df.limit(0)
    test = _smallest_keys(keyed, F.col("_u"), k, n).drop("_u")
    train = df.join(test.select(*key_cols), key_cols, "left_anti")
    return train, test
