"""Z-scores with the population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zscores(df: DataFrame, features: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Add ``z_<f> = (f - mean) / sd`` per feature, sd with divisor n; sd 0 gives 0.

    NULL features count as 0.  One aggregate computes every mean and sd; only
    those 2 numbers per feature reach the driver, as for any fitted scaler.
    """
    filled = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features}
    stats = df.agg(
        *[F.avg(c).alias(f"m_{f}") for f, c in filled.items()],
        *[F.stddev_pop(c).alias(f"s_{f}") for f, c in filled.items()],
    ).first()
    out = df
    for f, c in filled.items():
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        if mean is None or sd is None or sd <= 1e-12 * max(1.0, abs(mean)):
            z = F.lit(0.0)
        else:
            z = (c - F.lit(mean)) / F.lit(sd)
        out = out.withColumn(f"{prefix}{f}", z)
    return out
