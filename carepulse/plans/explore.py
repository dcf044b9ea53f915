"""Distributions of stay and value, histograms and samples for charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import LONG_STAY_DAYS
from carepulse.operators.histogram import equal_width_histogram
from carepulse.operators.quantiles import quantile_picks, ranked_value_counts
from carepulse.operators.sampling import exact_sample
from carepulse.plans.silver import SILVER_ADMISSIONS_SQL

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_NAMES = ("mediana", "p90", "p99")

# Relative rank error of the approximate quantiles is 1 / accuracy.
APPROX_ACCURACY = 10000

CHART_SAMPLE_ROWS = 50000
STAY_CAP_DAYS = 60
HISTOGRAM_BINS = 30


def stay_summary(admissions: DataFrame, long_stay: int = LONG_STAY_DAYS) -> DataFrame:
    """One row: min, approximate median/p90/p99, max of the stay, and long stays (> long_stay days)."""
    stay = F.col("dias_permanencia")
    q = F.percentile_approx(stay, list(QUANTILES), APPROX_ACCURACY)
    row = admissions.agg(
        F.min(stay).alias("minimo"),
        q.alias("_q"),
        F.max(stay).alias("maximo"),
        F.count_if(stay > long_stay).alias("internacoes_longa_permanencia"),
    )
    return row.select(
        "minimo",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)],
        "maximo",
        "internacoes_longa_permanencia",
    )


def stay_summary_exact(admissions: DataFrame, long_stay: int = LONG_STAY_DAYS) -> DataFrame:
    """The stay summary with exact quantiles (smallest v with ceil(q*n) rows <= v)."""
    ranked = ranked_value_counts(admissions, F.col("dias_permanencia"))
    v = F.col("v")
    return ranked.agg(
        F.min(v).alias("minimo"),
        *quantile_picks(QUANTILES, QUANTILE_NAMES),
        F.max(v).alias("maximo"),
        F.coalesce(F.sum(F.when(v > long_stay, F.col("count"))), F.lit(0)).alias("internacoes_longa_permanencia"),
    )


def claim_value_summary(admissions: DataFrame) -> DataFrame:
    """One row: min, approximate median/p90/p99, max and total of the claim value, and n."""
    value = F.col("valor_total")
    q = F.percentile_approx(value, list(QUANTILES), APPROX_ACCURACY)
    row = admissions.agg(
        F.min(value).alias("minimo"),
        q.alias("_q"),
        F.max(value).alias("maximo"),
        F.sum(value).alias("total"),
        F.count(F.lit(1)).alias("internacoes"),
    )
    return row.select(
        "minimo",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_NAMES)],
        "maximo",
        "total",
        "internacoes",
    )


def capped_stay(admissions: DataFrame, cap: int = STAY_CAP_DAYS):
    """Stay capped at ``cap`` days: at most cap + 1 distinct values, since stays are >= 0."""
    return F.least(F.col("dias_permanencia"), F.lit(cap))


def stay_histogram(admissions: DataFrame, cap: int = STAY_CAP_DAYS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Histogram of the stay capped at ``cap`` days, over every clean admission."""
    return equal_width_histogram(admissions, capped_stay(admissions, cap), bins, few_distinct_values=True)


def sample_admissions(
    admissions: DataFrame, k: int = CHART_SAMPLE_ROWS, seed: int = 42, row_id_cols: Sequence[str] = ()
) -> DataFrame:
    """Exactly min(k, n) clean admissions drawn uniformly without replacement.

    With ``row_id_cols`` (see ``read_admission_files(row_ids=True)``) each row's
    key is a seeded hash of its identity, so the same seed and files give the
    same sample on any cluster; the identity columns are dropped afterwards.
    """
    sample = exact_sample(admissions, k, seed, key_cols=list(row_id_cols) or None)
    return sample.drop(*row_id_cols)


def stay_histogram_sampled(
    admissions: DataFrame,
    k: int = CHART_SAMPLE_ROWS,
    seed: int = 42,
    cap: int = STAY_CAP_DAYS,
    bins: int = HISTOGRAM_BINS,
    row_id_cols: Sequence[str] = (),
) -> DataFrame:
    """The chart's histogram: the capped stay of a uniform sample of ``k`` admissions."""
    ids = list(row_id_cols)
    sample = exact_sample(admissions.select("dias_permanencia", *ids), k, seed, key_cols=ids or None)
    return equal_width_histogram(sample, capped_stay(sample, cap), bins, few_distinct_values=True)


STAY_SUMMARY_EXACT_SQL = f"""
WITH s AS ({SILVER_ADMISSIONS_SQL}),
c AS (SELECT dias_permanencia AS v, COUNT(*) AS k FROM s GROUP BY 1),
r AS (SELECT v, SUM(k) OVER (ORDER BY v) AS cum, SUM(k) OVER () AS n FROM c)
SELECT (SELECT MIN(dias_permanencia) FROM s) AS minimo,
       MIN(v) FILTER (WHERE cum >= greatest(ceil(0.5 * n), 1)) AS mediana,
       MIN(v) FILTER (WHERE cum >= greatest(ceil(0.9 * n), 1)) AS p90,
       MIN(v) FILTER (WHERE cum >= greatest(ceil(0.99 * n), 1)) AS p99,
       (SELECT MAX(dias_permanencia) FROM s) AS maximo,
       (SELECT COUNT(*) FILTER (WHERE dias_permanencia > 90) FROM s)::BIGINT AS internacoes_longa_permanencia
FROM r
"""

STAY_HISTOGRAM_SQL = f"""
WITH x AS (SELECT least(dias_permanencia, 60)::DOUBLE AS x FROM ({SILVER_ADMISSIONS_SQL})),
b AS (SELECT CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN max(x) = min(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM x),
k AS (SELECT least(floor((x - lo) * 30 / (hi - lo)), 29)::INTEGER AS bin, COUNT(*) AS c FROM x, b GROUP BY 1)
SELECT g.bin::INTEGER AS bin, lo + g.bin * (hi - lo) / 30 AS lo, lo + (g.bin + 1) * (hi - lo) / 30 AS hi,
       COALESCE(k.c, 0)::BIGINT AS count
FROM range(30) g(bin) CROSS JOIN b LEFT JOIN k ON k.bin = g.bin
ORDER BY 1
"""
