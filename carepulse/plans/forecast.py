"""Forecast of each facility's admissions for the coming month."""

from __future__ import annotations

from math import exp, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.plans.arrivals import reporting_period

CLEAR_GAIN = 0.8  # the trend is used if it cuts the errors of earlier months to this share


def _growth(totals: dict[int, int]) -> float:
    """Monthly growth of all admissions together: the slope of their logarithms over the months present."""
    months = len(totals)
    if months < 2:
        return 1.0
    middle = sum(totals) / months
    spread = sum((month - middle) ** 2 for month in totals)
    return exp(sum((month - middle) * log(count) for month, count in totals.items()) / spread)


def _forecasts(counts: DataFrame, totals: dict[int, int], month: int) -> DataFrame:
    """(cnes, plano, tendencia) for ``month`` from the months before: the mean, and the level carried on by growth.

    A month in which nobody at all was admitted is missing from the source and counts for neither.
    """
    earlier = {at: count for at, count in totals.items() if at < month}
    growth = _growth(earlier)
    level = sum(growth ** (at - month) for at in earlier)
    return counts.filter(F.col("mes") < month).groupBy("cnes").agg(
        (F.sum("internacoes") / len(earlier)).alias("plano"), (F.sum("internacoes") / level).alias("tendencia"))


def admission_forecast(admissions: DataFrame, period: int = 202412) -> DataFrame:
    """Admissions of each known facility in ``period``, and the number forecast from the months before.

    Facilities share one rate of growth, as single ones have too few admissions to tell a trend from chance.  Whether
    to follow it or each facility's mean is decided on the last three months of the history, forecast the same way.
    ``admissions`` are clean current claims; unreadable reporting months are left out.  Eager.
    """
    at = reporting_period(admissions)
    month = F.floor(at / 100) * 12 + at % 100
    coming = period // 100 * 12 + period % 100
    counts = (
        admissions.filter(F.col("cnes").isNotNull() & (month <= coming))
        .groupBy("cnes", month.alias("mes")).agg(F.count(F.lit(1)).alias("internacoes")).checkpoint()
    )
    # One row for each reporting month of the source.
    totals = dict(map(tuple, counts.groupBy("mes").agg(F.sum("internacoes")).collect()))
    history = sorted(mes for mes in totals if mes < coming)
    actual = counts.groupBy("cnes").agg(F.sum(F.when(F.col("mes") == coming, F.col("internacoes"))).alias("_agora"))
    if not history:
        return actual.limit(0).select("cnes", F.col("_agora").alias("total_internacoes"), F.lit(0.0).alias("previsao"))
    errors = [0.0, 0.0]
    for tried in history[2:][-3:]:
        seen = counts.filter(F.col("mes") == tried).select("cnes", "internacoes")
        missed = _forecasts(counts, totals, tried).join(seen, "cnes", "left").agg(*(
            F.sum(F.abs(F.col(name) - F.coalesce("internacoes", F.lit(0)))) for name in ("plano", "tendencia"))).first()
        errors = [known + new for known, new in zip(errors, missed)]
    chosen = "tendencia" if errors[1] < CLEAR_GAIN * errors[0] else "plano"
    return _forecasts(counts, totals, coming).join(actual, "cnes", "left").select(
        "cnes", F.coalesce("_agora", F.lit(0)).cast("long").alias("total_internacoes"), F.col(chosen).alias("previsao"))
