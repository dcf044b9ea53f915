"""Weeks in which a diagnosis brings far more residents of a municipality to hospital than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.plans.audits import current_admissions_sql

WEEKS_BEFORE = 8
MIN_CASES = 5
DEVIATIONS = 3


def diagnosis_surges(admissions: DataFrame, year: int = 2024) -> DataFrame:
    """Weeks of ``year`` whose cases exceed the mean of the eight weeks before by three standard deviations.

    Cases are admissions of one municipality's residents in one diagnosis category (its first three characters), from
    Monday to Sunday.  Weeks without cases count as zero, so a category never seen before can surge.
    """
    weekly = (
        admissions.filter(
            F.col("municipio_residencia").isNotNull() & F.col("data_internacao").isNotNull()
            & (F.length("diagnostico_principal") > 0))
        .groupBy(
            "municipio_residencia", F.substring("diagnostico_principal", 1, 3).alias("categoria"),
            F.trunc("data_internacao", "week").alias("semana"))
        .agg(F.count(F.lit(1)).alias("casos"))
    )
    number = F.floor(F.datediff("semana", F.lit("1970-01-05").cast("date")) / 7)
    before = Window.partitionBy("municipio_residencia", "categoria").orderBy("_numero").rangeBetween(-WEEKS_BEFORE, -1)
    total = F.coalesce(F.sum("casos").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("casos") * F.col("casos")).over(before), F.lit(0))
    # Weeks without cases add nothing to either sum; whole numbers keep the difference exact.
    spread = F.sqrt(WEEKS_BEFORE * squares - total * total) / WEEKS_BEFORE
    return (
        weekly.withColumn("_numero", number)
        .withColumn("media", total / WEEKS_BEFORE)
        .withColumn("desvio", spread)
        .filter((F.year("semana") == year) & (F.col("casos") >= MIN_CASES)
                & (F.col("casos") > F.col("media") + DEVIATIONS * F.col("desvio")))
        .select("municipio_residencia", "categoria", "semana", "casos", "media", "desvio")
    )


DIAGNOSIS_SURGES_SQL = f"""
WITH w AS (
  SELECT municipio_residencia, substr(diagnostico_principal, 1, 3) AS categoria,
         CAST(date_trunc('week', data_internacao) AS DATE) AS semana, COUNT(*) AS casos
  FROM ({current_admissions_sql()})
  WHERE municipio_residencia IS NOT NULL AND data_internacao IS NOT NULL AND diagnostico_principal <> ''
  GROUP BY 1, 2, 3
), p AS (
  SELECT w.municipio_residencia, w.categoria, w.semana, w.casos, COALESCE(SUM(b.casos), 0) / 8.0 AS media,
         COALESCE(SUM(b.casos * b.casos), 0) / 8.0 AS quadrados
  FROM w LEFT JOIN w b ON b.municipio_residencia = w.municipio_residencia AND b.categoria = w.categoria
                      AND b.semana < w.semana AND b.semana >= w.semana - INTERVAL 56 DAY
  GROUP BY 1, 2, 3, 4
)
SELECT municipio_residencia, categoria, semana, casos, CAST(media AS DOUBLE) AS media,
       sqrt(CAST(quadrados - media * media AS DOUBLE)) AS desvio
FROM p
WHERE year(semana) = 2024 AND casos >= 5 AND casos > media + 3 * sqrt(CAST(quadrados - media * media AS DOUBLE))
"""
