"""Comparison of facilities that allows for which patients each one treats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.rounding import safe_ratio
from carepulse.plans.audits import current_admissions_sql


def case_mix_benchmark(admissions: DataFrame) -> DataFrame:
    """Patient days and deaths of each facility beside those expected for patients like its own.

    Patients are alike when they share the first three characters of the main diagnosis, the sex and the decade of age;
    NULL is a value of its own.  Expected are the mean stay and the share of deaths among all alike admissions.
    ``admissions`` carry MORTE.  They are added up by facility and kind of patient first, so that no group of alike
    patients, however common, is ever sorted or joined row by row.
    """
    kind = ["_categoria", "sexo", "_decada"]
    groups = (
        admissions.filter(F.col("cnes").isNotNull())
        .withColumn("_categoria", F.substring("diagnostico_principal", 1, 3))
        .withColumn("_decada", F.floor(F.col("idade") / 10))
        .groupBy("cnes", *kind)
        .agg(F.count(F.lit(1)).alias("internacoes"), F.sum("dias_permanencia").alias("dias"),
             F.count_if(F.col("MORTE") == "1").alias("obitos"))
    )
    alike = Window.partitionBy(*kind)

    def expected(measure: str):
        return F.col("internacoes") * F.sum(measure).over(alike) / F.sum("internacoes").over(alike)

    found = groups.select(
        "cnes", "internacoes", "dias", "obitos", expected("dias").alias("dias_esperados"),
        expected("obitos").alias("obitos_esperados"),
    ).groupBy("cnes").agg(*(F.sum(name).alias(name) for name in (
        "internacoes", "dias", "dias_esperados", "obitos", "obitos_esperados")))
    return found.select(
        "cnes", "internacoes", "dias", "dias_esperados",
        safe_ratio(F.col("dias"), F.col("dias_esperados")).alias("indice_permanencia"),
        "obitos", "obitos_esperados",
        safe_ratio(F.col("obitos"), F.col("obitos_esperados")).alias("indice_mortalidade"),
    )


CASE_MIX_BENCHMARK_SQL = f"""
WITH a AS (
  SELECT cnes, dias_permanencia, CASE WHEN MORTE = '1' THEN 1 ELSE 0 END AS obito,
         substr(diagnostico_principal, 1, 3) AS categoria, sexo, floor(idade / 10.0) AS decada
  FROM ({current_admissions_sql('MORTE')}) WHERE cnes IS NOT NULL
), e AS (
  SELECT *, AVG(dias_permanencia) OVER (PARTITION BY categoria, sexo, decada) AS dias_iguais,
         AVG(obito) OVER (PARTITION BY categoria, sexo, decada) AS obitos_iguais
  FROM a
), f AS (
  SELECT cnes, COUNT(*) AS internacoes, CAST(SUM(dias_permanencia) AS BIGINT) AS dias, SUM(dias_iguais) AS dias_esperados,
         CAST(SUM(obito) AS BIGINT) AS obitos, SUM(obitos_iguais) AS obitos_esperados
  FROM e GROUP BY cnes
)
SELECT cnes, internacoes, dias, dias_esperados, dias / NULLIF(dias_esperados, 0) AS indice_permanencia,
       obitos, obitos_esperados, obitos / NULLIF(obitos_esperados, 0) AS indice_mortalidade
FROM f
"""
