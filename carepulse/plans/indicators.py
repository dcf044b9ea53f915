"""Further indicators over clean admissions, capacity and the gold indicator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import LONG_STAY_DAYS
from carepulse.functions.formatting import month_label, thousands_dot
from carepulse.functions.parsing import parse_int, trimmed
from carepulse.functions.rounding import round_half_away, safe_ratio
from carepulse.operators.ranking import top_k
from carepulse.plans.bronze import BRONZE_ADMISSIONS_SQL
from carepulse.plans.silver import SILVER_ADMISSIONS_SQL, silver_admissions_sql_over
from carepulse.plans.sql_fragments import WS, sql_double, sql_int

MUNICIPALITY = "municipio_estabelecimento"


def _treated(admissions: DataFrame) -> DataFrame:
    return admissions.filter(F.col(MUNICIPALITY).isNotNull())


def seasonality_by_competence(admissions: DataFrame) -> DataFrame:
    """Per (reporting year, month): count, mean stay (1), mean value (2), total value."""
    return admissions.groupBy("ano_competencia", "mes_competencia").agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        round_half_away(F.avg("dias_permanencia"), 1).alias("permanencia_media_dias"),
        round_half_away(F.avg("valor_total"), 2).alias("valor_medio_aih"),
        F.sum("valor_total").alias("valor_total_periodo"),
    ).orderBy("ano_competencia", "mes_competencia")


def monthly_municipal_volume(admissions: DataFrame) -> DataFrame:
    """Per (treating municipality, reporting month): count, mean stay (1), mean value (2)."""
    return _treated(admissions).groupBy(F.col(MUNICIPALITY).alias("municipio_codigo"), "mes_competencia").agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        round_half_away(F.avg("dias_permanencia"), 1).alias("permanencia_media_dias"),
        round_half_away(F.avg("valor_total"), 2).alias("valor_medio_aih"),
    )


def facility_volume(admissions: DataFrame) -> DataFrame:
    """Per facility: count, mean stay (1), total value, distinct treating municipalities."""
    return admissions.filter(F.col("cnes").isNotNull()).groupBy("cnes").agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        round_half_away(F.avg("dias_permanencia"), 1).alias("permanencia_media_dias"),
        F.sum("valor_total").alias("valor_total"),
        F.count_distinct(MUNICIPALITY).alias("municipios_distintos"),
    )


def facility_pressure(volume: DataFrame, capacity: DataFrame) -> DataFrame:
    """Admissions per existing bed for each facility with admissions."""
    beds = capacity.filter(F.col("cnes").isNotNull()).select("cnes", "leitos_existentes_media")
    return volume.join(beds, "cnes", "left").select(
        "cnes",
        "total_internacoes",
        "leitos_existentes_media",
        round_half_away(safe_ratio(F.col("total_internacoes"), F.col("leitos_existentes_media")), 2).alias(
            "internacoes_por_leito"
        ),
    )


def pressure_by_public_beds(indicator: DataFrame) -> DataFrame:
    """Admissions per public-system bed beside the all-bed indicator."""
    return indicator.select(
        "municipio_codigo",
        "total_internacoes",
        "leitos_sus_total",
        round_half_away(safe_ratio(F.col("total_internacoes"), F.col("leitos_sus_total")), 2).alias(
            "internacoes_por_leito_sus"
        ),
    )


def residence_treatment_flows(admissions: DataFrame) -> DataFrame:
    """Admissions per (residence, treating municipality) pair where the two differ."""
    res, mov = F.col("municipio_residencia"), F.col(MUNICIPALITY)
    return (
        admissions.filter(res.isNotNull() & mov.isNotNull() & (res != mov))
        .groupBy("municipio_residencia", MUNICIPALITY)
        .agg(F.count(F.lit(1)).alias("internacoes"))
    )


def out_of_municipality_share(admissions: DataFrame) -> DataFrame:
    """Share of each treating municipality's admissions whose patient lives elsewhere."""
    res, mov = F.col("municipio_residencia"), F.col(MUNICIPALITY)
    counted = _treated(admissions).groupBy(mov.alias("municipio_codigo")).agg(
        F.count(res).alias("com_residencia"),
        F.count_if(res.isNotNull() & (res != mov)).alias("de_fora"),
    )
    return counted.withColumn("proporcao_de_fora", safe_ratio(F.col("de_fora"), F.col("com_residencia")))


def diagnosis_by_month(admissions: DataFrame) -> DataFrame:
    """Per (reporting month, main diagnosis code): count and mean stay (1)."""
    diag = F.col("diagnostico_principal")
    return (
        admissions.filter(diag.isNotNull() & (diag != ""))
        .groupBy("mes_competencia", "diagnostico_principal")
        .agg(
            F.count(F.lit(1)).alias("total_internacoes"),
            round_half_away(F.avg("dias_permanencia"), 1).alias("permanencia_media_dias"),
        )
    )


def top_diagnoses(admissions: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent main diagnoses, ties to the smaller code."""
    diag = F.col("diagnostico_principal")
    counts = (
        admissions.filter(diag.isNotNull() & (diag != ""))
        .groupBy("diagnostico_principal")
        .agg(F.count(F.lit(1)).alias("total_internacoes"))
    )
    return top_k(counts, k, [F.desc("total_internacoes"), F.asc("diagnostico_principal")])


def top_facilities_by_volume(volume: DataFrame, capacity: DataFrame, k: int = 10) -> DataFrame:
    """The k facilities with most clean admissions, named from the bed file."""
    best = top_k(volume.select("cnes", "total_internacoes"), k, [F.desc("total_internacoes"), F.asc("cnes")])
    names = capacity.filter(F.col("cnes").isNotNull()).select("cnes", "nome_estabelecimento")
    return best.join(names, "cnes", "left").select(
        "posicao", "cnes", "total_internacoes", "nome_estabelecimento"
    ).orderBy("posicao")


def top_pressure_municipalities(indicator: DataFrame, k: int = 15) -> DataFrame:
    """The k municipalities with most admissions per bed, for the ranking chart."""
    rated = indicator.filter(F.col("internacoes_por_leito").isNotNull()).select(
        "municipio_codigo", "internacoes_por_leito", "total_internacoes"
    )
    return top_k(rated, k, [F.desc("internacoes_por_leito"), F.asc("municipio_codigo")])


def municipalities_without_beds(indicator: DataFrame) -> DataFrame:
    """Municipalities with no ratio, split into unknown beds and zero beds."""
    beds = F.col("leitos_existentes_total")
    return indicator.filter(F.col("internacoes_por_leito").isNull()).select(
        "municipio_codigo",
        "total_internacoes",
        F.when(beds.isNull(), F.lit("sem_dado")).when(beds == 0, F.lit("zero_leitos")).alias("situacao"),
    )


def long_stay_by_municipality(admissions: DataFrame, long_stay: int = LONG_STAY_DAYS) -> DataFrame:
    """Per treating municipality: admissions, those longer than ``long_stay`` days, and their share."""
    counted = _treated(admissions).groupBy(F.col(MUNICIPALITY).alias("municipio_codigo")).agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        F.count_if(F.col("dias_permanencia") > long_stay).alias("internacoes_longa_permanencia"),
    )
    return counted.withColumn(
        "proporcao", safe_ratio(F.col("internacoes_longa_permanencia"), F.col("total_internacoes"))
    )


def admissions_by_sex(admissions: DataFrame) -> DataFrame:
    """Per decoded sex: count, mean age (1), mean stay (1)."""
    return admissions.groupBy("sexo").agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        round_half_away(F.avg("idade"), 1).alias("idade_media"),
        round_half_away(F.avg("dias_permanencia"), 1).alias("permanencia_media_dias"),
    )


def approx_distinct_facilities_by_municipality(admissions: DataFrame) -> DataFrame:
    """Per treating municipality: exact count and an estimate of distinct facilities.

    The estimate keeps a sketch of at most 2^14 registers per group, so memory does not grow with the number of
    facilities; sketches of few facilities are exact.
    """
    return _treated(admissions).groupBy(F.col(MUNICIPALITY).alias("municipio_codigo")).agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cnes", 14)).alias("estabelecimentos_aprox"),
    )


def intensive_care_pressure(admissions: DataFrame, capacity: DataFrame) -> DataFrame:
    """Intensive-care days per intensive-care bed per treating municipality.

    ``admissions`` are clean admissions carrying the source field
    ``UTI_MES_TO`` (intensive-care days; unreadable or negative counts as
    unknown).  ICU beds come through the same crosswalk as the pressure
    indicator: each (municipality, facility) pair lends the facility's rounded
    mean ICU beds.  One pass over admissions: pair rollup, join, aggregate.
    """
    icu_days = parse_int("UTI_MES_TO")
    pairs = (
        _treated(admissions)
        .withColumn("_uti", F.when(icu_days >= 0, icu_days))
        .groupBy(MUNICIPALITY, "cnes")
        .agg(F.count(F.lit(1)).alias("internacoes"), F.sum("_uti").alias("dias_uti"))
    )
    beds = capacity.filter(F.col("cnes").isNotNull()).select("cnes", "uti_existentes_media")
    per_municipality = (
        pairs.join(beds, "cnes", "left")
        .groupBy(F.col(MUNICIPALITY).alias("municipio_codigo"))
        .agg(
            F.sum("internacoes").alias("total_internacoes"),
            F.coalesce(F.sum("dias_uti"), F.lit(0)).cast("long").alias("dias_uti"),
            F.sum("uti_existentes_media").alias("uti_existentes_total"),
        )
    )
    return per_municipality.withColumn(
        "dias_uti_por_leito_uti",
        round_half_away(safe_ratio(F.col("dias_uti"), F.col("uti_existentes_total")), 2),
    )


def in_hospital_mortality(admissions: DataFrame) -> DataFrame:
    """Admissions ending in death per treating municipality, from the carried source field ``MORTE``."""
    died = trimmed("MORTE") == "1"
    counted = _treated(admissions).groupBy(F.col(MUNICIPALITY).alias("municipio_codigo")).agg(
        F.count(F.lit(1)).alias("total_internacoes"),
        F.count_if(F.coalesce(died, F.lit(False))).alias("obitos"),
    )
    return counted.withColumn("taxa_mortalidade", safe_ratio(F.col("obitos"), F.col("total_internacoes")))


def mortality_by_diagnosis(admissions: DataFrame) -> DataFrame:
    """Admissions ending in death per main diagnosis code (codes compared exactly, empty codes left out)."""
    diag = F.col("diagnostico_principal")
    died = trimmed("MORTE") == "1"
    counted = (
        admissions.filter(diag.isNotNull() & (diag != ""))
        .groupBy("diagnostico_principal")
        .agg(
            F.count(F.lit(1)).alias("total_internacoes"),
            F.count_if(F.coalesce(died, F.lit(False))).alias("obitos"),
        )
    )
    return counted.withColumn("taxa_mortalidade", safe_ratio(F.col("obitos"), F.col("total_internacoes")))


def seasonality_chart_series(seasonality: DataFrame) -> DataFrame:
    """Monthly totals with a month label and the count formatted with '.' thousands."""
    return seasonality.select(
        "mes_competencia",
        month_label(F.col("mes_competencia")).alias("mes_label"),
        "total_internacoes",
        thousands_dot(F.col("total_internacoes")).alias("total_formatado"),
    ).orderBy("mes_competencia")


def monthly_bed_supply(beds: DataFrame, state: str = "SP", first: int = 202401, last: int = 202412) -> DataFrame:
    """Per period: reporting facilities and bed sums; identical repeated rows count once."""
    rows = beds.filter((F.col("UF") == state) & F.col("COMP").between(first, last)).dropDuplicates()
    return rows.groupBy(F.col("COMP").alias("comp")).agg(
        F.count_distinct(parse_int("CNES")).alias("estabelecimentos"),
        F.sum("LEITOS_EXISTENTES").alias("leitos_existentes"),
        F.sum("LEITOS_SUS").alias("leitos_sus"),
        F.sum("UTI_TOTAL_EXIST").alias("uti_existentes"),
        F.sum("UTI_TOTAL_SUS").alias("uti_sus"),
    )


TWO_YEAR_BRONZE_SQL = BRONZE_ADMISSIONS_SQL.replace(
    "ANO_CMPT = '2024' AND MES_CMPT IN ('02', '06', '08', '12')",
    "ANO_CMPT IN ('2023', '2024') AND MES_CMPT IN "
    "('01', '02', '03', '04', '05', '06', '07', '08', '09', '10', '11', '12')",
)

SEASONALITY_BY_COMPETENCE_SQL = f"""
SELECT ano_competencia, mes_competencia, COUNT(*) AS total_internacoes,
       ROUND(AVG(dias_permanencia), 1) AS permanencia_media_dias,
       ROUND(AVG(valor_total), 2) AS valor_medio_aih,
       SUM(valor_total) AS valor_total_periodo
FROM ({silver_admissions_sql_over(TWO_YEAR_BRONZE_SQL)})
GROUP BY 1, 2 ORDER BY 1, 2
"""

MONTHLY_MUNICIPAL_VOLUME_SQL = f"""
SELECT municipio_estabelecimento AS municipio_codigo, mes_competencia, COUNT(*) AS total_internacoes,
       ROUND(AVG(dias_permanencia), 1) AS permanencia_media_dias,
       ROUND(AVG(valor_total), 2) AS valor_medio_aih
FROM ({SILVER_ADMISSIONS_SQL}) WHERE municipio_estabelecimento IS NOT NULL
GROUP BY 1, 2
"""

FACILITY_VOLUME_SQL = f"""
SELECT cnes, COUNT(*) AS total_internacoes,
       ROUND(AVG(dias_permanencia), 1) AS permanencia_media_dias,
       SUM(valor_total) AS valor_total,
       COUNT(DISTINCT municipio_estabelecimento) AS municipios_distintos
FROM ({SILVER_ADMISSIONS_SQL}) WHERE cnes IS NOT NULL
GROUP BY 1
"""


RESIDENCE_TREATMENT_FLOWS_SQL = f"""
SELECT municipio_residencia, municipio_estabelecimento, COUNT(*) AS internacoes
FROM ({SILVER_ADMISSIONS_SQL})
WHERE municipio_residencia IS NOT NULL AND municipio_estabelecimento IS NOT NULL
  AND municipio_residencia <> municipio_estabelecimento
GROUP BY 1, 2
"""

OUT_OF_MUNICIPALITY_SHARE_SQL = f"""
SELECT municipio_codigo, com_residencia, de_fora,
       de_fora / NULLIF(com_residencia, 0)::DOUBLE AS proporcao_de_fora
FROM (
  SELECT municipio_estabelecimento AS municipio_codigo,
         COUNT(municipio_residencia) AS com_residencia,
         COUNT(*) FILTER (WHERE municipio_residencia IS NOT NULL
                          AND municipio_residencia <> municipio_estabelecimento)::BIGINT AS de_fora
  FROM ({SILVER_ADMISSIONS_SQL}) WHERE municipio_estabelecimento IS NOT NULL
  GROUP BY 1
)
"""

DIAGNOSIS_BY_MONTH_SQL = f"""
SELECT mes_competencia, diagnostico_principal, COUNT(*) AS total_internacoes,
       ROUND(AVG(dias_permanencia), 1) AS permanencia_media_dias
FROM ({SILVER_ADMISSIONS_SQL})
WHERE diagnostico_principal IS NOT NULL AND diagnostico_principal <> ''
GROUP BY 1, 2
"""

TOP_DIAGNOSES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_internacoes DESC, diagnostico_principal) AS INTEGER) AS posicao,
       diagnostico_principal, total_internacoes
FROM (
  SELECT diagnostico_principal, COUNT(*) AS total_internacoes
  FROM ({SILVER_ADMISSIONS_SQL})
  WHERE diagnostico_principal IS NOT NULL AND diagnostico_principal <> ''
  GROUP BY 1
)
ORDER BY posicao LIMIT 20
"""


LONG_STAY_BY_MUNICIPALITY_SQL = f"""
SELECT municipio_codigo, total_internacoes, internacoes_longa_permanencia,
       internacoes_longa_permanencia / total_internacoes::DOUBLE AS proporcao
FROM (
  SELECT municipio_estabelecimento AS municipio_codigo, COUNT(*) AS total_internacoes,
         COUNT(*) FILTER (WHERE dias_permanencia > 90)::BIGINT AS internacoes_longa_permanencia
  FROM ({SILVER_ADMISSIONS_SQL}) WHERE municipio_estabelecimento IS NOT NULL
  GROUP BY 1
)
"""

ADMISSIONS_BY_SEX_SQL = f"""
SELECT sexo, COUNT(*) AS total_internacoes, ROUND(AVG(idade), 1) AS idade_media,
       ROUND(AVG(dias_permanencia), 1) AS permanencia_media_dias
FROM ({SILVER_ADMISSIONS_SQL})
GROUP BY 1
"""


MONTHLY_BED_SUPPLY_SQL = f"""
SELECT COMP AS comp, COUNT(DISTINCT {sql_int('CNES')}) AS estabelecimentos,
       SUM(LEITOS_EXISTENTES)::BIGINT AS leitos_existentes, SUM(LEITOS_SUS)::BIGINT AS leitos_sus,
       SUM(UTI_TOTAL_EXIST)::BIGINT AS uti_existentes, SUM(UTI_TOTAL_SUS)::BIGINT AS uti_sus
FROM (SELECT DISTINCT * FROM bed_reports WHERE UF = 'SP' AND COMP BETWEEN 202401 AND 202412)
GROUP BY 1
"""

_BRONZE_WITH_ICU_AND_DEATH_SQL = BRONZE_ADMISSIONS_SQL.replace(
    "DIAG_PRINC, CNES\nFROM", "DIAG_PRINC, CNES, UTI_MES_TO, MORTE\nFROM"
)

_CLEAN_WITH_ICU_AND_DEATH_SQL = f"""
SELECT {sql_int('MUNIC_MOV')} AS municipio_estabelecimento, {sql_int('CNES')} AS cnes,
       {sql_int('UTI_MES_TO')} AS dias_uti, MORTE, DIAG_PRINC AS diagnostico_principal
FROM ({_BRONZE_WITH_ICU_AND_DEATH_SQL})
WHERE {sql_int('DIAS_PERM')} >= 0 AND {sql_double('VAL_TOT')} >= 0
"""


IN_HOSPITAL_MORTALITY_SQL = f"""
SELECT municipio_codigo, total_internacoes, obitos, obitos / total_internacoes::DOUBLE AS taxa_mortalidade
FROM (
  SELECT municipio_estabelecimento AS municipio_codigo, COUNT(*) AS total_internacoes,
         COUNT(*) FILTER (WHERE trim(MORTE, {WS}) = '1')::BIGINT AS obitos
  FROM ({_CLEAN_WITH_ICU_AND_DEATH_SQL}) WHERE municipio_estabelecimento IS NOT NULL
  GROUP BY 1
)
"""

MORTALITY_BY_DIAGNOSIS_SQL = f"""
SELECT diagnostico_principal, total_internacoes, obitos, obitos / total_internacoes::DOUBLE AS taxa_mortalidade
FROM (
  SELECT diagnostico_principal, COUNT(*) AS total_internacoes,
         COUNT(*) FILTER (WHERE trim(MORTE, {WS}) = '1')::BIGINT AS obitos
  FROM ({_CLEAN_WITH_ICU_AND_DEATH_SQL})
  WHERE diagnostico_principal IS NOT NULL AND diagnostico_principal <> ''
  GROUP BY 1
)
"""
