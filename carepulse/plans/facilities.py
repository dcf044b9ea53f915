"""Names and records of facilities and municipalities, put together from sources that each know a part."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.parsing import parse_int, trimmed
from carepulse.operators.latest import latest_per_key
from carepulse.plans.audits import LATEST_FACILITY_REGISTRY_SQL
from carepulse.plans.bronze import BRONZE_BEDS_SQL
from carepulse.plans.silver import SILVER_ADMISSIONS_SQL
from carepulse.plans.sql_fragments import WS, sql_int


def home_municipality(admissions: DataFrame) -> DataFrame:
    """(cnes, municipio_codigo): the municipality where a facility treated most admissions, ties to the lowest code."""
    pairs = (
        admissions.filter(F.col("cnes").isNotNull() & F.col("municipio_estabelecimento").isNotNull())
        .groupBy("cnes", F.col("municipio_estabelecimento").alias("municipio_codigo")).agg(F.count("*").alias("_n"))
    )
    return latest_per_key(pairs, ["cnes"], [F.desc("_n"), F.asc("municipio_codigo")]).drop("_n")


def municipality_names(volume: DataFrame, admissions: DataFrame, beds: DataFrame) -> DataFrame:
    """(municipio_codigo, municipio_nome) of every municipality in ``volume``, NULL where no bed row tells its name.

    The bed file has names but no codes, so each facility lends the names on its bed rows to the municipality where it
    treats most patients.  Spellings that differ in case or accents only are one name.  The most frequent name wins,
    then its most frequent spelling; ties go to the spelling last in code-point order.
    """
    spelling = trimmed("MUNICIPIO")
    spellings = (
        beds.select(parse_int("CNES").alias("cnes"), spelling.alias("municipio_nome"))
        .filter(F.length("municipio_nome") > 0)
        .join(home_municipality(admissions), "cnes")
        .groupBy("municipio_codigo", "municipio_nome").agg(F.count("*").alias("_n"))
    )
    # One name for all spellings that the collation holds equal.
    name = Window.partitionBy("municipio_codigo", F.collate("municipio_nome", "UNICODE_CI_AI"))
    ranked = spellings.withColumn("_total", F.sum("_n").over(name)).withColumn(
        "_usual", F.row_number().over(name.orderBy(F.desc("_n"), F.desc("municipio_nome"))))
    chosen = latest_per_key(
        ranked.filter(F.col("_usual") == 1), ["municipio_codigo"], [F.desc("_total"), F.desc("municipio_nome")])
    return volume.select("municipio_codigo").join(chosen, "municipio_codigo", "left").select(
        "municipio_codigo", "municipio_nome")


def facility_directory(
    registry: DataFrame, capacity: DataFrame, volume: DataFrame, admissions: DataFrame, state_code: int
) -> DataFrame:
    """One record for each facility that the registry of the state, the bed file or the admissions know.

    The registry's name and municipality come first, then the bed file's name and the municipality where the facility
    treated most admissions.  What no source knows is NULL; a facility without admissions has 0.
    """
    known = registry.filter((F.col("codigo_uf") == state_code) & F.col("cnes").isNotNull()).drop("codigo_uf")
    beds = capacity.filter(F.col("cnes").isNotNull()).withColumn("cnes", F.col("cnes").cast("long"))
    treated = volume.select(F.col("cnes").cast("long").alias("cnes"), "total_internacoes")
    home = home_municipality(admissions).select(
        F.col("cnes").cast("long").alias("cnes"), F.col("municipio_codigo").alias("_municipio"))

    def named(column: str):
        text = trimmed(column)
        return F.when(F.length(text) > 0, text)

    return (
        known.join(beds, "cnes", "full").join(treated, "cnes", "full").join(home, "cnes", "left")
        .select(
            "cnes",
            F.coalesce(named("nome_fantasia"), named("nome_estabelecimento")).alias("nome"),
            F.coalesce("municipio_codigo", F.col("_municipio").cast("long")).alias("municipio_codigo"),
            "municipio_nome", "bairro", "latitude", "longitude", "possui_hospitalar", "possui_centro_cirurgico",
            "leitos_existentes_media", "leitos_sus_media", "uti_existentes_media",
            F.coalesce("total_internacoes", F.lit(0)).cast("long").alias("total_internacoes"),
        )
    )


HOME_MUNICIPALITY_SQL = f"""
SELECT cnes, municipio_codigo FROM (
  SELECT cnes, municipio_estabelecimento AS municipio_codigo,
         row_number() OVER (PARTITION BY cnes ORDER BY COUNT(*) DESC, municipio_estabelecimento) AS rn
  FROM ({SILVER_ADMISSIONS_SQL}) WHERE cnes IS NOT NULL AND municipio_estabelecimento IS NOT NULL
  GROUP BY cnes, municipio_estabelecimento
) WHERE rn = 1
"""

MUNICIPALITY_NAMES_SQL = f"""
WITH s AS (
  SELECT municipio_codigo, trim(MUNICIPIO, {WS}) AS nome, COUNT(*) AS n
  FROM ({BRONZE_BEDS_SQL}) b JOIN ({HOME_MUNICIPALITY_SQL}) h ON h.cnes = {sql_int('b.CNES')}
  WHERE trim(MUNICIPIO, {WS}) <> '' GROUP BY 1, 2
), t AS (
  SELECT *, SUM(n) OVER (PARTITION BY municipio_codigo, lower(strip_accents(nome))) AS total,
         row_number() OVER (PARTITION BY municipio_codigo, lower(strip_accents(nome)) ORDER BY n DESC, nome DESC) AS usual
  FROM s
), c AS (
  SELECT municipio_codigo, nome, row_number() OVER (PARTITION BY municipio_codigo ORDER BY total DESC, nome DESC) AS rn
  FROM t WHERE usual = 1
)
SELECT v.municipio_codigo, c.nome AS municipio_nome
FROM (SELECT DISTINCT municipio_estabelecimento AS municipio_codigo FROM ({SILVER_ADMISSIONS_SQL})
      WHERE municipio_estabelecimento IS NOT NULL) v
LEFT JOIN c ON c.municipio_codigo = v.municipio_codigo AND c.rn = 1
"""

FACILITY_DIRECTORY_SQL = f"""
WITH r AS (SELECT * FROM ({LATEST_FACILITY_REGISTRY_SQL}) WHERE codigo_uf = 35),
b AS (
  SELECT {sql_int('CNES')} AS cnes, MIN(NOME_ESTABELECIMENTO) AS nome, MIN(MUNICIPIO) AS municipio_nome,
         ROUND(AVG(LEITOS_EXISTENTES)) AS leitos_existentes_media, ROUND(AVG(LEITOS_SUS)) AS leitos_sus_media,
         ROUND(AVG(UTI_TOTAL_EXIST)) AS uti_existentes_media
  FROM ({BRONZE_BEDS_SQL}) WHERE {sql_int('CNES')} IS NOT NULL GROUP BY 1
), v AS (SELECT cnes, COUNT(*) AS n FROM ({SILVER_ADMISSIONS_SQL}) WHERE cnes IS NOT NULL GROUP BY cnes),
ids AS (SELECT cnes FROM r UNION SELECT cnes FROM b UNION SELECT cnes FROM v)
SELECT CAST(ids.cnes AS BIGINT) AS cnes,
       COALESCE(NULLIF(trim(r.nome_fantasia, {WS}), ''), NULLIF(trim(b.nome, {WS}), '')) AS nome,
       CAST(COALESCE(r.municipio_codigo, h.municipio_codigo) AS BIGINT) AS municipio_codigo, b.municipio_nome, r.bairro,
       r.latitude, r.longitude, r.possui_hospitalar, r.possui_centro_cirurgico, b.leitos_existentes_media,
       b.leitos_sus_media, b.uti_existentes_media, COALESCE(v.n, 0) AS total_internacoes
FROM ids LEFT JOIN r ON r.cnes = ids.cnes LEFT JOIN b ON b.cnes = ids.cnes LEFT JOIN v ON v.cnes = ids.cnes
LEFT JOIN ({HOME_MUNICIPALITY_SQL}) h ON h.cnes = ids.cnes
"""
