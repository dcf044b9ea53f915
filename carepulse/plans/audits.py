"""Data-quality audits of the landed sources and of the links between them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_SLICE
from carepulse.functions.parsing import parse_int, state_prefix, trimmed
from carepulse.operators.latest import latest_of_many, latest_per_key
from carepulse.plans.bronze import BRONZE_BEDS_SQL, registry_records_sql
from carepulse.plans.silver import SILVER_ADMISSIONS_SQL, silver_admissions_sql_over
from carepulse.plans.sql_fragments import sql_int, sql_json_field
from carepulse.sources.admissions import CLAIM_COLUMNS
from carepulse.sources.registry import cut_pages, explode_records, flatten_records


def raw_coverage_by_state_month(claims: DataFrame) -> DataFrame:
    """Rows and distinct landed files per (state prefix, year, month), before any slicing."""
    return claims.groupBy(
        state_prefix("UF_ZI").alias("uf_codigo"),
        F.col("ANO_CMPT").alias("ano_competencia"),
        F.col("MES_CMPT").alias("mes_competencia"),
    ).agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("source_file").alias("arquivos"),
    )


def duplicate_admission_rows(claims: DataFrame) -> DataFrame:
    """Claim rows landed more than once, identical in every column, with their copy count.

    Row hashes are counted first, so that only rows whose hash repeats are
    grouped by all columns.  Partial aggregation collapses copies on the map
    side, so a slice landed many times never reaches one task whole.
    """
    hashed = claims.select(*CLAIM_COLUMNS, F.xxhash64(*CLAIM_COLUMNS).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter(F.col("_rows") >= 2)
    return (
        hashed.join(repeated, "_hash", "left_semi")
        .groupBy(*CLAIM_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copias"))
        .filter(F.col("copias") >= 2)
    )


def claim_version_order(columns: Sequence[str] = CLAIM_COLUMNS):
    """Sort order that puts the current version of a claim first.

    Latest reporting period (year and month read as integers after trimming;
    an unreadable period ranks lowest), then latest landing, then the greatest
    remaining columns as text in table order, NULL lowest.
    """
    year = trimmed("ANO_CMPT").try_cast("int")
    month = trimmed("MES_CMPT").try_cast("int")
    readable = (year.isNotNull() & month.isNotNull()).cast("int")
    rest = [c for c in columns if c not in ("N_AIH", "loaded_at")]
    return [
        readable.desc(),
        F.when(readable == 1, year).desc(),
        F.when(readable == 1, month).desc(),
        F.col("loaded_at").desc_nulls_last(),
        *[F.col(c).desc_nulls_last() for c in rest],
    ]


def dedup_corrected_claims(claims: DataFrame) -> DataFrame:
    """One current version per claim number across every landed file (no slice)."""
    keyed = claims.filter(F.col("N_AIH").isNotNull()).select(*CLAIM_COLUMNS)
    return latest_of_many(keyed, ["N_AIH"], claim_version_order())


def stay_date_mismatches(admissions: DataFrame) -> DataFrame:
    """Clean admissions whose recorded stay differs from the days between their dates."""
    days = F.datediff(F.col("data_saida"), F.col("data_internacao"))
    return (
        admissions.filter(F.col("data_internacao").isNotNull() & F.col("data_saida").isNotNull())
        .select(
            "cnes", "municipio_estabelecimento", "data_internacao", "data_saida", "dias_permanencia",
            days.alias("dias_pelas_datas"),
        )
        .filter(F.col("dias_permanencia") != F.col("dias_pelas_datas"))
    )


def facilities_in_several_municipalities(crosswalk: DataFrame, capacity: DataFrame) -> DataFrame:
    """Facilities whose beds count in two or more municipalities."""
    several = (
        crosswalk.groupBy("cnes")
        .agg(F.count_distinct("municipio_codigo").alias("municipios"))
        .filter(F.col("municipios") >= 2)
    )
    beds = capacity.filter(F.col("cnes").isNotNull()).select("cnes", "leitos_existentes_media")
    return several.join(beds, "cnes", "left")


def beds_without_admissions(capacity: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Facilities with bed data that never appear in clean admissions, so their beds vanish."""
    return (
        capacity.filter(F.col("cnes").isNotNull())
        .join(crosswalk.select("cnes"), "cnes", "left_anti")
        .select("cnes", "nome_estabelecimento", "municipio_nome", "leitos_existentes_media")
    )


def bed_report_gaps(bronze_beds: DataFrame, periods: Sequence[int] = DEFAULT_SLICE.periods) -> DataFrame:
    """(facility, period) pairs of the requested periods where a reporting facility sent no row."""
    reported = bronze_beds.select(parse_int("CNES").alias("cnes"), F.col("COMP").alias("comp")).filter(
        F.col("cnes").isNotNull()
    )
    expected = (
        reported.select("cnes")
        .distinct()
        .select("cnes", F.explode(F.array(*[F.lit(p).cast("long") for p in periods])).alias("comp"))
    )
    return expected.join(reported.distinct(), ["cnes", "comp"], "left_anti")


REGISTRY_COLUMNS: tuple[str, ...] = (
    "cnes", "codigo_uf", "nome_fantasia", "municipio_codigo", "bairro", "possui_hospitalar",
    "possui_centro_cirurgico", "latitude", "longitude", "atualizado_em",
)


def registry_record_versions(pages: DataFrame, max_pages: int = 100) -> DataFrame:
    """Every registry record of the pages that count, renamed, with where and when it was fetched.

    Pages are cut by the empty-page, repeated-page and page-limit rules only
    (no record target, no state filter).  ``crawl_id``, ``page_no`` and
    ``posicao`` stay beside the record so versions can be ranked.
    """
    kept = cut_pages(pages, state_code=None, target=None, max_pages=max_pages)
    flat = flatten_records(explode_records(kept)).filter(F.col("codigo_cnes").isNotNull())
    return flat.select(
        F.col("codigo_cnes").alias("cnes"),
        "codigo_uf",
        "nome_fantasia",
        F.col("codigo_municipio").alias("municipio_codigo"),
        F.col("bairro_estabelecimento").alias("bairro"),
        F.col("estabelecimento_possui_atendimento_hospitalar").alias("possui_hospitalar"),
        F.col("estabelecimento_possui_centro_cirurgico").alias("possui_centro_cirurgico"),
        F.col("latitude_estabelecimento_decimo_grau").alias("latitude"),
        F.col("longitude_estabelecimento_decimo_grau").alias("longitude"),
        F.col("fetched_at").alias("atualizado_em"),
        "crawl_id",
        "page_no",
        "posicao",
    )


# The most recently fetched page wins; within a page, the last occurrence.
REGISTRY_VERSION_ORDER = ("atualizado_em", "crawl_id", "page_no", "posicao")


def registry_version_order():
    return [F.col(c).desc() for c in REGISTRY_VERSION_ORDER]


def latest_facility_registry(pages: DataFrame, max_pages: int = 100) -> DataFrame:
    """One current registry record per facility across every crawl."""
    versions = registry_record_versions(pages, max_pages)
    return latest_per_key(versions, ["cnes"], registry_version_order()).select(*REGISTRY_COLUMNS)


_ALL_CLAIM_COLUMNS = ", ".join(CLAIM_COLUMNS)

RAW_COVERAGE_BY_STATE_MONTH_SQL = """
SELECT substr(UF_ZI, 1, 2) AS uf_codigo, ANO_CMPT AS ano_competencia, MES_CMPT AS mes_competencia,
       COUNT(*) AS linhas, COUNT(DISTINCT source_file) AS arquivos
FROM admission_claims
GROUP BY 1, 2, 3
"""

DUPLICATE_ADMISSION_ROWS_SQL = f"""
SELECT {_ALL_CLAIM_COLUMNS}, COUNT(*) AS copias
FROM admission_claims
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

DEDUP_CORRECTED_CLAIMS_SQL = f"""
SELECT {_ALL_CLAIM_COLUMNS} FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY N_AIH
    ORDER BY (TRY_CAST(trim(ANO_CMPT) AS INTEGER) IS NOT NULL AND TRY_CAST(trim(MES_CMPT) AS INTEGER) IS NOT NULL) DESC,
             TRY_CAST(trim(ANO_CMPT) AS INTEGER) DESC NULLS LAST,
             TRY_CAST(trim(MES_CMPT) AS INTEGER) DESC NULLS LAST,
             loaded_at DESC NULLS LAST,
             UF_ZI DESC NULLS LAST, ANO_CMPT DESC NULLS LAST, MES_CMPT DESC NULLS LAST,
             MUNIC_RES DESC NULLS LAST, MUNIC_MOV DESC NULLS LAST, DT_INTER DESC NULLS LAST,
             DT_SAIDA DESC NULLS LAST, DIAS_PERM DESC NULLS LAST, VAL_TOT DESC NULLS LAST,
             IDADE DESC NULLS LAST, SEXO DESC NULLS LAST, DIAG_PRINC DESC NULLS LAST,
             CNES DESC NULLS LAST, PROC_REA DESC NULLS LAST, CAR_INT DESC NULLS LAST,
             UTI_MES_TO DESC NULLS LAST, MORTE DESC NULLS LAST, source_file DESC NULLS LAST
  ) AS rn
  FROM admission_claims WHERE N_AIH IS NOT NULL
) WHERE rn = 1
"""

STAY_DATE_MISMATCHES_SQL = f"""
SELECT cnes, municipio_estabelecimento, data_internacao, data_saida, dias_permanencia,
       CAST(date_diff('day', data_internacao, data_saida) AS INTEGER) AS dias_pelas_datas
FROM ({SILVER_ADMISSIONS_SQL})
WHERE data_internacao IS NOT NULL AND data_saida IS NOT NULL
  AND dias_permanencia <> date_diff('day', data_internacao, data_saida)
"""


BED_REPORT_GAPS_SQL = f"""
WITH r AS (SELECT DISTINCT {sql_int('CNES')} AS cnes, COMP AS comp FROM ({BRONZE_BEDS_SQL})
           WHERE {sql_int('CNES')} IS NOT NULL)
SELECT f.cnes, p.comp::BIGINT AS comp
FROM (SELECT DISTINCT cnes FROM r) f
CROSS JOIN (VALUES (202402), (202406), (202408), (202412)) p(comp)
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.cnes = f.cnes AND r.comp = p.comp)
"""

LATEST_FACILITY_REGISTRY_SQL = f"""
SELECT cnes, codigo_uf, nome_fantasia, municipio_codigo, bairro, possui_hospitalar, possui_centro_cirurgico,
       latitude, longitude, atualizado_em
FROM (
  SELECT {sql_json_field('codigo_cnes', 'BIGINT')} AS cnes,
         {sql_json_field('codigo_uf', 'BIGINT')} AS codigo_uf,
         {sql_json_field('nome_fantasia', 'VARCHAR')} AS nome_fantasia,
         {sql_json_field('codigo_municipio', 'BIGINT')} AS municipio_codigo,
         {sql_json_field('bairro_estabelecimento', 'VARCHAR')} AS bairro,
         {sql_json_field('estabelecimento_possui_atendimento_hospitalar', 'BIGINT')} AS possui_hospitalar,
         {sql_json_field('estabelecimento_possui_centro_cirurgico', 'BIGINT')} AS possui_centro_cirurgico,
         {sql_json_field('latitude_estabelecimento_decimo_grau', 'DOUBLE')} AS latitude,
         {sql_json_field('longitude_estabelecimento_decimo_grau', 'DOUBLE')} AS longitude,
         fetched_at AS atualizado_em,
         row_number() OVER (PARTITION BY {sql_json_field('codigo_cnes', 'BIGINT')}
                            ORDER BY fetched_at DESC, crawl_id DESC, page_no DESC, posicao DESC) AS rn
  FROM ({registry_records_sql(None, None)})
  WHERE {sql_json_field('codigo_cnes', 'BIGINT')} IS NOT NULL
) WHERE rn = 1
"""


def current_admissions_sql(*fields: str) -> str:
    """Clean admissions of Sao Paulo in any month, each claim once, with further source fields."""
    carried = "".join(f", {field}" for field in fields)
    return silver_admissions_sql_over(
        f"SELECT * FROM ({DEDUP_CORRECTED_CLAIMS_SQL}) WHERE starts_with(UF_ZI, '35')", carried)
