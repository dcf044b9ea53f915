"""Bronze layer: the configured slice of each landed source, values as received."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_SLICE, Slice
from carepulse.sources.admissions import ADMISSION_FIELDS
from carepulse.sources.beds import BED_FIELDS
from carepulse.sources.registry import (
    cut_pages,
    explode_records,
    flatten_records,
    is_number_equal,
)

log = logging.getLogger(__name__)


class NoSourceData(RuntimeError):
    """The landed source holds nothing at all for the requested state and year."""


def bronze_admissions(claims: DataFrame, slice_: Slice = DEFAULT_SLICE, carry: Sequence[str] = ()) -> DataFrame:
    """Claims of the slice's state, years and months; thirteen fields, text unchanged.

    Matching is exact text: the state is a prefix of ``UF_ZI``, ``'2'`` does
    not match month ``'02'`` and NULL never matches.  Repeated rows stay.  The
    predicates reach the Parquet scan as pushed filters.  ``carry`` names
    further columns to keep (row identities, landing metadata).
    """
    return claims.filter(slice_.admission_filter()).select(*ADMISSION_FIELDS, *carry)


def require_claims(claims: DataFrame, slice_: Slice = DEFAULT_SLICE) -> None:
    """Raise :class:`NoSourceData` when the source holds no row at all for the slice's state and years.

    Every month would be missing then, and the cause is elsewhere.  Reading stops at the first such row.
    """
    if claims.filter(slice_.state_year_filter()).isEmpty():
        raise NoSourceData(
            f"no admission claims for state {slice_.state} ({slice_.state_code}) "
            f"and years {', '.join(slice_.year_texts)}"
        )


def missing_month_pairs(claims: DataFrame, slice_: Slice = DEFAULT_SLICE) -> list[tuple[str, str]]:
    """Requested (year, month) pairs the claims lack, in request order.

    At most one pair for each requested one is collected, whatever the size of the source.
    """
    found = claims.filter(slice_.admission_filter()).select("ANO_CMPT", "MES_CMPT").distinct().collect()
    present = {tuple(pair) for pair in found}
    return [(y, m) for y in slice_.year_texts for m in slice_.month_texts if (y, m) not in present]


def missing_months(claims: DataFrame, slice_: Slice = DEFAULT_SLICE) -> DataFrame:
    """The missing (ano_competencia, mes_competencia) pairs as a table.

    Raises :class:`NoSourceData` when the state and years have no rows at all.
    """
    require_claims(claims, slice_)
    gaps = missing_month_pairs(claims, slice_)
    return claims.sparkSession.createDataFrame(gaps, "ano_competencia string, mes_competencia string")


def warn_missing_months(claims: DataFrame, slice_: Slice = DEFAULT_SLICE) -> list[str]:
    """Log a warning naming the requested months the source lacks; return them as 'YYYY-MM'.

    Raises :class:`NoSourceData` when the state and years have no rows at all.
    """
    require_claims(claims, slice_)
    return warn_absent(claims, slice_)


def warn_absent(claims: DataFrame, slice_: Slice = DEFAULT_SLICE) -> list[str]:
    """Log which requested months ``claims`` lacks and return them as 'YYYY-MM'."""
    gaps = [f"{y}-{m}" for y, m in missing_month_pairs(claims, slice_)]
    if gaps:
        log.warning("requested months absent from the admission source: %s", ", ".join(gaps))
    return gaps


def bronze_beds(beds: DataFrame, slice_: Slice = DEFAULT_SLICE) -> DataFrame:
    """Bed rows of the slice's state and ``YYYYMM`` periods; nine fields, repeats kept."""
    return beds.filter(slice_.bed_filter()).select(*BED_FIELDS)


def bronze_facility_registry(
    pages: DataFrame, slice_: Slice = DEFAULT_SLICE, target: int = 300, max_pages: int = 100
) -> DataFrame:
    """Registry records of the state from the pages that count, flattened to columns.

    Pages are cut with :func:`carepulse.sources.registry.cut_pages`; records
    whose ``codigo_uf`` is not the state's number are dropped.
    """
    return flatten_records(registry_raw_records(pages, slice_, target, max_pages))


def registry_raw_records(
    pages: DataFrame, slice_: Slice = DEFAULT_SLICE, target: int = 300, max_pages: int = 100
) -> DataFrame:
    """The kept raw records of the state, as variant values, for the JSON archive."""
    code = int(slice_.state_code)
    kept = cut_pages(pages, state_code=code, target=target, max_pages=max_pages)
    records = explode_records(kept)
    return records.filter(is_number_equal(F.col("record"), "codigo_uf", code))


def registry_page_cutoff(
    pages: DataFrame, slice_: Slice = DEFAULT_SLICE, target: int = 300, max_pages: int = 100
) -> DataFrame:
    """Which pages of each crawl count: crawl_id, page_no, registros, registros_uf."""
    kept = cut_pages(pages, state_code=int(slice_.state_code), target=target, max_pages=max_pages)
    return kept.select("crawl_id", "page_no", "registros", "registros_uf")


BRONZE_ADMISSIONS_SQL = """
SELECT UF_ZI, ANO_CMPT, MES_CMPT, MUNIC_RES, MUNIC_MOV, DT_INTER, DT_SAIDA,
       DIAS_PERM, VAL_TOT, IDADE, SEXO, DIAG_PRINC, CNES
FROM admission_claims
WHERE starts_with(UF_ZI, '35') AND ANO_CMPT = '2024' AND MES_CMPT IN ('02', '06', '08', '12')
"""

BRONZE_BEDS_SQL = """
SELECT COMP, UF, MUNICIPIO, CNES, NOME_ESTABELECIMENTO,
       LEITOS_EXISTENTES, LEITOS_SUS, UTI_TOTAL_EXIST, UTI_TOTAL_SUS
FROM bed_reports
WHERE UF = 'SP' AND COMP IN (202402, 202406, 202408, 202412)
"""

MISSING_MONTHS_SQL = """
SELECT '2024' AS ano_competencia, m AS mes_competencia
FROM (VALUES ('02'), ('06'), ('08'), ('12')) t(m)
WHERE m NOT IN (
  SELECT MES_CMPT FROM admission_claims
  WHERE starts_with(UF_ZI, '35') AND ANO_CMPT = '2024' AND MES_CMPT IS NOT NULL
)
"""

BRONZE_ADMISSIONS_WITH_LANDING_SQL = """
SELECT UF_ZI, ANO_CMPT, MES_CMPT, MUNIC_RES, MUNIC_MOV, DT_INTER, DT_SAIDA,
       DIAS_PERM, VAL_TOT, IDADE, SEXO, DIAG_PRINC, CNES, source_file, loaded_at
FROM admission_claims
WHERE starts_with(UF_ZI, '35') AND ANO_CMPT = '2024' AND MES_CMPT IN ('02', '06', '08', '12')
"""


def registry_pages_sql(state_code: int | None, target: int | None) -> str:
    """Expected-result SQL of the kept registry pages, with their records as a JSON array.

    The first records of consecutive pages are compared as sorted (key, value)
    lists, so key order does not matter.
    """
    if state_code is None:
        matches = "n"
    else:
        matches = (
            "(SELECT COUNT(*) FROM (SELECT unnest(json_extract(recs, '$[*]')) AS rec) u "
            "WHERE json_type(rec, '$.codigo_uf') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"AND json_extract(rec, '$.codigo_uf')::DOUBLE = {state_code})"
        )
    target_rule = "" if target is None else f" AND matched_before < {target}"
    return f"""
WITH p AS (
  SELECT crawl_id, page_no, fetched_at,
         CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON
              ELSE json_extract(body::JSON, '$.estabelecimentos') END AS recs
  FROM registry_pages
), q AS (
  SELECT *, COALESCE(CASE WHEN json_type(recs) = 'ARRAY' THEN json_array_length(recs) END, 0) AS n,
         row_number() OVER (PARTITION BY crawl_id ORDER BY page_no) AS rk
  FROM p
), r AS (
  SELECT *, {matches} AS n_uf,
         CASE WHEN n > 0 THEN list_sort(map_entries(
           json_transform(json_extract(recs, '$[0]'), '"MAP(VARCHAR, JSON)"'))) END AS sig
  FROM q WHERE rk <= 100
), r2 AS (
  SELECT *, CASE WHEN n = 0 OR COALESCE(sig = LAG(sig) OVER (PARTITION BY crawl_id ORDER BY page_no), false)
                 THEN 1 ELSE 0 END AS stop_here
  FROM r
), s AS (
  SELECT *, MAX(stop_here) OVER (PARTITION BY crawl_id ORDER BY page_no ROWS UNBOUNDED PRECEDING) AS stopped,
         COALESCE(SUM(n_uf) OVER (PARTITION BY crawl_id ORDER BY page_no
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS matched_before
  FROM r2
)
SELECT crawl_id, page_no, fetched_at, recs, n, n_uf FROM s WHERE stopped = 0{target_rule}
"""


REGISTRY_PAGE_CUTOFF_SQL = f"""
SELECT crawl_id, page_no, n::INTEGER AS registros, n_uf::INTEGER AS registros_uf
FROM ({registry_pages_sql(35, 300)})
"""


def registry_records_sql(state_code: int | None, target: int | None) -> str:
    """One row per record of the kept pages, with its position on the page."""
    return f"""
SELECT crawl_id, page_no, fetched_at, i AS posicao, json_extract(recs, '$[' || i || ']') AS rec
FROM ({registry_pages_sql(state_code, target)}) k, generate_series(0, CAST(k.n AS BIGINT) - 1) g(i)
"""
