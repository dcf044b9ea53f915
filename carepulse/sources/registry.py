"""Landed response pages of the facility registry web source.

Each row of the landed table is one response page of one paging run
(``crawl_id``).  A page body is either ``{"estabelecimentos": [...]}`` or a
bare JSON array of facility records.  The source misbehaves: a run may end
with an empty page, or get stuck and return the previous page again (with its
first record's keys reordered), after which nothing counts.  These helpers
decide which pages count and turn their records into rows, entirely with
built-in JSON (variant) expressions and windows partitioned by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.operators.flatten import flatten_struct

# Record fields of the registry and the Spark type each one is read as.
RECORD_FIELDS: tuple[tuple[str, str], ...] = (
    ("codigo_cnes", "bigint"),
    ("codigo_uf", "bigint"),
    ("nome_fantasia", "string"),
    ("codigo_municipio", "bigint"),
    ("bairro_estabelecimento", "string"),
    ("estabelecimento_possui_atendimento_hospitalar", "bigint"),
    ("estabelecimento_possui_centro_cirurgico", "bigint"),
    ("latitude_estabelecimento_decimo_grau", "double"),
    ("longitude_estabelecimento_decimo_grau", "double"),
    ("tipo_unidade", "struct<codigo: bigint, descricao: string>"),
    ("servicos", "array<string>"),
    ("observacao", "string"),
)

DEFAULT_MAX_PAGES = 100
DEFAULT_TARGET = 300


def page_records(body: Column) -> Column:
    """The records of a page body as ``array<variant>``: the body itself or its
    ``estabelecimentos`` array; NULL when it is neither."""
    v = F.try_parse_json(body)
    return F.coalesce(
        F.try_variant_get(v, "$", "array<variant>"),
        F.try_variant_get(v, "$.estabelecimentos", "array<variant>"),
    )


def record_signature(record: Column) -> Column:
    """Canonical JSON of a record: keys sorted at every level, escapes decoded."""
    return F.to_json(record)


def is_number_equal(record: Column, field: str, value: int) -> Column:
    """True when ``field`` holds the JSON *number* ``value`` (the text '35' is not 35)."""
    raw = F.to_json(F.try_variant_get(record, f"$.{field}", "variant"))
    return F.coalesce(raw.try_cast("double") == F.lit(float(value)), F.lit(False))


def cut_pages(
    pages: DataFrame,
    state_code: int | None = None,
    target: int | None = DEFAULT_TARGET,
    max_pages: int = DEFAULT_MAX_PAGES,
) -> DataFrame:
    """Keep the pages of each run that count, in page order.

    Per ``crawl_id``, pages are taken in ``page_no`` order.  The run stops
    before the first page that is empty or whose first record equals the
    previous page's first record (keys in any order), and after the first page
    at which the running number of records of ``state_code`` reaches
    ``target``; at most ``max_pages`` pages are taken.  ``target=None`` drops
    the record target.

    Returns the kept page rows with ``records`` (``array<variant>``),
    ``registros`` (records on the page) and ``registros_uf`` (records of the
    state; all records when ``state_code`` is None).
    """
    by_run = Window.partitionBy("crawl_id").orderBy("page_no")
    # Bound every run to its first max_pages pages before parsing any body;
    # Spark applies this limit on the map side too, so a huge run never
    # reaches one task whole.
    first_pages = pages.withColumn("_rank", F.row_number().over(by_run)).filter(
        F.col("_rank") <= max_pages
    )
    recs = page_records(F.col("body"))
    if state_code is None:
        matches = F.size(recs)
    else:
        matches = F.size(F.filter(recs, lambda r: is_number_equal(r, "codigo_uf", state_code)))
    parsed = first_pages.select(
        "*",
        recs.alias("records"),
        F.coalesce(F.size(recs), F.lit(-1)).alias("_n"),
    ).select(
        "*",
        F.greatest(F.col("_n"), F.lit(0)).cast("int").alias("registros"),
        F.coalesce(matches, F.lit(0)).cast("int").alias("registros_uf"),
        record_signature(F.try_element_at(F.col("records"), F.lit(1))).alias("_first"),
    )
    prev_first = F.lag("_first").over(by_run)
    stop_here = (F.col("_n") <= 0) | F.coalesce(F.col("_first") == prev_first, F.lit(False))
    running = by_run.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_run.rowsBetween(Window.unboundedPreceding, -1)
    flagged = parsed.select(
        "*",
        F.max(stop_here.cast("int")).over(running).alias("_stopped"),
        F.coalesce(F.sum("registros_uf").over(before), F.lit(0)).alias("_matched_before"),
    )
    keep = F.col("_stopped") == 0
    if target is not None:
        keep = keep & (F.col("_matched_before") < target)
    return flagged.filter(keep).drop("_rank", "_n", "_first", "_stopped", "_matched_before")


def explode_records(kept_pages: DataFrame) -> DataFrame:
    """One row per record of the kept pages, with its position on the page."""
    return kept_pages.select(
        "crawl_id", "page_no", "fetched_at",
        F.posexplode("records").alias("posicao", "record"),
    )


def flatten_records(records: DataFrame, record_col: str = "record") -> DataFrame:
    """Record fields as flat columns; nested objects become dotted names, lists stay whole.

    A whole-number text (``"35"``) reads as that number; an absent or
    unreadable value is NULL.
    """
    r = F.col(record_col)
    fields = [F.try_variant_get(r, f"$.{name}", kind).alias(name) for name, kind in RECORD_FIELDS]
    keep = [c for c in records.columns if c != record_col]
    out = records.select(*keep, *fields)
    for name, kind in RECORD_FIELDS:
        if kind.startswith("struct<"):
            out = flatten_struct(out, name)
    return out


def archive_json(records: DataFrame, path: str, record_col: str = "record") -> int | None:
    """Archive the raw records as UTF-8 JSON Lines, one record per line, accents unescaped.

    The archive replaces the previous one atomically; returns the records written.
    """
    from carepulse.sources.tables import replace_table

    return replace_table(records.select(F.to_json(F.col(record_col)).alias("value")), path, fmt="text")
