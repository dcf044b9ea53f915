"""Materialise bronze, silver and gold in order, each layer reading the stored one before.

The first failing step stops the run, and the tables after it keep their old version.

Every table is replaced atomically (see :mod:`carepulse.sources.tables`), so a
run stopped inside a layer can simply be restarted from that layer: tables
already rewritten are rewritten again with the same content, and no reader
ever sees a half-written table.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.config import DEFAULT_SLICE, STATE_CODES, Slice
from carepulse.functions.parsing import state_prefix
from carepulse.plans import bronze, gold, silver
from carepulse.sources.landed import LandedSources
from carepulse.sources.registry import archive_json, flatten_records
from carepulse.sources.tables import TableStore

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

# Tables of each layer, in the order they are written.
LAYER_TABLES: dict[str, tuple[str, ...]] = {
    "bronze": ("bronze_admissions", "bronze_beds", "bronze_facility_registry"),
    "silver": ("silver_admissions", "silver_facility_capacity", "silver_facilities", "silver_crosswalk"),
    "gold": (
        "gold_monthly_seasonality",
        "gold_municipal_volume",
        "gold_municipal_capacity",
        "gold_pressure_indicator",
    ),
}

RESULT_SCHEMA = "camada string, tabela string, linhas bigint"


Step = Callable[[], tuple[str, str, int]]


def _in_turn(steps: Sequence[Step]) -> list[tuple[str, str, int]]:
    """Run table writes one after another, so that the first failure leaves all later tables as they were."""
    return [step() for step in steps]


def _write(store: TableStore, layer: str, name: str, df: DataFrame) -> tuple[str, str, int]:
    return (layer, name, store.write(df, layer, name))


def _bronze(sources: LandedSources, store: TableStore, slice_: Slice) -> list[tuple[str, str, int]]:
    claims = sources.admission_claims()
    bronze.require_claims(claims, slice_)

    def admissions() -> tuple[str, str, int]:
        written = _write(store, "bronze", "bronze_admissions", bronze.bronze_admissions(claims, slice_))
        # The stored table has a folder for each month, so the source is not read again to find the missing ones.
        bronze.warn_absent(store.read("bronze", "bronze_admissions"), slice_)
        return written

    def registry() -> tuple[str, str, int]:
        records = bronze.registry_raw_records(sources.registry_pages(), slice_).persist()
        try:
            archive_json(records, store.path("bronze", "registry_records_json"))
            return _write(store, "bronze", "bronze_facility_registry", flatten_records(records))
        finally:
            records.unpersist()

    return _in_turn([
        admissions,
        lambda: _write(store, "bronze", "bronze_beds", bronze.bronze_beds(sources.bed_reports(), slice_)),
        registry,
    ])


def _silver(store: TableStore, quarantine: bool = False) -> list[tuple[str, str, int]]:
    bronze_rows = store.read("bronze", "bronze_admissions")
    first: list[Step] = [
        lambda: _write(store, "silver", "silver_admissions", silver.silver_admissions(bronze_rows)),
        lambda: _write(
            store, "silver", "silver_facility_capacity",
            silver.silver_facility_capacity(store.read("bronze", "bronze_beds")),
        ),
        lambda: _write(
            store, "silver", "silver_facilities",
            silver.silver_facilities(store.read("bronze", "bronze_facility_registry")),
        ),
    ]
    if quarantine:
        first.insert(1, lambda: _write(store, "silver", "admission_rejects", silver.admission_rejects(bronze_rows)))
    out = _in_turn(first)
    out.append(
        _write(store, "silver", "silver_crosswalk", silver.silver_crosswalk(store.read("silver", "silver_admissions")))
    )
    return out


def _gold(store: TableStore) -> list[tuple[str, str, int]]:
    admissions = store.read("silver", "silver_admissions")
    out = _in_turn([
        lambda: _write(store, "gold", "gold_monthly_seasonality", gold.gold_monthly_seasonality(admissions)),
        lambda: _write(store, "gold", "gold_municipal_volume", gold.gold_municipal_volume(admissions)),
        lambda: _write(
            store, "gold", "gold_municipal_capacity",
            gold.gold_municipal_capacity(
                store.read("silver", "silver_facility_capacity"), store.read("silver", "silver_crosswalk")
            ),
        ),
    ])
    indicator = gold.gold_pressure_indicator(
        store.read("gold", "gold_municipal_volume"), store.read("gold", "gold_municipal_capacity")
    )
    out.append(_write(store, "gold", "gold_pressure_indicator", indicator))
    return out


def run_layers(
    spark: SparkSession,
    store: TableStore,
    sources: LandedSources | None = None,
    layers: Sequence[str] = LAYERS,
    slice_: Slice = DEFAULT_SLICE,
    quarantine: bool = False,
) -> DataFrame:
    """Write the chosen layers in order and return (camada, tabela, linhas) per table written.

    Bronze needs ``sources``; silver and gold read the stored tables of the
    layer before, so they can be rerun alone.  With ``quarantine`` the bronze
    rows that cleaning drops are also stored beside silver, with the reason.
    The first failing step raises and stops the run.
    """
    unknown = [layer for layer in layers if layer not in LAYERS]
    if unknown:
        raise ValueError(f"unknown layers: {unknown}")
    results: list[tuple[str, str, int]] = []
    for layer in LAYERS:
        if layer not in layers:
            continue
        if layer == "bronze":
            if sources is None:
                raise ValueError("the bronze layer needs the landed sources")
            step = _bronze(sources, store, slice_)
        elif layer == "silver":
            step = _silver(store, quarantine)
        else:
            step = _gold(store)
        for camada, tabela, linhas in step:
            log.info("%s/%s: %d rows written", camada, tabela, linhas)
        results.extend(step)
    return spark.createDataFrame(results, RESULT_SCHEMA)


def slices_of_year(claims: DataFrame, year: int = 2024) -> list[Slice]:
    """A slice of all twelve months for each state with claims reported in ``year``; other prefixes name no state."""
    codes = {str(code): state for state, code in STATE_CODES.items()}
    present = claims.filter(F.col("ANO_CMPT") == str(year)).select(state_prefix("UF_ZI").alias("codigo")).filter(
        F.col("codigo").isin(*codes)).distinct()
    # At most one row for each of the 27 states.
    found = sorted(codes[row["codigo"]] for row in present.collect())
    return [Slice(state, (year,), tuple(range(1, 13))) for state in found]


def _check_slices(claims: DataFrame, slices: Sequence[Slice]) -> None:
    """Raise unless there is one slice at most for each state and year, and each has admissions."""
    if any(len(one.years) != 1 for one in slices):
        raise ValueError("a stored slice covers one year")
    names = [(one.state, one.years[0]) for one in slices]
    if len(set(names)) < len(names):
        raise ValueError("at most one slice for each state and year")
    # One pass for all slices.
    counts = claims.agg(*(F.count_if(one.admission_filter()).alias(str(place)) for place, one in enumerate(slices))).first()
    empty = [f"{state} {year}" for (state, year), rows in zip(names, counts) if not rows]
    if empty:
        raise bronze.NoSourceData(f"no admission claims for {', '.join(empty)}")


def run_slices(spark: SparkSession, base: str, sources: LandedSources, slices: Sequence[Slice]) -> DataFrame:
    """Build all layers of each slice in a folder of its own and return their pressure indicators together.

    The tables of a slice lie under ``<base>/<state>/<year>``, so no slice replaces another's, and each is read back
    from there with ``uf`` and ``ano`` in front.  All slices are checked before the first table is written.  A few of
    them run side by side, as most of their tables are small.
    """
    if not slices:
        raise ValueError("no slices given")
    _check_slices(sources.admission_claims(), slices)

    def build(one: Slice) -> DataFrame:
        store = TableStore(spark, f"{base.rstrip('/')}/{one.state}/{one.years[0]}")
        run_layers(spark, store, sources, slice_=one)
        return store.read("gold", "gold_pressure_indicator").select(
            F.lit(one.state).alias("uf"), F.lit(one.years[0]).alias("ano"), "*")

    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(build, slices)))


# Names by which SQL users know the gold tables.
GOLD_SQL_NAMES: dict[str, str] = {
    "sazonalidade_mensal": "gold_monthly_seasonality",
    "volume_por_municipio": "gold_municipal_volume",
    "capacidade_por_municipio": "gold_municipal_capacity",
    "indicador_capacidade_municipio": "gold_pressure_indicator",
}

GOLD_TABLE_NAME = "indicador_capacidade_municipio"

TOP_VOLUME_SQL = f"""
SELECT municipio_codigo, total_internacoes
FROM {GOLD_TABLE_NAME}
ORDER BY total_internacoes DESC, municipio_codigo
LIMIT 5
"""
