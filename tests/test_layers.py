"""Bronze, silver and gold materialised in order, and reruns from stored bronze."""

from __future__ import annotations

import json
import os

import pytest

from carepulse.config import Slice
from carepulse.plans import bronze, layers
from carepulse.sources.landed import LandedSources
from carepulse.sources.tables import TableStore, attach_sql_tables, publish_sql_names

from .golden import beds_df, claims_df


def _sources(spark, tmp_path):
    src = tmp_path / "landed"
    claims_df(spark).write.parquet(str(src / "admission_claims.parquet"))
    beds_df(spark).write.parquet(str(src / "bed_reports.parquet"))
    body = json.dumps([{"codigo_cnes": 1, "codigo_uf": 35, "nome_fantasia": "HOSPITAL A"}])  # made-up record
    spark.createDataFrame(
        [("c", 0, "2024-03-01 10:00:00", body)], "crawl_id string, page_no int, fetched_at string, body string"
    ).selectExpr("crawl_id", "page_no", "to_timestamp(fetched_at) AS fetched_at", "body").write.parquet(
        str(src / "registry_pages.parquet")
    )
    return LandedSources(spark, str(src))


def _snapshot(spark, store):
    out = {}
    for layer, names in layers.LAYER_TABLES.items():
        for name in names:
            df = store.read(layer, name)
            out[name] = sorted((tuple(r) for r in df.collect()), key=repr)
    return out


def test_run_all_then_rerun(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "base"))
    report = {r.tabela: (r.camada, r.linhas) for r in layers.run_layers(spark, store, _sources(spark, tmp_path)).collect()}
    assert len(report) == 11
    assert report["bronze_admissions"] == ("bronze", 10)
    assert report["silver_admissions"] == ("silver", 8)
    assert report["silver_crosswalk"] == ("silver", 5)
    assert report["gold_pressure_indicator"] == ("gold", 4)
    assert report["bronze_facility_registry"] == ("bronze", 1)
    before = _snapshot(spark, store)
    # Admissions are stored one folder per reporting year and month; months read back as text.
    assert sorted(os.listdir(store.path("bronze", "bronze_admissions") + "/ANO_CMPT=2024")) == [
        "MES_CMPT=02", "MES_CMPT=06", "MES_CMPT=08", "MES_CMPT=12",
    ]
    silver_back = store.read("silver", "silver_admissions")
    assert silver_back.columns[-2:] == ["ano_competencia", "mes_competencia"]
    assert dict(silver_back.dtypes)["mes_competencia"] == "string"
    assert sorted({r.mes_competencia for r in silver_back.collect()}) == ["02", "06", "08", "12"]
    bronze_back = store.read("bronze", "bronze_admissions")
    assert bronze_back.columns[:3] == ["UF_ZI", "ANO_CMPT", "MES_CMPT"]
    pruned = bronze_back.filter("MES_CMPT = '06'")
    assert "PartitionFilters: [isnotnull(MES_CMPT" in pruned._jdf.queryExecution().executedPlan().toString()
    rerun = layers.run_layers(spark, store, None, layers=("silver", "gold")).collect()
    assert len(rerun) == 8
    assert _snapshot(spark, store) == before
    # A stop inside gold: one table swapped out and not yet back, a partial staging copy left.
    path = store.path("gold", "gold_municipal_volume")
    os.rename(path, str(tmp_path / "base" / "gold" / "_staging" / "gold_municipal_volume.previous"))
    os.makedirs(tmp_path / "base" / "gold" / "_staging" / "gold_pressure_indicator.next" / "_temporary")
    layers.run_layers(spark, store, None, layers=("gold",))
    assert _snapshot(spark, store) == before
    assert os.listdir(tmp_path / "base" / "gold" / "_staging") == []
    assert sorted(n for n in os.listdir(tmp_path / "base" / "gold") if n != "_staging") == sorted(
        layers.LAYER_TABLES["gold"]
    )


def test_stored_tables_match_declared_schemas(spark, tmp_path):
    from carepulse.schemas import TABLE_SCHEMAS

    store = TableStore(spark, str(tmp_path / "base"))
    layers.run_layers(spark, store, _sources(spark, tmp_path))
    for layer, names in layers.LAYER_TABLES.items():
        for name in names:
            if name not in TABLE_SCHEMAS:
                continue
            raw = spark.read.parquet(store.path(layer, name))
            want = {f.name: f.dataType for f in TABLE_SCHEMAS[name].fields}
            got = {f.name: f.dataType for f in raw.schema.fields if f.name not in ("ANO_CMPT", "MES_CMPT", "ano_competencia", "mes_competencia")}
            assert {k: v for k, v in want.items() if k in got} == got, name
            assert set(want) == {f.name for f in raw.schema.fields}, name


def test_quarantine_accounts_for_every_bronze_row(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "base"))
    report = {
        r.tabela: r.linhas
        for r in layers.run_layers(spark, store, _sources(spark, tmp_path), quarantine=True).collect()
    }
    assert len(report) == 12
    assert report["admission_rejects"] + report["silver_admissions"] == report["bronze_admissions"]


def test_slices_are_stored_apart_and_checked_first(spark, tmp_path):
    sources = _sources(spark, tmp_path)
    base = str(tmp_path / "slices")
    for wrong in ([Slice(), Slice("RJ", (2024,), (3,))], [Slice(), Slice(months=(3,))], [Slice(years=(2023, 2024))], []):
        with pytest.raises((ValueError, bronze.NoSourceData)):
            layers.run_slices(spark, base, sources, wrong)
    with pytest.raises(ValueError):
        layers.run_slices(spark, base, sources, [Slice(), Slice("XX")])
    assert not os.path.exists(base)
    chosen = layers.slices_of_year(sources.admission_claims())
    assert [(one.state, one.years, len(one.months)) for one in chosen] == [("RJ", (2024,), 12), ("SP", (2024,), 12)]
    both = layers.run_slices(spark, base, sources, [Slice(), Slice("RJ", (2024,), (2,))])
    alone = TableStore(spark, str(tmp_path / "alone"))
    layers.run_layers(spark, alone, sources)
    wanted = {("SP", 2024, *row) for row in alone.read("gold", "gold_pressure_indicator").collect()}
    found = {tuple(row) for row in both.collect()}
    assert {row for row in found if row[0] == "SP"} == wanted and {row[:3] for row in found if row[0] == "RJ"} == {("RJ", 2024, 330455)}
    # Another slice of the same state replaces neither.
    layers.run_slices(spark, base, sources, [Slice(years=(2023,), months=(2,))])
    assert {tuple(row) for row in both.collect()} == found
    for folder in ("SP/2024", "SP/2023", "RJ/2024"):
        assert all(TableStore(spark, f"{base}/{folder}").exists(layer, name)
                   for layer, names in layers.LAYER_TABLES.items() for name in names)


def test_gold_tables_keep_their_names_in_later_sessions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "base"))
    layers.run_layers(spark, store, _sources(spark, tmp_path))
    publish_sql_names(store, "gold", layers.GOLD_SQL_NAMES)
    later = spark.newSession()
    assert attach_sql_tables(later, store.base) == sorted(layers.GOLD_SQL_NAMES)
    for name, table in layers.GOLD_SQL_NAMES.items():
        seen, stored = later.sql(f"SELECT * FROM {name}"), store.read("gold", table)
        assert seen.columns == stored.columns and sorted(seen.collect(), key=repr) == sorted(stored.collect(), key=repr)
        with pytest.raises(Exception):
            spark.newSession().table(name).collect()
    store.write(store.read("gold", "gold_municipal_volume").limit(1), "gold", "gold_municipal_volume")
    assert later.sql("SELECT COUNT(*) AS n FROM volume_por_municipio").first().n == 1
