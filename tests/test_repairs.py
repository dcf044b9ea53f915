"""Stops, restarts, odd files and hand-computed results of the jobs over landed sources."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepulse import jobs
from carepulse.config import Slice
from carepulse.functions import parse_date
from carepulse.plans import layers
from carepulse.sources.admissions import read_admission_files
from carepulse.sources.beds import read_bed_csv
from carepulse.sources.landed import LandedSources
from carepulse.sources.tables import TableStore, current_path, replace_table
from carepulse.streaming import admissions as streams
from carepulse.streaming.incremental import load_bronze_incrementally

from .golden import beds_df, claims_df


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("landed"))
    claims_df(spark).write.parquet(f"{folder}/admission_claims.parquet")
    beds_df(spark).write.parquet(f"{folder}/bed_reports.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(row) for row in (df.select(*columns) if columns else df).collect()), key=repr)


def test_facility_results_by_hand(spark, landed):
    assert rows(jobs.facility_pressure(spark, landed), "cnes", "internacoes_por_leito") == [
        (1, 0.27), (2, 0.5), (3, None), (4, None)]
    assert rows(jobs.silver_crosswalk(spark, landed)) == [
        (1, 355030), (2, 350950), (2, 355030), (3, 351880), (4, 354850)]
    assert rows(jobs.facilities_in_several_municipalities(spark, landed), "cnes") == [(2,)]
    assert rows(jobs.beds_without_admissions(spark, landed), "cnes") == [(5,)]
    assert rows(jobs.silver_facility_capacity(spark, landed), "cnes", "leitos_existentes_media") == [
        (1, 11.0), (2, 4.0), (3, 0.0), (5, 50.0)]


def test_municipal_results_by_hand(spark, landed):
    assert rows(jobs.gold_municipal_capacity(spark, landed), "municipio_codigo", "leitos_existentes_total") == [
        (350950, 4.0), (351880, 0.0), (355030, 15.0)]
    assert rows(jobs.approx_distinct_facilities_by_municipality(spark, landed)) == [
        (350950, 2, 1), (351880, 1, 1), (354850, 1, 1), (355030, 3, 2)]
    assert [row.total_internacoes for row in jobs.seasonality_chart_series(spark, landed).collect()] == [2, 2, 2, 2]
    assert rows(jobs.pressure_by_public_beds(spark, landed))[0][0] == 350950


def test_a_layer_job_stores_what_it_returns_for_any_slice(spark, landed, tmp_path):
    rio = Slice(state="RJ", months=(2,))
    returned = jobs.gold_municipal_volume(spark, landed, str(tmp_path), rio)
    assert rows(returned, "municipio_codigo", "total_internacoes") == [(330455, 1)]
    assert rows(returned) == rows(TableStore(spark, str(tmp_path)).read("gold", "gold_municipal_volume"))


def test_readers_see_the_old_table_during_a_swap_and_rename_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(3), "gold", "t")
    os.makedirs(tmp_path / "gold/_staging", exist_ok=True)
    os.rename(tmp_path / "gold/t", tmp_path / "gold/_staging/t.previous")
    assert store.read("gold", "t").count() == 3 and store.exists("gold", "t")
    assert not (tmp_path / "gold/t").exists()
    assert replace_table(spark.range(5), store.path("gold", "t")) == 5
    assert store.read("gold", "t").count() == 5
    assert current_path(spark, str(tmp_path / "gold/none")) is None


def test_the_first_failing_table_stops_the_run(spark, landed, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path))
    for name in ("bronze_admissions", "bronze_beds"):
        getattr(jobs, name)(spark, landed, str(tmp_path))
    store.write(spark.range(1), "silver", "silver_facility_capacity")

    def fail(*_):
        raise RuntimeError("made-up failure")

    monkeypatch.setattr(layers.silver, "silver_admissions", fail)
    with pytest.raises(RuntimeError):
        layers.run_layers(spark, store, None, ("silver",))
    assert spark.read.parquet(store.path("silver", "silver_facility_capacity")).columns == ["id"]


def test_bed_text_with_quotes_delimiters_and_backslashes(spark, tmp_path):
    header = "COMP;UF;MUNICIPIO;CNES;NOME_ESTABELECIMENTO;LEITOS_EXISTENTES;LEITOS_SUS;UTI_TOTAL_EXIST;UTI_TOTAL_SUS"
    lines = [header, '202402;SP;S\xe3o Paulo;0000001;"HOSPITAL ""SANTA; RITA""";7;1;0;0',
             '202402;SP;X;0000002;"CASA\\";8;1;0;0']
    (tmp_path / "bed_reports.csv").write_bytes("\n".join(lines).encode("latin-1"))
    expected = [("0000001", 'HOSPITAL "SANTA; RITA"', 7), ("0000002", "CASA\\", 8)]
    columns = ("CNES", "NOME_ESTABELECIMENTO", "LEITOS_EXISTENTES")
    assert rows(read_bed_csv(spark, f"{tmp_path}/bed_reports.csv"), *columns) == expected
    assert rows(LandedSources(spark, f"file://{tmp_path}").bed_reports(), *columns) == expected


def test_rows_of_equally_named_files_have_their_own_identity(spark, tmp_path):
    for month in ("01", "02"):
        claims_df(spark).coalesce(1).write.parquet(f"{tmp_path}/claims/month={month}")
        folder = tmp_path / "claims" / f"month={month}"
        part = next(folder.glob("part-*.parquet"))
        (folder / f".{part.name}.crc").rename(folder / ".same name.parquet.crc")
        part.rename(folder / "same name.parquet")
    read = read_admission_files(spark, f"{tmp_path}/claims", row_ids=True)
    assert read.select("_arquivo", "_linha").distinct().count() == read.count() == 26
    assert {row[0] for row in read.select("_arquivo").distinct().collect()} == {
        "claims/month=01/same name.parquet", "claims/month=02/same name.parquet"}


def test_year_zero_is_no_date(spark):
    dates = spark.createDataFrame([("00000101",), ("00010101",)], "d string").select(parse_date("d"))
    assert [row[0] is None for row in dates.collect()] == [True, False]


def test_an_unfinished_batch_is_written_again_and_other_cutoffs_raise(spark, tmp_path):
    table = f"{tmp_path}/bronze"
    assert load_bronze_incrementally(claims_df(spark), table, stop_after=0).count() == 0
    assert load_bronze_incrementally(claims_df(spark), table).count() == 10
    last = next((tmp_path / "bronze").glob("lote=*-aberto"))
    (last / "_SUCCESS").unlink()
    assert load_bronze_incrementally(claims_df(spark), table).count() == 10
    with pytest.raises(ValueError):
        load_bronze_incrementally(claims_df(spark), table, cutoffs=("2024-01-01",))
    with pytest.raises(Exception):
        load_bronze_incrementally(claims_df(spark), "nosuchscheme://somewhere/bronze")


def test_a_claim_table_continues_with_a_new_checkpoint(spark, tmp_path):
    def claims(value, when):
        return claims_df(spark).limit(4).withColumn("VAL_TOT", F.lit(value)).withColumn(
            "loaded_at", F.to_timestamp(F.lit(when)))

    claims("2.00", "2024-05-01").write.parquet(f"{tmp_path}/new")
    claims("1.00", "2024-03-01").write.parquet(f"{tmp_path}/old")
    table = f"{tmp_path}/table"
    streams.stream_claim_dedup(spark, f"{tmp_path}/new", table, f"{tmp_path}/check1")
    current = streams.stream_claim_dedup(spark, f"{tmp_path}/old", table, f"{tmp_path}/check2")
    assert rows(current, "VAL_TOT") == [("2.00",)] * 4


def test_streamed_indicators_equal_the_batch_jobs(spark, landed, tmp_path):
    source = f"{landed}/admission_claims.parquet"
    pressure = streams.stream_pressure_indicator(
        spark, source, jobs.silver_facility_capacity(spark, landed), f"{tmp_path}/p", f"{tmp_path}/pc")
    assert rows(pressure) == rows(jobs.gold_pressure_indicator(spark, landed))
    volume = streams.stream_municipal_volume(spark, source, f"{tmp_path}/v", f"{tmp_path}/vc")
    assert rows(volume) == rows(jobs.gold_municipal_volume(spark, landed))
