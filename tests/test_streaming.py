"""Incremental and streaming loads: restarts neither lose nor double rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from carepulse.plans import audits, bronze
from carepulse.sources.admissions import ADMISSION_FIELDS, CLAIM_COLUMNS
from carepulse.streaming import admissions as streams
from carepulse.streaming.incremental import load_bronze_incrementally

from .golden import ADMISSIONS, claims_df


def _claims(spark):
    """The golden claims, each landing a month apart, plus a corrected resubmission and a repeat."""
    df = claims_df(spark, ADMISSIONS)
    landed = [
        tuple(r)[:-1] + (dt.datetime(2024, 3, 1) + dt.timedelta(days=30 * i),)
        for i, r in enumerate(df.collect())
    ]
    first = landed[0]
    fix = list(first)
    fix[CLAIM_COLUMNS.index("MES_CMPT")] = "06"
    fix[CLAIM_COLUMNS.index("VAL_TOT")] = "150.00"
    fix[CLAIM_COLUMNS.index("loaded_at")] = dt.datetime(2025, 1, 1)
    rows = landed + [tuple(fix), landed[3]]
    return spark.createDataFrame(rows, df.schema)


def _land(df, landing, months):
    part = df.filter(F.month("loaded_at").isin(*months) & (F.year("loaded_at") == 2024)) if months else df.filter(
        F.year("loaded_at") == 2025
    )
    part.coalesce(1).write.mode("append").parquet(landing)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_incremental_stop_and_resume(spark, tmp_path):
    claims = _claims(spark)
    path = str(tmp_path / "bronze")
    cutoffs = ("2024-06-01 00:00:00", "2024-10-01 00:00:00")
    first = load_bronze_incrementally(claims, path, cutoffs=cutoffs, stop_after=1)
    # A batch stopped part-way: some data written, no success marker.
    stopped = f"{path}/lote=20240601000000-20241001000000"
    claims.limit(3).select(*ADMISSION_FIELDS, "source_file", "loaded_at").write.parquet(stopped)
    os.remove(f"{stopped}/_SUCCESS")
    assert first.count() <= load_bronze_incrementally(claims, path, cutoffs=cutoffs, stop_after=0).count()
    final = load_bronze_incrementally(claims, path, cutoffs=cutoffs)
    again = load_bronze_incrementally(claims, path, cutoffs=cutoffs)
    cols = [*ADMISSION_FIELDS, "source_file", "loaded_at"]
    want = claims.filter(bronze.DEFAULT_SLICE.admission_filter()).select(*cols)
    assert _rows(final, cols) == _rows(want, cols) == _rows(again, cols)


def test_stream_bronze_restart_from_checkpoint(spark, tmp_path):
    claims = _claims(spark)
    landing, table, cp = (str(tmp_path / n) for n in ("landing", "table", "cp"))
    _land(claims, landing, range(1, 7))
    streams.stream_bronze_admissions(spark, landing, table, cp, files_per_batch=1)
    _land(claims, landing, range(7, 13))
    _land(claims, landing, None)
    out = streams.stream_bronze_admissions(spark, landing, table, cp, files_per_batch=1)
    out = streams.stream_bronze_admissions(spark, landing, table, cp, files_per_batch=1)
    cols = [*ADMISSION_FIELDS, "source_file", "loaded_at"]
    want = claims.filter(bronze.DEFAULT_SLICE.admission_filter()).select(*cols)
    assert _rows(out, cols) == _rows(want, cols)


def test_stream_dedup_any_arrival_order(spark, tmp_path):
    claims = _claims(spark)
    landing = str(tmp_path / "landing")
    # Newest files first: the corrected version arrives before the original.
    for months in (None, [7, 8, 9, 10, 11, 12], [1, 2, 3, 4, 5, 6]):
        _land(claims, landing, months)
    out = streams.stream_claim_dedup(spark, landing, str(tmp_path / "t"), str(tmp_path / "cp"), files_per_batch=1)
    want = audits.dedup_corrected_claims(claims)
    assert out.count() == len(ADMISSIONS)
    assert _rows(out, CLAIM_COLUMNS) == _rows(want, CLAIM_COLUMNS)
    fixed = out.filter(F.col("N_AIH") == "3500000000000").first()
    assert (fixed.MES_CMPT, fixed.VAL_TOT) == ("06", "150.00")
    assert os.path.isdir(str(tmp_path / "cp"))


def test_upsert_current_claims_is_idempotent_and_order_free(spark, tmp_path):
    from carepulse.sources.tables import upsert_latest

    claims = _claims(spark)
    path = str(tmp_path / "current")
    order = audits.claim_version_order()
    newer = claims.filter(F.year("loaded_at") == 2025)
    older = claims.filter(F.year("loaded_at") == 2024)
    upsert_latest(spark, path, audits.dedup_corrected_claims(newer), ["N_AIH"], order)
    upsert_latest(spark, path, audits.dedup_corrected_claims(older), ["N_AIH"], order)
    upsert_latest(spark, path, audits.dedup_corrected_claims(older), ["N_AIH"], order)
    got = spark.read.parquet(path)
    want = audits.dedup_corrected_claims(claims)
    assert _rows(got, CLAIM_COLUMNS) == _rows(want, CLAIM_COLUMNS)


def test_streams_before_anything_landed(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    out = streams.stream_bronze_admissions(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c1"))
    assert out.count() == 0 and out.columns == [*ADMISSION_FIELDS, "source_file", "loaded_at"]
    season = streams.stream_monthly_seasonality(spark, str(landing), str(tmp_path / "s"), str(tmp_path / "c2"))
    assert season.count() == 0 and season.columns[0] == "mes_competencia"


def test_empty_batches_and_empty_dedup_stream(spark, tmp_path):
    claims = _claims(spark).limit(0)
    out = load_bronze_incrementally(claims, str(tmp_path / "b"))
    assert out.count() == 0 and out.columns == [*ADMISSION_FIELDS, "source_file", "loaded_at"]
    landing = tmp_path / "landing"
    landing.mkdir()
    cur = streams.stream_claim_dedup(spark, str(landing), str(tmp_path / "t"), str(tmp_path / "c"))
    assert cur.count() == 0 and cur.columns == list(CLAIM_COLUMNS)


def test_service_mode_then_catch_up_share_one_checkpoint(spark, tmp_path):
    claims = _claims(spark)
    landing, table, cp = (str(tmp_path / n) for n in ("landing", "table", "cp"))
    _land(claims, landing, range(1, 7))
    service = streams.start_bronze_stream(spark, landing, table, cp, every="1 second")
    try:
        service.processAllAvailable()
    finally:
        service.stop()
    _land(claims, landing, range(7, 13))
    _land(claims, landing, None)
    out = streams.stream_bronze_admissions(spark, landing, table, cp)
    cols = [*ADMISSION_FIELDS, "source_file", "loaded_at"]
    want = claims.filter(bronze.DEFAULT_SLICE.admission_filter()).select(*cols)
    assert _rows(out, cols) == _rows(want, cols)
    dedup = streams.start_claim_dedup_stream(spark, landing, str(tmp_path / "cur"), str(tmp_path / "cp2"), every="1 second")
    try:
        dedup.processAllAvailable()
    finally:
        dedup.stop()
    current = streams.current_claims(spark, str(tmp_path / "cur"))
    assert _rows(current, CLAIM_COLUMNS) == _rows(audits.dedup_corrected_claims(claims), CLAIM_COLUMNS)
