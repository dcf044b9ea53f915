"""Shapes of the physical plans that the jobs rely on at scale."""

from __future__ import annotations

from carepulse import jobs


def _plan(df) -> str:
    """The executed physical plan; with adaptive execution, its final version only."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


def test_indicator_scans_claims_once_with_pushdown(spark, sf001):
    plan = _plan(jobs._indicator(spark, sf001))
    assert plan.count("admission_claims.parquet") == 1
    assert "StringStartsWith(UF_ZI,35)" in plan and "EqualTo(ANO_CMPT,2024)" in plan
    # Only the fields the indicator needs are read.
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "admission_claims" in line)
    columns = {c.split("#")[0] for c in scan.split("[", 1)[1].split("]", 1)[0].split(",")}
    assert columns == {"UF_ZI", "ANO_CMPT", "MES_CMPT", "MUNIC_MOV", "DIAS_PERM", "VAL_TOT", "CNES"}
    assert "partial_count" in plan


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    from carepulse.plans import audits
    from carepulse.sources.landed import LandedSources

    plan = _plan(audits.dedup_corrected_claims(LandedSources(spark, sf001).admission_claims()))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_registry_runs_are_capped_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.registry_page_cutoff(spark, sf001))
    assert "WindowGroupLimit [crawl_id" in plan and "100, Partial" in plan


def test_duplicate_rows_pre_aggregate_on_the_map_side(spark, sf001):
    plan = _plan(jobs.duplicate_admission_rows(spark, sf001))
    assert "partial_count" in plan
