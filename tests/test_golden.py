"""The hand-computed case through bronze, silver and gold."""

from __future__ import annotations

from carepulse.plans import bronze

from .golden import claims_df


def test_coverage_report_and_failure(spark):
    import pytest

    from carepulse.config import Slice

    claims = claims_df(spark)
    gaps = bronze.missing_months(claims, Slice(months=(2, 6, 7, 8, 12))).collect()
    assert [(r.ano_competencia, r.mes_competencia) for r in gaps] == [("2024", "07")]
    with pytest.raises(bronze.NoSourceData):
        bronze.missing_months(claims, Slice(state="MG"))
