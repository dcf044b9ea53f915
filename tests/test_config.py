"""The analysed slice and its predicates."""

from __future__ import annotations

import pytest

from carepulse.config import DEFAULT_SLICE, STATE_CODES, TWO_YEAR_SLICE, Slice


def test_default_slice():
    assert DEFAULT_SLICE.state_code == "35"
    assert DEFAULT_SLICE.year_texts == ("2024",)
    assert DEFAULT_SLICE.month_texts == ("02", "06", "08", "12")
    assert DEFAULT_SLICE.periods == (202402, 202406, 202408, 202412)
    assert len(TWO_YEAR_SLICE.periods) == 24
    assert len(STATE_CODES) == 27


@pytest.mark.parametrize("kwargs", [{"state": "XX"}, {"months": (0,)}, {"months": (13,)}, {"years": ()}])
def test_invalid_slices_are_refused(kwargs):
    with pytest.raises(ValueError):
        Slice(**kwargs)


def test_slice_predicates_match_exact_text(spark):
    rows = [
        ("355030", "2024", "02"),
        ("355030", "2024", "2"),  # unpadded month does not match
        (" 355030", "2024", "02"),  # leading space does not match
        ("330455", "2024", "02"),
        (None, "2024", "02"),
        ("355030", "2023", "02"),
    ]
    df = spark.createDataFrame(rows, "UF_ZI string, ANO_CMPT string, MES_CMPT string")
    kept = df.filter(DEFAULT_SLICE.admission_filter()).collect()
    assert [tuple(r) for r in kept] == [("355030", "2024", "02")]
    beds = spark.createDataFrame([("SP", 202402), ("SP", 202403), ("sp", 202402), ("RJ", 202402)], "UF string, COMP long")
    assert [tuple(r) for r in beds.filter(DEFAULT_SLICE.bed_filter()).collect()] == [("SP", 202402)]
