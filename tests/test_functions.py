"""Parsing, rounding and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepulse.functions import (
    decode_sex,
    month_label,
    parse_date,
    parse_double,
    parse_int,
    round_half_away,
    round_half_even,
    safe_ratio,
    thousands_dot,
)


def _one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


def test_parse_int_rules(spark):
    cases = {
        "0012": 12, " 12 ": 12, "\t7\n": 7, "12.5": 13, "-12.5": -13, "3.0": 3, "1e2": 100,
        "": None, "x": None, "NA": None, "3000000000": None, "-1": -1, "+7": 7, "NaN": None, None: None,
        "\uff11\uff12": None, "\uff11\uff12.5": None,
    }
    rows = _one_col(spark, list(cases)).select("x", parse_int("x").alias("v")).collect()
    assert {r.x: r.v for r in rows} == cases


def test_parse_double_rules(spark):
    cases = {
        "100.00": 100.0, "-1.00": -1.0, "1234,56": None, "NaN": None, "Infinity": None, "1e999": None,
        "": None, " 12.5 ": 12.5, ".5": 0.5, "1e2": 100.0, "1.5d": None, None: None,
    }
    rows = _one_col(spark, list(cases)).select("x", parse_double("x").alias("v")).collect()
    assert {r.x: r.v for r in rows} == cases


def test_parse_date_rules(spark):
    cases = {
        "20240229": dt.date(2024, 2, 29), "20240230": None, "2024021": None, "00000000": None,
        "20241331": None, " 20240105 ": dt.date(2024, 1, 5), "": None, None: None,
    }
    rows = _one_col(spark, list(cases)).select("x", parse_date("x").alias("v")).collect()
    assert {r.x: r.v for r in rows} == cases


def test_decode_sex(spark):
    rows = _one_col(spark, ["1", "3", "2", None, " 1"]).select("x", decode_sex("x").alias("v")).collect()
    assert [r.v for r in rows] == ["Masculino", "Feminino", "Ignorado", "Ignorado", "Ignorado"]


@pytest.mark.parametrize(
    "value, places, expected",
    [(2.5, 0, 3.0), (-2.5, 0, -3.0), (10.5, 0, 11.0), (1.005, 2, 1.0), (0.285, 2, 0.28), (42.25, 1, 42.3)],
)
def test_round_half_away(spark, value, places, expected):
    got = spark.range(1).select(round_half_away(F.lit(value), places).alias("v")).first().v
    assert got == expected


def test_round_half_even(spark):
    got = spark.range(1).select(
        round_half_even(F.lit(0.5), 0).alias("a"),
        round_half_even(F.lit(1.5), 0).alias("b"),
        round_half_even(F.lit(0.1235), 3).alias("c"),
    ).first()
    assert (got.a, got.b) == (0.0, 2.0)
    assert got.c in (0.123, 0.124)


def test_safe_ratio_zero_and_null(spark):
    df = spark.createDataFrame([(5, 0.0), (5, None), (5, 2.0)], "a long, b double")
    assert [r.v for r in df.select(safe_ratio(F.col("a"), F.col("b")).alias("v")).collect()] == [None, None, 2.5]


def test_month_label_and_thousands(spark):
    df = spark.createDataFrame([("02", 1234567), ("12", 999), ("2", 0), (None, 1000)], "m string, n long")
    rows = df.select(month_label(F.col("m")).alias("l"), thousands_dot(F.col("n")).alias("t")).collect()
    assert [(r.l, r.t) for r in rows] == [("Fev", "1.234.567"), ("Dez", "999"), (None, "0"), (None, "1.000")]


def _python_parse_int(text):
    """The integer rule written out in plain Python, for comparison."""
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not t or any(ch not in "0123456789+-.eE" for ch in t):
        return None
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    if not d.is_finite() or abs(d) >= Decimal(10) ** 20:
        return None
    v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -(2**31) <= v < 2**31 else None


_number_text = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False).map(str),
    st.from_regex(r"\A[ ]?0{0,3}[0-9]{1,6}(\.[05])?[ ]?\Z"),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(_number_text, min_size=1, max_size=40))
def test_parse_int_matches_plain_rule(spark, texts):
    rows = _one_col(spark, texts).select("x", parse_int("x").alias("v")).collect()
    for r in rows:
        assert r.v == _python_parse_int(r.x), r.x
