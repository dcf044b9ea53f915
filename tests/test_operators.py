"""Histogram, exact quantiles, exact sampling and splits, z-scores, latest-per-key, top-k."""

from __future__ import annotations

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carepulse.operators import (
    equal_width_histogram,
    exact_quantiles,
    exact_sample,
    exact_split,
    latest_per_key,
    top_k,
    zscores,
)
from carepulse.operators import latest
from carepulse.plans import audits
from carepulse.sources.admissions import CLAIM_COLUMNS


def _ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def _numpy_like_bins(values, bins):
    lo, hi = min(values), max(values)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    counts = [0] * bins
    for v in values:
        counts[min(math.floor((v - lo) * bins / (hi - lo)), bins - 1)] += 1
    return counts


def test_histogram_last_bin_holds_maximum(spark):
    values = [0, 1, 2, 59, 60, 60]
    rows = equal_width_histogram(_ints(spark, values), F.col("x"), 30).collect()
    assert len(rows) == 30
    assert [r["count"] for r in rows] == _numpy_like_bins(values, 30)
    assert rows[-1]["count"] == 3 and rows[0].lo == 0.0 and rows[-1].hi == 60.0


def test_histogram_constant_column_lands_in_middle_bin(spark):
    rows = equal_width_histogram(_ints(spark, [7, 7, 7]), F.col("x"), 30).collect()
    assert [r.bin for r in rows if r["count"]] == [15]
    assert rows[0].lo == 6.5 and rows[-1].hi == 7.5


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=200), min_size=1, max_size=60))
def test_histogram_matches_brute_force(spark, values):
    rows = equal_width_histogram(_ints(spark, values), F.least(F.col("x"), F.lit(60)), 30).collect()
    assert [r["count"] for r in rows] == _numpy_like_bins([min(v, 60) for v in values], 30)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=80))
def test_exact_quantiles_match_definition(spark, values):
    qs = (0.5, 0.9, 0.99)
    got = exact_quantiles(_ints(spark, values), F.col("x"), qs, ["a", "b", "c"]).first()
    ordered = sorted(values)
    want = [ordered[max(1, math.ceil(q * len(values))) - 1] for q in qs]
    assert [got.a, got.b, got.c] == want


def test_exact_sample_size_repeats_and_repeatability(spark):
    values = [i % 7 for i in range(500)]  # heavy repeats
    df = _ints(spark, values).repartition(5)
    s1 = exact_sample(df, 60, seed=3)
    rows1 = sorted(r.x for r in s1.collect())
    assert len(rows1) == 60
    for v in set(rows1):
        assert rows1.count(v) <= values.count(v)
    assert sorted(r.x for r in exact_sample(df, 60, seed=3).collect()) == rows1
    assert exact_sample(df, 10_000, seed=3).count() == 500


def test_exact_sample_is_roughly_uniform(spark):
    df = spark.range(20_000).withColumn("low", F.col("id") < 5_000)
    sample = exact_sample(df, 4_000, seed=11)
    share = sample.filter("low").count() / 4_000
    se = math.sqrt(0.25 * 0.75 / 4_000)
    assert abs(share - 0.25) < 4 * se


def test_exact_split_sizes_disjoint_complete(spark):
    df = spark.createDataFrame([(i,) for i in range(11)], "municipio_codigo int")
    train, test = exact_split(df, ["municipio_codigo"], 0.2, 42)
    tr = {r.municipio_codigo for r in train.collect()}
    te = {r.municipio_codigo for r in test.collect()}
    assert (len(tr), len(te)) == (8, 3)
    assert tr.isdisjoint(te) and tr | te == set(range(11))
    again = {r.municipio_codigo for r in exact_split(df.repartition(3), ["municipio_codigo"], 0.2, 42)[1].collect()}
    assert again == te


def test_zscores_population_sd_and_constant(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, None)], "k int, a double, b double")
    rows = zscores(df, ["a", "b"]).orderBy("k").collect()
    assert [round(r.z_a, 4) for r in rows] == [-1.2247, 0.0, 1.2247]
    b = [r.z_b for r in rows]
    assert b[0] == b[1] and b[2] < 0  # NULL counts as 0
    const = zscores(spark.createDataFrame([(4.0,), (4.0,)], "a double"), ["a"]).collect()
    assert [r.z_a for r in const] == [0.0, 0.0]


@pytest.mark.parametrize("crowded", [latest.CROWDED_ROWS, 100])
def test_latest_of_many_equals_latest_per_key(spark, monkeypatch, crowded):
    monkeypatch.setattr(latest, "CROWDED_ROWS", crowded)
    # A third of the rows belong to one key; some have none.
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 'often', if(id % 100 = 1, null, concat('k', id % 700))) AS k", "hash(id) AS v", "id % 5 AS w")
    found = latest.latest_of_many(df, ["k"], [F.col("v").desc(), F.col("w")])
    assert found.columns == df.columns
    assert sorted(map(str, found.collect())) == sorted(
        map(str, latest_per_key(df, ["k"], [F.col("v").desc(), F.col("w")]).collect()))


def test_current_claims_are_sorted_only_after_the_shuffle(spark):
    claims = spark.range(10).select(*(F.col("id").cast("string").alias(c) for c in CLAIM_COLUMNS[:-1]),
                                    F.current_timestamp().alias("loaded_at"))
    plan = audits.dedup_corrected_claims(claims)._jdf.queryExecution().sparkPlan().toString()
    others = plan[:plan.index("LeftAnti")]
    assert "WindowGroupLimit" in others and "REPARTITION_BY_COL" in others[others.rindex("WindowGroupLimit"):]


def test_latest_per_key_with_a_hot_key(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", 1), ("cold", 2)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    got = {r.k: r.v for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert got == {"hot": 2999, "cold": 2}


def test_top_k_positions_break_ties(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "code string, n int")
    rows = [tuple(r) for r in top_k(df, 3, [F.desc("n"), F.asc("code")]).collect()]
    assert rows == [(1, "c", 9), (2, "a", 5), (3, "b", 5)]


def test_flatten_struct_dotted_leaves(spark):
    from carepulse.operators import flatten_struct

    df = spark.createDataFrame(
        [(1, (5, ("x", 2.0)), [1, 2]), (2, None, None)],
        "k int, t struct<codigo: int, inner: struct<nome: string, v: double>>, l array<int>",
    )
    out = flatten_struct(df, "t")
    assert out.columns == ["k", "l", "t.codigo", "t.inner.nome", "t.inner.v"]
    rows = [tuple(r) for r in out.orderBy("k").collect()]
    assert rows == [(1, [1, 2], 5, "x", 2.0), (2, None, None, None, None)]


def test_value_counts_most_frequent_first(spark):
    from carepulse.operators import value_counts

    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("a",), ("c",)], "p string")
    assert [tuple(r) for r in value_counts(df, "p").collect()] == [("a", 2), ("b", 2), ("c", 1), (None, 1)]


def test_histogram_single_pass_mode_agrees(spark):
    values = [0, 0, 1, 5, 5, 5, 17, 60, 60, 33]
    df = _ints(spark, values)
    a = [tuple(r) for r in equal_width_histogram(df, F.col("x"), 30).collect()]
    b = [tuple(r) for r in equal_width_histogram(df, F.col("x"), 30, few_distinct_values=True).collect()]
    assert a == b
