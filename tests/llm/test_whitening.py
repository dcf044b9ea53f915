"""Whitening against a plain eigendecomposition, on vectors built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepulse.llm.queries import whitened_vectors
from carepulse.llm.whitening import fixed_point, main_components, whiten


@pytest.mark.parametrize("shape", ["flat", "one strong direction", "few directions", "steep"])
def test_components_equal_a_plain_eigendecomposition(shape):
    random = np.random.default_rng(3)
    vectors = random.standard_normal((5000, 48))
    if shape == "one strong direction":
        vectors[:, 7] *= 1000
    elif shape == "few directions":
        vectors = vectors[:, :9] @ random.standard_normal((9, 48))
    elif shape == "steep":
        vectors *= np.geomspace(1e-3, 1e3, 48)
    covariance = np.cov(vectors.T, bias=True)
    values, directions = main_components(lambda block: covariance @ block, 48, 20)
    wanted, axes = np.linalg.eigh(covariance)
    count = 9 if shape == "few directions" else 20
    assert len(values) == count and np.allclose(values, wanted[::-1][:count], rtol=1e-9)
    assert np.allclose(np.abs((directions * axes[:, ::-1][:, :count]).sum(axis=0)), 1, atol=1e-10)


def test_the_job_whitens_usable_rows(spark, tmp_path):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((300, 40)).astype("float32").tolist()
    vectors += [None, [None] + [0.0] * 39, [float("nan")] * 40, [float("inf")] + [0.0] * 39, vectors[0], [1.0, 2.0], [], [1e30] * 40]
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    rows = whitened_vectors(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    kept = [*range(300), 304]
    assert rows.vec_id.unique().tolist() == kept and len(rows) == 32 * len(kept) and set(rows.n) == {301}
    whole = np.array([[int(np.floor(64 * float(entry))) + 1_000_000 for entry in vectors[i]] for i in kept])
    apart = 301 * whole - whole.sum(axis=0)
    assert rows.deviation.tolist() == np.repeat((apart**2).sum(axis=1), 32).tolist()
    centred = apart / 301
    values, axes = np.linalg.eigh(centred.T @ centred / 301)
    wanted = (centred @ axes / np.sqrt(values))[:, ::-1][:, :32]
    found = rows.whitened.to_numpy().reshape(-1, 32)
    assert np.allclose(np.abs((wanted * found).mean(axis=0)), 1)
    assert np.allclose(found, wanted * np.sign((wanted * found).sum(axis=0)), atol=1e-9)
    assert np.allclose(rows.explained[:32], (values / values.sum())[::-1][:32]) and rows.identity_error.max() < 1e-9


def test_tables_without_spread_have_no_components(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, v array<double>").withColumn(
        "v", fixed_point(F.col("v"), 10)).selectExpr("*", "'x' whitened")
    for vectors, count in ((rows, 2), (rows.limit(1), 1), (rows.limit(0), 0)):
        whitened, model = whiten(vectors, "v")
        assert model.rows == count and len(model.variances) == 0
        assert [tuple(row) for row in whitened.select("whitened", "deviation").collect()] == [([], 0)] * count
