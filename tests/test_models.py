"""Pressure profiles and the volume forest on planted structure (values made up for the tests)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from carepulse.plans import models

BASE_SCHEMA = (
    "municipio_codigo int, total_internacoes bigint, permanencia_media_dias double, "
    "estabelecimentos_distintos bigint, leitos_existentes_total double, leitos_sus_total double, "
    "internacoes_por_leito double"
)


def _planted_groups(spark):
    rnd = random.Random(7)
    rows = []
    code = 350000
    # (volume, stay, ratio) centres of three well-separated groups.
    for volume, stay, ratio in [(5000, 4.0, 20.0), (800, 12.0, 3.0), (100, 2.0, 0.5)]:
        for _ in range(12):
            code += 1
            v = int(volume * (1 + rnd.uniform(-0.05, 0.05)))
            r = ratio * (1 + rnd.uniform(-0.05, 0.05))
            rows.append((code, v, stay + rnd.uniform(-0.3, 0.3), 3, v / r, v / r / 2, round(r, 2)))
    # A municipality with zero beds: no ratio, still clustered.
    rows.append((359999, 120, 2.1, 1, 0.0, 0.0, None))
    return spark.createDataFrame(rows, BASE_SCHEMA)


def test_profiles_recover_groups_and_names(spark):
    base = _planted_groups(spark)
    prof = models.municipal_pressure_profiles(base).collect()
    assert len(prof) == 37
    by_group = {}
    for r in prof:
        if r.municipio_codigo == 359999:
            assert r.internacoes_por_leito is None
            continue
        by_group.setdefault((r.municipio_codigo - 350001) // 12, set()).add((r.cluster, r.perfil))
    assert all(len(v) == 1 for v in by_group.values())
    names = [next(iter(by_group[g]))[1] for g in range(3)]
    assert names == ["Alta pressão", "Estável", "Capacidade ociosa"]


def test_profiles_are_a_local_optimum(spark):
    base = _planted_groups(spark)
    choice = models.best_kmeans(base)
    z = models.standardize_features(base).join(choice.assignments, "municipio_codigo")
    cols = [f"z_{f}" for f in models.CLUSTER_FEATURES]
    pts = [(r.cluster, [r[c] for c in cols]) for r in z.collect()]
    centres = {}
    for c, p in pts:
        centres.setdefault(c, []).append(p)
    centres = {c: [sum(x) / len(ps) for x in zip(*ps)] for c, ps in centres.items()}

    def d2(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    for c, p in pts:
        assert d2(p, centres[c]) <= min(d2(p, q) for q in centres.values()) + 1e-9


def test_cluster_summary_counts_sum_to_base(spark):
    base = _planted_groups(spark)
    summary = models.cluster_profile_summary(models.municipal_pressure_profiles(base)).collect()
    assert sum(r.municipios for r in summary) == 37


def test_forest_finds_planted_driver(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(120):
        beds = rnd.uniform(10, 500)
        rows.append(
            (350000 + i, int(10 * beds + rnd.gauss(0, 20)), rnd.uniform(1, 10), rnd.randint(1, 5),
             beds, rnd.uniform(10, 500), None)
        )
    base = spark.createDataFrame(rows, BASE_SCHEMA)
    split = models.train_test_split(base)
    assert split.filter(F.col("conjunto") == "teste").count() == 24
    forest = models.fit_volume_forest(base, split, trees=40)
    preds = forest.predictions.collect()
    train_y = [r.total_internacoes for r in base.join(split.filter("conjunto = 'treino'"), "municipio_codigo").collect()]
    assert all(min(train_y) <= p.previsao <= max(train_y) for p in preds)
    scores = models.volume_drivers_scores(forest.predictions).first()
    ys = [p.total_internacoes for p in preds]
    mean = sum(ys) / len(ys)
    r2 = 1 - sum((p.total_internacoes - p.previsao) ** 2 for p in preds) / sum((y - mean) ** 2 for y in ys)
    assert abs(scores.r2 - r2) < 1e-9 and scores.n_teste == 24 and scores.r2 > 0.8
    imp = models.volume_feature_importances(forest).collect()
    assert imp[0].feature == "leitos_existentes_total"
    assert abs(sum(forest.model.featureImportances.toArray()) - 1) < 1e-9


def test_scores_null_r2_for_constant_target(spark):
    df = spark.createDataFrame([(1, 5, 4.0), (2, 5, 6.0)], "municipio_codigo int, total_internacoes bigint, previsao double")
    row = models.volume_drivers_scores(df).first()
    assert row.r2 is None and row.mae == 1.0 and row.n_teste == 2
