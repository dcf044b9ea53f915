"""The command line, run in-process on the smallest tables."""

from __future__ import annotations

from carepulse.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "gold_pressure_indicator" in listed and "run_all_layers" in listed
    assert listed == job_names()


def test_job_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "indicador")
    assert main(["job", "gold_pressure_indicator", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_layers_command(spark, data_root, tmp_path, capsys):
    assert main(["layers", f"{data_root}/sf0.001", str(tmp_path / "lake")]) == 0
    assert "gold_pressure_indicator" in capsys.readouterr().out


def test_analysis_after_layers(spark, data_root, tmp_path, capsys):
    import os

    from carepulse.plans.analysis import ANALYSIS_TABLES

    lake = str(tmp_path / "lake")
    assert main(["layers", f"{data_root}/sf0.001", lake]) == 0
    assert main(["analysis", lake]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in ANALYSIS_TABLES)
    csv = spark.read.option("header", "true").csv(f"{lake}/analysis/municipios_com_cluster.csv")
    assert "perfil" in csv.columns
    assert csv.count() == spark.read.parquet(f"{lake}/analysis/model_base").count()
    assert os.path.isdir(f"{lake}/analysis/volume_feature_importances")


def test_job_csv_export_replaces_previous(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["job", "top_diagnoses", f"{data_root}/sf0.001", out, "--format", "csv"]) == 0
    assert main(["job", "top_diagnoses", f"{data_root}/sf0.001", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["posicao", "diagnostico_principal", "total_internacoes"]
    assert back.count() == 20
