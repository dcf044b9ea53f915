"""Readers of the landed sources and the table store."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from carepulse.sources.admissions import CLAIM_COLUMNS, read_admission_files
from carepulse.sources.beds import detect_delimiter, read_bed_csv
from carepulse.sources.tables import TableStore, recover, register_sql_table, replace_table

HEADER = ["COMP", "REGIAO", "UF", "MUNICIPIO", "CNES", "NOME_ESTABELECIMENTO", "DS_TIPO_UNIDADE",
          "LEITOS_EXISTENTES", "LEITOS_SUS", "UTI_TOTAL_EXIST", "UTI_TOTAL_SUS", "EXTRA"]


@pytest.mark.parametrize("sep", [";", ","])
def test_latin1_bed_csv_keeps_accents_and_zeros(spark, tmp_path, sep):
    rows = [
        ["202402", "SUDESTE", "SP", "SÃO JOÃO", "0012345", "HOSPITAL SÃO LUÍS", "GERAL", "10", "8", "2", "", "x"],
        ["202406", "SUDESTE", "SP", "SÃO JOÃO", "0012345", "HOSPITAL SÃO LUÍS", "GERAL", "11", "", "2", "1", "y"],
    ]
    path = tmp_path / "leitos.csv"
    text = "\n".join(sep.join(r) for r in [HEADER, *rows]) + "\n"
    path.write_bytes(text.encode("latin-1"))
    assert detect_delimiter(spark, str(path)) == sep
    df = read_bed_csv(spark, str(path))
    got = df.orderBy("COMP").collect()
    assert got[0].MUNICIPIO == "SÃO JOÃO" and got[0].CNES == "0012345"
    assert got[0].NOME_ESTABELECIMENTO == "HOSPITAL SÃO LUÍS"
    assert (got[0].COMP, got[0].LEITOS_EXISTENTES, got[0].UTI_TOTAL_SUS) == (202402, 10, None)
    assert got[1].LEITOS_SUS is None
    assert dict(df.dtypes)["COMP"] == "bigint"
    assert df.columns[9:] == ["REGIAO", "DS_TIPO_UNIDADE", "EXTRA"]


def test_bed_supply_counts_rows_identical_in_every_column_once(spark):
    from carepulse.plans.indicators import monthly_bed_supply

    # Rows equal in the nine kept fields but not in the unit type are two reports.
    rows = [
        (202402, "SUDESTE", "SP", "A", "0000001", "H", "GERAL", 10, 8, 2, 1),
        (202402, "SUDESTE", "SP", "A", "0000001", "H", "GERAL", 10, 8, 2, 1),
        (202402, "SUDESTE", "SP", "A", "0000001", "H", "DIA", 10, 8, 2, 1),
    ]
    schema = (
        "COMP bigint, REGIAO string, UF string, MUNICIPIO string, CNES string, NOME_ESTABELECIMENTO string, "
        "DS_TIPO_UNIDADE string, LEITOS_EXISTENTES bigint, LEITOS_SUS bigint, UTI_TOTAL_EXIST bigint, "
        "UTI_TOTAL_SUS bigint"
    )
    from carepulse.sources.beds import _typed

    got = monthly_bed_supply(_typed(spark.createDataFrame(rows, schema))).first()
    assert (got.estabelecimentos, got.leitos_existentes) == (1, 20)


def test_admission_files_union_by_name(spark, tmp_path):
    a = spark.createDataFrame([("1", "355030", "2024")], "N_AIH string, UF_ZI string, ANO_CMPT string")
    b = spark.createDataFrame([(2, "2024", "350950")], "N_AIH long, ANO_CMPT string, UF_ZI string")
    a.write.parquet(str(tmp_path / "a"))
    b.write.parquet(str(tmp_path / "b"))
    df = read_admission_files(spark, [str(tmp_path / "a"), str(tmp_path / "b")], harmonize_types=True)
    assert df.columns[: len(CLAIM_COLUMNS)] == list(CLAIM_COLUMNS)
    rows = sorted((r.N_AIH, r.UF_ZI, r.MES_CMPT) for r in df.collect())
    assert rows == [("1", "355030", None), ("2", "350950", None)]
    assert dict(df.dtypes)["N_AIH"] == "string"
    plain = read_admission_files(spark, [str(tmp_path / "a")])
    assert [(r.N_AIH, r.UF_ZI, r.MES_CMPT) for r in plain.collect()] == [("1", "355030", None)]


def test_replace_table_is_atomic_and_recovers(spark, tmp_path):
    path = str(tmp_path / "t")
    replace_table(spark.range(3), path)
    replace_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    assert os.listdir(tmp_path / "_staging") == []
    # A swap stopped between its two renames: the old version sits aside, nothing at the path.
    os.rename(path, str(tmp_path / "_staging" / "t.previous"))
    os.makedirs(tmp_path / "_staging" / "t.next")
    recover(spark, path)
    assert spark.read.parquet(path).count() == 5
    # A stopped write left a part of the next version, another one the version it had replaced: both are used up.
    os.makedirs(tmp_path / "_staging" / "t.next" / "_temporary")
    assert replace_table(spark.range(7), path) == 7
    shutil.copytree(path, tmp_path / "_staging" / "t.previous")
    assert replace_table(spark.range(8).withColumn("p", F.col("id") % 3), path, ["p"]) == 8
    assert spark.read.parquet(path).count() == 8
    assert sorted(os.listdir(tmp_path)) == ["_staging", "t"] and os.listdir(tmp_path / "_staging") == []


def test_a_folder_filled_from_one_input_split_is_written_by_several_tasks(spark, tmp_path):
    """A task sorts what it writes to folders, so none may get a whole input split of one value."""
    rows = spark.range(0, 20_000, 1, 1).select(
        "id", F.lit("03").alias("month"), F.sha2(F.col("id").cast("string"), 512).alias("text"),
        F.create_map(F.lit("id"), "id").alias("extra"))
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
             "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}
    for name, size in sizes.items():
        spark.conf.set(name, size)
    try:
        assert replace_table(rows, f"{tmp_path}/table", ["month"]) == 20_000
    finally:
        for name in sizes:
            spark.conf.unset(name)
    stored = spark.read.parquet(f"{tmp_path}/table")
    assert len(stored.inputFiles()) > 1
    assert sorted(stored.columns) == sorted(rows.columns)
    assert stored.select("id", "text").exceptAll(rows.select("id", "text")).isEmpty() and stored.count() == 20_000


def test_sql_table_sees_rewrites(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.write(spark.range(2).withColumnRenamed("id", "municipio_codigo"), "gold", "g")
    register_sql_table(spark, "tabela_teste_gold", store.path("gold", "g"))
    assert spark.sql("SELECT COUNT(*) AS n FROM tabela_teste_gold").first().n == 2
    store.write(spark.range(6).withColumnRenamed("id", "municipio_codigo"), "gold", "g")
    assert spark.sql("SELECT COUNT(*) AS n FROM tabela_teste_gold").first().n == 6
    spark.catalog.dropTempView("tabela_teste_gold")
    assert spark.read.parquet(store.path("gold", "g")).count() == 6


def test_landed_sources_slice_pushes_filters(spark, sf001):
    from carepulse.config import DEFAULT_SLICE
    from carepulse.plans.bronze import bronze_admissions
    from carepulse.sources.landed import LandedSources

    df = bronze_admissions(LandedSources(spark, sf001).admission_claims(), DEFAULT_SLICE)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "StringStartsWith(UF_ZI,35)" in plan
    assert df.filter(~F.col("UF_ZI").startswith("35")).count() == 0
