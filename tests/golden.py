"""A small hand-computed case: thirteen claims and seven bed rows (values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carepulse.sources.admissions import CLAIM_COLUMNS, CLAIM_SCHEMA

# UF_ZI, ANO_CMPT, MES_CMPT, MUNIC_MOV, DIAS_PERM, VAL_TOT, CNES
ADMISSIONS = [
    ("355030", "2024", "02", "355030", "3", "100.00", "0000001"),
    ("355030", "2024", "02", "355030", "4", "200.50", "0000001"),
    ("355030", "2024", "06", "355030", "120", "900.00", "0000002"),  # long stay
    ("350950", "2024", "06", "350950", "0", "0.00", "0000002"),  # zeros valid; facility in two places
    ("350950", "2024", "08", "350950", "5", "50.00", ""),  # NULL facility
    ("351880", "2024", "08", "351880", "90", "300.00", "0000003"),  # 90 is not long; zero beds
    ("354850", "2024", "12", "354850", "2", "80.00", "0000004"),  # no bed record
    ("355030", "2024", "12", "", "1", "20.00", "0000001"),  # NULL municipality
    ("355030", "2024", "02", "355030", "-1", "10.00", "0000001"),  # dropped in silver
    ("355030", "2024", "02", "355030", "2", "abc", "0000001"),  # dropped in silver
    ("330455", "2024", "02", "330455", "2", "10.00", "0000009"),  # other state
    ("355030", "2024", "03", "355030", "2", "10.00", "0000001"),  # other month
    ("355030", "2023", "02", "355030", "2", "10.00", "0000001"),  # other year
]

# COMP, UF, CNES, LEITOS_EXISTENTES, LEITOS_SUS
BEDS = [
    (202402, "SP", "0000001", 10, 8),
    (202406, "SP", "0000001", 11, 8),  # mean 10.5 rounds to 11
    (202403, "SP", "0000001", 99, 99),  # other month
    (202402, "SP", "0000002", 4, 2),  # counted in two municipalities
    (202402, "SP", "0000003", 0, 0),  # zero divisor
    (202402, "SP", "0000005", 50, 50),  # no admissions, so never counted
    (202402, "RJ", "0000009", 7, 7),  # other state
]

BED_SCHEMA = (
    "COMP bigint, REGIAO string, UF string, MUNICIPIO string, CNES string, NOME_ESTABELECIMENTO string, "
    "DS_TIPO_UNIDADE string, LEITOS_EXISTENTES bigint, LEITOS_SUS bigint, UTI_TOTAL_EXIST bigint, "
    "UTI_TOTAL_SUS bigint"
)


def claims_df(spark: SparkSession, rows=ADMISSIONS) -> DataFrame:
    full = []
    for i, (uf, ano, mes, mov, dias, val, cnes) in enumerate(rows):
        values = {
            "N_AIH": f"{3500000000000 + i}", "UF_ZI": uf, "ANO_CMPT": ano, "MES_CMPT": mes,
            "MUNIC_RES": "350950", "MUNIC_MOV": mov, "DT_INTER": "20240201", "DT_SAIDA": "20240203",
            "DIAS_PERM": dias, "VAL_TOT": val, "IDADE": "40", "SEXO": "1", "DIAG_PRINC": "J189",
            "CNES": cnes, "PROC_REA": "0303140151", "CAR_INT": "02", "UTI_MES_TO": "0", "MORTE": "0",
            "source_file": f"RDSP24{mes}.parquet", "loaded_at": None,
        }
        full.append(tuple(values[c] for c in CLAIM_COLUMNS))
    return spark.createDataFrame(full, CLAIM_SCHEMA)


def beds_df(spark: SparkSession, rows=BEDS) -> DataFrame:
    full = [
        (comp, "SUDESTE", uf, f"MUNICIPIO {cnes}", cnes, f"HOSPITAL {cnes}", "HOSPITAL GERAL", b, s, b // 5, s // 5)
        for comp, uf, cnes, b, s in rows
    ]
    return spark.createDataFrame(full, BED_SCHEMA)
