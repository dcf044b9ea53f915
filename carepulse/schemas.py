"""Declared schemas of the stored layer tables.

Stored tables are read back with these schemas, never inferred: a reporting
month stored as a partition value ``02`` must come back as the text ``'02'``,
and columns come back in their declared order.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
}


def _schema(columns: str) -> T.StructType:
    """A schema from ``"name type, name type, ..."`` with the simple types used here."""
    fields = []
    for item in columns.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


_TEXT13 = ", ".join(
    f"{c} string"
    for c in (
        "UF_ZI", "ANO_CMPT", "MES_CMPT", "MUNIC_RES", "MUNIC_MOV", "DT_INTER", "DT_SAIDA",
        "DIAS_PERM", "VAL_TOT", "IDADE", "SEXO", "DIAG_PRINC", "CNES",
    )
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "bronze_admissions": _schema(_TEXT13),
    "bronze_beds": _schema(
        "COMP bigint, UF string, MUNICIPIO string, CNES string, NOME_ESTABELECIMENTO string, "
        "LEITOS_EXISTENTES bigint, LEITOS_SUS bigint, UTI_TOTAL_EXIST bigint, UTI_TOTAL_SUS bigint"
    ),
    "silver_admissions": _schema(
        "cnes int, municipio_residencia int, municipio_estabelecimento int, data_internacao date, "
        "data_saida date, dias_permanencia int, valor_total double, idade int, sexo string, "
        "diagnostico_principal string, ano_competencia string, mes_competencia string"
    ),
    "silver_facility_capacity": _schema(
        "cnes int, nome_estabelecimento string, municipio_nome string, leitos_existentes_media double, "
        "leitos_sus_media double, uti_existentes_media double, uti_sus_media double, meses_com_dado bigint"
    ),
    "silver_facilities": _schema(
        "cnes bigint, nome_fantasia string, municipio_codigo bigint, bairro string, possui_hospitalar bigint, "
        "possui_centro_cirurgico bigint, latitude double, longitude double"
    ),
    "silver_crosswalk": _schema("cnes int, municipio_codigo int"),
    "gold_monthly_seasonality": _schema(
        "mes_competencia string, total_internacoes bigint, permanencia_media_dias double, "
        "valor_medio_aih double, valor_total_periodo double"
    ),
    "gold_municipal_volume": _schema(
        "municipio_codigo int, total_internacoes bigint, permanencia_media_dias double, idade_media double, "
        "valor_medio_aih double, estabelecimentos_distintos bigint"
    ),
    "gold_municipal_capacity": _schema(
        "municipio_codigo int, leitos_existentes_total double, leitos_sus_total double, "
        "uti_existentes_total double, estabelecimentos_com_leito bigint"
    ),
    "gold_pressure_indicator": _schema(
        "municipio_codigo int, total_internacoes bigint, permanencia_media_dias double, "
        "estabelecimentos_distintos bigint, leitos_existentes_total double, leitos_sus_total double, "
        "internacoes_por_leito double"
    ),
}

# Stored tables partitioned by reporting year and month, so reads of some months prune files.
PARTITION_COLUMNS: dict[str, tuple[str, ...]] = {
    "bronze_admissions": ("ANO_CMPT", "MES_CMPT"),
    "silver_admissions": ("ano_competencia", "mes_competencia"),
}
