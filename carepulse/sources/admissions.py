"""Landed monthly admission claim files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The thirteen fields the analysis keeps from each claim, in their source names.
ADMISSION_FIELDS: tuple[str, ...] = (
    "UF_ZI", "ANO_CMPT", "MES_CMPT", "MUNIC_RES", "MUNIC_MOV", "DT_INTER", "DT_SAIDA",
    "DIAS_PERM", "VAL_TOT", "IDADE", "SEXO", "DIAG_PRINC", "CNES",
)

# Every column of a landed claim row: the claim number, the analysis fields,
# four further source fields and the landing metadata.
CLAIM_COLUMNS: tuple[str, ...] = (
    "N_AIH", *ADMISSION_FIELDS, "PROC_REA", "CAR_INT", "UTI_MES_TO", "MORTE",
    "source_file", "loaded_at",
)

# Landing metadata keeps its own type; every source field is text.
_TYPED_COLUMNS = {"loaded_at": "timestamp"}

# Declared schema of a landed claim file, for readers that must not infer it (streams).
CLAIM_SCHEMA = T.StructType(
    [T.StructField(c, T.TimestampType() if c == "loaded_at" else T.StringType(), True) for c in CLAIM_COLUMNS]
)


def _as_delivered(df: DataFrame) -> DataFrame:
    """Source fields as text, absent fields as NULL, in the standard column order."""
    present = set(df.columns)
    cols = []
    for name in CLAIM_COLUMNS:
        kind = _TYPED_COLUMNS.get(name, "string")
        if name in present:
            c = F.col(name)
            if dict(df.dtypes)[name] != kind:
                c = c.cast(kind)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(kind).alias(name))
    extra = [F.col(c) for c in df.columns if c not in CLAIM_COLUMNS]
    return df.select(*cols, *extra)


ROW_ID_COLUMNS: tuple[str, ...] = ("_arquivo", "_linha")


def _with_row_ids(df: DataFrame, roots: Sequence[str]) -> DataFrame:
    """Add the landed file's path from its source folder on, and the row's index in it: a stable identity of a row.

    Files in different partition folders may have the same name, so the name alone does not do.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = [F.when(F.contains(path, F.lit(root)), F.substring_index(path, root, -1)) for root in roots]
    return df.select(
        "*",
        F.coalesce(*below, path).alias("_arquivo"),
        F.col("_metadata.row_index").alias("_linha"),
    )


def read_admission_files(
    spark: SparkSession, paths: Sequence[str] | str, harmonize_types: bool = False, row_ids: bool = False
) -> DataFrame:
    """Append landed claim files, matching columns by name.

    Files are read with the declared claim schema, so no footer-merging job
    runs first: a column missing from a file reads as NULL, extra columns are
    ignored and repeated rows stay.  When some files landed a field with
    another type (an id as a number in one month, as text in another), pass
    ``harmonize_types=True``: the files below the paths, in whatever folders,
    are then grouped by their column types, each group is read with its own
    types, cast to text and appended by name.

    ``row_ids=True`` adds ``_arquivo`` and ``_linha`` (the file's path below its source
    folder and the row's index in it), which identify a row whatever the cluster or file split layout.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if not paths:
        raise FileNotFoundError("no admission files given")
    roots = sorted({path.rstrip("/").rpartition("/")[0] + "/" for path in paths}, key=len, reverse=True)
    tag = (lambda df: _with_row_ids(df, roots)) if row_ids else (lambda df: df)
    if not harmonize_types:
        return _as_delivered(tag(spark.read.schema(CLAIM_SCHEMA).parquet(*paths)))
    deep = spark.read.option("recursiveFileLookup", "true")
    files = [unquote(file) for file in deep.schema(CLAIM_SCHEMA).parquet(*paths).inputFiles()]
    frames = [_as_delivered(tag(spark.read.schema(schema).parquet(*group)))
              for schema, group in files_by_types(spark, sorted(files))]
    if not frames:
        return spark.createDataFrame([], CLAIM_SCHEMA)
    return reduce(DataFrame.unionByName, frames)


def files_by_types(spark: SparkSession, files: Sequence[str]) -> list[tuple[T.StructType, list[str]]]:
    """Parquet files grouped so that no column has two types in a group, each with the schema to read it by.

    Spark merges the footers of many files in one job and fails where types conflict; the list is then halved.  Files
    in the order of their months change types only now and then, so few such jobs run however many files there are.
    """
    if not files:
        return []
    try:
        return [(spark.read.option("mergeSchema", "true").parquet(*files).schema, list(files))]
    except Exception as conflict:
        # CANNOT_MERGE_SCHEMAS, or an incompatible type named in its cause.
        if len(files) == 1 or not ("CANNOT_MERGE" in str(conflict) or "Failed to merge" in str(conflict)):
            raise
    half = len(files) // 2
    groups = files_by_types(spark, files[:half])
    for schema, members in files_by_types(spark, files[half:]):
        for place, (known, others) in enumerate(groups):
            types = {field.name: field.dataType for field in known}
            if all(types.get(field.name, field.dataType) == field.dataType for field in schema):
                more = [field for field in schema if field.name not in types]
                groups[place] = (T.StructType([*known, *more]), others + members)
                break
        else:
            groups.append((schema, members))
    return groups
