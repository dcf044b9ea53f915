"""The national monthly bed-count file, landed as Latin-1 delimited text or as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.functions.parsing import trimmed

# The nine fields kept from each bed row, in their source names.
BED_FIELDS: tuple[str, ...] = (
    "COMP", "UF", "MUNICIPIO", "CNES", "NOME_ESTABELECIMENTO",
    "LEITOS_EXISTENTES", "LEITOS_SUS", "UTI_TOTAL_EXIST", "UTI_TOTAL_SUS",
)
_TEXT_FIELDS = ("UF", "MUNICIPIO", "CNES", "NOME_ESTABELECIMENTO")
_COUNT_FIELDS = ("COMP", "LEITOS_EXISTENTES", "LEITOS_SUS", "UTI_TOTAL_EXIST", "UTI_TOTAL_SUS")

_CANDIDATE_DELIMITERS = (";", ",", "\t", "|")


def detect_delimiter(spark: SparkSession, path: str) -> str:
    """Pick the delimiter of a delimited text file from its header line.

    Only the first line is read.  Header names are ASCII, so the choice does
    not depend on the file's encoding.
    """
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise ValueError(f"empty delimited file: {path}")
    header = first[0][0]
    best = max(_CANDIDATE_DELIMITERS, key=header.count)
    if header.count(best) == 0:
        raise ValueError(f"no delimiter found in header of {path}")
    return best


def _typed(df: DataFrame) -> DataFrame:
    """Counts and period as long (NULL when unreadable), ids and names as text.

    The nine fields come first; any other source columns follow unchanged, so
    a row stays identifiable as a whole (duplicate checks compare every column).
    """
    missing = [c for c in BED_FIELDS if c not in df.columns]
    if missing:
        raise ValueError(f"bed source lacks columns {missing}")
    types = dict(df.dtypes)
    cols = []
    for name in BED_FIELDS:
        c = F.col(name)
        if name in _COUNT_FIELDS:
            if types[name] == "string":
                c = trimmed(c).try_cast("long")
            elif types[name] != "bigint":
                c = c.try_cast("long")
        elif types[name] != "string":
            c = c.cast("string")
        cols.append(c.alias(name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in BED_FIELDS]
    return df.select(*cols, *extra)


def read_bed_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Read the bed file as published: Latin-1 text, header, comma or semicolon.

    Every field is read as text by header name, so ids such as ``0012345``
    keep their leading zeros, and only the counts are cast.
    """
    sep = detect_delimiter(spark, path)
    raw = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("encoding", encoding)
        .option("escape", '"')  # quotes are doubled, and a backslash is a letter like any other
        .option("inferSchema", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return _typed(raw)


def read_bed_reports(spark: SparkSession, path: str) -> DataFrame:
    """Bed rows from a Parquet table or, for ``.csv`` paths, from the Latin-1 text file."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_bed_csv(spark, path)
    return _typed(spark.read.parquet(path))
