"""Flatten nested struct columns into dotted top-level columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(prefix: str, col: Column, kind: T.DataType, sep: str) -> list[Column]:
    if isinstance(kind, T.StructType):
        out: list[Column] = []
        for field in kind.fields:
            out.extend(_leaves(f"{prefix}{sep}{field.name}", col.getField(field.name), field.dataType, sep))
        return out
    return [col.alias(prefix)]


def flatten_struct(df: DataFrame, column: str, sep: str = ".") -> DataFrame:
    """Replace struct column ``column`` by one column per leaf field, named ``column.a.b``.

    Lists and maps stay whole; a NULL struct gives NULL leaves.  A single
    projection, so it fuses with the surrounding stage.
    """
    kind = df.schema[column].dataType
    keep = [F.col(f"`{c}`") for c in df.columns if c != column]
    return df.select(*keep, *_leaves(column, F.col(f"`{column}`"), kind, sep))
