"""Bronze admissions loaded batch by batch, so that reruns neither lose nor double rows.

Rows are split into batches by their landing time ``loaded_at`` at fixed cut-offs.  Each batch is a partition of the
stored table, written by overwriting: a batch stopped part-way is simply written again.  The success marker that Spark
leaves in a finished batch's folder records that it needs no further run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepulse.config import DEFAULT_SLICE, Slice
from carepulse.sources.admissions import ADMISSION_FIELDS
from carepulse.sources.tables import folder_names, path_exists

# Landing-time cut-offs between batches, as ISO instants with their zone.
DEFAULT_CUTOFFS: tuple[str, ...] = ("2024-07-01T00:00:00Z",)

BATCH_COLUMN = "lote"

# Stored columns: the thirteen bronze fields and the landing metadata, then the batch folders.
STORED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in (*ADMISSION_FIELDS, "source_file")]
    + [T.StructField("loaded_at", T.TimestampType()), T.StructField(BATCH_COLUMN, T.StringType())]
)


def batch_bounds(cutoffs: Sequence[str]) -> list[tuple[str | None, str | None]]:
    """Half-open [lo, hi) landing-time intervals; the first has no lower bound, the last no upper.

    A cut-off without a zone is read in the session time zone; give one
    (``...Z`` or ``+00:00``) to pin it.
    """
    edges: list[str | None] = [None, *sorted(cutoffs), None]
    return list(zip(edges[:-1], edges[1:]))


def _in_batch(lo: str | None, hi: str | None) -> Column:
    ts = F.col("loaded_at")
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (ts >= F.to_timestamp(F.lit(lo)))
    if hi is not None:
        return cond & (ts < F.to_timestamp(F.lit(hi)))
    # A row without a landing time belongs to the last batch, so none is lost.
    return cond | ts.isNull()


def _folder(lo: str | None, hi: str | None) -> str:
    """Partition folder of a batch, named by its bounds."""
    start, end = (re.sub(r"[^0-9A-Za-z]", "", bound) if bound else "aberto" for bound in (lo, hi))
    return f"{BATCH_COLUMN}={start}-{end}"


def load_bronze_incrementally(
    claims: DataFrame,
    table_path: str,
    slice_: Slice = DEFAULT_SLICE,
    cutoffs: Sequence[str] = DEFAULT_CUTOFFS,
    stop_after: int | None = None,
) -> DataFrame:
    """Write the bronze rows of each batch that is not finished and return the stored table.

    ``stop_after`` ends the run after that many batches, as a scheduler running
    one batch per landing window would.  The cut-offs must stay the same
    across reruns of one table; a mismatch raises.
    """
    spark = claims.sparkSession
    path = table_path.rstrip("/")
    bounds = {_folder(lo, hi): (lo, hi) for lo, hi in batch_bounds(cutoffs)}
    others = [name for name in folder_names(spark, path) if name.startswith(f"{BATCH_COLUMN}=") and name not in bounds]
    if others:
        raise ValueError(f"the table was loaded with other cut-offs: {', '.join(sorted(others))}")
    unfinished = [name for name in bounds if not path_exists(spark, f"{path}/{name}/_SUCCESS")]
    for name in unfinished[:stop_after]:
        rows = claims.filter(_in_batch(*bounds[name])).filter(slice_.admission_filter())
        rows.select(*ADMISSION_FIELDS, "source_file", "loaded_at").write.mode("overwrite").parquet(f"{path}/{name}")
    if not path_exists(spark, path):
        return spark.createDataFrame([], STORED_SCHEMA).drop(BATCH_COLUMN)
    return spark.read.schema(STORED_SCHEMA).parquet(path).drop(BATCH_COLUMN)
