"""Categories with many values as numbers: the mean outcome of their rows, pulled towards the overall mean."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


@dataclass(frozen=True)
class MeanEncoding:
    """Outcome sums of each value of the categories, in total and by fold of the training rows."""

    columns: tuple[str, ...]
    totals: DataFrame
    mean: float
    weight: float

    def encode(self, rows: DataFrame, fold: Column | None = None) -> DataFrame:
        """Add ``<category>_media`` for each category.

        Training rows pass their ``fold``, whose outcomes are then left out, so that no row sees its own.  Values
        never seen, and NULL ones without rows of their own, get the overall mean.
        """
        for name in self.columns:
            stats = self.totals.filter(F.col("_category") == name).drop("_category")
            rows = rows.withColumn("_value", _value(name)).join(stats, "_value", "left")
            rows_of, outcomes = F.col("_rows"), F.col("_sum")
            if fold is not None:
                rows_of -= F.coalesce(F.try_element_at("_folds", fold)["rows"], F.lit(0))
                outcomes -= F.coalesce(F.try_element_at("_folds", fold)["sum"], F.lit(0.0))
            known = (outcomes + self.weight * self.mean) / (rows_of + self.weight)
            rows = rows.withColumn(f"{name}_media", F.coalesce(known, F.lit(self.mean))).drop(
                "_value", "_rows", "_sum", "_folds")
        return rows


def fold_of(key: str) -> Column:
    """The fold of a row, from 0 to FOLDS - 1, by a hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int")


def mean_encoding(
    rows: DataFrame, columns: Sequence[str], outcome: str, fold: Column, weight: float = 20.0
) -> MeanEncoding:
    """Fit the encoding of ``columns`` on training rows with a numeric ``outcome``.

    ``weight`` is how many rows at the overall mean each value starts with.  All categories are added up in one pass, into
    a table as long as they have values; a value that a third of all rows share is added up before it is shuffled.
    """
    mean = rows.agg(F.avg(outcome)).first()[0] or 0.0
    values = F.array(*(F.struct(F.lit(name).alias("_category"), _value(name).alias("_value")) for name in columns))
    by_fold = rows.select(fold.alias("_fold"), F.col(outcome).cast("double").alias("_outcome"), F.inline(values)).groupBy(
        "_category", "_value", "_fold").agg(F.count("_outcome").alias("rows"), F.sum("_outcome").alias("sum"))
    totals = by_fold.groupBy("_category", "_value").agg(
        F.sum("rows").alias("_rows"), F.sum("sum").alias("_sum"),
        F.map_from_entries(F.collect_list(F.struct("_fold", F.struct("rows", "sum")))).alias("_folds"))
    return MeanEncoding(tuple(columns), totals.checkpoint(), float(mean), weight)


def _value(name: str) -> Column:
    """A category as text; NULL and empty text are one value."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
