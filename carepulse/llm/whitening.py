"""Whitening of vectors: projection on the main components of their covariance, each scaled to variance one.

The components are found by subspace iteration. Spark multiplies the centred vectors with a block of directions in one
pass over the table, and only that product, as large as the block, comes back. A Chebyshev polynomial of such products
damps all directions whose variance lies below the wanted ones; then the block is made orthogonal and turned to the
best directions within it (Rayleigh-Ritz), until the products themselves prove them to be components.

Vectors are whole numbers (see `fixed_point`), so that their sums are exact and do not depend on how tasks are cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carepulse.session import work_dir

TOLERANCE = 1e-13  # residual of a component, as a share of the largest variance
MAX_DEGREE = 12
MAX_GROWTH = 1e7  # how much more than the last wanted direction a filter may strengthen the first one
PROBES = 12
_LIMIT = 2.0**40

Block = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """Components as columns of `directions`, by falling variance, with the exact sums that give the mean."""

    rows: int
    sums: np.ndarray
    total: float  # variance over all dimensions
    variances: np.ndarray
    directions: np.ndarray
    identity_error: float  # largest entry of the whitened vectors' covariance minus the identity


def fixed_point(vector: Column, scale: int, offset: int = 0) -> Column:
    """Entries times `scale`, rounded down, plus `offset`, as an array of longs.

    Null for a vector that is null or has an entry that is null, not finite or too large for 40 bits after scaling.
    """
    scaled = F.transform(vector, lambda entry: F.floor(entry.cast("double") * scale))
    usable = F.forall(vector, lambda entry: F.coalesce(
        ~F.isnan(entry) & (F.abs(entry.cast("double") * scale) < _LIMIT), F.lit(False)))
    return F.when(usable, F.transform(scaled, lambda entry: entry + offset))


def whiten(vectors: DataFrame, column: str, components: int = 32) -> tuple[DataFrame, Whitening]:
    """The rows of `vectors` whose `column` (array of longs) is usable, with `whitened` and `deviation`, and the model.

    `whitened` holds one value for each component, `deviation` the exact sum over the dimensions of the squares of
    rows * entry - sum, null beyond the range of a long. Null vectors are dropped, and so are those whose length is not
    the most frequent one. There are fewer components than asked for where the vectors vary in fewer directions, and
    none for an empty table or equal vectors. Columns of the two new names are replaced.
    """
    spark = vectors.sparkSession
    length = F.size(column)
    lengths = vectors.where(F.col(column).isNotNull()).groupBy(length.alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    dims = usual["length"] if usual else 0
    # Stored once: the iteration reads the vectors many times, and a lost executor costs a task only.
    path = work_dir(spark, "vectors")
    vectors.where(F.col(column).isNotNull() & (length == dims)).write.parquet(path)
    stored = spark.read.parquet(path)
    model = fit(stored, column, dims, components)

    @arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def projected(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scaled = model.directions / np.sqrt(model.variances)
        for entries in columns:
            values = _matrix(entries, dims)
            whitened = _centred(values, model) @ scaled
            ends = np.arange(len(values) + 1, dtype=np.int32) * scaled.shape[1]
            apart = model.rows * values - model.sums
            too_large = np.square(apart.astype(float)).sum(axis=1) > 9.2e18
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                 pa.array(np.square(apart).sum(axis=1), mask=too_large)], ["whitened", "deviation"])

    rows = stored.drop("whitened", "deviation").withColumn("_", projected(F.col(column)))
    return rows.select("*", "_.whitened", "_.deviation").drop("_"), model


def fit(stored: DataFrame, column: str, dims: int, components: int) -> Whitening:
    """The whitening of vectors that all have `dims` entries."""
    counted = _add_up(stored, column, dims, lambda values: np.append(values.sum(axis=0), len(values)), "bigint")
    rows, sums = (int(counted[-1]), counted[:-1]) if len(counted) else (0, np.zeros(dims, np.int64))
    model = Whitening(rows, sums, 0.0, np.zeros(0), np.zeros((dims, 0)), 0.0)
    if not rows or not dims:
        return model

    def total(values: np.ndarray) -> np.ndarray:
        return np.square(_centred(values, model)).sum(keepdims=True).ravel()

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def product(values: np.ndarray) -> np.ndarray:
            centred = _centred(values, model)
            return (centred.T @ (centred @ block)).ravel()

        return _add_up(stored, column, dims, product).reshape(block.shape) / rows

    model = model._replace(total=float(_add_up(stored, column, dims, total)[0]) / rows)
    if not model.total:
        return model
    variances, directions = main_components(covariance_times, dims, components)
    model = model._replace(variances=variances, directions=directions)
    scaled = directions / np.sqrt(variances)

    def spread(values: np.ndarray) -> np.ndarray:
        whitened = _centred(values, model) @ scaled
        return (whitened.T @ whitened).ravel()

    covariance = _add_up(stored, column, dims, spread).reshape(len(variances), -1) / rows
    return model._replace(identity_error=float(np.abs(covariance - np.eye(len(variances))).max()))


def main_components(times: Block, dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    `times` multiplies the covariance with a block of columns. The block holds half as many directions again as are
    wanted. It grows where the filter cannot tell the wanted directions from the next ones, and needs no filter once it
    spans all dimensions. Directions without variance are left out.
    """
    random = np.random.default_rng(0)
    wanted = min(wanted, dims)
    basis = np.linalg.qr(random.standard_normal((dims, min(dims, wanted + wanted // 2 + 1))))[0]
    bottom, residual = None, np.inf
    while True:
        product = times(basis)
        values, turn = np.linalg.eigh((basis.T @ product + product.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        before, residual = residual, np.linalg.norm(product[:, :wanted] - basis[:, :wanted] * values[:wanted], axis=0).max()
        if residual <= TOLERANCE * values[0] or basis.shape[1] == dims:
            kept = values[:wanted] > 1e-12 * values[0]
            return values[:wanted][kept], basis[:, :wanted][:, kept]
        if residual > before / 2:
            more = random.standard_normal((dims, min(dims, 2 * basis.shape[1]) - basis.shape[1]))
            basis = np.linalg.qr(np.hstack([basis, more]))[0]
            continue
        if bottom is None:
            bottom = _smallest_variance(times, dims, random)
        basis = np.linalg.qr(_filtered(times, basis, min(bottom, values[-1]), values[-1], values[0], values[wanted - 1]))[0]


def _filtered(times: Block, basis: np.ndarray, bottom: float, cut: float, first: float, last: float) -> np.ndarray:
    """`basis` times a Chebyshev polynomial of the covariance that stays small between `bottom` and `cut`."""
    half, middle = max((cut - bottom) / 2, 1e-9 * first), (cut + bottom) / 2
    rates = np.arccosh(np.maximum((np.array([first, last]) - middle) / half, 1))
    degree = int(np.clip(np.log(MAX_GROWTH) / max(rates[0] - rates[1], 1e-9), 2, MAX_DEGREE))
    # The recurrence is scaled by the polynomial's value at the first direction, so that nothing overflows.
    scale = start = half / (first - middle)
    older, newer = basis, (times(basis) - middle * basis) * (start / half)
    for _ in range(degree - 1):
        following = 1 / (2 / start - scale)
        older, newer = newer, 2 * following / half * (times(newer) - middle * newer) - scale * following * older
        scale = following
    return newer / np.linalg.norm(newer, axis=0)


def _smallest_variance(times: Block, dims: int, random: np.random.Generator) -> float:
    """A value at or just below the smallest eigenvalue, from a few products with single directions (Lanczos)."""
    steps = min(PROBES, dims)
    known = np.linalg.qr(random.standard_normal((dims, 1)))[0]
    products = np.zeros((dims, 0))
    left = 0.0
    for _ in range(steps):
        products = np.hstack([products, times(known[:, -1:])])
        rest = products[:, -1] - known @ (known.T @ products[:, -1])
        rest -= known @ (known.T @ rest)
        left = np.linalg.norm(rest)
        if known.shape[1] == steps or left <= 1e-12 * np.linalg.norm(products[:, -1]):
            break
        known = np.column_stack([known, rest / left])
    values, turn = np.linalg.eigh(known.T @ products)
    return max(0.0, float(values[0] - left * abs(turn[-1, 0])))


def _centred(values: np.ndarray, model: Whitening) -> np.ndarray:
    """Vectors minus their mean, whose whole part is taken off before anything is rounded."""
    whole = model.sums // model.rows
    return (values - whole).astype(float) - (model.sums - whole * model.rows) / model.rows


def _matrix(entries: pa.Array, dims: int) -> np.ndarray:
    return entries.flatten().to_numpy(zero_copy_only=False).reshape(len(entries), dims)


def _add_up(stored: DataFrame, column: str, dims: int, measure: Callable[[np.ndarray], np.ndarray],
            kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what `measure` gives for a batch of them, always the same number of values.

    Each task adds up its own batches and Spark adds up the tasks, so that the driver gets one set of values.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in batches:
            if len(batch):
                sums = sums + measure(_matrix(batch[0], dims))
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["place", "value"])

    parts = stored.select(column).mapInArrow(measured, f"place bigint, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return found.sort_values("place")["value"].to_numpy()
