"""Near-duplicate vectors: a subspace pigeonhole join on the cosine similarity inside each label.

Unit vectors closer than a squared distance must be at least as close, in proportion, in one of several blocks of
their rotated coordinates. Each block is range-joined alone: its space is cut into cells at the coordinate planes, and
a vector enters every cell that a ball of half the block's reach around it touches, so that two close vectors share
the cell of their midpoint. Cells that hold many vectors are cut again at the block's next planes. Inside a cell,
rounded vectors tell which pairs may be close enough; they form clusters, in which all pairs are checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.hashing import mix
from carepulse.llm.links import PART_ROWS, components, match_groups, spread_groups

SIMILARITY = 0.98
BLOCKS = 4
CELL_PLANES = 8
LARGE_CELL = 8 * PART_ROWS  # from here on, further planes cost less than comparing the cell's parts
_SLACK = 1e-5  # covers rounding
_CELLS = "group long, id long, block int, crossed double, divisible boolean"


def similar_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of `vectors` (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine is at least `similarity`. Null, empty and zero
    vectors, those with null or non-finite components and those without label or vec_id are linked with nothing;
    neither are vectors of different lengths. `component_id` is the smallest vec_id that links reach, and `kept` marks
    the vector that has it. Equal vectors travel as one with a weight.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", F.when(F.coalesce(usable, F.lit(False)), vector).alias("vector"))
    sets = rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("weight")).checkpoint()

    reach = 2 - 2 * similarity
    rounded = sets.select("id", "weight", "vector").mapInArrow(_rounded, "id long, weight long, payload binary")
    near = match_groups(spread_groups(_cells(sets, reach)).join(rounded, "id"), _near(reach))
    clusters = components(near)

    members = clusters.join(sets, "id").select(F.col("component").alias("group"), "id", "weight")
    full = sets.select("id", "vector").mapInArrow(_packed, "id long, payload binary")
    exact = match_groups(spread_groups(members).join(full, "id"), _alike(similarity)).checkpoint()
    links = exact.groupBy("id").agg(F.sum("links").alias("_links")).join(components(exact), "id", "left")
    found = sets.join(links, "id", "left").select(
        "label", "vector", F.coalesce("component", "id").alias("_component"),
        (F.col("weight") - 1 + F.coalesce("_links", F.lit(0))).alias("_links"))
    component = F.coalesce("_component", "vec_id")
    return rows.join(found, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _vectors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their vectors as a matrix) for each length among a batch's vectors, scaled to at most one.

    Scales are powers of two, which change no digit.
    """
    lengths = np.diff(batch["vector"].offsets.to_numpy())
    values, starts = batch["vector"].flatten().to_numpy(), np.cumsum(lengths) - lengths
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        matrix = values[starts[rows][:, None] + np.arange(size)]
        yield rows, np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in _vectors(batch):
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), pa.array([one.tobytes() for one in matrix], pa.binary())],
                ["id", "payload"])


@cache
def _rotation(size: int) -> np.ndarray:
    """A random rotation, the same on every machine, that spreads distance evenly over the coordinates."""
    turned, scale = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return turned * np.sign(np.diag(scale))


def _turned(matrix: np.ndarray) -> np.ndarray:
    """Vectors at length one in rotated coordinates."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ _rotation(matrix.shape[1])


def _cells(sets: DataFrame, reach: float) -> DataFrame:
    """(group, id) of each vector in every cell that it enters."""
    vectors = sets.select("id", "vector")
    cells = sets.select(
        F.xxhash64("label", F.size("vector")).alias("group"), "id", F.lit(-1).alias("block"),
        F.lit(0.0).alias("crossed"), "vector").mapInArrow(_split(reach, 0), _CELLS).checkpoint()
    every, level = cells.select("group", "id"), 0
    while True:
        large = cells.where("divisible").groupBy("group").agg(F.count("*").alias("_rows")).where(
            F.col("_rows") > LARGE_CELL).select("group").checkpoint()
        if large.isEmpty():
            return every
        level += 1
        cells = cells.join(large, "group").join(vectors, "id").select(
            "group", "id", "block", "crossed", "vector").mapInArrow(_split(reach, level), _CELLS).checkpoint()
        every = every.join(large, "group", "left_anti").union(cells.select("group", "id"))


def _split(reach: float, level: int):
    """Divides cells at the planes of one level.

    `block` is the block that a cell belongs to, -1 for undivided space, which is divided in each block. `crossed` is
    a vector's squared distance from the cell that it enters.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids, blocks, crossed = (
                batch[name].to_numpy() for name in ("group", "id", "block", "crossed"))
            for rows, matrix in _vectors(batch):
                size = matrix.shape[1]
                turned = _turned(matrix)
                for number, columns in enumerate(np.array_split(np.arange(size), min(BLOCKS, size))):
                    own = np.flatnonzero((blocks[rows] == number) | (blocks[rows] < 0))
                    # In units of the block's share of the distance, close vectors are at most one apart.
                    unit = reach * len(columns) / size + _SLACK
                    planes = columns[level * CELL_PLANES : (level + 1) * CELL_PLANES]
                    block = turned[np.ix_(own, planes)] / np.sqrt(unit)
                    sides = (np.arange(1 << len(planes))[:, None] >> np.arange(len(planes))) & 1
                    # A cell across some planes is as far away as all of these planes together.
                    away = block**2 @ sides.T + crossed[rows[own], None]
                    row, across = np.nonzero(away <= 0.25)
                    cell = ((block > 0) @ (1 << np.arange(len(planes))))[row] ^ across
                    place = mix(groups[rows[own[row]]].view(np.uint64) + (cell + (number << 32)).astype(np.uint64))
                    # Where coordinates spread less than the reach, further planes part few vectors.
                    divisible = len(columns) > (level + 1) * CELL_PLANES and size * unit < 1
                    yield pa.RecordBatch.from_arrays([
                        pa.array(place.view(np.int64)), pa.array(ids[rows[own[row]]]),
                        pa.array(np.full(len(row), number, np.int32)), pa.array(away[row, across]),
                        pa.array(np.full(len(row), divisible))],
                        ["group", "id", "block", "crossed", "divisible"])

    return split


def _rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors with a byte for each coordinate, behind the length of one step."""
    for batch in batches:
        ids, weights = batch["id"].to_numpy(), batch["weight"].to_numpy()
        for rows, matrix in _vectors(batch):
            turned = _turned(matrix)
            steps = (np.abs(turned).max(axis=1, keepdims=True) / 127).astype(np.float32)
            packed = np.hstack([steps.view(np.int8), np.rint(turned / steps).astype(np.int8)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[rows]), pa.array(weights[rows]), pa.array([one.tobytes() for one in packed], pa.binary())],
                ["id", "weight", "payload"])


def _near(reach: float):
    """Finds all pairs within the reach, and few others, as each vector is at most half a step a coordinate off."""

    def read(side: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(b"".join(side), np.int8).reshape(len(side), -1)
        steps = packed[:, :4].copy().view(np.float32)
        return packed[:, 4:] * steps, steps[:, 0] * np.sqrt(packed.shape[1] - 4) / 2

    def near(left: list[bytes], right: list[bytes]) -> np.ndarray:
        if len({len(one) for one in left + right}) > 1:  # vectors of different sizes whose cells have the same hash
            return np.zeros((len(left), len(right)), bool)
        (first, first_off), (second, second_off) = read(left), read(right)
        limit = np.sqrt(reach + _SLACK) + first_off[:, None] + second_off[None, :]
        return (first**2).sum(1)[:, None] + (second**2).sum(1)[None, :] - 2 * first @ second.T <= limit**2

    return near


def _alike(similarity: float):
    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        first, second = (np.frombuffer(b"".join(side)).reshape(len(side), -1) for side in (left, right))
        lengths = np.sqrt((first**2).sum(1)[:, None] * (second**2).sum(1)[None, :])
        return first @ second.T / lengths >= similarity

    return alike
