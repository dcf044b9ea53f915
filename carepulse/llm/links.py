"""Links between similar items: matching inside groups of candidates, and the components that links form.

Groups are matched whole, however large. A group beyond a part's size is split into parts, and each pair of parts
meets in a task of its own, so that no task holds more than two parts. A task returns link counts and a spanning
forest, one row for each linked item, and never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 512
FILTER_BITS = 1 << 23

#: Compares two lists of payloads and returns a boolean matrix of which are similar.
Similar = Callable[[list[bytes], list[bytes]], np.ndarray]


def spread_groups(members: DataFrame) -> DataFrame:
    """Give each row of `members` (group, id, any others) the tasks in which it meets the rest of its group.

    Groups of one row go. Adds `part`, `left` and `right`: the row's part, and the two parts that meet.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / PART_ROWS).alias("_parts"), F.count("*").alias("_rows"))
    return (
        members.join(sizes.where("_rows > 1").drop("_rows"), "group")
        .withColumn("part", F.pmod(F.xxhash64("id"), "_parts").cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (F.col("_parts") - 1).cast("int"))))
        .withColumn("left", F.least("part", "_other"))
        .withColumn("right", F.greatest("part", "_other"))
        .drop("_parts", "_other")
    )


def match_groups(spread: DataFrame, similar: Similar) -> DataFrame:
    """(id, root, links) of every id that is similar to another of its group, once for each task that found any.

    `spread` has the columns of `spread_groups` with `weight` and binary `payload`. `links` sums the weights of the
    similar others; `root` is the smallest id that links of this task reach.
    """

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _sorted_groups(batches, ("group", "left", "right")):
            ids, weights, parts, left, right = (
                rows[name].to_numpy() for name in ("id", "weight", "part", "left", "right"))
            payloads = rows["payload"].combine_chunks()
            roots, counts = ids.copy(), np.zeros(len(ids), np.int64)
            for start, end in zip(bounds, bounds[1:]):
                if end - start == 1:
                    continue
                own = slice(start, end)
                held = payloads[own].to_pylist()
                if left[start] == right[start]:
                    first = second = slice(None)
                    links = similar(held, held)
                    links &= ids[own, None] != ids[None, own]
                else:
                    first, second = np.flatnonzero(parts[own] == left[start]), np.flatnonzero(parts[own] == right[start])
                    if not len(first) or not len(second):
                        continue
                    links = similar([held[i] for i in first], [held[i] for i in second])
                if links.any():
                    counts[own][first] += links @ weights[own][second]
                    if left[start] != right[start]:
                        counts[own][second] += weights[own][first] @ links
                    _spread_roots(roots[own], first, second, links)
            found = counts > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[found]), pa.array(roots[found]), pa.array(counts[found])], ["id", "root", "links"])

    keys = ["group", "left", "right"]
    rows = spread.select(*keys, "id", "part", F.col("weight").cast("long").alias("weight"), "payload")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(matched, "id long, root long, links long")


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every id in `edges` (id, root): the smallest id that it is connected with.

    Each pass hands the smallest known id to all neighbours and then follows it one step further, so that long
    chains take few passes. Passes are cut by checkpoints.
    """
    edges = edges.where("id != root").select("id", "root").distinct().checkpoint()
    both = edges.union(edges.select("root", "id"))
    known = both.groupBy("id").agg(F.least(F.col("id"), F.min("root")).alias("component")).checkpoint()
    while True:
        heard = (
            both.join(known.select(F.col("id").alias("root"), "component"), "root")
            .groupBy("id").agg(F.min("component").alias("_heard"))
        )
        nearer = known.join(heard, "id").select("id", "component", F.least("component", "_heard").alias("_next"))
        onward = known.select(F.col("id").alias("_next"), F.col("component").alias("_onward"))
        moved = nearer.join(onward, "_next").select(
            "id", F.least("_next", "_onward").alias("component"), F.col("component").alias("_before")).checkpoint()
        known = moved.select("id", "component")
        if moved.where("component != _before").isEmpty():
            return known


def bit_table(keys: DataFrame) -> np.ndarray:
    """Which filter bits the only column of `keys`, made with `filter_bit`, holds; its size is fixed.

    A set bit may stem from another key, so an exact join must follow a lookup in `bit_table(...)[bit - 1]`.
    """
    bit = keys.columns[0]
    rows = keys.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")).collect()
    table = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for bucket, packed in rows:
        table[bucket - 1] = np.frombuffer(packed, np.uint8)
    return np.unpackbits(table.ravel(), bitorder="little").view(bool)


def filter_bit(hashed: Column) -> Column:
    """Bit of a hash in `bit_table`; counts from 1, as Spark's bitmaps do."""
    return F.pmod(hashed, F.lit(FILTER_BITS)) + 1


def _spread_roots(roots: np.ndarray, first: slice | np.ndarray, second: slice | np.ndarray, links: np.ndarray) -> None:
    """Lower each root to the smallest that `links` between the `first` and the `second` rows reach."""
    ends = np.iinfo(np.int64).max
    while True:
        before = roots.copy()
        roots[first] = np.minimum(roots[first], np.where(links, roots[second][None, :], ends).min(axis=1))
        roots[second] = np.minimum(roots[second], np.where(links, roots[first][:, None], ends).min(axis=0))
        if (roots == before).all():
            return


def _sorted_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows that arrive sorted by `keys`, as tables of whole groups, each with the bounds of its groups."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table]).combine_chunks()
        if not table.num_rows:
            continue
        change = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            change |= values[1:] != values[:-1]
        bounds = np.concatenate([[0], np.flatnonzero(change) + 1])
        if len(bounds) > 1:
            yield table.slice(0, bounds[-1]), bounds
        held = table.slice(bounds[-1])
    if held is not None and held.num_rows:
        yield held, np.array([0, held.num_rows])
