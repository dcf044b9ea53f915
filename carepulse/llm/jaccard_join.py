"""Near-duplicate documents: a chosen-path join on the Jaccard similarity of their sets of word n-grams.

Each set is embedded into a row of min-hashes. A run splits the documents recursively: a node of the recursion samples
a few positions, and documents that agree there go down together. Small nodes are compared at once; large ones are
split again down to the last level. As a similar pair may part in one run, runs repeat until the target recall.

Estimated similarities only gather candidates into clusters. Inside a cluster all pairs are checked on the full sets,
so links are exact and none inside a cluster is missed. Documents with equal sets travel as one with a weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.hashing import mix, read_words, text_chunks, windows
from carepulse.llm.links import bit_table, components, filter_bit, match_groups, spread_groups

SIMILARITY = 0.8
WORDS = 5
POSITIONS = 64
LEVELS = 3
SMALL_NODE = 64
RECALL = 0.999
CANDIDATE_MARGIN = 0.2  # four standard errors of an estimate from POSITIONS min-hashes

_FACTORS = mix(np.arange(1, POSITIONS + 1, dtype=np.uint64)) | np.uint64(1)


def similar_documents(documents: DataFrame, similarity: float = SIMILARITY, words: int = WORDS,
                      recall: float = RECALL) -> DataFrame:
    """(doc_id, class_id, n_links) of every row of `documents` (doc_id, text).

    Two documents are linked if the Jaccard similarity of their sets of `words` successive words is at least
    `similarity`. `n_links` counts the other documents that a document is linked with, and `class_id` is the smallest
    doc_id that links reach from it. A text of fewer words is a set of one n-gram with all of them. Texts without any
    word, and null ones, are linked with nothing. A null doc_id keeps a null class_id. Rows that repeat a doc_id must
    repeat its text; each counts as one more copy.
    """
    texts = documents.select("doc_id", "text")
    sketches = texts.mapInArrow(
        _sketched(words), "doc_id long, h1 long, h2 long, sketch binary").checkpoint()
    sets = sketches.where("sketch is not null and doc_id is not null").groupBy("h1", "h2").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("weight"), F.first("sketch").alias("payload")).checkpoint()
    nodes = _chosen_paths(sets, similarity, recall)
    near = match_groups(
        spread_groups(nodes).join(sets.select("id", "weight", F.substring("payload", 1, POSITIONS).alias("payload")), "id"),
        _alike(similarity - CANDIDATE_MARGIN))
    clusters = components(near)

    wanted = bit_table(clusters.select(filter_bit(F.xxhash64("id"))))
    full = texts.select("doc_id", "text", filter_bit(F.xxhash64("doc_id")).alias("bit")).mapInArrow(
        _full_sets(words, wanted), "id long, payload binary").dropDuplicates(["id"])
    members = clusters.join(sets.select("id", "weight"), "id").select(
        F.col("component").alias("group"), "id", "weight")
    exact = match_groups(spread_groups(members).join(full, "id"), _overlapping(similarity)).checkpoint()
    links = exact.groupBy("id").agg(F.sum("links").alias("_links")).join(components(exact), "id", "left")

    classes = sets.join(links, "id", "left").select(
        "h1", "h2", F.coalesce("component", "id").alias("_class"),
        (F.col("weight") - 1 + F.coalesce("_links", F.lit(0))).alias("_links"))
    return sketches.join(classes, ["h1", "h2"], "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("_class", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("_links", F.lit(0))).otherwise(0).alias("n_links"))


def runs_for(recall: float, levels: int = LEVELS) -> int:
    """Runs after which a pair at the similarity limit has met with probability `recall`.

    On each level such a pair shares one sampled position on average, so the chance to stay together down to a level
    follows from the chance for the levels below it.
    """
    together = 1.0
    for _ in range(levels):
        together = 1 - math.exp(-together)
    return math.ceil(math.log(1 - recall) / math.log(1 - together))


def _chosen_paths(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """(group, id) of the recursion's last nodes; those with one document are left out."""
    chance = np.uint64(int(2**64 / (similarity * POSITIONS)))
    runs = mix(np.arange(1, runs_for(recall) + 1, dtype=np.uint64))

    def first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch["id"].to_numpy(), _rows(batch["payload"].to_pylist())
            for run in runs:
                yield _children(np.full(len(ids), run), ids, values, chance)

    def next_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _children(batch["group"].to_numpy().view(np.uint64), batch["id"].to_numpy(),
                            _rows(batch["payload"].to_pylist()), chance)

    payloads, found = sets.select("id", "payload"), []
    nodes = payloads.mapInArrow(first_level, "group long, id long")
    for level in range(LEVELS):
        sizes = nodes.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
        nodes = nodes.join(sizes, "group").checkpoint()
        last = level == LEVELS - 1
        found.append(nodes.where(F.lit(last) | (F.col("size") <= SMALL_NODE)).select("group", "id"))
        large = nodes.where(F.col("size") > SMALL_NODE)
        if last or large.isEmpty():
            break
        nodes = large.select("group", "id").join(payloads, "id").mapInArrow(next_level, "group long, id long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every


def _children(nodes: np.ndarray, ids: np.ndarray, values: np.ndarray, chance: np.uint64) -> pa.RecordBatch:
    """The nodes below: one for each sampled position and the value that a document has there."""
    drawn = mix(nodes[:, None] + _FACTORS[None, :])
    row, position = np.nonzero(drawn < chance)
    below = mix(drawn[row, position] + values[row, position].astype(np.uint64) + np.uint64(1))
    return pa.RecordBatch.from_arrays([pa.array(below.view(np.int64)), pa.array(ids[row])], ["group", "id"])


def _rows(payloads: list[bytes]) -> np.ndarray:
    """Min-hashes of sketches, which hold the low bytes of all positions before the high ones."""
    low, high = np.frombuffer(b"".join(payloads), np.uint8).reshape(-1, 2, POSITIONS).transpose(1, 0, 2)
    return low | high.astype(np.uint16) << 8


def _shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, distinct hashes of its word n-grams) for each row of a text column that has words."""
    for start, data, bounds in text_chunks(column):
        read = read_words(data, bounds)
        hashes, counts = windows(read.hashes, read.bounds, words)
        for row, (first, end) in enumerate(zip(read.bounds, read.bounds[1:]), start):
            if first < end:
                yield row, np.unique(hashes[first : max(first + 1, end - words + 1)])


def _sketched(words: int):
    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            sums, sketches = np.zeros((2, size), np.uint64), [None] * size
            for row, found in _shingle_sets(batch["text"], words):
                sums[0, row], sums[1, row] = mix(found).sum(), mix(found ^ _FACTORS[0]).sum()
                least = np.full(POSITIONS, np.iinfo(np.uint64).max, np.uint64)
                for start in range(0, len(found), 256):
                    least = np.minimum(least, (found[start : start + 256, None] * _FACTORS).min(axis=0))
                sketches[row] = mix(least).astype("<u2").view(np.uint8).reshape(-1, 2).T.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                 pa.array(sketches, pa.binary())], ["doc_id", "h1", "h2", "sketch"])

    return sketched


def _full_sets(words: int, wanted: np.ndarray):
    """The sets of documents that may be in a cluster, as sorted 32-bit hashes."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = batch.filter(pa.array(wanted[batch["bit"].to_numpy() - 1])).drop_columns(["bit"])
            kept = kept.filter(kept["doc_id"].is_valid())
            rows, found = [], []
            for row, hashes in _shingle_sets(kept["text"], words):
                rows.append(row)
                found.append(np.unique(hashes.astype(np.uint32)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [kept["doc_id"].take(pa.array(rows, pa.int64())), pa.array(found, pa.binary())], ["id", "payload"])

    return sets


def _alike(least: float):
    """Compares the low bytes of sketches, which agree by chance at one position in 256."""

    def alike(left: list[bytes], right: list[bytes]) -> np.ndarray:
        first, second = (np.frombuffer(b"".join(side), np.uint8).reshape(-1, POSITIONS) for side in (left, right))
        if len(left) * len(right) <= SMALL_NODE:
            return (first[:, None] == second[None]).sum(axis=2) >= least * POSITIONS
        shared = np.zeros((len(left), len(right)), np.uint8)
        for position in range(POSITIONS):
            shared += first[:, position, None] == second[None, :, position]
        return shared >= least * POSITIONS

    return alike


def _overlapping(similarity: float):
    def overlapping(left: list[bytes], right: list[bytes]) -> np.ndarray:
        first = [np.frombuffer(one, np.uint32) for one in left]
        second = first if left is right else [np.frombuffer(one, np.uint32) for one in right]
        sizes = np.array([len(one) for one in second])
        hashes, owners = np.concatenate(second), np.repeat(np.arange(len(second)), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, owners = hashes[order], owners[order]
        links = np.zeros((len(first), len(second)), bool)
        for row, one in enumerate(first):
            begins = np.searchsorted(hashes, one, "left")
            counts = np.searchsorted(hashes, one, "right") - begins
            places = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[places], minlength=len(second))
            links[row] = shared / (len(one) + sizes - shared) >= similarity
        return links

    return overlapping
