"""Benchmark decontamination by templates, which also finds questions with exchanged names and numbers.

Texts become templates: numbers, units after numbers, and names turn into typed placeholders. Windows of template
words of the benchmark are hash-joined with those of the documents. A document counts as contaminated by an item if
one place in it holds most of the item's windows, with each of the item's values exchanged for the same one throughout
that place. Exact copies are found by the windows' literal words, whatever these are. Only windows that may match leave
the tasks that read the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.hashing import mix, read_words, text_chunks, windows, windows_opened_by
from carepulse.llm.links import FILTER_BITS, bit_table, filter_bit

WINDOW = 8
SHORTEST = 5
COVERAGE = 0.5
CONSISTENCY = 0.5

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz ounce "
    "ounces lb lbs pound pounds ml l liter liters litre litres gallon gallons s second seconds minute minutes hour "
    "hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees"
)

_PLACEHOLDERS = mix(np.array([1, 2, 3], np.uint64))  # number, unit, name
_WINDOW_SCHEMA = "id long, template long, words int, at int, window long, literal boolean, slots array<long>"


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, changed_slots) of each document (doc_id, text) that holds a benchmark item.

    `coverage` is the share of the item's windows that the document holds where it holds most of them, `changed_slots`
    the number of the item's names, numbers and units that stand for another value there. Of items with equal templates,
    the one with the smallest id is found with other values; exact copies are found for each, and repeated texts count as
    the smallest id. Items made up mostly of names and numbers are found by their exact words only, since their templates
    fit too much. So are items shorter than five words, which count only as a whole sentence or line: "Yes" says nothing
    inside running text. Null texts, texts without words and null ids match nothing.
    """
    distinct = benchmark.where("item_id is not null").groupBy("text").agg(F.min("item_id").alias("id"))
    items = distinct.select("id", "text").mapInArrow(_text_windows(None, None), _WINDOW_SCHEMA).checkpoint()
    first = items.groupBy("template").agg(F.min("id").alias("_first"))
    # One item speaks for the template, but the words of all count as exact copies.
    items = items.join(first, "template").where("literal or id = _first").select(
        F.col("id").alias("item_id"), "words", "literal", "window", F.col("at").alias("item_at"),
        F.col("slots").alias("item_slots"),
    ).dropDuplicates(["item_id", "literal", "item_at", "window"])
    sizes = [row[0] for row in items.select(F.least("words", F.lit(WINDOW))).distinct().collect()]
    wanted = bit_table(items.select(filter_bit(F.col("window"))))
    found = documents.where("doc_id is not null").select(F.col("doc_id").alias("id"), "text").mapInArrow(
        _text_windows(sizes, wanted), _WINDOW_SCHEMA).select("id", "at", "window", "slots")
    totals = items.groupBy("item_id", "literal").agg(F.count_distinct("item_at").alias("_windows"))
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))
    values = F.array_distinct(F.transform("_pairs", lambda pair: pair["item_slots"]))
    changed = F.size(F.filter("_pairs", lambda pair: pair["item_slots"] != pair["slots"]))
    best = F.max(F.struct("coverage", (-changed).alias("kept")))
    return (
        found.join(items, "window")
        .withColumn("_place", F.explode(_places()))
        .groupBy(F.col("id").alias("doc_id"), "item_id", "literal", "_place")
        .agg(F.count_distinct("item_at").alias("_matched"), pairs.alias("_pairs"))
        .join(totals, ["item_id", "literal"])
        .withColumn("coverage", F.col("_matched") / F.col("_windows"))
        .where((F.col("coverage") >= coverage) & (F.size(values) >= CONSISTENCY * F.size("_pairs")))
        .groupBy("doc_id", "item_id").agg(best.alias("_best"))
        .select("doc_id", "item_id", "_best.coverage", (-F.col("_best.kept")).alias("changed_slots"))
    )


def _places() -> Column:
    """The places of a document by which a matched window is judged, as (kind, number).

    A document may hold an item several times with other values. Windows of one copy put the item's start at the same
    word, or at words less than half an item apart where values of other lengths were filled in; one of two rows of
    stretches, shifted by half an item, then holds the copy whole. The document itself is the place of an item that
    longer insertions tear apart, and of literal windows, which have no values to compare.
    """
    start = F.col("at") - F.col("item_at")
    numbers = [start, F.floor(start / F.col("words")), F.floor(start / F.col("words") + 0.5), F.lit(0)]
    places = [F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"))
              for kind, number in enumerate(numbers)]
    return F.when(F.col("literal"), F.array(places[-1])).otherwise(F.array(*places))


def _text_windows(sizes: list[int] | None, wanted: np.ndarray | None):
    """Windows of words, once as templates with the values behind the placeholders and once literally.

    Templates need SHORTEST words, at least half of them no placeholders. Without `sizes` each text is cut into windows
    of WINDOW words, or of all its words if it has fewer; with them into windows of all these sizes that `wanted` lists.
    Literal windows that equal their template are then left out, as their hashes are the same. An item's opening word
    is no name, but looks like one where a document quotes the item after other words, so documents also yield templates
    whose first word is literal.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = np.sort(read_words(np.frombuffer(UNITS.encode(), np.uint8), np.array([0, len(UNITS)])).hashes)
        for batch in batches:
            ids = batch["id"].to_numpy()
            for start, data, bounds in text_chunks(batch["text"]):
                words = read_words(data, bounds)
                count = len(words.hashes)
                if not count:
                    continue
                kind = np.where(words.is_number, 0, np.where(words.is_capital & ~words.opens, 2, -1))
                place = np.minimum(np.searchsorted(units, words.hashes), len(units) - 1)
                kind[1:][words.is_number[:-1] & (units[place] == words.hashes)[1:]] = 1
                template = np.where(kind >= 0, _PLACEHOLDERS[kind], words.hashes)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words.bounds))
                lengths = np.diff(words.bounds)[owner]
                filled = np.concatenate([[0], np.cumsum(kind >= 0)])
                for size in sizes or range(1, WINDOW + 1):
                    whole = np.zeros(count, np.uint64)
                    # The number of first words that are taken literally: none, the opening one or all.
                    for plain in (0, 1, size) if size >= SHORTEST else (size,):
                        if plain == 1 < size:
                            if sizes is None:
                                continue
                            opening = np.flatnonzero((kind > 0) & (there == size))
                            hashes[opening] = windows_opened_by(words.hashes, template, opening, size)
                            kept = np.zeros(count, bool)
                            kept[opening] = True
                        else:
                            hashes, there = windows(words.hashes if plain else template, words.bounds, size)
                            kept = there == size
                        if sizes is None:
                            kept &= np.minimum(lengths, WINDOW) == size
                        if wanted is not None:
                            kept &= wanted[hashes.view(np.int64) % FILTER_BITS]
                        at = np.flatnonzero(kept)
                        at = at[2 * (filled[at + size] - filled[at + plain]) <= size]
                        if sizes is None:
                            if not plain:
                                told = np.isin(owner, owner[at])
                                whole[told] = _whole_texts(template, words.bounds, owner)[told]
                            else:
                                whole = np.where(whole == 0, _whole_texts(words.hashes, words.bounds, owner), whole)
                        elif size < SHORTEST:
                            ends = np.append(words.opens, True)[at + size] | (at + size == words.bounds[owner[at] + 1])
                            at = at[words.opens[at] & ends]
                            # Such words may be frequent, and one copy in a text is enough.
                            at = at[np.unique(mix(hashes[at] + mix(owner[at].astype(np.uint64))), return_index=True)[1]]
                        elif plain:
                            # Without placeholders after the first word, the literal window is the same.
                            at = at[filled[at + size] > filled[at + plain % size]]
                        slots = [words.hashes[i + plain : i + size][kind[i + plain : i + size] >= 0].view(np.int64)
                                 for i in at]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(ids[start + owner[at]], pa.int64()), pa.array(whole[at].view(np.int64)),
                            pa.array(lengths[at].astype(np.int32)),
                            pa.array((at - words.bounds[owner[at]]).astype(np.int32)),
                            pa.array(hashes[at].view(np.int64)), pa.array(np.full(len(at), plain == size)),
                            pa.array(slots, pa.list_(pa.int64()))],
                            ["id", "template", "words", "at", "window", "literal", "slots"])

    return cut


def _whole_texts(hashes: np.ndarray, bounds: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each word the hash of all words of its text."""
    whole = np.zeros(len(bounds) - 1, np.uint64)
    np.add.at(whole, owner, mix(hashes + mix(np.arange(len(hashes), dtype=np.uint64) - bounds[owner].astype(np.uint64))))
    return whole[owner]
