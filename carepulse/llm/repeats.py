"""Periodic runs: stretches of a text in which the same few words come round again and again.

The words of a text get numbers, and so do its factors of two, four, eight words and so on: a factor is the pair of its
halves, so its number follows from theirs. Where a factor's next occurrence is as near as the factor is long, the
stretch between them repeats, and its distance is the period. Neighbouring places with the same distance are one run.
Only factors that occur again are carried on to the next length, which in ordinary text leaves very few.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carepulse.llm.hashing import parts

MIN_WORDS = 24
MIN_PERIODS = 3

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def find_runs(names: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """(start, length, period) of each run in a sequence of numbered words, by start and then by period.

    A run is as long as it can be with its smallest period, and holds that at least MIN_PERIODS times and at least
    `min_words` words. Several texts may follow one another if they share no numbers.
    """
    size, places, names = 1, np.arange(len(names)), np.asarray(names, np.int64)
    found = [np.zeros((0, 3), np.int64)]
    while len(places):
        order = np.argsort(names, kind="stable")
        places, names = places[order], names[order]
        again = names[1:] == names[:-1]  # the next entry is this factor's next occurrence
        starts, distances = places[:-1][again], np.diff(places)[again]
        # Shorter distances were all seen with shorter factors, and longer ones will be with longer factors. As no
        # factor this long can meet itself inside its period, every place of a run has the same distance.
        near = (distances <= size) & (2 * distances > size)
        found.append(_joined(starts[near], distances[near], size, min_words))
        numbers = np.full(int(places.max()) + 1, -1)
        repeated = np.append(again, False) | np.insert(again, 0, False)
        numbers[places[repeated]] = np.cumsum(np.insert(~again, 0, True))[repeated]
        places = np.flatnonzero(numbers[:-size] >= 0) if size < len(numbers) else np.zeros(0, np.int64)
        places = places[numbers[places + size] >= 0]
        names = numbers[places] * (len(numbers) + 1) + numbers[places + size]
        size *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _joined(starts: np.ndarray, distances: np.ndarray, size: int, min_words: int) -> np.ndarray:
    """Runs of neighbouring places whose factors of `size` words come again after the same distance."""
    order = np.argsort(starts)
    starts, distances = starts[order], distances[order]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(distances) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    lengths = starts[last] - starts[first] + distances[first] + size
    runs = np.column_stack([starts[first], lengths, distances[first]])
    return runs[lengths >= np.maximum(min_words, MIN_PERIODS * distances[first])]


def with_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """The runs of a text column, and the text without their repetitions, as a struct (runs, collapsed).

    Words are what ASCII blanks separate. `runs` is an array of (start, length, period) in words from 0, by start and
    then by period. `collapsed` joins by single blanks the words that stay: all but those that some run holds after its
    first period. A null text counts as empty: no runs and an empty collapsed text.
    """

    @arrow_udf("struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>")
    def searched(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            runs, collapsed = [], []
            for texts in parts(iter([column]), rows=50):
                for own, left in _search([(text or b"").split() for text in texts], min_words):
                    runs.append(own)
                    collapsed.append(left)
            yield pa.StructArray.from_arrays(
                [pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).view(pa.string())], ["runs", "collapsed"])

    return searched(text.cast("binary"))


def _search(texts: list[list[bytes]], min_words: int) -> Iterator[tuple[list[dict], bytes]]:
    """The runs and the collapsed text of each list of words."""
    bounds = np.cumsum([0, *map(len, texts)])
    # A word's number is the place where its text has it first.
    names = [np.fromiter(map({}.setdefault, words, count(int(start))), np.int64, len(words))
             for words, start in zip(texts, bounds)]
    runs = find_runs(np.concatenate([np.zeros(0, np.int64), *names]), min_words)
    owner = np.searchsorted(runs[:, 0], bounds)
    for words, start, first, last in zip(texts, bounds, owner, owner[1:]):
        if first == last:
            yield [], b" ".join(words)
            continue
        own = runs[first:last] - [start, 0, 0]
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, own[:, 0] + own[:, 2], 1)
        np.add.at(steps, own[:, 0] + own[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(steps)[:-1] == 0)
        yield ([dict(zip(("start", "length", "period"), run)) for run in own.tolist()],
               b" ".join([words[i] for i in kept]))


def strongest(runs: Column) -> Column:
    """The run that holds its period most often, with ties to the smallest start and then period; null without runs."""
    ranked = F.transform(runs, lambda run: F.struct(
        (run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("early"),
        (-run["period"]).alias("short"), run.alias("run")))
    return F.array_max(ranked)["run"]
