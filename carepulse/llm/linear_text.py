"""Linear text classifiers over character n-gram indicators scaled by naive Bayes log-count ratios.

An indicator says that an n-gram occurs in a text. It is scaled by the log of how much more often it occurs in texts
of label 1 than in texts of label 0, so that a linear model on top starts from what naive Bayes knows. Indicators
whose ratio may be chance get no weight.

The labelled rows may be sampled down to a documented number; the model is fitted in one task over that bounded
sample and is never larger than the table of hashed n-grams. Scoring covers every text whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from carepulse.llm.hashing import parts

BITS = 18
CHANCE = 16.0  # likelihood-ratio statistic below which an indicator's link with the label may be chance


@dataclass(frozen=True)
class Grams:
    """Which indicators a text has: character n-grams of the given lengths, and optionally doubled words."""

    lengths: tuple[int, ...]
    fold_case: bool
    doubled_words: bool = False

    def of(self, text: str | None) -> np.ndarray:
        """Hashed indicators of a text, repeated as often as they occur."""
        text = text or ""
        if self.fold_case:
            text = text.lower()
        codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        rolled, found = np.zeros(len(codes), np.uint32), [np.zeros(0, np.uint32)]
        for length in range(1, max(self.lengths) + 1):
            if length > len(codes):
                break
            rolled = rolled[: len(codes) - length + 1] * np.uint32(0x01000193) + codes[length - 1 :] + np.uint32(1)
            if length in self.lengths:
                mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * length)
                found.append(mixed >> np.uint32(32 - BITS))
        if self.doubled_words:
            words = text.split()
            doubled = sum(a == b for a, b in zip(words, words[1:]))
            # One indicator for each power of four reached.
            found.append(np.arange(np.ceil(np.log2(doubled + 1) / 2), dtype=np.uint32))
        return np.concatenate(found)


@dataclass(frozen=True)
class LinearModel:
    """Weights of hashed indicators; a text's margin becomes a score from 0 to 1 through a logistic curve."""

    grams: Grams
    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Score of a text column; null counts as empty."""
        grams, features, weights, intercept = self.grams, self.features, self.weights, self.intercept

        @arrow_udf("double")
        def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(1 << BITS)
            table[features] = weights
            used, slots = table != 0, np.zeros(1 << BITS, np.int32)
            for texts in parts(columns):
                margins = np.full(len(texts), intercept)
                for row, one in enumerate(texts):
                    found = grams.of(one)
                    margins[row] += table[_once(found[used[found]], slots)].sum()
                yield pa.array(1 / (1 + np.exp(-np.clip(margins, -50, 50))))

        return scored(text)


#: Fits weights and intercept: (feature of each entry, row of each entry, value of each entry, labels) -> (weights, b).
Fit = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, float]]


def train(texts: DataFrame, labels: DataFrame, id_column: str, label: str, grams: Grams, fit: Fit,
          max_rows: int) -> LinearModel:
    """Fit a model on `texts` (id, text) as `labels` (id, 0 or 1) marks them.

    Rows whose label is neither 0 nor 1 are ignored. Beyond `max_rows` labelled rows, those with the smallest hashed
    ids are taken, the same on each run. Without rows of both labels every text gets the share of label 1 as score.
    """
    wanted = (
        labels.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"))
        .where(F.col("_id").isNotNull() & F.col("_label").isin(0, 1))
        .groupBy("_id").agg(F.max("_label").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    # At most max_rows small rows, so that the texts themselves are not shuffled by id.
    sample = texts.select(F.col(id_column).alias("_id"), F.col("text").alias("_text")).join(F.broadcast(wanted), "_id")

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, marks, slots = [], [], np.zeros(1 << BITS, np.int32)
        for batch in batches:
            for text, mark in zip(batch["_text"], batch["_label"]):
                entries.append(_once(grams.of(text.as_py()), slots).astype(np.int32))
                marks.append(mark.as_py())
        features, weights, intercept = _fit_rows(entries, np.array(marks, float), fit)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(features, -1).astype(np.int32)), pa.array(np.append(weights, intercept))],
            ["feature", "weight"])

    rows = sample.repartition(1).sortWithinPartitions(F.xxhash64("_id"), "_id").mapInArrow(
        fitted, "feature int, weight double").toPandas()
    features, weights = rows["feature"].to_numpy(), rows["weight"].to_numpy()
    if not len(rows):
        return LinearModel(grams, np.zeros(0, np.int32), np.zeros(0), 0.0)
    return LinearModel(grams, features[features >= 0], weights[features >= 0], float(weights[features < 0][0]))


def fit_logistic(features: np.ndarray, rows: np.ndarray, values: np.ndarray, labels: np.ndarray,
                 penalty: float = 1.0, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression by accelerated gradient descent on all rows at once."""
    n = len(labels)
    size = int(features.max(initial=-1)) + 1
    weights, ahead = np.zeros(size + 1), np.zeros(size + 1)
    squares = np.bincount(rows, values * values, n) + 1
    rate = 1 / (squares.sum() / 4 + penalty)  # no step overshoots
    for step in range(1, steps + 1):
        margins = np.bincount(rows, ahead[features] * values, n) + ahead[-1]
        errors = 1 / (1 + np.exp(-np.clip(margins, -50, 50))) - labels
        slope = np.append(np.bincount(features, errors[rows] * values, size) + penalty * ahead[:-1], errors.sum())
        moved = ahead - rate * slope
        ahead = moved + (step - 1) / (step + 2) * (moved - weights)
        weights = moved
    return weights[:-1], float(weights[-1])


def fit_hinge(features: np.ndarray, rows: np.ndarray, values: np.ndarray, labels: np.ndarray,
              cost: float = 0.1, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Hinge-loss model by dual coordinate descent, with its margins turned into odds by a logistic curve.

    Four fifths of the rows fit the weights and the rest fit the curve. Rows come in order of their entries.
    """
    n = len(labels)
    starts = np.searchsorted(rows, np.arange(n + 1))
    signs = 2 * labels - 1
    weights = np.zeros(int(features.max(initial=-1)) + 2)  # the last one is the intercept's
    norms = np.bincount(rows, values * values, n) + 1
    duals, order = np.zeros(n), np.random.default_rng(0)
    held = np.arange(n) % 5 == 4 if n >= 50 else np.zeros(n, bool)
    for _ in range(rounds):
        for row in order.permutation(np.flatnonzero(~held)):
            own = slice(starts[row], starts[row + 1])
            slope = signs[row] * (weights[features[own]] @ values[own] + weights[-1]) - 1
            dual = min(max(duals[row] - slope / norms[row], 0.0), cost)
            if dual != duals[row]:
                change = (dual - duals[row]) * signs[row]
                weights[features[own]] += change * values[own]
                weights[-1] += change
                duals[row] = dual
    margins = np.bincount(rows, weights[features] * values, n) + weights[-1]
    if held.any() and 0 < labels[held].sum() < held.sum():
        margins, labels = margins[held], labels[held]
    scale, shift = _logistic_curve(margins, labels)
    return weights[:-1] * scale, float(weights[-1] * scale + shift)


def _fit_rows(entries: list[np.ndarray], labels: np.ndarray, fit: Fit) -> tuple[np.ndarray, np.ndarray, float]:
    ones, n = labels.sum(), len(labels)
    if not 0 < ones < n:
        return np.zeros(0, np.int32), np.zeros(0), float(np.log((ones + 0.5) / (n - ones + 0.5)))
    counts = [np.zeros(1 << BITS), np.zeros(1 << BITS)]
    for found, label in zip(entries, labels):
        counts[int(label)][found] += 1
    ratios = np.log((counts[1] + 0.5) / (ones + 1)) - np.log((counts[0] + 0.5) / (n - ones + 1))
    ratios[_association(counts[1], counts[0], ones, n - ones) < CHANCE] = 0
    kept = np.flatnonzero(ratios)
    place = np.cumsum(ratios != 0) - 1
    chosen = [place[found[ratios[found] != 0]] for found in entries]
    features = np.concatenate(chosen).astype(np.int64)
    rows = np.repeat(np.arange(n), [len(found) for found in chosen])
    scales = ratios[kept]
    weights, intercept = fit(features, rows, scales[features], labels)
    weights = np.append(weights, np.zeros(len(kept) - len(weights)))
    return kept.astype(np.int32), weights * scales, intercept


def _association(with_one: np.ndarray, with_zero: np.ndarray, ones: float, zeros: float) -> np.ndarray:
    """Likelihood-ratio statistic of each indicator against the label."""

    def term(count):
        return count * np.log(np.maximum(count, 1))

    present = with_one + with_zero
    return 2 * (term(with_one) + term(with_zero) + term(ones - with_one) + term(zeros - with_zero)
                - term(present) - term(ones + zeros - present) - term(ones) - term(zeros) + term(ones + zeros))


def _logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log odds, by Newton's method on softened labels."""
    ones = labels.sum()
    goals = np.where(labels > 0, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chances = 1 / (1 + np.exp(-np.clip(inputs @ curve, -50, 50)))
        bend = inputs.T @ (inputs * (chances * (1 - chances))[:, None]) + 1e-3 * np.eye(2)
        curve -= np.clip(np.linalg.solve(bend, inputs.T @ (chances - goals) + 1e-3 * (curve - [1, 0])), -1, 1)
    return max(float(curve[0]), 1e-3), float(curve[1])


def _once(found: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Each indicator once; `slots` is scratch space as long as the table of indicators."""
    order = np.arange(len(found), dtype=np.int32)
    slots[found] = order
    return found[slots[found] == order]
