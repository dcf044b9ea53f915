"""Periodic runs against a search of every period, and the digests of the job on small texts built here."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from carepulse.llm.queries import repeated_stretches
from carepulse.llm.repeats import find_runs, with_runs


def all_runs(words: list, min_words: int) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a period that holds three times, by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            own = words[start : start + length]
            smaller = any(own[shorter:] == own[:-shorter] for shorter in range(1, period))
            if length >= max(min_words, 3 * period) and not smaller:
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_of_every_period():
    rnd = random.Random(1)
    for _ in range(600):
        words = [rnd.randrange(rnd.randint(1, 4)) for _ in range(rnd.randint(0, 70))]
        if rnd.random() < 0.5:
            unit = words[: rnd.randint(1, 12)]
            words = words[:20] + unit * rnd.randint(2, 6) + words[20:]
        least = rnd.randint(1, 24)
        assert [tuple(run) for run in find_runs(np.array(words, int), least).tolist()] == all_runs(words, least)


def test_texts_are_searched_by_themselves_and_collapsed(spark):
    song = "la la la " * 10 + "end"
    texts = ["a  b\tc", song, None, "", "\n ", "la " * 23, "x y " * 200_000, "é ü z " * 12, song]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 runs", "2 collapsed")
    found = {row.doc_id: row._ for row in rows.select("doc_id", with_runs(F.col("text")).alias("_")).collect()}
    assert found[0].collapsed == "a b c" and found[0].runs == []
    assert [tuple(run) for run in found[1].runs] == [(0, 30, 1)] and found[1].collapsed == "la end"
    assert all(found[i].runs == [] and found[i].collapsed == "" for i in (2, 3, 4))
    assert found[5].runs == [] and len(found[5].collapsed.split()) == 23
    assert [tuple(run) for run in found[6].runs] == [(0, 400_000, 2)] and found[6].collapsed == "x y"
    assert [tuple(run) for run in found[7].runs] == [(0, 24, 2)] and found[7].collapsed == "é ü z"
    assert found[8] == found[1]


def test_the_job_digests_runs_and_names_the_strongest(spark):
    rnd = random.Random(2)
    texts = [" ".join(["b c d"] * 9 + ["x"] + ["y"] * 24 + ["z"] + ["w"] * 24), None]
    texts += [" ".join(rnd.choice("ab") for _ in range(60)) for _ in range(40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in repeated_stretches(rows).collect():
        words = (texts[row.doc_id] or "").split()
        runs = all_runs(words, 24)
        best = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert tuple(row) == (
            row.doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            sha256("".join("%d,%d,%d\n" % run for run in runs).encode()).hexdigest(),
            sha256(" ".join(word for at, word in enumerate(words) if at not in gone).encode()).hexdigest())
    assert repeated_stretches(rows.limit(0)).count() == 0
