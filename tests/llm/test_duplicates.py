"""Line, document and vector deduplication against brute force on small tables built here."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from carepulse.llm import vector_dedup
from carepulse.llm.jaccard_join import runs_for, similar_documents
from carepulse.llm.line_dedup import drop_shared_lines
from carepulse.llm.vector_dedup import similar_vectors


def grouped(ids, linked):
    """(links, smallest reachable id) of each id."""
    links, smallest = defaultdict(int), {one: one for one in ids}
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    for pair in pairs:
        for one in pair:
            links[one] += 1
    for _ in ids:
        for a, b in pairs:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return {one: (links[one], smallest[one]) for one in ids}


def test_shared_lines_stay_in_the_largest_document_only(spark):
    shared = "This very long line stands in many of the documents"
    texts = {i: f"own line {i}\n  {shared.upper()}\t\n\nend {i}" for i in range(6)}
    texts[5] += f"\n{shared}"
    texts |= {6: None, 7: "", 8: "short\n" * 3, 9: "x" * 100_000}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").selectExpr("*", "1 n_lines", "2 h1")
    found = {row.doc_id: row for row in drop_shared_lines(rows).collect()}
    for i in range(5):
        assert (found[i].text, found[i].n_lines, found[i].n_dropped) == (f"own line {i}\n\nend {i}", 4, 1)
    assert all(found[i].text == (texts[i] or "") and found[i].n_dropped == 0 for i in range(5, 10))
    assert found[6].n_lines == 1 and found[0].h1 == 2
    assert drop_shared_lines(rows, min_documents=7).where("n_dropped > 0").count() == 0
    assert drop_shared_lines(rows.limit(0)).count() == 0


def test_similar_documents_match_brute_force(spark):
    rnd = random.Random(1)
    texts = {}
    for _ in range(12):
        base = [f"w{rnd.randrange(5000)}" for _ in range(rnd.choice((3, 30, 120)))]
        for _ in range(8):
            words = list(base)
            for _ in range(rnd.choice((0, 0, 1, 2, 5))):
                words[rnd.randrange(len(words))] = f"w{rnd.randrange(5000)}"
            texts[len(texts)] = " ".join(words)
    wordless = {900: None, 901: "", 902: "!!", 903: "!!"}
    rows = spark.createDataFrame([*texts.items(), *wordless.items()], "doc_id long, text string")
    sets = {one: {tuple(text.split()[i : i + 5]) for i in range(max(1, len(text.split()) - 4))}
            for one, text in texts.items()}
    expected = grouped(list(sets), lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.8)
    expected |= {one: (0, one) for one in wordless}
    found = {row.doc_id: (row.n_links, row.class_id) for row in similar_documents(rows).collect()}
    assert found == expected
    assert similar_documents(rows.limit(0)).count() == 0


def test_more_recall_takes_more_runs():
    assert runs_for(0.9) < runs_for(0.99) < runs_for(0.999)


def test_similar_vectors_match_brute_force(spark):
    rnd = np.random.default_rng(2)
    vectors, labels = [], []
    for group in range(10):
        base = rnd.standard_normal(24)
        for _ in range(9):
            vectors.append((base + rnd.choice([0, 0.05, 0.12, 0.3]) * rnd.standard_normal(24)) * rnd.choice([1, 3]))
            labels.append(int(rnd.integers(2)))
    usable = len(vectors)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [1.0, 2.0]]
    rows = [(i, [float(x) for x in vector], label) for i, (vector, label) in enumerate(zip(vectors, labels))]
    rows += [(usable + i, vector, 1) for i, vector in enumerate(odd)] + [(500, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def linked(a, b):
        x, y = vectors[a], vectors[b]
        return labels[a] == labels[b] and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.98

    expected = grouped(list(range(usable)), linked)
    expected |= {row[0]: (0, row[0]) for row in rows[usable:]}
    found = {row.vec_id: (row.n_links, row.component_id) for row in similar_vectors(table).collect()}
    assert found == expected
    assert similar_vectors(table.limit(0)).count() == 0


def test_dividing_large_cells_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LARGE_CELL", 20)
    rnd = np.random.default_rng(3)
    vectors = rnd.standard_normal((1500, 64))
    vectors[:500] = vectors[500:1000] + rnd.uniform(0.1, 0.25, (500, 1)) * rnd.standard_normal((500, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum(axis=1) - 1
    assert 100 < expected[:500].sum() < 400
    table = spark.createDataFrame([(i, one.tolist(), 7) for i, one in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    found = {row.vec_id: row.n_links for row in similar_vectors(table).collect()}
    assert found == dict(enumerate(expected.tolist()))
