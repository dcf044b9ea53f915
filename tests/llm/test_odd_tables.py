"""Corpus operators on repeated rows, very long texts, clashing column names and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from carepulse.llm.byte_bpe import read_ranks, round_trip
from carepulse.llm.chat_format import digest_conversations, final_messages, format_conversations, read_turns
from carepulse.llm.decontaminate import contaminated_documents
from carepulse.llm.identifiers import find_identifiers
from carepulse.llm.jaccard_join import similar_documents
from carepulse.llm.line_dedup import drop_shared_lines
from carepulse.llm.quality import score_quality, train_quality
from carepulse.llm.toxicity import score_toxicity, train_toxicity
from carepulse.llm.vector_dedup import similar_vectors

LONG = " ".join(f"word{i}" for i in range(200_000))


def test_repeated_rows_and_long_texts_link_like_others(spark):
    rows = [(1, "river stone"), (1, "river stone"), (2, "stone river"), (4, LONG), (5, f"{LONG} end"), (5, f"{LONG} end"),
            (6, f"start {LONG}"), (None, LONG)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'mine' class_id", "'too' n_links", "1 id", "2 h1", "3 weight")
    found = sorted(((row.doc_id or 0, row.class_id, row.n_links) for row in similar_documents(documents).collect()))
    # The second row of an id is one more copy to link with.
    assert found == [(0, None, 0), (1, 1, 1), (1, 1, 1), (2, 2, 0), (4, 4, 3), (5, 4, 3), (5, 4, 3), (6, 4, 3)]


def test_repeated_rows_are_one_holder_of_a_line(spark):
    shared = "This very long line stands in many of the documents"
    rows = [(i, f"{shared}\nown {i}") for i in range(4)] * 3
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert drop_shared_lines(documents).where("n_dropped > 0").count() == 0
    fifth = documents.union(spark.createDataFrame([(9, shared), (9, shared)], "doc_id long, text string"))
    found = sorted((row.doc_id, row.text) for row in drop_shared_lines(fifth).collect())
    assert found == sorted([(i, f"own {i}") for i in range(4)] * 3 + [(9, shared)] * 2)


def test_repeated_rows_keep_their_spans(spark):
    text = "mail jo@example.org or 10.0.0.7"  # invented
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    found = find_identifiers(rows.selectExpr("*", "'mine' spans", "0 kind", "1 pattern")).collect()
    assert sorted(len(row.base_spans) for row in found) == [0, 2, 2, 2]


def test_a_benchmark_item_is_found_late_in_a_long_text(spark):
    item = "which colour does the old lighthouse keeper paint the northern door before the first storm"
    rows = [(1, f"{LONG}. {item}"), (1, f"{LONG}. {item}"), (2, LONG)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'mine' coverage", "0 item_id")
    found = contaminated_documents(documents, spark.createDataFrame([(7, item), (7, item)], "item_id long, text string"))
    assert [(row.doc_id, row.item_id, row.coverage) for row in found.collect()] == [(1, 7, 1)]


def test_long_messages_and_repeated_turns(spark):
    # An invented log in which one turn was recorded under two messages, and one event twice.
    log = [(1, 0, 0, 1, "edit", "user", LONG), (1, 0, 1, 1, "edit", "user", LONG), (1, 1, 2, 1, "edit", "assistant", "yes"),
           (1, 1, 2, 1, "edit", "assistant", "yes")]
    events = spark.createDataFrame(log, "conv_id long, turn long, message long, seq long, kind string, role string, text string")
    events = events.withColumn("log", F.lit("mine"))
    assert final_messages(events).count() == 3
    row = format_conversations(events).first()
    assert read_turns(row.formatted) == [("user", LONG), ("user", LONG), ("assistant", "yes")]
    assert digest_conversations(format_conversations(events)).first().n_turns == 3


@pytest.mark.parametrize("train, score, label", [
    (train_toxicity, score_toxicity, "toxic"), (train_quality, score_quality, "quality")])
def test_classifiers_without_documents(spark, train, score, label):
    none = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], f"doc_id long, {label} int")
    model = train(none, labels)
    assert score(none, model).count() == 0
    some = spark.createDataFrame([(1, "river"), (1, "river"), (None, None)], "doc_id long, text string")
    assert score(some, model).where("score between 0 and 1").count() == 3


def test_tokens_of_no_documents_and_of_repeated_ones(spark):
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    rows = spark.createDataFrame([(1, "river"), (1, "river"), (None, None)], "doc_id long, text string")
    assert rows.limit(0).select(round_trip(F.col("text"), ranks)).count() == 0
    found = rows.select(round_trip(F.col("text"), ranks).alias("_")).select("_.decoded").collect()
    assert sorted(bytes(row.decoded) for row in found) == [b"", b"river", b"river"]


def test_repeated_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [1.0, 0.01], 1), (3, [0.0, 1.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr(
        "*", "'mine' n_links", "0 id", "1 weight")
    found = sorted((row.vec_id, row.component_id, row.n_links) for row in similar_vectors(vectors).collect())
    assert found == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)]
