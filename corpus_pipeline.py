"""Prepares a document corpus for training: filters, deduplicates, decontaminates and tokenises it.

Each stage takes (spark, docs, source_dir) and returns its result; all but the last return the columns of the documents
table. `run` stores every stage's result before the next one reads it, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.byte_bpe import read_ranks, round_trip
from carepulse.llm.decontaminate import contaminated_documents
from carepulse.llm.jaccard_join import similar_documents
from carepulse.llm.line_dedup import drop_shared_lines
from carepulse.llm.quality import score_quality, train_quality
from carepulse.session import work_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return score_quality(docs, train_quality(docs, labels)).where("predicted = 1").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share, each of which stays in one."""
    return drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id; rows without id come last.

    Rows are told apart by a number of their own, so ids may be null, repeat or stand for several texts.
    """
    rows = _numbered(docs)
    found = similar_documents(rows.select(F.col("_row").alias("doc_id"), "_doc.text")).where("n_links > 0")
    linked = rows.select("_row", "_doc.doc_id").join(found.select(F.col("doc_id").alias("_row"), "class_id"), "_row")
    first = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = linked.groupBy("class_id").agg(first.alias("_row"))
    dropped = linked.select("_row").join(kept, "_row", "left_anti")
    return rows.join(dropped, "_row", "left_anti").select("_doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Rows that hold no benchmark item, whatever their ids."""
    rows = _numbered(docs)
    leaks = contaminated_documents(
        rows.select(F.col("_row").alias("doc_id"), "_doc.text"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return rows.join(leaks.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select("_doc.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """(_row, _doc): each document under a number, stored so that a repeated task cannot change it.

    Stored as Parquet, so that later steps read only the fields they use.
    """
    stored = work_dir(docs.sparkSession, "numbered-documents")
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_doc"))
    rows.write.parquet(stored)
    return docs.sparkSession.read.schema(rows.schema).parquet(stored)


def tokenise(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, with the check that they decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = docs.withColumn("_", round_trip(F.col("text"), ranks))
    intact = F.col("_.decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return tokens.select("doc_id", "lang", "source", F.col("_.ids").alias("token_ids"),
                         (F.length("_.ids") / 4).cast("long").alias("n_tokens"), intact.alias("decodes_to_text"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table in `source_dir`; results are stored in the cluster's shared folder."""
    base = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{base}/{number}")
        docs = spark.read.parquet(f"{base}/{number}")
    return docs
