"""Ready-made jobs over a folder of corpus tables, each `(spark, source_dir) -> DataFrame` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.byte_bpe import read_ranks, round_trip
from carepulse.llm.decontaminate import contaminated_documents
from carepulse.llm.identifiers import KINDS, find_identifiers
from carepulse.llm.jaccard_join import similar_documents
from carepulse.llm.licenses import scan_licenses
from carepulse.llm.line_dedup import drop_shared_lines
from carepulse.llm.quality import score_quality, train_quality
from carepulse.llm.repeats import strongest, with_runs
from carepulse.llm.toxicity import score_toxicity, train_toxicity
from carepulse.llm.url_filter import UrlRule, filter_urls
from carepulse.llm.vector_dedup import similar_vectors
from carepulse.llm.whitening import fixed_point, whiten

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by the longest rule that fits, else by the trained trees."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the labels of the held-out fifth."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train_toxicity(documents, labels.where(~_held_out()))
    return score_toxicity(documents, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the labels of the held-out fifth."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    model = train_quality(documents, labels.where(~_held_out()))
    return score_quality(documents, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def documents_without_shared_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and after dropping those that five or more documents share, with a digest of what stays."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def _held_out() -> Column:
    """One document in five, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class and number of links of every document, linked at a Jaccard similarity of 0.8 over five-word n-grams."""
    return similar_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and component of every vector, linked at a cosine of 0.98 inside its label."""
    return similar_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, also where its names and numbers were exchanged."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return contaminated_documents(documents, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def document_tokens(spark: SparkSession, source_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to.

    `rank_file` defaults to byte_bpe_multi_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    tokens = documents.select("doc_id", round_trip(F.col("text"), ranks).alias("_"))
    return tokens.select(
        "doc_id", (F.length("_.ids") / 4).cast("long").alias("n_tokens"), F.sha2("_.ids", 256).alias("ids_sha256"),
        F.sha2("_.decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what fixed patterns find, and all spans."""
    found = find_identifiers(spark.read.parquet(f"{source_dir}/documents.parquet"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(
            spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """Number of periodic runs in each of `documents` (doc_id, text), the one that repeats most, and digests.

    `runs_sha256` digests every run as a line of start, length and period; `collapsed_sha256` the text whose runs are
    cut down to their first period.
    """
    found = documents.select("doc_id", with_runs(F.col("text")).alias("_")).select("doc_id", "_.runs", "_.collapsed")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("_best", strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usable embedding on the 32 main components of all of them, one row for each, scaled to variance one."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(
        "vec_id", fixed_point(F.col("embedding"), scale=64, offset=1_000_000).alias("entries"))
    whitened, model = whiten(vectors, "entries")
    shares = F.array(*(F.lit(float(variance / model.total)) for variance in model.variances)).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id", (F.col("_place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("_place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licenses that every document names or holds, with the places of the names and the share of license wording."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")

    def labels(*places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.col(f"{name}.label") for name in places)))), ",")

    return documents.select("doc_id", scan_licenses(F.col("text")).alias("_")).select("doc_id", "_.*").select(
        "doc_id", "n_words", F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").alias("first_word"), F.array_max("mentions.start").alias("last_word"),
        labels("mentions").alias("base_labels"), labels("mentions", "notices").alias("labels"), "score")
