"""Removal of lines that many documents share, decided on hashes of the lines.

Only hashes, ids and positions are shuffled. They are partitioned by ranges of the hash and sorted by document and
position, so that copies of a line lie together and a task folds them into one row before they meet the other tasks';
a line that a third of all documents share spreads over several ranges. What comes back for a document is the bitmap of
the lines to keep, compressed to the runs of its zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.session import work_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SHARES = 16  # tasks over which the copies of one line are spread

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BLANKS = " \t\n\x0b\f\r"


def keep_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(doc_id, dropped_runs) of every document that loses lines. Eager: stores the hashes of the lines.

    Lines are compared without blanks at their ends and without the case of ASCII letters. A line of at least
    `min_chars` characters that occurs in at least `min_documents` documents stays only in the document with the
    largest id, there as often as it occurs. `dropped_runs` lists the runs of zeros in the document's keep bitmap as
    (first, last) line numbers from 0; all other lines have ones. Rows that repeat a doc_id count as one document and
    must repeat its text; a null doc_id loses nothing.
    """
    lines = (
        documents.where(F.col("doc_id").isNotNull() & (F.length("text") >= min_chars))
        .select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("_position", "_line"))
        .where(F.length("_line") >= min_chars)
        .select("doc_id", "_position", F.translate(F.btrim("_line", F.lit(_BLANKS)), _UPPER, _LOWER).alias("_key"))
        .where(F.length("_key") >= min_chars)
        # Two 64-bit hashes with different seeds, as one alone may collide among very many lines.
        .select(F.xxhash64("_key").alias("h1"), F.xxhash64(F.lit(1), "_key").alias("h2"), "doc_id", "_position")
    )
    # Stored once: finding the ranges and filling them would each split every text again.
    stored = work_dir(documents.sparkSession, "line-hashes")
    lines.write.parquet(stored)
    lines = documents.sparkSession.read.schema(lines.schema).parquet(stored)
    order = ["h1", "h2", F.desc("doc_id"), "_position"]
    ranged = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    shared = (
        ranged.groupBy("h1", "h2")
        .agg(F.count_distinct("doc_id").alias("_documents"), F.max("doc_id").alias("_keeper"))
        .where(F.col("_documents") >= min_documents)
        .select("h1", "h2", "_keeper", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    )
    share = F.pmod(F.hash("doc_id"), F.lit(SHARES)).alias("_share")
    dropped = lines.select("*", share).join(shared, ["h1", "h2", "_share"]).where(F.col("doc_id") != F.col("_keeper"))
    positions = dropped.groupBy("doc_id").agg(F.sort_array(F.collect_set("_position")).alias("_at"))
    firsts = F.filter("_at", lambda at, i: (i == 0) | (F.get("_at", i - 1) != at - 1))
    lasts = F.filter("_at", lambda at, i: (i == F.size("_at") - 1) | (F.get("_at", i + 1) != at + 1))
    return positions.select("doc_id", F.arrays_zip(firsts.alias("first"), lasts.alias("last")).alias("dropped_runs"))


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Every document with its shared lines gone from `text`, and with `n_lines` (before) and `n_dropped`.

    A null text counts as one empty line and becomes an empty text. Columns named n_lines and n_dropped are replaced;
    all others stay.
    """
    bitmaps = keep_bitmaps(documents, min_chars, min_documents).withColumnRenamed("dropped_runs", "_runs")
    runs, lines = F.col("_runs"), F.col("_lines")

    def kept_before(i: Column) -> Column:
        """The lines between the dropped run before number i and that run."""
        start = F.when(i == 0, 0).otherwise(F.get(runs, i - 1)["last"] + 1)
        end = F.when(i == F.size(runs), F.size(lines)).otherwise(F.get(runs, i)["first"])
        return F.slice(lines, start + 1, end - start)

    kept = F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), kept_before))
    lost = F.aggregate(runs, F.lit(0), lambda total, run: total + run["last"] - run["first"] + 1)
    return (
        documents.withColumn("text", F.coalesce("text", F.lit("")))
        .join(bitmaps, "doc_id", "left")
        .withColumn("_lines", F.split("text", "\n", -1))
        .withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(lost, F.lit(0)).cast("long"))
        .withColumn("text", F.when(runs.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .drop("_runs", "_lines")
    )
