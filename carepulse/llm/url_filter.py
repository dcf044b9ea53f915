"""URL filter: a list of allowed and blocked addresses, and boosted trees for the URLs that no rule decides.

The trees see only the address: its length, depth, digit ratio, entropy, parameter count and how often other URLs with
the same host suffix were blocked among the labelled ones. Everything runs in Spark's own functions and its ML library.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions import safe_ratio
from carepulse.session import work_dir

# Inputs of the trees, under names that a caller's columns won't have.
FEATURES = [f"_url_{name}" for name in (
    "length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_blocked")]
FOLDS = 5


class UrlRule(NamedTuple):
    """Decides the URLs of a host and its subdomains whose path starts with `path`."""

    verdict: str  # allow or block
    host: str
    path: str  # starts with /

    @property
    def text(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Fitted trees and the counts of each host suffix, also by fold; `trees` is None where labels were one-sided."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    share: float  # blocked among all labelled URLs


def with_host_and_path(urls: DataFrame) -> DataFrame:
    """Add `host` (ASCII letters lower-cased) and `path`; both are empty for a null URL and one without ://."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return urls.withColumn("host", F.translate(F.regexp_extract(url, whole, 1), upper, lower)).withColumn(
        "path", F.regexp_extract(url, whole, 2))


def match_rules(rules: Sequence[UrlRule]) -> tuple[Column, Column]:
    """(rule text, its verdict) of the longest rule that fits `host` and `path`; null where none does."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(
            rule.path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def train_url_model(labelled: DataFrame, max_rows: int = 20_000) -> UrlModel:
    """Fit the trees on `labelled` (url, host, path, verdict), with verdicts allow and block.

    The trees see at most `max_rows` distinct URLs, chosen by hash; the blocked shares count all of them. Rows with
    another verdict or null are ignored.
    """
    distinct = (
        labelled.where(F.col("verdict").isin("allow", "block") & F.col("url").isNotNull())
        .select("url", "host", "path", (F.col("verdict") == "block").cast("double").alias("label"))
        .dropDuplicates(["url"])
    )
    # Stored as a table, whose size tells Spark whether to broadcast it.
    stored = work_dir(labelled.sparkSession, "url-suffixes")
    by_fold = distinct.groupBy(_suffix().alias("_url_suffix"), _fold().alias("fold")).agg(
        F.count("*").alias("urls"), F.sum("label").alias("blocked"))
    by_fold.groupBy("_url_suffix").agg(
        F.sum("urls").alias("urls"), F.sum("blocked").alias("blocked"),
        F.map_from_entries(F.collect_list(F.struct("fold", F.struct("urls", "blocked")))).alias("folds"),
    ).write.parquet(stored)
    suffixes = labelled.sparkSession.read.schema(
        "_url_suffix string, urls long, blocked double, folds map<int,struct<urls:long,blocked:double>>").parquet(stored)
    total, blocked = suffixes.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("urls", "blocked"))).first()
    share = (blocked + 1) / (total + 2)
    sample = distinct.orderBy(F.xxhash64("url"), "url").limit(max_rows).repartition(4, "url").checkpoint()
    if sample.select("label").distinct().count() < 2:
        return UrlModel(None, suffixes, share)
    trees = GBTClassifier(maxIter=15, maxDepth=4, maxBins=32, stepSize=0.3, seed=7, cacheNodeIds=False,
                          featuresCol="_features")
    # A URL must not see its own verdict in its suffix's share, so those of its fold are left out.
    return UrlModel(trees.fit(_features(sample, suffixes, share, _fold())), suffixes, share)


def filter_urls(urls: DataFrame, rules: Sequence[UrlRule], max_rows: int = 20_000) -> DataFrame:
    """Every row of `urls` with its `host`, `path`, `rule` and `verdict` (allow or block).

    The URLs that a rule decides are the labelled ones from which the trees learn to judge the rest. A null URL has
    an empty host and path and is judged like any other. Columns of these names are replaced; all others stay.
    """
    own = urls.drop("rule", "verdict")
    ruled = with_host_and_path(own)
    rule, verdict = match_rules(rules)
    model = train_url_model(ruled.withColumn("verdict", verdict), max_rows)
    ruled = ruled.withColumn("rule", rule).withColumn("verdict", verdict)
    if model.trees is None:
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit("block" if model.share > 0.5 else "allow")))
    judged = model.trees.setPredictionCol("_blocked").setRawPredictionCol("_raw").setProbabilityCol(
        "_probability").transform(
        _features(ruled, model.suffixes, model.share))
    learned = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", learned)).drop(
        "_features", "_blocked", "_raw", "_probability", *FEATURES)


def _suffix() -> Column:
    """Last two labels of the host, such as example.org."""
    return F.substring_index("host", ".", -2)


def _fold() -> Column:
    return F.pmod(F.xxhash64("url"), F.lit(FOLDS)).cast("int")


def _entropy(url: Column, length: Column) -> Column:
    """Bits for each character of a URL; characters outside printable ASCII count as one."""
    plain = F.regexp_replace(url, "[^ -~]", " ")
    counts = F.transform(F.array_distinct(F.split(plain, "")), lambda one: length - F.length(F.replace(plain, one)))
    bits = F.aggregate(counts, F.lit(0.0), lambda total, count: total + F.when(
        count > 0, count * F.log2(count.cast("double"))).otherwise(0.0))
    return F.when(length > 0, F.log2(length.cast("double")) - bits / length).otherwise(0.0)


def _features(urls: DataFrame, suffixes: DataFrame, share: float, without: Column | None = None) -> DataFrame:
    """`urls` with the trees' inputs. `without` names the fold whose URLs don't count towards the suffix shares."""
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    known, blocked = F.coalesce("_counts.urls", F.lit(0)), F.coalesce("_counts.blocked", F.lit(0.0))
    if without is not None:
        own = F.try_element_at("_counts.folds", without)
        known, blocked = known - F.coalesce(own["urls"], F.lit(0)), blocked - F.coalesce(own["blocked"], F.lit(0.0))
    inputs = [
        length, F.length("path") - F.length(F.replace("path", F.lit("/"))),
        F.coalesce(safe_ratio(length - F.length(F.translate(url, "0123456789", "")), length), F.lit(0.0)),
        _entropy(url, length), length - F.length(F.translate(url, "?&", "")), F.size(F.split("host", "[.]")),
        # Suffixes pull towards the overall share until many URLs speak for them.
        (blocked + 10 * share) / (known + 10),
    ]
    counts = suffixes.select("_url_suffix", F.struct("urls", "blocked", "folds").alias("_counts"))
    joined = urls.withColumn("_url_suffix", _suffix()).join(counts, "_url_suffix", "left")
    return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(
        joined.withColumns(dict(zip(FEATURES, inputs))).drop("_url_suffix", "_counts"))
