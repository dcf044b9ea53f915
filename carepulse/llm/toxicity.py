"""Toxicity scores from a character n-gram linear classifier scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.linear_text import Grams, LinearModel, fit_logistic, train

GRAMS = Grams(lengths=(3, 4, 5), fold_case=True)


def train_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 8000) -> LinearModel:
    """Fit the classifier on `documents` (doc_id, text) as `labels` (doc_id, toxic) marks them.

    At most `max_rows` labelled documents are used; see `linear_text.train` for nulls and one-sided labels.
    """
    return train(documents, labels, "doc_id", "toxic", GRAMS, fit_logistic, max_rows)


def score_toxicity(documents: DataFrame, model: LinearModel) -> DataFrame:
    """Every document with `score` (0 to 1, higher for toxic) and `predicted` (1 from a score of 0.5 on).

    Null and empty texts get the score of a text without any indicator. Columns named score and predicted are
    replaced; all others stay.
    """
    scored = documents.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
