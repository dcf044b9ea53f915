"""Quality scores from naive Bayes support vectors: a hinge-loss model over scaled n-gram indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.llm.linear_text import Grams, LinearModel, fit_hinge, train

#: Short n-grams with case and punctuation tell prose from tables, shouting and symbol runs in any language.
GRAMS = Grams(lengths=(1, 2, 3), fold_case=False, doubled_words=True)


def train_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 8000) -> LinearModel:
    """Fit the classifier on `documents` (doc_id, text) as `labels` (doc_id, quality) marks them.

    At most `max_rows` labelled documents are used; see `linear_text.train` for nulls and one-sided labels.
    """
    return train(documents, labels, "doc_id", "quality", GRAMS, fit_hinge, max_rows)


def score_quality(documents: DataFrame, model: LinearModel) -> DataFrame:
    """Every document with `score` (0 to 1, higher for good text) and `predicted` (1 from a score of 0.3 on).

    The low threshold keeps documents in doubt. Null and empty texts get the score of a text without any indicator.
    Columns named score and predicted are replaced; all others stay.
    """
    scored = documents.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
