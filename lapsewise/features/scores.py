"""Filtering and deduplication of the score log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MODEL = "model_name"
SCORE = "score"
OUTCOME = "observed_churn"


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a score in [0, 1]. The range check also excludes null and NaN."""
    return score_log.filter(F.col(SCORE).between(0.0, 1.0))


def filter_observed_scores(score_log: DataFrame) -> DataFrame:
    """Keep valid scores with a known outcome. Duplicates are not removed."""
    return filter_valid_scores(score_log).filter(F.col(OUTCOME).isin(0, 1))


def deduplicate_observed_scores(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per ``score_id`` with the model, score, outcome and ``extra_columns``.

    Rows that share an id are exact duplicates, so a hash-based ``distinct`` is enough and avoids a sort.
    """
    return (
        filter_observed_scores(score_log)
        .select("score_id", MODEL, SCORE, OUTCOME, *extra_columns)
        .distinct()
    )
