"""Binary classification metrics for 0/1 labels and predictions, with 1 as the positive class.

Metrics are computed per ``by`` group, or over the whole DataFrame if ``by`` is empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import ColumnOrName, as_column, to_columns
from lapsewise.functions.numbers import safe_ratio

DECISION_THRESHOLD = 0.5
MIN_PROBABILITY = 1e-15

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def predict(score: ColumnOrName, inclusive: bool = False) -> Column:
    """Return 1 for scores above 0.5, else 0. With ``inclusive``, exactly 0.5 also returns 1."""
    score_col = as_column(score)
    return (
        score_col >= DECISION_THRESHOLD if inclusive else score_col > DECISION_THRESHOLD
    ).cast("int")


def accuracy() -> Column:
    """Return the fraction of correct predictions, from columns ``tp``, ``fp``, ``fn`` and ``tn``."""
    tp, fp, fn, tn = to_columns(CONFUSION_CELLS)
    return safe_ratio(tp + tn, tp + fp + fn + tn).alias("accuracy")


def precision() -> Column:
    """Return the fraction of predicted positives that are correct, from ``tp`` and ``fp``; 0 when undefined."""
    return safe_ratio("tp", F.col("tp") + F.col("fp")).alias("precision")


def recall() -> Column:
    """Return the fraction of actual positives predicted as positive, from ``tp`` and ``fn``; 0 when undefined."""
    return safe_ratio("tp", F.col("tp") + F.col("fn")).alias("recall")


def f1() -> Column:
    """Return the harmonic mean of precision and recall, from ``tp``, ``fp`` and ``fn``; 0 when undefined."""
    twice_tp = F.col("tp") * 2
    return safe_ratio(twice_tp, twice_tp + F.col("fp") + F.col("fn")).alias("f1")


def count_outcomes(
    df: DataFrame, label: str, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group in a single aggregation."""
    actual = as_column(label)
    predicted = as_column(prediction)
    return df.groupBy(*to_columns(by)).agg(
        *(
            F.count_if((actual == a) & (predicted == p)).alias(cell)
            for cell, (a, p) in CONFUSION_CELLS.items()
        )
    )


def classification_report(
    df: DataFrame, label: str, prediction: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_scores``, accuracy, precision, recall and F1 per group."""
    n_scores = sum(to_columns(CONFUSION_CELLS)).alias("n_scores")
    counts = count_outcomes(df, label, prediction, by)
    return counts.select(
        *to_columns(by), n_scores, accuracy(), precision(), recall(), f1()
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return four rows per group with ``n_scores`` by label and prediction, including zero counts."""
    cells = [
        F.struct(
            F.lit(a).alias(label),
            F.lit(p).alias(prediction),
            F.col(cell).alias("n_scores"),
        )
        for cell, (a, p) in CONFUSION_CELLS.items()
    ]
    return count_outcomes(df, label, prediction, by).select(
        *to_columns(by), F.inline(F.array(*cells))
    )


def log_loss(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the mean binary cross-entropy per group and the number of rows whose loss was clipped."""
    true_class_prob = F.when(as_column(label) == 1, as_column(score)).otherwise(
        1 - as_column(score)
    )
    return df.groupBy(*to_columns(by)).agg(
        F.count("*").alias("n_scores"),
        F.avg(-F.log(F.greatest(true_class_prob, F.lit(MIN_PROBABILITY)))).alias(
            "mean_loss"
        ),
        F.count_if(true_class_prob < MIN_PROBABILITY).alias("n_clipped"),
    )
