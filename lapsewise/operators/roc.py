"""Exact ROC and F1 metrics over all decision thresholds. Scores are neither rounded nor binned."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column, to_columns
from lapsewise.operators.metrics import accuracy, f1, precision, predict, recall
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import checkpoint


@dataclass(frozen=True)
class ThresholdCounts:
    """Label counts with one row per group and distinct score (``threshold``).

    ``positive`` and ``negative`` count the rows with exactly that score, ``tp`` and ``fp`` those with
    at least that score.
    """

    rows: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, label: str, score: str, by: Sequence[str] = ()
    ) -> ThresholdCounts:
        """Compute the counts at every threshold from 0/1 labels and non-missing scores.

        Ties are aggregated before the shuffle, and a large group's cumulative counts are computed across many tasks.
        """
        counts = df.groupBy(
            *to_columns(by), as_column(score).cast("double").alias("threshold")
        ).agg(
            F.count_if(as_column(label) == 1).alias("positive"),
            F.count_if(as_column(label) == 0).alias("negative"),
        )
        keyed_df = checkpoint(counts).withColumn("_descending", -F.col("threshold"))
        cumulative = add_running_totals(
            keyed_df, ["positive", "negative"], ["_descending"], by
        )
        return cls(
            cumulative.withColumnsRenamed(
                {"positive_running": "tp", "negative_running": "fp"}
            ),
            by,
        )

    def roc_auc(self) -> DataFrame:
        """Return ``n_positive``, ``n_negative`` and ``roc_auc`` per group. AUC is null for a single-class group."""
        return self.rows.groupBy(*to_columns(self.by)).agg(
            F.sum("positive").alias("n_positive"),
            F.sum("negative").alias("n_negative"),
            area_under_curve(),
        )

    def roc_curve(self, drop_intermediate: bool = True) -> DataFrame:
        """Return each group's ROC curve, starting at the origin with a null threshold.

        ``drop_intermediate`` drops interior points whose ``tp`` and ``fp`` increments equal those of the next point.
        """
        positive, negative, tp, fp = to_columns(["positive", "negative", "tp", "fp"])
        is_first = (tp == positive) & (fp == negative)
        same_step = positive.eqNullSafe(F.col("positive_next")) & negative.eqNullSafe(
            F.col("negative_next")
        )
        rows = (
            self.rows.filter(is_first | ~same_step) if drop_intermediate else self.rows
        )

        zero = F.lit(0).cast("long")
        origin = F.struct(
            F.lit(None).cast("double").alias("threshold"),
            zero.alias("fp"),
            zero.alias("tp"),
        )
        point = F.struct("threshold", "fp", "tp")
        points = F.when(is_first, F.array(origin, point)).otherwise(F.array(point))
        return rows.select(
            *to_columns(self.by), "negative_total", "positive_total", F.inline(points)
        ).select(
            *to_columns(self.by),
            "threshold",
            "fp",
            "tp",
            F.try_divide("fp", "negative_total").alias("fpr"),
            F.try_divide("tp", "positive_total").alias("tpr"),
        )

    def best_f1(self) -> DataFrame:
        """Return the threshold with the highest F1 per group, breaking ties by highest threshold."""
        candidates = self.rows.withColumn("fn", F.col("positive_total") - F.col("tp"))
        best = F.max(F.struct(f1(), "threshold", "tp", "fp", "fn")).alias("best")
        best_df = (
            candidates.groupBy(*to_columns(self.by))
            .agg(best)
            .select(*to_columns(self.by), "best.*")
        )
        return best_df.select(
            *to_columns(self.by),
            "threshold",
            "tp",
            "fp",
            "fn",
            precision(),
            recall(),
            "f1",
        )

    def scorecard(self, inclusive: bool = False) -> DataFrame:
        """Return per-group confusion counts and metrics for ``metrics.predict``, with the exact ``roc_auc``."""
        predicted = predict("threshold", inclusive)
        positive = F.col("positive")
        negative = F.col("negative")
        counts = self.rows.groupBy(*to_columns(self.by)).agg(
            area_under_curve(),
            F.sum(positive + negative).alias("n_scores"),
            F.sum(positive * predicted).alias("tp"),
            F.sum(negative * predicted).alias("fp"),
            F.sum(positive * (1 - predicted)).alias("fn"),
            F.sum(negative * (1 - predicted)).alias("tn"),
        )
        metrics = [accuracy(), precision(), recall(), f1()]
        return counts.select(
            *to_columns(self.by),
            "n_scores",
            "tp",
            "fp",
            "fn",
            "tn",
            *metrics,
            "roc_auc",
        )


def area_under_curve() -> Column:
    """Aggregate threshold rows to ROC AUC, the fraction of correctly ranked positive-negative pairs.

    Ties count as half. Pairs are counted as doubles because a few billion rows would overflow a long.
    """
    positives_above = F.col("tp") - F.col("positive") * 0.5
    n_pairs = F.sum("positive").cast("double") * F.sum("negative")
    return F.try_divide(F.sum(positives_above * F.col("negative")), n_pairs).alias(
        "roc_auc"
    )
