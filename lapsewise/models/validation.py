"""Out-of-sample model evaluation: holdout, cross-validation and backtesting."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column, to_columns
from lapsewise.models.base import PROBABILITY, Classifier, TrainingSet
from lapsewise.models.boosting import train_boosted_trees
from lapsewise.models.logistic import LogisticModel, train_logistic
from lapsewise.models.network import train_neural_net
from lapsewise.models.scorer import Scorer
from lapsewise.models.trees import train_forest
from lapsewise.operators.duplicates import add_duplicate_index
from lapsewise.operators.guards import TARGET, select_features
from lapsewise.operators.roc import ThresholdCounts
from lapsewise.operators.splitting import (
    FOLD,
    Split,
    stratified_folds,
    stratified_split,
)
from lapsewise.runtime import checkpoint, run_concurrently

log = logging.getLogger(__name__)

Trainer = Callable[[TrainingSet], Classifier]

TRAINERS: dict[str, Trainer] = {
    "logistic": train_logistic,
    "forest": train_forest,
    "boosted": train_boosted_trees,
    "network": train_neural_net,
}


def split_without_key(df: DataFrame) -> Split:
    """Split a saved training table that has no key, deterministically and regardless of file layout.

    Each row is identified by its values and its ``copy_no``, so duplicates are sampled independently.
    """
    keyed_df = checkpoint(add_duplicate_index(df))
    split = stratified_split(keyed_df, TARGET, keyed_df.columns)
    n_rows = sum(split.class_rows.values())
    log.info(
        "%d rows of %d columns, by class %s", n_rows, len(df.columns), split.class_rows
    )
    log.info(
        "%d rows to train on, %d to test on", split.n_train, n_rows - split.n_train
    )
    return split


@dataclass(frozen=True)
class Holdout:
    """A train/test split with a prepared training set that multiple trainers can reuse."""

    split: Split
    training: TrainingSet

    @classmethod
    def of_training_table(cls, df: DataFrame) -> Holdout:
        """Hold out 20% of a saved training table. Every column except ``churn`` is a feature."""
        split = split_without_key(df)
        train_df = split.train()
        features = select_features(df, TARGET)
        return cls(
            split,
            TrainingSet.of(
                train_df, features, TARGET, train_df.columns, split.train_rows
            ),
        )

    def thresholds(self, model_name: str, model: Classifier) -> ThresholdCounts:
        """Score the test set and return per-threshold counts for ROC metrics, tagged with ``model_name``."""
        scored_df = model.with_probability(self.split.test()).withColumn(
            "model_name", F.lit(model_name)
        )
        return ThresholdCounts.of(
            scored_df, self.split.label, PROBABILITY, by=["model_name"]
        )

    def scorecard(self, thresholds: ThresholdCounts, model: Classifier) -> DataFrame:
        """Return one row of train/test sizes, confusion counts, rates and AUC, using the model's decision rule."""
        metrics_df = thresholds.scorecard(
            model.predicts_churn_at_half
        ).withColumnRenamed("n_scores", "n_test")
        n_train = F.lit(self.training.n_rows).cast("long").alias("n_train")
        return metrics_df.select(
            "model_name", n_train, *metrics_df.drop("model_name").columns
        )

    def compare(self, trainers: Mapping[str, Trainer] = TRAINERS) -> DataFrame:
        """Fit several classifiers concurrently on the same training set and return their scorecards."""

        def evaluate_model(name: str) -> DataFrame:
            model = trainers[name](self.training)
            return self.scorecard(self.thresholds(name, model), model)

        results = run_concurrently(
            self.training.rows.sparkSession,
            [partial(evaluate_model, name) for name in trainers],
        )
        return reduce(DataFrame.unionByName, results)


def single_feature_auc(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Compute the exact ``roc_auc`` of each preprocessed feature used as a score. ``best_auc`` is max(AUC, 1 - AUC)."""
    unpivoted_df = df.unpivot(
        as_column(label), to_columns(features), "feature", "value"
    )
    auc_df = ThresholdCounts.of(unpivoted_df, label, "value", by=["feature"]).roc_auc()
    auc = F.col("roc_auc")
    return auc_df.select("feature", auc, F.greatest(auc, 1 - auc).alias("best_auc"))


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: Sequence[str],
    n_folds: int = 5,
) -> DataFrame:
    """Return row counts, F1 and AUC per stratified fold, refitting a ``Scorer`` on the other folds only."""
    folds_df = stratified_folds(checkpoint(df), label, key, n_folds)

    def score_fold(fold: int) -> DataFrame:
        scorer = Scorer.fit(folds_df.filter(F.col(FOLD) != fold), features, label, key)
        return scorer.score(folds_df.filter(F.col(FOLD) == fold)).select(
            FOLD, as_column(label), PROBABILITY
        )

    scored_dfs = run_concurrently(
        df.sparkSession, [partial(score_fold, fold) for fold in range(1, n_folds + 1)]
    )
    metrics_df = ThresholdCounts.of(
        reduce(DataFrame.unionByName, scored_dfs), label, PROBABILITY, by=[FOLD]
    ).scorecard()
    return metrics_df.select(
        FOLD,
        (folds_df.count() - F.col("n_scores")).alias("n_train"),
        F.col("n_scores").alias("n_test"),
        (F.col("tp") + F.col("fn")).alias("n_test_positive"),
        "f1",
        "roc_auc",
    )


def backtest(
    df: DataFrame, features: Sequence[str], label: str, key: Sequence[str], period: str
) -> DataFrame:
    """Score each ``period`` (e.g. a year) with a ``Scorer`` fitted on the ``n_train`` rows of all prior periods.

    A period is skipped unless the prior periods contain both classes. Models are fitted concurrently.
    """
    input_df = checkpoint(df)
    period_col = as_column(period)
    counts_df = input_df.groupBy(period_col).agg(
        *(F.count_if(as_column(label) == value) for value in (0, 1))
    )
    prior_counts, n_train = Counter(), {}
    for test_period, *class_counts in sorted(counts_df.collect()):
        if len(prior_counts) == 2:
            n_train[test_period] = prior_counts.total()
        prior_counts += Counter(dict(enumerate(class_counts)))

    def score_period(test_period: object) -> DataFrame:
        scorer = Scorer.fit(
            input_df.filter(period_col < test_period), features, label, key
        )
        return scorer.score(input_df.filter(period_col == test_period)).withColumn(
            "n_train", F.lit(n_train[test_period]).cast("long")
        )

    if not n_train:
        return (
            LogisticModel({}, 0.0)
            .score(input_df.limit(0))
            .withColumn("n_train", F.lit(0).cast("long"))
        )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(df.sparkSession, [partial(score_period, p) for p in n_train]),
    )
