"""Policy-level jobs for churn analysis, model training and scoring."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.holders import LABEL
from lapsewise.features.policies import (
    POLICY_FEATURES,
    POLICY_ID,
    claim_counts,
    filter_labelled,
    build_policy_feature_table,
    prepare_policies,
    select_profile_columns,
    aggregate_churn_by_segment,
)
from lapsewise.models.base import PREDICTION, PROBABILITY, Classifier, TrainingSet
from lapsewise.models.boosting import train_boosted_trees
from lapsewise.models.grown_forest import fit_forest
from lapsewise.models.network import BATCH_ROWS, EPOCHS, train_neural_net
from lapsewise.models.scorer import Scorer
from lapsewise.models.trees import FOREST_DEPTH
from lapsewise.models.validation import Trainer, cross_validate, single_feature_auc
from lapsewise.operators.profiling import class_counts
from lapsewise.operators.shuffling import epoch_batches
from lapsewise.operators.splitting import SUBSET, stratified_split
from lapsewise.operators.weights import (
    balanced_weights,
    map_class_values,
    positive_weights,
)
from lapsewise.runtime import checkpoint, ensure_min_parallelism, resolve_work_dir
from lapsewise.sources.tables import read_table, read_tables
from lapsewise.sources.versions import publish_outputs


def policy_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build behavioural features from each policy's dates, profile and claims, and include its churn label."""
    policies, profiles, claims = read_tables(
        spark, source, "policies", "premium_profiles", "insurance_claims"
    )
    features = build_policy_feature_table(
        policies, select_profile_columns(profiles), claim_counts(claims)
    )
    return publish_outputs(output, "policy_features", features)


def policy_model_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute, encode and scale all policies using statistics from the labelled ones, handling unseen categories."""
    prepared = prepare_policies(policy_features(spark, source))
    return publish_outputs(
        output,
        "policy_model_table",
        prepared.rows,
        policy_statistics=prepared.statistics,
        policy_codes=prepared.category_codes,
    )


def churn_by_segment(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate observed churn overall and by channel, plan, region and family cover."""
    policies, profiles = read_tables(spark, source, "policies", "premium_profiles")
    return publish_outputs(
        output, "churn_by_segment", aggregate_churn_by_segment(policies, profiles)
    )


def class_balance_weights(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add the class count and two class-imbalance weights (balanced and positive) to each labelled policy."""
    labels_df = _read_policy_labels(spark, source)
    counts_by_class = class_counts(labels_df, LABEL)
    weight_columns = {
        "class_rows": map_class_values(LABEL, counts_by_class, "long"),
        "balanced_weight": map_class_values(LABEL, balanced_weights(counts_by_class)),
        "positive_weight": map_class_values(LABEL, positive_weights(counts_by_class)),
    }
    return publish_outputs(
        output, "class_weights", labels_df.withColumns(weight_columns)
    )


def stratified_policy_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Create a deterministic, stratified 80/20 train/test split of labelled policies with exact per-class counts."""
    split = stratified_split(_read_policy_labels(spark, source), LABEL, [POLICY_ID])
    train_count = map_class_values(LABEL, split.train_rows, "long")
    return publish_outputs(
        output, "policy_split", split.rows.withColumn("class_train_rows", train_count)
    )


def shuffle_training_epochs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the shuffled order and batch assignment of the training policies for each neural network epoch."""
    train_df = checkpoint(
        stratified_split(_read_policy_labels(spark, source), LABEL, [POLICY_ID]).train()
    )
    return publish_outputs(
        output,
        "epoch_batches",
        epoch_batches(train_df, [POLICY_ID], EPOCHS, BATCH_ROWS),
    )


def policy_feature_auc(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each feature's univariate churn AUC as a model baseline. Values near 1 suggest target leakage."""
    prepared = prepare_policies(filter_labelled(policy_features(spark, source)))
    return publish_outputs(
        output,
        "policy_feature_auc",
        single_feature_auc(prepared.rows, prepared.features, LABEL),
    )


def policy_logistic_coefficients(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a class-balanced logistic regression on all labelled policies and report its coefficients."""
    scorer = fit_policy_scorer(
        checkpoint(filter_labelled(policy_features(spark, source)))
    )
    return publish_outputs(output, "policy_terms", scorer.model.terms(spark))


def score_open_policies(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit and save a scorer on the labelled policies, then reload it to score the unlabelled ones."""
    features = checkpoint(policy_features(spark, source))
    scorer_path = f"{resolve_work_dir(spark, output)}/policy_scorer"
    fit_policy_scorer(features).save(spark, scorer_path)
    scored_df = Scorer.load(spark, scorer_path).score(
        features.filter(F.col(LABEL).isNull())
    )
    return publish_outputs(
        output,
        "open_policy_scores",
        scored_df.select(POLICY_ID, PROBABILITY, PREDICTION),
    )


def policy_forest_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    forest_depth: int = FOREST_DEPTH,
) -> DataFrame:
    """Train a class-balanced random forest on observed churn and score the training and test sets."""
    model, scores = _train_and_score(
        spark, source, partial(fit_forest, max_depth=forest_depth)
    )
    return publish_outputs(
        output,
        "policy_forest_scores",
        scores,
        policy_importances=lambda: model.importances(spark),
    )


def policy_boosted_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train boosted trees on observed churn with positive-class weighting and score the training and test sets."""
    _, scores = _train_and_score(spark, source, train_boosted_trees)
    return publish_outputs(output, "policy_boosted_scores", scores)


def policy_network_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Train a dense neural network on observed churn and score the training and test sets."""
    model, scores = _train_and_score(spark, source, train_neural_net)
    return publish_outputs(
        output,
        "policy_network_scores",
        scores,
        policy_network_history=lambda: model.history(spark),
    )


def cross_validate_logistic(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Assess the logistic model's stability with stratified 5-fold cross-validation on the labelled policies."""
    fold_metrics = cross_validate(
        filter_labelled(policy_features(spark, source)),
        POLICY_FEATURES,
        LABEL,
        [POLICY_ID],
    )
    return publish_outputs(output, "fold_metrics", fold_metrics)


def fit_policy_scorer(features: DataFrame) -> Scorer:
    """Fit the preprocessing and logistic model on the labelled rows of a checkpointed policy feature table."""
    return Scorer.fit(filter_labelled(features), POLICY_FEATURES, LABEL, [POLICY_ID])


def _read_policy_labels(spark: SparkSession, source: str) -> DataFrame:
    return filter_labelled(read_table(spark, source, "policies")).select(
        POLICY_ID, LABEL
    )


def _train_and_score(
    spark: SparkSession, source: str, trainer: Trainer
) -> tuple[Classifier, DataFrame]:
    prepared = prepare_policies(filter_labelled(policy_features(spark, source)))
    split = stratified_split(prepared.rows, LABEL, [POLICY_ID])
    model = trainer(
        TrainingSet.of(
            split.train(), prepared.features, LABEL, [POLICY_ID], split.train_rows
        )
    )
    scored_df = model.score(ensure_min_parallelism(split.rows, POLICY_ID))
    return model, scored_df.select(POLICY_ID, LABEL, SUBSET, PROBABILITY, PREDICTION)
