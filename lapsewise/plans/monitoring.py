"""Churn model monitoring jobs: backtesting and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.holders import LABEL
from lapsewise.features.policies import (
    POLICY_FEATURES,
    POLICY_ID,
    count_claims_as_of,
    filter_labelled,
    build_policy_feature_table,
    select_profile_columns,
)
from lapsewise.models.base import PREDICTION, PROBABILITY
from lapsewise.models.validation import backtest
from lapsewise.operators.drift import compute_feature_drift
from lapsewise.operators.roc import ThresholdCounts
from lapsewise.plans import policies
from lapsewise.sources.tables import read_tables
from lapsewise.sources.versions import publish_outputs

END_DATE, END_YEAR = "policy_end_date", "end_year"


def backtest_churn_by_year(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Score each year's ended policies with a model trained on earlier years, using claims known before they ended."""
    policies_df, profiles_df, claims_df = read_tables(
        spark, source, "policies", "premium_profiles", "insurance_claims"
    )
    ended_df = (
        filter_labelled(policies_df)
        .filter(F.col(END_DATE).isNotNull())
        .withColumn(END_YEAR, F.year(END_DATE))
    )
    claim_counts_df = count_claims_as_of(claims_df, ended_df, END_DATE)
    features_df = build_policy_feature_table(
        ended_df, select_profile_columns(profiles_df), claim_counts_df, END_YEAR
    )
    scores_df = backtest(features_df, POLICY_FEATURES, LABEL, [POLICY_ID], END_YEAR)
    scores_df = scores_df.select(
        POLICY_ID, END_YEAR, "n_train", "claim_count", LABEL, PROBABILITY, PREDICTION
    )
    return publish_outputs(
        output,
        "backtest_scores",
        scores_df,
        backtest_metrics=lambda: _compute_yearly_metrics(scores_df),
    )


def backtest_yearly_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report confusion counts, rates and exact AUC for each backtest year, to detect model degradation."""
    return publish_outputs(
        output,
        "backtest_metrics",
        _compute_yearly_metrics(backtest_churn_by_year(spark, source)),
    )


def policy_feature_drift(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Measure each feature's drift between the labelled policies used for training and the open policies."""
    label = F.col(LABEL)
    drift_df = compute_feature_drift(
        policies.policy_features(spark, source),
        POLICY_FEATURES,
        label.isin(0, 1),
        label.isNull(),
    )
    column_names = (
        name.replace("_old", "_labelled").replace("_new", "_open")
        for name in drift_df.columns
    )
    return publish_outputs(output, "policy_feature_drift", drift_df.toDF(*column_names))


def _compute_yearly_metrics(scores_df: DataFrame) -> DataFrame:
    return ThresholdCounts.of(
        scores_df, LABEL, PROBABILITY, by=[END_YEAR, "n_train"]
    ).scorecard()
