"""Jobs that evaluate the models in the score log against observed outcomes, using deduplicated scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise.features.holders import LABEL
from lapsewise.features.policies import POLICY_ID
from lapsewise.features.scores import (
    MODEL,
    OUTCOME,
    SCORE,
    deduplicate_observed_scores,
    filter_valid_scores,
)
from lapsewise.functions.text import UNKNOWN
from lapsewise.operators import estimates
from lapsewise.operators.duplicates import get_latest_rows
from lapsewise.operators.joins import lookup_join
from lapsewise.operators.lift import lift_table
from lapsewise.operators.metrics import (
    classification_report,
    confusion_matrix,
    log_loss,
    predict,
)
from lapsewise.operators.roc import ThresholdCounts
from lapsewise.sources.tables import read_table, read_tables
from lapsewise.sources.versions import publish_outputs

POLICIES_PER_AGENT = 5


def classification_metrics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report each model's accuracy, precision, recall and F1, predicting churn when score > 0.5."""
    report_df = classification_report(
        _read_observed_scores(spark, source), OUTCOME, predict(SCORE), by=[MODEL]
    )
    return publish_outputs(output, "model_metrics", report_df)


def confusion_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each model's full confusion matrix, predicting churn when score >= 0.5."""
    predictions_df = _read_observed_scores(spark, source).withColumn(
        "predicted_churn", predict(SCORE, inclusive=True)
    )
    return publish_outputs(
        output,
        "confusion_counts",
        confusion_matrix(predictions_df, OUTCOME, "predicted_churn", by=[MODEL]),
    )


def score_cross_entropy(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each model's mean binary cross-entropy (log loss)."""
    return publish_outputs(
        output,
        "cross_entropy",
        log_loss(_read_observed_scores(spark, source), OUTCOME, SCORE, by=[MODEL]),
    )


def roc_points(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each model's exact ROC curve, dropping redundant intermediate points."""
    return publish_outputs(
        output, "roc_points", _compute_threshold_counts(spark, source).roc_curve()
    )


def exact_roc_auc(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each model's exact area under the ROC curve, and rank the models by it."""
    auc = F.col("roc_auc")
    # An unpartitioned window is safe here because there is only one row per model.
    rank = F.when(auc.isNotNull(), F.rank().over(Window.orderBy(auc.desc_nulls_last())))
    return publish_outputs(
        output,
        "roc_auc",
        _compute_threshold_counts(spark, source).roc_auc().withColumn("auc_rank", rank),
    )


def approx_roc_auc(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 from sketches, without sorting its scores."""
    auc_df = estimates.approx_roc_auc(
        _read_observed_scores(spark, source), OUTCOME, SCORE, by=[MODEL]
    )
    return publish_outputs(output, "auc_estimates", auc_df)


def best_f1_threshold(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Find the threshold that maximises each model's F1, using all its distinct scores as candidates."""
    return publish_outputs(
        output, "best_thresholds", _compute_threshold_counts(spark, source).best_f1()
    )


def churn_lift_by_decile(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute each model's lift and captured churn per score decile, to help size a retention campaign."""
    deciles_df = lift_table(
        _read_observed_scores(spark, source),
        OUTCOME,
        SCORE,
        key=["score_id"],
        by=[MODEL],
    )
    return publish_outputs(
        output, "lift_by_decile", deciles_df.withColumnRenamed("band", "decile")
    )


def metrics_by_channel(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Evaluate each model per sales channel, to show where it underperforms."""
    score_log_df, policies_df = read_tables(spark, source, "score_log", "policies")
    scores_df = deduplicate_observed_scores(score_log_df, POLICY_ID)
    joined_df = lookup_join(
        scores_df,
        policies_df.select(POLICY_ID, "channel"),
        [POLICY_ID],
        spread_by=["score_id"],
    )
    metrics_df = ThresholdCounts.of(
        joined_df.fillna({"channel": UNKNOWN}), OUTCOME, SCORE, by=[MODEL, "channel"]
    ).scorecard()
    return publish_outputs(
        output,
        "channel_metrics",
        metrics_df.select(MODEL, "channel", "n_scores", "accuracy", "f1", "roc_auc"),
    )


def top_risk_per_agent(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the top five open policies by latest score for each model and agent."""
    score_log_df, policies_df = read_tables(spark, source, "score_log", "policies")
    latest_df = get_latest_rows(
        filter_valid_scores(score_log_df).drop(OUTCOME),
        [MODEL, POLICY_ID],
        ["scored_at", "score_id"],
    )
    open_policies_df = (
        policies_df.filter(F.col(LABEL).isNull())
        .select(POLICY_ID, "agent")
        .fillna({"agent": UNKNOWN})
    )
    # Spark applies the rank limit in each task before the shuffle, so agents with many policies do not cause skew.
    rank = F.row_number().over(
        Window.partitionBy(MODEL, "agent").orderBy(F.desc(SCORE), POLICY_ID)
    )
    ranked_df = latest_df.join(open_policies_df, POLICY_ID).select(
        MODEL, "agent", rank.alias("risk_rank"), POLICY_ID, SCORE
    )
    return publish_outputs(
        output,
        "agent_call_lists",
        ranked_df.filter(F.col("risk_rank") <= POLICIES_PER_AGENT),
    )


def _read_observed_scores(spark: SparkSession, source: str) -> DataFrame:
    return deduplicate_observed_scores(read_table(spark, source, "score_log"))


def _compute_threshold_counts(spark: SparkSession, source: str) -> ThresholdCounts:
    return ThresholdCounts.of(
        _read_observed_scores(spark, source), OUTCOME, SCORE, by=[MODEL]
    )
