"""Compare every batch job that has a SQL equivalent with its reference query.

Each job runs on typical tables and on edge-case tables configured to take the large-data code paths.
"""

import re

import pytest

from lapsewise.plans import (
    evaluation,
    evaluation_sql,
    holders,
    holders_sql,
    monitoring,
    monitoring_sql,
    policies,
    policies_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
)
from tests.comparing import assert_matches_sql, get_physical_plan

SQL_BY_JOB = {
    quality.profile_sources: quality_sql.SOURCE_PROFILE,
    quality.clean_policyholders: quality_sql.CLEAN_POLICYHOLDERS,
    quality.clean_medical_records: quality_sql.CLEAN_MEDICAL_RECORDS,
    quality.cleaning_audit: quality_sql.CLEANING_AUDIT,
    quality.duplicate_policyholders: quality_sql.DUPLICATE_POLICYHOLDERS,
    quality.numeric_column_vote: quality_sql.NUMERIC_INFERENCE,
    quality.typed_plan_quotes: quality_sql.TYPED_PLAN_QUOTES,
    quality.parse_plan_quotes: quality_sql.PARSED_PLAN_QUOTES,
    holders.churn_features: holders_sql.CHURN_FEATURES,
    holders.feature_table_report: holders_sql.FEATURE_REPORT,
    holders.feature_table_preview: holders_sql.FEATURE_PREVIEW,
    holders.align_sources: holders_sql.ALIGNED_SOURCES,
    holders.zip_by_position: holders_sql.ZIPPED_SOURCES,
    holders.city_tiers: holders_sql.CITY_TIERS,
    holders.risk_signals: holders_sql.RISK_SIGNALS_BY_HOLDER,
    holders.risk_scores: holders_sql.RISK_SCORES,
    holders.synthetic_churn_label: holders_sql.CHURN_LABELS,
    holders.risk_by_city: holders_sql.RISK_BY_CITY,
    preparation.prepare_model_table: preparation_sql.MODEL_TABLE,
    preparation.export_training_csv: preparation_sql.TRAINING_TABLE,
    preparation.training_table_report: preparation_sql.TRAINING_REPORT,
    preparation.impute_median_mode: preparation_sql.FILLED_POLICYHOLDERS,
    preparation.encode_categories: preparation_sql.CODED_POLICYHOLDERS,
    preparation.scale_medical_records: preparation_sql.SCALED_MEDICAL_RECORDS,
    preparation.income_median_split: preparation_sql.INCOME_HALVES,
    policies.policy_features: policies_sql.POLICY_FEATURE_TABLE,
    policies.policy_model_table: policies_sql.POLICY_MODEL_TABLE,
    policies.churn_by_segment: policies_sql.CHURN_BY_SEGMENT,
    policies.class_balance_weights: policies_sql.CLASS_WEIGHTS,
    monitoring.policy_feature_drift: monitoring_sql.FEATURE_DRIFT,
    evaluation.classification_metrics: evaluation_sql.MODEL_METRICS,
    evaluation.confusion_counts: evaluation_sql.CONFUSION_COUNTS,
    evaluation.score_cross_entropy: evaluation_sql.CROSS_ENTROPY,
    evaluation.roc_points: evaluation_sql.ROC_POINTS,
    evaluation.exact_roc_auc: evaluation_sql.ROC_AUC,
    evaluation.best_f1_threshold: evaluation_sql.BEST_THRESHOLDS,
    evaluation.churn_lift_by_decile: evaluation_sql.LIFT_BY_DECILE,
    evaluation.metrics_by_channel: evaluation_sql.CHANNEL_METRICS,
    evaluation.top_risk_per_agent: evaluation_sql.AGENT_CALL_LISTS,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


@parametrize_jobs
def test_matches_sql_on_typical_tables(spark, small_tables, job):
    result_df = job(spark, small_tables)
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow|InPandas", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, SQL_BY_JOB[job], small_tables)


@parametrize_jobs
@pytest.mark.usefixtures("no_broadcast", "many_ranges")
def test_matches_sql_on_edge_case_tables_with_output_folder(
    spark, odd_tables, tmp_path, job
):
    assert_matches_sql(
        job(spark, odd_tables, str(tmp_path)), SQL_BY_JOB[job], odd_tables
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    assert "agent_note" not in get_physical_plan(
        holders.risk_signals(spark, small_tables)
    )
    assert "renewal_status" not in get_physical_plan(
        policies.policy_features(spark, small_tables)
    )
    assert "GreaterThanOrEqual(score,0.0)" in get_physical_plan(
        evaluation.classification_metrics(spark, small_tables)
    )


def test_top_risk_per_agent_applies_window_group_limit_before_shuffle(
    spark, small_tables
):
    assert "row_number(), 5, Partial" in get_physical_plan(
        evaluation.top_risk_per_agent(spark, small_tables)
    )
