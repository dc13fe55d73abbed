"""Behavioural features per policy, built from tables with join keys and an observed churn label."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.features.holders import LABEL
from lapsewise.functions import insurance
from lapsewise.functions.text import normalize_category
from lapsewise.operators.duplicates import get_latest_rows
from lapsewise.operators.preparation import ModelTable, Preprocessor
from lapsewise.runtime import checkpoint

POLICY_ID = "policy_id"
PROFILE_FEATURES = ("age", "annual_premium", "insurance_plan")
# Explicit allowlist: renewal_status in the policy register leaks the label and must never be a feature.
POLICY_FEATURES = (
    "policy_duration",
    "claim_frequency_ratio",
    "no_claim_years",
    "family_floater_flag",
    "sum_insured",
    "channel",
    *PROFILE_FEATURES,
)


def filter_labelled(policies: DataFrame) -> DataFrame:
    """Return the policies with a known churn label."""
    return policies.filter(F.col(LABEL).isin(0, 1))


def get_latest_claims(claim_versions: DataFrame) -> DataFrame:
    """Return the latest version of each claim from a table or stream that may have duplicate or out-of-order rows."""
    return get_latest_rows(claim_versions, ["claim_id"], ["updated_at"])


def claim_counts(claim_versions: DataFrame) -> DataFrame:
    """Return ``claim_count`` for each policy referenced by the latest version of at least one claim.

    Aggregating before any join avoids skew from group policies that hold a large share of all claims.
    """
    latest_claims = get_latest_claims(
        claim_versions.select("claim_id", "updated_at", POLICY_ID)
    )
    return (
        latest_claims.filter(F.col(POLICY_ID).isNotNull())
        .groupBy(POLICY_ID)
        .agg(F.count("*").alias("claim_count"))
    )


def count_claims_as_of(
    claim_versions: DataFrame, policies: DataFrame, date_column: str
) -> DataFrame:
    """Return point-in-time ``claim_counts`` as of 00:00 on each policy's ``date_column``, ignoring later versions.

    A claim's last version of each day contributes +1 to its policy, and the next such version reverses it with -1.
    Pre-aggregating these deltas by day keeps the rows per claim and policy few, regardless of the version count.
    """
    daily_claims = claim_versions.groupBy(
        "claim_id", F.to_date("updated_at").alias("day")
    )
    daily_claims = daily_claims.agg(F.max_by(POLICY_ID, "updated_at").alias(POLICY_ID))
    intervals = daily_claims.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("claim_id").orderBy("day"))
    )
    deltas = intervals.select(
        POLICY_ID, F.expr("stack(2, day, 1, next_day, -1) AS (day, change)")
    ).dropna()
    deltas = deltas.groupBy(POLICY_ID, "day").agg(F.sum("change").alias("change"))
    prior_deltas = deltas.join(
        policies.select(POLICY_ID, date_column), POLICY_ID
    ).filter(F.col("day") < F.col(date_column))
    return prior_deltas.groupBy(POLICY_ID).agg(F.sum("change").alias("claim_count"))


def select_profile_columns(
    profiles: DataFrame, columns: tuple[str, ...] = PROFILE_FEATURES
) -> DataFrame:
    """Return one row per policy with the given profile columns. Assumes repeated profiles are exact duplicates."""
    return profiles.select(POLICY_ID, *columns).distinct()


def with_claim_features(policies: DataFrame) -> DataFrame:
    """Add ``policy_duration`` and the two claim features. Requires the policy dates and ``claim_count``."""
    duration_df = policies.withColumn(
        "policy_duration", insurance.policy_term("policy_start_date", "policy_end_date")
    )
    return duration_df.withColumns(
        {
            "claim_frequency_ratio": insurance.claim_frequency_ratio(
                "claim_count", "policy_duration"
            ),
            "no_claim_years": insurance.no_claim_years(
                "policy_duration", "claim_count"
            ),
        }
    )


def build_policy_feature_table(
    policies: DataFrame, profiles: DataFrame, counts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each policy's claim count, features, label and ``extra_columns``.

    ``profiles`` is the output of ``select_profile_columns``, and ``counts`` holds the claim count per policy.
    """
    joined_df = (
        policies.join(counts, POLICY_ID, "left")
        .join(profiles, POLICY_ID, "left")
        .fillna({"claim_count": 0})
    )
    return (
        with_claim_features(joined_df)
        .withColumn("family_floater_flag", insurance.family_floater_flag("policy_type"))
        .select(POLICY_ID, "claim_count", *POLICY_FEATURES, LABEL, *extra_columns)
    )


def prepare_policies(features: DataFrame) -> ModelTable:
    """Preprocess all policies, fitting on the labelled ones only so that open policies do not affect other rows."""
    features_df = checkpoint(features.select(POLICY_ID, *POLICY_FEATURES, LABEL))
    preprocessor = Preprocessor.fit(filter_labelled(features_df), POLICY_FEATURES)
    return ModelTable(preprocessor.transform(features_df), LABEL, preprocessor)


def aggregate_churn_by_segment(policies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute policy counts, outcome counts and churn rate, overall and by four dimensions, in one aggregation."""
    segments: dict[str, Column] = {
        "all": F.lit("all"),
        **{
            name: normalize_category(name)
            for name in ("channel", "insurance_plan", "home_region")
        },
        "family_floater_flag": insurance.family_floater_flag("policy_type").cast(
            "string"
        ),
    }
    enriched_df = policies.join(
        select_profile_columns(profiles, ("insurance_plan", "home_region")),
        POLICY_ID,
        "left",
    )
    unpivoted_df = enriched_df.withColumns(segments).unpivot(
        LABEL, list(segments), "dimension", "segment"
    )
    n_stayed = F.count_if(F.col(LABEL) == 0)
    n_churned = F.count_if(F.col(LABEL) == 1)
    return unpivoted_df.groupBy("dimension", "segment").agg(
        F.count("*").alias("n_policies"),
        n_stayed.alias("n_stayed"),
        n_churned.alias("n_churned"),
        F.try_divide(n_churned, n_stayed + n_churned).alias("churn_rate"),
    )
