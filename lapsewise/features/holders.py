"""Risk score, synthetic churn label and behavioural features per policyholder.

Policyholders, medical examinations and plan quotes have no join key, so they are aligned by row position.
To avoid target leakage, the label is derived from five risk signals and the features from other columns,
so a model cannot simply learn the label's formula.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions import insurance
from lapsewise.functions.draws import DEFAULT_SEED, gaussian_noise
from lapsewise.functions.numbers import (
    column_to_flag,
    column_to_number,
    weighted_signal,
)
from lapsewise.functions.text import UNKNOWN, normalize_category
from lapsewise.operators.alignment import cyclic_align, add_row_numbers
from lapsewise.operators.encoding import frequency_encode, value_frequencies
from lapsewise.operators.guards import RISK_SIGNALS, require_columns
from lapsewise.operators.joins import lookup_join
from lapsewise.operators.ordering import POSITION
from lapsewise.operators.scaling import median_split, stage_minmax_scaled
from lapsewise.runtime import checkpoint, run_concurrently

# Weight of each scaled signal in the risk score, and standard deviation of the label noise.
RISK_WEIGHTS = {
    "premium": 40.0,
    "smoker": 2.0,
    "diabetes": 1.2,
    "chronic_disease": 1.2,
    "pre_existing_conditions": 1.0,
}
NOISE_STD = 0.2

LABEL = "churnlabel"
FEATURES = (
    "claim_frequency_ratio",
    "policy_duration",
    "engagement_score",
    "no_claim_years",
    "family_floater_flag",
    "city_tier",
)
MEDICAL_PREFIX, PLAN_PREFIX = "med_", "ds11_"

_HOLDER_NUMBERS = ("age", "income_lpa")
_HOLDER_FLAGS = ("smoker",)
_MEDICAL_NUMBERS = ("premiumprice",)
_MEDICAL_FLAGS = ("diabetes", "anychronicdiseases")
_PLAN_NUMERIC_COLUMNS = (
    "age",
    "oi",
    "monthly_premium",
    "policy_tier_encoded",
    "provider_type_encoded",
)
_PLAN_FLAG_COLUMNS = ("pre_existing_conditions",)
_PLAN_NAME_COLUMNS = ("recommended_policy", "policy_tier")


@dataclass(frozen=True)
class HolderSources:
    """The three source tables. In each, the ``key`` columns are unique and define the row order."""

    holders: DataFrame
    medical: DataFrame
    plans: DataFrame
    key: Sequence[str]


def align(sources: HolderSources) -> DataFrame:
    """Return each policyholder with its ``row_position`` and all columns of its aligned medical and plan rows."""
    holders, medical, plans = add_row_numbers(
        [sources.holders, sources.medical, sources.plans], sources.key
    )
    return cyclic_align(
        cyclic_align(holders, medical, MEDICAL_PREFIX), plans, PLAN_PREFIX
    ).rows


def parse_plans(plans: DataFrame, key: Sequence[str]) -> DataFrame:
    """Parse the manually entered plan columns into numbers (null if unparseable) and flags."""
    return plans.select(
        *key,
        *(
            column_to_number(plans, name).alias(name)
            for name in (*_PLAN_NUMERIC_COLUMNS, "deductible")
        ),
        *(column_to_flag(plans, name).alias(name) for name in _PLAN_FLAG_COLUMNS),
        insurance.family_floater_flag(*_PLAN_NAME_COLUMNS).alias("family_floater_flag"),
    )


def normalize_city_name(holders: DataFrame) -> Column:
    """Return the normalised city name, or ``unknown`` if the source has no ``city`` column."""
    return (
        normalize_category("city") if "city" in holders.columns else F.lit(UNKNOWN)
    ).alias("city_name")


def with_city_tier(
    df: DataFrame,
    key: Sequence[str],
    edges: tuple[int, int] = insurance.CITY_TIER_EDGES,
) -> DataFrame:
    """Add ``city_rows``, the row count per ``city_name``, and the ``city_tier`` derived from it."""
    encoded_df = frequency_encode(df, "city_name", "city_rows", spread_by=key)
    return encoded_df.withColumn("city_tier", insurance.city_tier("city_rows", edges))


def build_holder_attributes(sources: HolderSources) -> DataFrame:
    """Derive each policyholder's row-level attributes: risk signals, ``city_name`` and five features.

    Raises KeyError listing all missing required columns, and ValueError if the medical or plan source
    is empty. Inputs are not cleaned first; non-numeric values are treated as 0.
    """
    require_columns(
        {
            "policyholders": (
                sources.holders,
                (*sources.key, *_HOLDER_NUMBERS, *_HOLDER_FLAGS),
            ),
            "medical": (
                sources.medical,
                (*sources.key, *_MEDICAL_NUMBERS, *_MEDICAL_FLAGS),
            ),
            "plans": (
                sources.plans,
                (
                    *sources.key,
                    *_PLAN_NUMERIC_COLUMNS,
                    *_PLAN_FLAG_COLUMNS,
                    *_PLAN_NAME_COLUMNS,
                ),
            ),
        }
    )
    holders, medical, plans = add_row_numbers(
        [sources.holders, sources.medical, sources.plans], sources.key
    )
    # Parse before joining, so each lookup row is parsed once and both join sides are narrow and fixed-width.
    holder_columns = _parse_columns(sources.holders, _HOLDER_NUMBERS, _HOLDER_FLAGS)
    holders = holders.select(
        *sources.key, *holder_columns, normalize_city_name(sources.holders)
    )
    medical = medical.select(
        *_parse_columns(sources.medical, _MEDICAL_NUMBERS, _MEDICAL_FLAGS)
    )
    is_family = insurance.family_floater_flag(*_PLAN_NAME_COLUMNS).alias("is_family")
    plans = plans.select(
        *_parse_columns(sources.plans, _PLAN_NUMERIC_COLUMNS, _PLAN_FLAG_COLUMNS),
        is_family,
    )
    aligned_df = cyclic_align(
        cyclic_align(holders, medical, "med_"), plans, "plan_"
    ).rows

    duration_df = aligned_df.withColumn(
        "policy_duration", insurance.policy_duration("age", "plan_age")
    )
    no_claim_df = duration_df.withColumn(
        "no_claim_years", insurance.no_claim_years("policy_duration", "plan_oi")
    )
    engagement = insurance.engagement_score(
        "no_claim_years", "plan_policy_tier_encoded", "plan_provider_type_encoded"
    )
    return no_claim_df.select(
        *sources.key,
        POSITION,
        "city_name",
        insurance.premium_burden(
            "med_premiumprice", "plan_monthly_premium", "income_lpa"
        ).alias("premium"),
        "smoker",
        F.col("med_diabetes").alias("diabetes"),
        F.col("med_anychronicdiseases").alias("chronic_disease"),
        F.col("plan_pre_existing_conditions").alias("pre_existing_conditions"),
        insurance.claim_frequency_ratio("plan_oi", "policy_duration").alias(
            "claim_frequency_ratio"
        ),
        "policy_duration",
        engagement.alias("engagement_score"),
        "no_claim_years",
        F.col("plan_is_family").alias("family_floater_flag"),
    )


def with_risk_score(
    signals: DataFrame, weights: Mapping[str, float] = RISK_WEIGHTS
) -> DataFrame:
    """Add each min-max scaled signal as ``<signal>_scaled``, and their weighted sum as ``risk_score``.

    The input is materialised in columnar form, so later passes reuse one alignment and benefit from column pruning.
    """
    scaled_df = stage_minmax_scaled(signals, list(weights), suffix="_scaled")
    return scaled_df.withColumn(
        "risk_score",
        sum(weighted_signal(f"{name}_scaled", w) for name, w in weights.items()),
    )


def build_risk_table(sources: HolderSources, *extra_columns: str) -> DataFrame:
    """Return each policyholder's key, signals and risk score, plus ``extra_columns`` from ``build_holder_attributes``."""
    return with_risk_score(
        build_holder_attributes(sources).select(
            *sources.key, *RISK_SIGNALS, *extra_columns
        )
    )


def with_churn_label(
    scored: DataFrame,
    key: Sequence[str],
    std: float = NOISE_STD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``noise``, ``threshold`` (the median of risk score plus noise) and ``churnlabel`` (1 above the threshold)."""
    noisy_df = scored.withColumn("noise", gaussian_noise(key, std, seed))
    return median_split(
        noisy_df,
        F.col("risk_score") + F.col("noise"),
        threshold="threshold",
        flag=LABEL,
    )


def build_feature_table(sources: HolderSources) -> DataFrame:
    """Return each policyholder's key, ``row_position``, six features and label, excluding the risk signals."""
    scored = with_risk_score(build_holder_attributes(sources))
    key = sources.key
    # The median and the city counts are independent and read different columns, so compute them concurrently.
    count_cities = partial(
        checkpoint, value_frequencies(scored, "city_name", "city_rows")
    )
    labelled_df, city_counts = run_concurrently(
        scored.sparkSession, [partial(with_churn_label, scored, key), count_cities]
    )
    tiered_df = lookup_join(labelled_df, city_counts, ["city_name"], key).withColumn(
        "city_tier", insurance.city_tier("city_rows")
    )
    return tiered_df.select(*key, POSITION, *FEATURES, LABEL)


def _parse_columns(
    df: DataFrame, numeric_columns: Sequence[str], flag_columns: Sequence[str]
) -> list[Column]:
    return [
        *(column_to_number(df, name, 0.0).alias(name) for name in numeric_columns),
        *(column_to_flag(df, name).alias(name) for name in flag_columns),
    ]
