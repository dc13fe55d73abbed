"""Formulas for the churn features. Numeric arguments must already have a numeric type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.names import ColumnOrName, as_column
from lapsewise.functions.numbers import bin_values, clip_lower, safe_ratio
from lapsewise.functions.text import keyword_flag

# Business constants used in the feature definitions.
INCOME_UNIT = 100_000.0
MONTHS_PER_YEAR = 12.0
DAYS_PER_YEAR = 365.0
QUOTE_AGE_FACTOR = 0.75
MIN_DURATION_YEARS = 1.0
POLICY_TIER_WEIGHT = 0.6
PROVIDER_TYPE_WEIGHT = 0.4
FAMILY_KEYWORD = "family"
CITY_TIER_EDGES = (2, 10)
CITY_TIER_LABELS = ("tier_3", "tier_2", "tier_1")


def premium_burden(
    annual_premium: ColumnOrName,
    monthly_premium: ColumnOrName,
    income_lpa: ColumnOrName,
) -> Column:
    """Return the total yearly premium as a fraction of annual income, or 0 if income is null or zero."""
    total_premium = (
        as_column(annual_premium) + as_column(monthly_premium) * MONTHS_PER_YEAR
    )
    return safe_ratio(total_premium, as_column(income_lpa) * INCOME_UNIT)


def policy_duration(age: ColumnOrName, age_at_quote: ColumnOrName) -> Column:
    """Estimate years insured (minimum 1) from current age and age at quote, for sources without policy dates."""
    return clip_lower(
        as_column(age) - as_column(age_at_quote) * QUOTE_AGE_FACTOR, MIN_DURATION_YEARS
    )


def policy_term(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Return the years between the start and end dates (minimum 1), or null if either date is null."""
    days = F.datediff(as_column(end_date), as_column(start_date))
    return clip_lower(days / DAYS_PER_YEAR, MIN_DURATION_YEARS)


def claim_frequency_ratio(claim_count: ColumnOrName, duration: ColumnOrName) -> Column:
    """Return claims per year insured, or null if the duration is unknown."""
    return F.try_divide(as_column(claim_count), as_column(duration))


def no_claim_years(duration: ColumnOrName, claim_count: ColumnOrName) -> Column:
    """Return the mean interval between claims, clipped at 0, or null if the claim count is -1."""
    return clip_lower(
        F.try_divide(as_column(duration), as_column(claim_count) + 1), 0.0
    )


def family_floater_flag(*product_names: ColumnOrName) -> Column:
    """Return 1 if any product name contains ``family`` (case-insensitive), else 0."""
    return keyword_flag(product_names, FAMILY_KEYWORD)


def engagement_score(
    claim_free_years: ColumnOrName, tier_code: ColumnOrName, provider_code: ColumnOrName
) -> Column:
    """Return no-claim years plus a weighted bonus for the 0-based policy tier and provider type codes."""
    return (
        as_column(claim_free_years)
        + (as_column(tier_code) + 1) * POLICY_TIER_WEIGHT
        + (as_column(provider_code) + 1) * PROVIDER_TYPE_WEIGHT
    )


def city_tier(
    city_rows: ColumnOrName, edges: tuple[int, int] = CITY_TIER_EDGES
) -> Column:
    """Bin a city's policyholder count into a tier, with ``tier_1`` for the largest cities."""
    return bin_values(city_rows, edges, CITY_TIER_LABELS)
