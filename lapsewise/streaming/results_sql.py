"""DuckDB reference queries for the expected output of the incremental jobs once all rows have arrived."""

from lapsewise.functions.expressions_sql import render_each
from lapsewise.plans.evaluation_sql import ACCURACY, F1, OBSERVED, OUTCOME_COUNTS
from lapsewise.plans.holders_sql import CITY_TIERS
from lapsewise.plans.policies_sql import POLICY_FEATURE_TABLE
from lapsewise.plans.quality_sql import POLICYHOLDER_ROWS
from lapsewise.sources.datasets import POLICYHOLDERS

_COLUMN_STATISTICS = """
SELECT '{0}' AS column_name, count({0}) AS n_values, count(*) - count({0}) AS n_missing, avg({0}) AS value_mean,
    stddev_pop({0}) AS value_std, min({0}) AS value_min, max({0}) AS value_max
FROM policyholders_rows
"""

DISTINCT_POLICYHOLDERS = f"WITH {POLICYHOLDER_ROWS} SELECT * REPLACE (age::INT AS age) FROM policyholders_kept"

CURRENT_TIERS = f"SELECT DISTINCT city_name, city_rows, city_tier FROM ({CITY_TIERS})"

SCALER_STATISTICS = f"WITH {POLICYHOLDER_ROWS} {render_each(_COLUMN_STATISTICS, POLICYHOLDERS.numbers, 'UNION ALL')}"

DAILY_METRICS = f"""
WITH {OBSERVED},
counts AS (
    SELECT model_name, scored_at::DATE AS score_day, {OUTCOME_COUNTS}
    FROM observed WHERE scored_at IS NOT NULL GROUP BY ALL
)
SELECT *, {ACCURACY}, {F1} FROM counts
"""

CLAIM_FEATURES = f"""
SELECT policy_id, claim_count, claim_frequency_ratio, no_claim_years FROM ({POLICY_FEATURE_TABLE}) WHERE claim_count > 0
"""
