"""DuckDB SQL reference queries for the policy jobs."""

from lapsewise.features.policies import POLICY_FEATURES
from lapsewise.functions.expressions_sql import (
    normalize_category_sql,
    render_each,
    family_flag_sql,
    impute_median_sql,
    mode,
    standardize_sql,
)

_CATEGORICAL_FEATURES = ("channel", "insurance_plan")
_NUMERIC_FEATURES = tuple(
    name for name in POLICY_FEATURES if name not in _CATEGORICAL_FEATURES
)

# CTEs that compute the training row count per class. Requires a table classes(label, class_rows).
TRAIN_COUNT_CTES = """
sizes AS (SELECT *, sum(class_rows) OVER () AS n, n - (n + 4) // 5 AS t FROM classes),
shares AS (SELECT *, t * class_rows // n AS whole, t * class_rows % n AS remainder FROM sizes),
quotas AS (
    SELECT label, class_rows,
        row_number() OVER (ORDER BY remainder DESC, label) <= t - sum(whole) OVER () AS gets_spare_place,
        (whole + gets_spare_place::INT)::BIGINT AS train_rows
    FROM shares
)
"""

CURRENT_CLAIMS = """
SELECT * FROM insurance_claims QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY updated_at DESC) = 1
"""

POLICY_FEATURE_TABLE = f"""
WITH counts AS (SELECT policy_id, count(*) AS n FROM ({CURRENT_CLAIMS}) GROUP BY policy_id)
SELECT policy_id, coalesce(n, 0) AS claim_count,
    CASE WHEN policy_end_date - policy_start_date < 365 THEN 1 ELSE (policy_end_date - policy_start_date) / 365 END
        AS policy_duration,
    claim_count / policy_duration AS claim_frequency_ratio,
    policy_duration / (1 + claim_count) AS no_claim_years,
    {family_flag_sql("policy_type")} AS family_floater_flag,
    sum_insured, channel, age, annual_premium, insurance_plan, churnlabel
FROM policies LEFT JOIN counts USING (policy_id) LEFT JOIN (SELECT DISTINCT * FROM premium_profiles) USING (policy_id)
"""


def _label_encode_sql(name: str) -> str:
    categories = f"(SELECT list(DISTINCT {name} ORDER BY {name}) FROM filled WHERE churnlabel IN (0, 1))"
    return f"coalesce(list_position({categories}, {name}) - 1, len({categories})) AS {name}"


POLICY_MODEL_TABLE = f"""
WITH features AS ({POLICY_FEATURE_TABLE}),
known AS (SELECT * FROM features WHERE churnlabel IN (0, 1)),
filled AS (
    SELECT policy_id, churnlabel, {render_each(lambda name: f"{impute_median_sql(name, 'known')} AS {name}", _NUMERIC_FEATURES)},
        {render_each(lambda name: f"coalesce({name}, {mode(name, 'known')}, 'unknown') AS {name}", _CATEGORICAL_FEATURES)}
    FROM features
),
coded AS (SELECT * REPLACE ({render_each(_label_encode_sql, _CATEGORICAL_FEATURES)}) FROM filled),
known_coded AS (SELECT * FROM coded WHERE churnlabel IN (0, 1))
SELECT policy_id, {render_each(lambda name: f"{standardize_sql(name, 'known_coded')} AS {name}", POLICY_FEATURES)}, churnlabel
FROM coded
"""

CHURN_BY_SEGMENT = f"""
WITH described AS (
    SELECT churnlabel, 'all' AS "all", {family_flag_sql("policy_type")}::VARCHAR AS family_floater_flag,
        {render_each(lambda name: f"{normalize_category_sql(name)} AS {name}", ("channel", "insurance_plan", "home_region"))}
    FROM policies LEFT JOIN (SELECT DISTINCT * FROM premium_profiles) USING (policy_id)
)
SELECT dimension, segment, count(*) AS n_policies,
    count(*) FILTER (churnlabel = 0) AS n_stayed, count(*) FILTER (churnlabel = 1) AS n_churned,
    n_churned / nullif(n_stayed + n_churned, 0) AS churn_rate
FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (churnlabel)) INTO NAME dimension VALUE segment)
GROUP BY dimension, segment
"""

CLASS_WEIGHTS = """
SELECT policy_id, churnlabel, count(*) OVER (PARTITION BY churnlabel) AS class_rows,
    count(*) OVER () / (count(DISTINCT churnlabel) OVER () * class_rows) AS balanced_weight,
    CASE WHEN churnlabel = 1 THEN (count(*) OVER () - class_rows) / class_rows ELSE 1 END AS positive_weight
FROM policies WHERE churnlabel IN (0, 1)
"""
