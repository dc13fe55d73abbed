"""DuckDB SQL reference queries for the parts of the monitoring jobs that can be expressed in SQL."""

from lapsewise.features.policies import POLICY_FEATURES
from lapsewise.plans.policies_sql import POLICY_FEATURE_TABLE

CLAIMS_KNOWN_AT_END = """
SELECT policy_id, year(policy_end_date)::INT AS end_year, (
    SELECT count(*) FROM (
        SELECT arg_max_null(c.policy_id, updated_at) AS owner FROM insurance_claims c
        WHERE updated_at < policy_end_date::TIMESTAMP GROUP BY claim_id
    ) WHERE owner = p.policy_id
) AS claim_count
FROM policies p WHERE churnlabel IN (0, 1) AND policy_end_date IS NOT NULL
"""


def _drift_sql(name: str) -> str:
    if name in ("channel", "insurance_plan"):
        distance = "sum(abs(a / a_all - b / b_all)) / 2"
        is_unseen = "a = 0"
    else:
        distance = "max(abs(a_upto / a_all - b_upto / b_all))"
        is_unseen = "NOT coalesce(x BETWEEN lowest AND highest, false)"
    return f"""
SELECT '{name}' AS feature, coalesce(sum(a), 0)::BIGINT AS n_labelled, coalesce(sum(b), 0)::BIGINT AS n_open,
    (SELECT count(*) FROM features WHERE {name} IS NULL AND churnlabel IN (0, 1)) AS missing_labelled,
    (SELECT count(*) FROM features WHERE {name} IS NULL AND churnlabel IS NULL) AS missing_open,
    {distance} AS distance, coalesce(sum(b) FILTER ({is_unseen}), 0)::BIGINT AS n_unseen
FROM (
    SELECT *, sum(a) OVER (ORDER BY x) AS a_upto, sum(b) OVER (ORDER BY x) AS b_upto,
        nullif(sum(a) OVER (), 0) AS a_all, nullif(sum(b) OVER (), 0) AS b_all,
        min(x) FILTER (a > 0) OVER () AS lowest, max(x) FILTER (a > 0) OVER () AS highest
    FROM (
        SELECT {name} AS x, count(*) FILTER (churnlabel IN (0, 1)) AS a, count(*) FILTER (churnlabel IS NULL) AS b
        FROM features WHERE {name} IS NOT NULL GROUP BY x
    )
)"""


FEATURE_DRIFT = f"WITH features AS ({POLICY_FEATURE_TABLE})" + "\nUNION ALL".join(
    map(_drift_sql, POLICY_FEATURES)
)
