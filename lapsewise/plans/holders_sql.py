"""DuckDB SQL reference queries for the policyholder jobs.

The label noise cannot be generated in SQL, so queries that need it read the table ``label_noise(row_no, noise)``.
"""

from lapsewise.features.holders import FEATURES, LABEL
from lapsewise.functions.expressions_sql import (
    normalize_category_sql,
    render_each,
    family_flag_sql,
    to_flag_sql,
    number,
    finite_sql,
    min_max_scale_sql,
    safe_ratio_sql,
    city_tier_sql,
)
from lapsewise.operators.guards import RISK_SIGNALS
from lapsewise.sources.datasets import MEDICAL, PLANS

_NUMBERED = """
holder AS (
    SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS row_position, * EXCLUDE (row_no) FROM policyholders
),
med AS (SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_position, * FROM medical_records),
quote AS (SELECT row_number() OVER (ORDER BY row_no) - 1 AS row_position, * FROM plan_quotes)
"""

_ALIGNED = f"""{_NUMBERED},
turns AS (
    SELECT *, row_position % (SELECT count(*) FROM med) AS med_turn,
        row_position % (SELECT count(*) FROM quote) AS quote_turn
    FROM holder
),
aligned AS (
    SELECT turns.* EXCLUDE (med_turn, quote_turn),
        {render_each("med.{0} AS med_{0}", ("row_no", *MEDICAL.numbers))},
        {render_each("quote.{0} AS ds11_{0}", ("row_no", *PLANS.texts))}
    FROM turns JOIN med ON med_turn = med.row_position JOIN quote ON quote_turn = quote.row_position
)
"""

_PREMIUMS = f"coalesce(med_premiumprice, 0) + 12 * coalesce({number('ds11_monthly_premium')}, 0)"

_SCORED = f"""{_ALIGNED},
signals AS (
    SELECT row_no, {normalize_category_sql("city")} AS city_name,
        {safe_ratio_sql(_PREMIUMS, f"100000 * {finite_sql('income_lpa')}")} AS premium,
        {to_flag_sql("smoker")} AS smoker,
        coalesce(med_diabetes, 0)::DOUBLE AS diabetes,
        coalesce(med_anychronicdiseases, 0)::DOUBLE AS chronic_disease,
        {to_flag_sql("ds11_pre_existing_conditions")} AS pre_existing_conditions
    FROM aligned
),
scaled AS (SELECT *, {render_each(lambda name: f"{min_max_scale_sql(name)} AS {name}_scaled", RISK_SIGNALS)} FROM signals),
scored AS (
    SELECT *, 40 * premium_scaled + 2 * smoker_scaled + 1.2e0 * diabetes_scaled + 1.2e0 * chronic_disease_scaled
        + pre_existing_conditions_scaled AS risk_score
    FROM scaled
)
"""

_LABELLED = f"""{_SCORED},
noisy AS (SELECT row_no, risk_score, noise FROM scored JOIN label_noise USING (row_no)),
halved AS (SELECT *, (SELECT median(risk_score + noise) FROM noisy) AS threshold FROM noisy),
labelled AS (SELECT *, (risk_score + noise > threshold)::INT AS churnlabel FROM halved)
"""

FEATURE_TABLE = f"""{_LABELLED},
inputs AS (
    SELECT row_no, row_position,
        greatest(coalesce(age, 0) - 0.75e0 * coalesce({number("ds11_age")}, 0), 1) AS years,
        coalesce({number("ds11_oi")}, 0) AS claims,
        CASE WHEN claims <> -1 THEN greatest(years / (1 + claims), 0) END AS quiet_years,
        coalesce({number("ds11_policy_tier_encoded")}, 0) AS tier_code,
        coalesce({number("ds11_provider_type_encoded")}, 0) AS provider_code,
        {family_flag_sql("ds11_recommended_policy", "ds11_policy_tier")} AS family_floater_flag,
        count(*) OVER (PARTITION BY {normalize_category_sql("city")}) AS city_rows
    FROM aligned
),
features AS (
    SELECT row_no, row_position, claims / years AS claim_frequency_ratio, years AS policy_duration,
        quiet_years + 0.6e0 * (tier_code + 1) + 0.4e0 * (provider_code + 1) AS engagement_score,
        quiet_years AS no_claim_years, family_floater_flag, {city_tier_sql("city_rows")} AS city_tier, churnlabel
    FROM inputs JOIN labelled USING (row_no)
)
"""

ALIGNED_SOURCES = f"WITH {_ALIGNED} SELECT * FROM aligned"

ZIPPED_SOURCES = f"""
WITH {_NUMBERED}
SELECT row_position, med.row_no AS med_row_no, med.age AS med_age, premiumprice AS med_premiumprice,
    quote.row_no AS ds11_row_no, quote.age AS ds11_age, monthly_premium AS ds11_monthly_premium
FROM med FULL JOIN quote USING (row_position)
"""

CITY_TIERS = f"""
WITH named AS (SELECT row_no, {normalize_category_sql("city")} AS city_name FROM policyholders),
counted AS (SELECT *, count(*) OVER (PARTITION BY city_name) AS city_rows FROM named)
SELECT *, {city_tier_sql("city_rows")} AS city_tier FROM counted
"""

RISK_SIGNALS_BY_HOLDER = (
    f"WITH {_SCORED} SELECT row_no, {render_each('{0}', RISK_SIGNALS)} FROM signals"
)

RISK_SCORES = f"WITH {_SCORED} SELECT row_no, {render_each('{0}_scaled', RISK_SIGNALS)}, risk_score FROM scored"

RISK_BY_CITY = f"""
WITH {_SCORED}
SELECT city_name, {city_tier_sql("count(*)")} AS city_tier, count(*) AS n_holders, avg(premium) AS mean_premium,
    avg(risk_score) AS risk_mean, stddev_pop(risk_score) AS risk_std, quantile_cont(risk_score, 0.9) AS risk_p90
FROM scored GROUP BY city_name
"""

CHURN_LABELS = f"WITH {_LABELLED} SELECT * FROM labelled"

CHURN_FEATURES = f"WITH {FEATURE_TABLE} SELECT * EXCLUDE (row_position) FROM features"

FEATURE_PREVIEW = f"WITH {FEATURE_TABLE} SELECT * FROM features ORDER BY row_no LIMIT 5"

FEATURE_REPORT = f"WITH {FEATURE_TABLE} " + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {position} AS column_position, count(*) AS n_rows,"
    f" count(*) - count({name}) AS n_nulls FROM features"
    for position, name in enumerate((*FEATURES, LABEL), start=1)
)
