"""DuckDB SQL reference queries for the preparation jobs."""

from lapsewise.features.holders import FEATURES
from lapsewise.functions.expressions_sql import (
    render_each,
    impute_median_sql,
    mode,
    finite_sql,
    min_max_scale_sql,
    standardize_sql,
)
from lapsewise.plans.holders_sql import FEATURE_TABLE
from lapsewise.plans.preparation import HOLDER_CATEGORIES, MEDICAL_MEASURES
from lapsewise.sources.datasets import POLICYHOLDERS

MODEL_TABLE = f"""
WITH {FEATURE_TABLE},
coded AS (
    SELECT row_no, {render_each(lambda name: f"{impute_median_sql(name, 'features')} AS {name}", FEATURES[:-1])},
        dense_rank() OVER (ORDER BY city_tier) - 1 AS city_tier, churnlabel
    FROM features
)
SELECT row_no, {render_each(lambda name: f"{standardize_sql(name, 'coded')} AS {name}", FEATURES)}, churnlabel FROM coded
"""

TRAINING_TABLE = (
    f"SELECT {render_each('{0}', FEATURES)}, churnlabel AS churn FROM ({MODEL_TABLE})"
)

TRAINING_REPORT = f"""
WITH classes AS (
    SELECT unnest([1, 0]) AS churn, unnest([n_rows // 2, n_rows - n_rows // 2]) AS class_rows, n_rows
    FROM (SELECT count(*) AS n_rows FROM policyholders)
)
SELECT *, 7 AS n_columns, 6 AS n_features, '{render_each("{0}", FEATURES, "|")}|churn' AS column_names, 0::BIGINT AS n_missing
FROM classes
"""

FILLED_POLICYHOLDERS = f"""
SELECT row_no, {render_each(lambda name: f"{impute_median_sql(name, 'policyholders')} AS {name}", POLICYHOLDERS.numbers)},
    {render_each(lambda name: f"coalesce({name}, {mode(name, 'policyholders')}, 'unknown') AS {name}", HOLDER_CATEGORIES)}
FROM policyholders
"""

CODED_POLICYHOLDERS = f"""
SELECT row_no, {render_each("dense_rank() OVER (ORDER BY {0}) - 1 AS {0}_code", HOLDER_CATEGORIES)}
FROM ({FILLED_POLICYHOLDERS})
"""

SCALED_MEDICAL_RECORDS = f"""
WITH filled AS (
    SELECT row_no, {render_each("coalesce({0}, 0)::DOUBLE AS {0}_or_zero", MEDICAL_MEASURES)},
        {render_each(lambda name: f"{impute_median_sql(name, 'medical_records')} AS {name}_or_median", MEDICAL_MEASURES)}
    FROM medical_records
)
SELECT row_no, {render_each(lambda name: f"{min_max_scale_sql(name + '_or_zero')} AS {name}_minmax", MEDICAL_MEASURES)},
    {render_each(lambda name: f"{standardize_sql(name + '_or_median', 'filled')} AS {name}_z", MEDICAL_MEASURES)}
FROM filled
"""

INCOME_HALVES = f"""
WITH incomes AS (SELECT row_no, {finite_sql("income_lpa")} AS income FROM policyholders)
SELECT row_no, median(income) OVER () AS median_income, coalesce(income > median_income, false)::INT AS above_median
FROM incomes
"""
