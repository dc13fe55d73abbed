"""DuckDB SQL reference queries for the profiling and cleaning jobs."""

from lapsewise.functions.expressions_sql import (
    render_each,
    family_flag_sql,
    to_flag_sql,
    mode,
    number,
    finite_sql,
)
from lapsewise.plans.quality import RAW_TABLES
from lapsewise.sources.datasets import MEDICAL, PLANS, POLICYHOLDERS, DatasetSpec

_UNION = "\nUNION ALL "


def _dedup_ctes(table: str, spec: DatasetSpec) -> str:
    """Build the CTEs ``<table>_rows`` (non-finite numbers set to null) and ``<table>_kept`` (deduplicated rows)."""
    select_exprs = [f"{finite_sql(name)} AS {name}" for name in spec.numbers] + list(
        spec.texts
    )
    dedup_columns = render_each("{0}", spec.numbers + spec.texts)
    return f"""
    {table}_rows AS (SELECT row_no, {", ".join(select_exprs)} FROM {table}),
    {table}_kept AS (SELECT min(row_no) AS row_no, {dedup_columns}, count(*) AS group_rows FROM {table}_rows GROUP BY ALL)
    """


def _clean_table_sql(table: str, spec: DatasetSpec) -> str:
    numeric_exprs = [
        f"coalesce({name}, avg({name}) OVER ()) AS {name}" for name in spec.numbers
    ]
    text_exprs = [
        f"coalesce({name}, {mode(name, f'{table}_kept')}) AS {name}"
        for name in spec.texts
    ]
    return f"WITH {_dedup_ctes(table, spec)} SELECT row_no, {', '.join(numeric_exprs + text_exprs)} FROM {table}_kept"


def _cleaning_audit_sql(table: str, spec: DatasetSpec) -> str:
    def column_audit_sql(name: str) -> str:
        is_numeric = name in spec.numbers
        was_imputed = f"count({name}) NOT IN (0, count(*))"
        return f"""
        SELECT '{table}' AS table_name, '{name}' AS column_name,
            (SELECT count(*) FROM {table}) AS rows_before,
            count(*) AS rows_after,
            (SELECT count(*) - count({name}) FROM {table}_rows) AS missing_before,
            CASE WHEN count({name}) > 0 THEN count(*) - count({name}) ELSE 0 END AS cells_filled,
            CASE WHEN count({name}) > 0 THEN 0 ELSE count(*) END AS missing_after,
            CASE WHEN {was_imputed} THEN {f"avg({name})" if is_numeric else "NULL::DOUBLE"} END AS fill_number,
            CASE WHEN {was_imputed} THEN {"NULL::VARCHAR" if is_numeric else mode(name, f"{table}_kept")} END AS fill_text
        FROM {table}_kept"""

    return render_each(column_audit_sql, spec.numbers + spec.texts, _UNION)


def _profile_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, ordinal_position::INT AS column_position,
        (SELECT count(*) FROM {table}) AS n_rows, n_missing
    FROM information_schema.columns JOIN (
        UNPIVOT (
            SELECT count(CASE WHEN COLUMNS(*) IS NULL
                OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR IN ('nan', '-nan', 'inf', '-inf')) THEN 1 END)
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
    ) USING (column_name)
    WHERE table_name = '{table}'"""


def _numeric_inference_sql(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(*) AS n_rows, count({number(name)}) AS n_numbers,
        5 * n_numbers > 4 * n_rows AS is_numeric,
        CASE WHEN is_numeric THEN count({name}) - n_numbers ELSE 0 END AS values_lost
    FROM plan_quotes"""


def _typed(name: str) -> str:
    is_numeric = f"5 * count({number(name)}) OVER () > 4 * count(*) OVER ()"
    return f"if({is_numeric}, {number(name)}, NULL) AS {name}_number, if({is_numeric}, NULL, {name}) AS {name}_text"


_PLAN_NUMERIC_COLUMNS = (
    "age",
    "oi",
    "monthly_premium",
    "policy_tier_encoded",
    "provider_type_encoded",
    "deductible",
)

POLICYHOLDER_ROWS = _dedup_ctes("policyholders", POLICYHOLDERS)

SOURCE_PROFILE = render_each(_profile_sql, RAW_TABLES, _UNION)

CLEAN_POLICYHOLDERS = _clean_table_sql("policyholders", POLICYHOLDERS)

CLEAN_MEDICAL_RECORDS = _clean_table_sql("medical_records", MEDICAL)

CLEANING_AUDIT = f"""
WITH {POLICYHOLDER_ROWS}, {_dedup_ctes("medical_records", MEDICAL)}
{_cleaning_audit_sql("policyholders", POLICYHOLDERS)} UNION ALL {_cleaning_audit_sql("medical_records", MEDICAL)}
"""

DUPLICATE_POLICYHOLDERS = f"""
WITH {POLICYHOLDER_ROWS}
SELECT row_no, min(row_no) OVER copies AS kept_row_no, count(*) OVER copies AS group_rows
FROM policyholders_rows
WINDOW copies AS (PARTITION BY {render_each("{0}", POLICYHOLDERS.numbers + POLICYHOLDERS.texts)})
QUALIFY row_no > kept_row_no
"""

NUMERIC_INFERENCE = render_each(_numeric_inference_sql, PLANS.texts, _UNION)

TYPED_PLAN_QUOTES = (
    f"SELECT row_no, {render_each(_typed, PLANS.texts)} FROM plan_quotes"
)

PARSED_PLAN_QUOTES = f"""
SELECT row_no, {render_each(lambda name: f"{number(name)} AS {name}", _PLAN_NUMERIC_COLUMNS)},
    {to_flag_sql("pre_existing_conditions")} AS pre_existing_conditions,
    {family_flag_sql("recommended_policy", "policy_tier")} AS family_floater_flag
FROM plan_quotes
"""
