"""Schema and data quality checks that fail a job before invalid data reaches a model."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from lapsewise.functions.names import to_columns
from lapsewise.functions.numbers import column_to_number
from lapsewise.operators.columns import columns_except
from lapsewise.operators.profiling import profile_table

# Accepted target column names, in order of preference.
TARGET = "churn"
TARGET_NAMES = (TARGET, "churnlabel")

# The synthetic label is derived from these columns. Using them as features would cause target leakage.
RISK_SIGNALS = (
    "premium",
    "smoker",
    "diabetes",
    "chronic_disease",
    "pre_existing_conditions",
)


def require_columns(required: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> None:
    """Raise a single KeyError listing all required columns missing from the given tables."""
    missing = [
        f"{table}.{name}"
        for table, (df, names) in required.items()
        for name in names
        if name not in df.columns
    ]
    if missing:
        raise KeyError(f"Required columns are absent: {', '.join(missing)}")


def resolve_target(df: DataFrame, candidates: Sequence[str] = TARGET_NAMES) -> str:
    """Return the first of ``candidates`` that is a column of ``df``, or raise KeyError if none is."""
    for name in candidates:
        if name in df.columns:
            return name
    raise KeyError(
        f"The table has no target column; expected {' or '.join(candidates)}."
    )


def select_features(df: DataFrame, target: str, key: Sequence[str] = ()) -> list[str]:
    """Return all column names except the target and key columns, in schema order."""
    features = columns_except(df, [target, *key])
    if not features:
        raise ValueError("The table has no feature columns.")
    return features


def check_leakage(
    features: Sequence[str], forbidden: Collection[str] = RISK_SIGNALS
) -> None:
    """Raise ValueError listing any features whose names exactly match a forbidden risk signal."""
    leaked = sorted({name for name in features if name in forbidden})
    if leaked:
        raise ValueError(f"Risk signals leak into the features: {', '.join(leaked)}")


def exceeds_int_range(target: Column) -> Column:
    """Check whether a value, after truncation, overflows the 32-bit integer type used for targets."""
    return (target <= -(2**31) - 1) | (target >= 2**31)


def validate_target(df: DataFrame, target: str) -> DataFrame:
    """Truncate the target to an integer, or raise ValueError with the count of non-numeric or out-of-range values."""
    field = df.schema[target]
    value = column_to_number(df, target)
    if field.nullable or not isinstance(field.dataType, IntegerType):
        n_non_numeric, n_overflow = df.agg(
            F.count_if(value.isNull()), F.count_if(exceeds_int_range(value))
        ).collect()[0]
        if n_non_numeric:
            raise ValueError(
                f"{n_non_numeric} value(s) of the target {target} are not numeric."
            )
        if n_overflow:
            raise ValueError(
                f"{n_overflow} value(s) of the target {target} do not fit into 32 bits."
            )
    return df.withColumn(target, value.cast("int"))


def require_no_missing_values(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    n_missing: Mapping[str, int] | None = None,
) -> None:
    """Raise ValueError with the count of missing values, checking the features first and then the target.

    Pass ``n_missing`` with precomputed counts for each of these columns to avoid scanning ``df``.
    """
    if n_missing is None:
        profile_df = profile_table(df.select(*to_columns([*features, target])))
        n_missing = dict(profile_df.select("column_name", "n_missing").collect())
    missing_counts = dict(n_missing)
    n_missing_targets = missing_counts.pop(target)
    if any(missing_counts.values()):
        raise ValueError(
            f"{sum(missing_counts.values())} feature value(s) are missing."
        )
    if n_missing_targets:
        raise ValueError(f"{n_missing_targets} target value(s) are missing.")
