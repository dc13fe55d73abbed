"""Numeric parsing for dirty columns, and null-safe arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from lapsewise.functions.names import ColumnOrName, as_column
from lapsewise.functions.text import fold, strip

# Words parsed as 1 in a yes/no column. Any other word, including "false" and "no", is parsed as 0.
TRUE_WORDS = ("true", "yes")

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "nan" and "inf".
_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Fast path: most numbers are unpadded and too short to overflow, so they can be cast directly.
_SIMPLE_NUMBER_PATTERN = r"\A-?[0-9]{1,18}+(?:\.[0-9]++)?\z"
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"


def matches_stripped(column: ColumnOrName, pattern: str) -> Column:
    """Return whether the whole string matches the regex, ignoring leading and trailing whitespace."""
    return as_column(column).rlike(
        rf"\A{_PADDING_PATTERN}(?:{pattern}){_PADDING_PATTERN}\z"
    )


def finite_or_null(column: ColumnOrName) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    value = as_column(column).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(value) < math.inf, value)


def to_number(column: ColumnOrName, default: float | None = None) -> Column:
    """Parse a string as a finite decimal number, ignoring surrounding whitespace and falling back to ``default``."""
    text = as_column(column)
    fast_path = F.when(text.rlike(_SIMPLE_NUMBER_PATTERN), text.cast("double"))
    return _coalesce_default(
        fast_path.when(
            matches_stripped(text, _NUMBER_PATTERN), finite_or_null(strip(text))
        ),
        default,
    )


def to_flag(column: ColumnOrName) -> Column:
    """Convert a yes/no string to 1 or 0. Numeric strings keep their value, so a count of 2 stays 2."""
    return F.when(fold(column).isin(*TRUE_WORDS), 1.0).otherwise(to_number(column, 0.0))


def column_to_number(df: DataFrame, name: str, default: float | None = None) -> Column:
    """Apply ``to_number`` to a column of any type. Numeric and boolean columns skip string parsing."""
    return (
        _coalesce_default(finite_or_null(name), default)
        if _is_numeric_or_boolean(df, name)
        else to_number(name, default)
    )


def column_to_flag(df: DataFrame, name: str) -> Column:
    """Apply ``to_flag`` to a column of any type."""
    return (
        column_to_number(df, name, 0.0)
        if _is_numeric_or_boolean(df, name)
        else to_flag(name)
    )


def safe_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if either is null or the denominator is 0."""
    return _coalesce_default(
        F.try_divide(as_column(numerator), as_column(denominator)), 0.0
    )


def weighted_signal(column: ColumnOrName, weight: float) -> Column:
    """Multiply a numeric signal by its weight, treating missing values as 0."""
    return _coalesce_default(finite_or_null(column), 0.0) * float(weight)


def clip_lower(column: ColumnOrName, lower_bound: float) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    value = as_column(column)
    return F.when(value < lower_bound, float(lower_bound)).otherwise(value)


def bin_values(
    column: ColumnOrName, edges: tuple[float, ...], labels: tuple[str, ...]
) -> Column:
    """Assign values to labelled right-closed bins between ascending edges. The first and last bins are unbounded."""
    if len(labels) != len(edges) + 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) + 1} labels, not {len(labels)}."
        )
    value = as_column(column)
    bins = [F.when(value <= edge, label) for edge, label in zip(edges, labels)]
    return F.coalesce(*bins, F.when(value <= math.inf, labels[-1]))


def _is_numeric_or_boolean(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (NumericType, BooleanType))


def _coalesce_default(value: Column, default: float | None) -> Column:
    return value if default is None else F.coalesce(value, F.lit(float(default)))
