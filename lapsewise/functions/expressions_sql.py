"""DuckDB SQL equivalents of the column expressions, used to build the jobs' SQL queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def render_each(
    template: str | Callable[[str], str], names: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` (a callable or a ``{0}`` format string) for each name and join the results."""
    return separator.join(
        map(template.format if isinstance(template, str) else template, names)
    )


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_category_sql(expr: str) -> str:
    """Return SQL that normalises a categorical value."""
    return f"coalesce(nullif(nullif(lower({strip_sql(expr)}), ''), 'nan'), 'unknown')"


def finite_sql(expr: str) -> str:
    """Return SQL that casts a number to double, mapping NaN and infinite values to null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite number, or null if it is unparseable."""
    numeric_text = rf"regexp_extract({expr}, '^{WHITESPACE_PATTERN}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){WHITESPACE_PATTERN}*$', 1)"
    return finite_sql(f"try_cast({numeric_text} AS DOUBLE)")


def to_flag_sql(expr: str) -> str:
    """Return SQL that converts a yes/no string to a number."""
    return f"CASE WHEN lower({strip_sql(expr)}) IN ('true', 'yes') THEN 1e0 ELSE coalesce({number(expr)}, 0) END"


def family_flag_sql(*exprs: str) -> str:
    """Return SQL that yields 1 if any of the strings contains ``family`` (case-insensitive), else 0."""
    return (
        "coalesce("
        + render_each("contains(lower({0}), 'family')", exprs, " OR ")
        + ", false)::INT"
    )


def city_tier_sql(city_rows: str) -> str:
    """Return SQL that maps a city's policyholder count to its tier."""
    return f"CASE WHEN {city_rows} <= 2 THEN 'tier_3' WHEN {city_rows} <= 10 THEN 'tier_2' ELSE 'tier_1' END"


def safe_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 when the result is undefined."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def mode(column: str, table: str) -> str:
    """Return SQL for a column's most frequent non-null value, breaking ties by the smallest value."""
    return f"(SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def impute_median_sql(column: str, table: str) -> str:
    """Return SQL that imputes missing values with the column's median in ``table``, falling back to 0."""
    return f"coalesce({finite_sql(column)}, (SELECT median({finite_sql(column)}) FROM {table}), 0)"


def min_max_scale_sql(expr: str) -> str:
    """Return SQL that min-max scales a value over all rows."""
    return safe_ratio_sql(
        f"{expr} - min({expr}) OVER ()", f"max({expr}) OVER () - min({expr}) OVER ()"
    )


def standardize_sql(column: str, table: str) -> str:
    """Return SQL for a column's z-score, using its mean and standard deviation in ``table``."""
    stddev = f"(SELECT CASE WHEN min({column}) = max({column}) THEN 1 ELSE stddev_pop({column}) END FROM {table})"
    return f"({column} - (SELECT avg({column}) FROM {table})) / {stddev}"
