"""Mean, median and mode imputation of missing values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column
from lapsewise.functions.numbers import finite_or_null
from lapsewise.functions.text import UNKNOWN
from lapsewise.operators.quantiles import exact_quantiles


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's non-missing values, or None if it has none."""
    if not columns:
        return {}
    return dict(
        zip(
            columns,
            df.agg(*(F.avg(finite_or_null(name)) for name in columns)).collect()[0],
        )
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column's non-missing values, or 0 if it has none."""
    medians = exact_quantiles(df, {name: as_column(name) for name in columns}, 0.5)
    return {name: median or 0.0 for name, median in medians.items()}


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` per ``column_name`` and non-null ``value`` (as a string), using one shuffle for all columns."""
    strings_df = df.select(
        *(as_column(name).cast("string").alias(name) for name in columns)
    )
    unpivoted_df = strings_df.unpivot([], None, "column_name", "value").filter(
        F.col("value").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("n_rows")
    )


def most_frequent() -> Column:
    """Aggregate ``value_counts`` rows to the mode, breaking ties by the smallest value."""
    return F.min(F.struct(-F.col("n_rows"), "value"))["value"]


def column_modes(
    df: DataFrame, columns: Sequence[str], fallback: str | None = None
) -> dict[str, str | None]:
    """Return each column's mode as a string, or ``fallback`` if the column is all null.

    Avoids Spark's built-in ``mode``, which would hold all distinct values of a column in a single task.
    """
    if not columns:
        return {}
    modes = dict(
        value_counts(df, columns).groupBy("column_name").agg(most_frequent()).collect()
    )
    return {name: modes.get(name, fallback) for name in columns}


def fill_numbers(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and fill their null, NaN and infinite values."""
    return df.withColumns(
        {
            name: F.coalesce(finite_or_null(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_categories(df: DataFrame, fill_values: Mapping[str, str | None]) -> DataFrame:
    """Fill nulls in the given columns, casting each string fill value to its column's type."""
    typed_values = {
        name: F.lit(value).try_cast(df.schema[name].dataType)
        for name, value in fill_values.items()
    }
    return df.withColumns(
        {
            name: F.coalesce(as_column(name), value)
            for name, value in typed_values.items()
        }
    )


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing numeric values with the column mean. A column with no values stays null."""
    return fill_numbers(df, column_means(df, columns))


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing numeric values with the exact column median, or with 0 if the column has no values."""
    return fill_numbers(df, column_medians(df, columns))


def impute_mode(
    df: DataFrame, columns: Sequence[str], fallback: str | None = UNKNOWN
) -> DataFrame:
    """Impute nulls with the column mode, or with ``fallback`` if the column is all null."""
    return fill_categories(df, column_modes(df, columns, fallback))
