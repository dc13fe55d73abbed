"""Helpers for renaming, selecting and casting DataFrame columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from lapsewise.functions.names import ColumnOrName, as_column, to_columns
from lapsewise.functions.numbers import finite_or_null, safe_ratio, to_number
from lapsewise.functions.text import normalize_name
from lapsewise.runtime import array_literal

# A string column is treated as numeric when strictly more than this fraction of all its rows parse as numbers.
NUMERIC_RATIO_THRESHOLD = 0.8


def normalize_columns(df: DataFrame, strict: bool = True) -> DataFrame:
    """Normalize every column name in strict or non-strict mode. Raise ValueError if the results collide."""
    names = [normalize_name(name, strict) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"Several columns share a normalised name: {collisions}")
    return df.toDF(*names)


def prefix_columns(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """Prepend ``prefix`` to the name of every column not in ``keep``."""
    return df.toDF(*(name if name in keep else prefix + name for name in df.columns))


def columns_except(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return the column names not in ``exclude``, in schema order."""
    return [name for name in df.columns if name not in exclude]


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        name
        for name in columns_except(df, exclude)
        if isinstance(df.schema[name].dataType, NumericType)
    ]


def text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the string columns."""
    return [
        name
        for name in columns_except(df, exclude)
        if isinstance(df.schema[name].dataType, StringType)
    ]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so missing values have a single representation."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {
            field.name: finite_or_null(field.name).cast(field.dataType)
            for field in float_fields
        }
    )


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per column with ``column_name`` and each aggregate, computed in a single pass.

    Each keyword argument is a function from a column to an aggregate expression. Empty input still yields every row.
    """
    input_cols = to_columns(columns)
    agg_df = df.agg(
        *(
            F.array(*map(agg_fn, input_cols)).alias(name)
            for name, agg_fn in aggregates.items()
        )
    )
    zipped = F.arrays_zip(array_literal(columns, "string"), *aggregates)
    return agg_df.select(F.inline(zipped).alias("column_name", *aggregates))


def meets_numeric_threshold(
    n_numbers: ColumnOrName,
    n_rows: ColumnOrName,
    threshold: float = NUMERIC_RATIO_THRESHOLD,
) -> Column:
    """Check whether the fraction of numeric rows exceeds ``threshold``. Nulls and blanks count as non-numeric."""
    return safe_ratio(n_numbers, n_rows) > threshold


def profile_numeric_parsing(
    df: DataFrame, threshold: float = NUMERIC_RATIO_THRESHOLD
) -> DataFrame:
    """Report each string column's parseable row count, whether it qualifies as numeric, and values lost by casting."""
    n_rows = F.count("*")
    counts_df = aggregate_per_column(
        df,
        text_columns(df),
        n_rows=lambda _: n_rows,
        n_values=F.count,
        n_numbers=lambda column: F.count(to_number(column)),
    )
    is_numeric = meets_numeric_threshold("n_numbers", "n_rows", threshold)
    values_lost = F.when(is_numeric, F.col("n_values") - F.col("n_numbers")).otherwise(
        0
    )
    return counts_df.select(
        "column_name",
        "n_rows",
        "n_numbers",
        is_numeric.alias("is_numeric"),
        values_lost.alias("values_lost"),
    )


def cast_numeric_like_columns(
    df: DataFrame, threshold: float = NUMERIC_RATIO_THRESHOLD
) -> DataFrame:
    """Cast the string columns that ``profile_numeric_parsing`` flags as numeric. Unparseable values become null."""
    if not text_columns(df):
        return df
    cols_to_cast = (
        profile_numeric_parsing(df, threshold)
        .filter("is_numeric")
        .select("column_name")
        .collect()
    )
    return df.withColumns(
        {name: to_number(as_column(name)) for (name,) in cols_to_cast}
    )
