"""Data profiling: missing-value counts, class distributions and summary statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column, to_columns
from lapsewise.functions.numbers import finite_or_null
from lapsewise.operators.columns import nullify_non_finite, aggregate_per_column
from lapsewise.operators.quantiles import exact_quantiles
from lapsewise.runtime import array_literal, run_concurrently

MAX_CLASSES = 100


class NumericSummary(NamedTuple):
    """Count, mean, population standard deviation and exact 90th percentile; all 0 when there are no values."""

    n_values: int
    mean: float
    std: float
    p90: float


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based position, the table's row count and its missing-value count."""
    n_rows = F.count("*")
    counts = aggregate_per_column(
        nullify_non_finite(df), df.columns, n_rows=lambda _: n_rows, n_values=F.count
    )
    position = F.array_position(
        array_literal(df.columns, "string"), F.col("column_name")
    )
    return counts.select(
        "column_name",
        position.cast("int").alias("column_position"),
        "n_rows",
        (F.col("n_rows") - F.col("n_values")).alias("n_missing"),
    )


def preview(df: DataFrame, order: Sequence[str], n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` by ``order``. Each task keeps only its top rows, which avoids a full sort."""
    return df.orderBy(*to_columns(order)).limit(n_rows)


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return ``n_rows`` per non-null value of ``label``, largest class first."""
    label_col = as_column(label)
    counts = (
        df.filter(label_col.isNotNull())
        .groupBy(label_col)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.orderBy(F.desc("n_rows"), label_col)


def class_counts(df: DataFrame, label: str) -> dict[Any, int]:
    """Return row counts per class in ascending class order. The label must be non-null and low-cardinality."""
    label_col = as_column(label)
    counts = dict(
        df.groupBy(label_col)
        .count()
        .orderBy(label_col)
        .limit(MAX_CLASSES + 1)
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} row(s) have no value in the label column {label}."
        )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has over {MAX_CLASSES} values, so it is no class label."
        )
    return counts


def numeric_summary(
    df: DataFrame, exprs: Mapping[str, Column]
) -> dict[str, NumericSummary]:
    """Summarise the finite, non-null values of each named expression. ``df`` is read several times."""
    finite_df = df.select(
        *(finite_or_null(expr).alias(name) for name, expr in exprs.items())
    )
    moments = aggregate_per_column(
        finite_df, list(exprs), n=F.count, mean=F.avg, std=F.stddev_pop
    )
    rows, p90 = run_concurrently(
        df.sparkSession, [moments.collect, lambda: exact_quantiles(df, exprs, 0.9)]
    )
    return {
        name: NumericSummary(n, mean or 0.0, std or 0.0, p90[name] or 0.0)
        for name, n, mean, std in rows
    }


def attach_summary(
    df: DataFrame, source_df: DataFrame, column: str, prefix: str
) -> DataFrame:
    """Add the mean, standard deviation and 90th percentile of a ``source_df`` column to ``df`` as literals."""
    summary = numeric_summary(source_df, {column: as_column(column)})[column]
    return df.withColumns(
        {
            prefix + name: F.lit(getattr(summary, name))
            for name in ("mean", "std", "p90")
        }
    )
