"""Min-max scaling, standardisation and threshold flags for numeric columns.

Statistics for all columns are computed in one aggregation and embedded in the query plan as literals, so
applying them is a plain projection.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lapsewise.functions.names import ColumnOrName, as_column
from lapsewise.functions.numbers import finite_or_null, column_to_number
from lapsewise.operators.columns import aggregate_per_column
from lapsewise.operators.quantiles import exact_quantiles
from lapsewise.runtime import materialize_with_metrics, stage

SCALE_BITS = 40


class ScalerParams(NamedTuple):
    """The mean and standard deviation used to convert a column to z-scores."""

    mean: float
    deviation: float

    @classmethod
    def of(cls, statistics: Row) -> ScalerParams:
        """Build the parameters from a ``column_statistics`` row. A constant column is only centred."""
        # Floating-point error in a constant column's mean would make its z-scores non-zero.
        if statistics.value_min == statistics.value_max:
            return cls(statistics.value_min or 0.0, 1.0)
        mean = statistics.value_mean
        stddev = statistics.value_std or 1.0
        if not math.isfinite(mean + stddev):
            return cls(mean, stddev)
        # The low bits of a sum depend on task order. Round them off so that splits on row hashes stay deterministic.
        step = math.ldexp(1.0, math.frexp(stddev)[1] - SCALE_BITS)
        return cls(round(mean / step) * step, round(stddev / step) * step)


def column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return counts, mean, population standard deviation, min and max per numeric column. Supports streaming."""
    return aggregate_per_column(
        df.select(*(finite_or_null(name).alias(name) for name in columns)),
        columns,
        n_values=F.count,
        n_missing=lambda column: F.count_if(column.isNull()),
        value_mean=F.avg,
        value_std=F.stddev_pop,
        value_min=F.min,
        value_max=F.max,
    )


def minmax_scale(df: DataFrame, columns: Sequence[str], suffix: str = "") -> DataFrame:
    """Scale columns to [0, 1]. Missing values are filled with 0 before fitting; a constant column becomes 0."""
    return (
        _apply_minmax_scaling(
            df, columns, df.agg(*_min_max_aggregates(df, columns)).collect()[0], suffix
        )
        if columns
        else df
    )


def stage_minmax_scaled(
    df: DataFrame, columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Min-max scale an expensive DataFrame, staging it and computing its column bounds in a single pass."""
    staged_df, bounds = materialize_with_metrics(
        stage, df, *_min_max_aggregates(df, columns)
    )
    return _apply_minmax_scaling(staged_df, columns, bounds, suffix)


def _min_max_aggregates(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    values = [column_to_number(df, name, 0.0) for name in columns]
    return [agg_fn(value) for value in values for agg_fn in (F.min, F.max)]


def _apply_minmax_scaling(
    df: DataFrame, columns: Sequence[str], bounds: Sequence[float | None], suffix: str
) -> DataFrame:
    scaled = {
        name
        + suffix: (
            F.lit(0.0)
            if low == high
            else (column_to_number(df, name, 0.0) - low) / (high - low)
        )
        for name, low, high in zip(columns, bounds[::2], bounds[1::2])
    }
    return df.withColumns(scaled)


def fit_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Fit each column's mean and population standard deviation, rounded at the deviation's 12th significant digit."""
    return {
        row.column_name: ScalerParams.of(row)
        for row in column_statistics(df, columns).collect()
    }


def apply_scales(
    df: DataFrame, scales: Mapping[str, ScalerParams], suffix: str = ""
) -> DataFrame:
    """Convert columns to z-scores using previously fitted parameters."""
    return df.withColumns(
        {
            name + suffix: (as_column(name) - scale.mean) / scale.deviation
            for name, scale in scales.items()
        }
    )


def standard_scale(
    df: DataFrame, columns: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1. Constant columns become 0; nulls stay null."""
    return apply_scales(df, fit_scales(df, columns), suffix)


def flag_above(
    df: DataFrame, value: ColumnOrName, cutoff: float | None, threshold: str, flag: str
) -> DataFrame:
    """Add ``cutoff`` as column ``threshold``, and a ``flag`` column: 1 for finite values strictly above it, else 0."""
    cutoff_col = F.lit(cutoff).cast("double")
    return df.withColumns(
        {
            threshold: cutoff_col,
            flag: F.when(finite_or_null(value) > cutoff_col, 1).otherwise(0),
        }
    )


def median_split(
    df: DataFrame, value: ColumnOrName, threshold: str, flag: str
) -> DataFrame:
    """Apply ``flag_above`` with the exact median of the finite values as the cutoff."""
    median = exact_quantiles(df, {"value": as_column(value)}, 0.5)["value"]
    return flag_above(df, value, median, threshold, flag)
