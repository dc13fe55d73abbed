"""Approximate statistics from mergeable sketches, for when exact results would take too many passes.

Each scan task builds its own sketch, and each column's sketches are merged in two levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.names import ColumnOrName, as_column, to_columns
from lapsewise.functions.numbers import finite_or_null
from lapsewise.operators.columns import aggregate_per_column, text_columns
from lapsewise.operators.roc import area_under_curve
from lapsewise.operators.scaling import flag_above
from lapsewise.runtime import array_literal, run_concurrently, create_local_df

# Quantile sketches guarantee a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**14 HyperLogLog registers give a standard error of 0.8%, and near-exact results at low cardinality.
DISTINCT_SKETCH_BITS = 14
AUC_QUANTILES = 1_000
# Maximum number of sketches per column in the final distinct count merge.
SKETCH_MERGE_GROUPS = 512


def approx_quantile(value: ColumnOrName, probability: float) -> Column:
    """Aggregate to an input value whose relative rank is within ``1 / QUANTILE_ACCURACY`` of ``probability``."""
    return F.percentile_approx(finite_or_null(value), probability, QUANTILE_ACCURACY)


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact count of finite values and their approximate median (0 if there are none)."""
    counts_df = aggregate_per_column(
        df, columns, n_values=lambda column: F.count(finite_or_null(column))
    )
    count_rows, medians = run_concurrently(
        df.sparkSession, [counts_df.collect, lambda: _estimate_medians(df, columns)]
    )
    rows = (
        (*count_row, median or 0.0) for count_row, median in zip(count_rows, medians)
    )
    return create_local_df(
        df.sparkSession,
        rows,
        "column_name string, n_values bigint, median_estimate double",
    )


def approx_median_split(
    df: DataFrame, value: ColumnOrName, threshold_col: str, flag_col: str
) -> DataFrame:
    """Apply ``scaling.flag_above`` at the approximate median, computed once so all rows use the same threshold."""
    (median,) = _estimate_medians(df, [value])
    return flag_above(df, value, median, threshold_col, flag_col)


def approx_distinct_string_counts(df: DataFrame) -> DataFrame:
    """Return each string column's exact non-null count and approximate distinct count."""
    columns = text_columns(df)

    def build_sketch(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = F.when(as_column(name).isNotNull(), F.xxhash64(as_column(name)))
        sketch = F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
        return F.struct(
            F.count(hashed).alias("n_values"), sketch.alias("sketch")
        ).alias(name)

    def sum_counts(partial_agg: Column) -> Column:
        return F.zeroifnull(F.sum(partial_agg["n_values"]))

    def estimate_distinct(partial_agg: Column) -> Column:
        return F.least(
            F.hll_sketch_estimate(F.hll_union_agg(partial_agg["sketch"], True)),
            sum_counts(partial_agg),
        )

    sketches_df = (
        df.withColumn("_team", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("_team")
        .agg(*map(build_sketch, columns))
    )
    return aggregate_per_column(
        sketches_df, columns, n_values=sum_counts, distinct_estimate=estimate_distinct
    )


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact class counts and ``auc_estimate``, which has an absolute error of at most 0.0014.

    Each class's score distribution is approximated by evenly spaced quantiles. The CDF error is at most
    ``1 / (2 * AUC_QUANTILES) + 1 / QUANTILE_ACCURACY`` per class, and the AUC error is at most the sum
    over both classes. Quantiles are actual scores, so the bound also holds for tied or clustered scores.
    """
    group_cols = to_columns(by)
    label_col = as_column(label)
    probabilities = array_literal(
        ((i + 0.5) / AUC_QUANTILES for i in range(AUC_QUANTILES)), "double"
    )
    class_stats_df = df.groupBy(*group_cols, label_col).agg(
        F.count("*").alias("class_rows"),
        F.percentile_approx(as_column(score), probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles_df = class_stats_df.select(
        *group_cols, label_col, "class_rows", F.explode("quantiles").alias("threshold")
    )
    thresholds_df = quantiles_df.groupBy(*group_cols, "threshold").agg(
        F.count_if(label_col == 1).alias("positive"),
        F.count_if(label_col == 0).alias("negative"),
        F.max(F.col("class_rows") * label_col).alias("n_positive"),
        F.max(F.col("class_rows") * (1 - label_col)).alias("n_negative"),
    )
    # Each group has at most 2 * AUC_QUANTILES thresholds, so its window partition fits in a single task.
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(F.desc("threshold"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        thresholds_df.withColumn("tp", F.sum("positive").over(running_window))
        .groupBy(*group_cols)
        .agg(
            F.max("n_positive").alias("n_positive"),
            F.max("n_negative").alias("n_negative"),
            area_under_curve().alias("auc_estimate"),
        )
    )


def _estimate_medians(
    df: DataFrame, values: Sequence[ColumnOrName]
) -> list[float | None]:
    """Estimate medians with ``approxQuantile``, which unlike ``agg`` merges per-task sketches by tree aggregation."""
    finite_df = df.select(
        *(finite_or_null(value).alias(f"v{i}") for i, value in enumerate(values))
    )
    medians = finite_df.approxQuantile(finite_df.columns, [0.5], 1 / QUANTILE_ACCURACY)
    return [next(iter(median), None) for median in medians]
