"""Feature drift between a model's training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column
from lapsewise.operators.columns import numeric_columns
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import checkpoint, create_local_df


def compute_feature_drift(
    df: DataFrame, features: Sequence[str], is_old: Column, is_new: Column
) -> DataFrame:
    """Report per feature both groups' non-null and null counts, exact ``distance``, and new rows with unseen values.

    For numeric features, the distance is the Kolmogorov-Smirnov statistic, and unseen means outside the old range.
    For categorical features it is the total variation distance. It is null unless both groups have values. No binning
    is used: values are pre-aggregated before the shuffle, and each feature's distinct values are spread across tasks.
    """
    numeric_cols = numeric_columns(df)

    def to_feature_struct(name: str) -> Column:
        number, text = (
            (as_column(name), F.lit(None))
            if name in numeric_cols
            else (F.lit(None), as_column(name))
        )
        return F.struct(F.lit(name), number.cast("double"), text.cast("string"))

    unpivoted_cols = F.inline(F.array(*map(to_feature_struct, features))).alias(
        "feature", "number", "text"
    )
    counts = df.select(
        is_old.alias("old"), is_new.alias("new"), unpivoted_cols
    ).groupBy("feature", "number", "text")
    counts = checkpoint(
        counts.agg(F.count_if("old").alias("old"), F.count_if("new").alias("new"))
    )

    def proportion_diff(suffix: str) -> Column:
        return F.abs(
            F.try_divide(f"old{suffix}", "old_total")
            - F.try_divide(f"new{suffix}", "new_total")
        )

    is_number = F.col("number").isNotNull()
    is_text = F.col("text").isNotNull()
    is_out_of_range = (F.col("old_running") == 0) | (
        F.col("old_running") == F.col("old_total")
    )
    cumulative_df = add_running_totals(
        counts.filter(is_number | is_text),
        ["old", "new"],
        order=["number", "text"],
        by=["feature"],
    )
    drift_df = cumulative_df.groupBy("feature").agg(
        F.sum("old").alias("n_old"),
        F.sum("new").alias("n_new"),
        F.coalesce(
            F.max(F.when(is_number, proportion_diff("_running"))),
            F.sum(proportion_diff("")) / 2,
        ).alias("distance"),
        F.sum(
            F.when((F.col("old") == 0) & (is_text | is_out_of_range), F.col("new"))
        ).alias("n_unseen"),
    )
    null_counts_df = counts.filter(~is_number & ~is_text).select(
        "feature", "old", "new"
    )
    features_df = create_local_df(
        df.sparkSession, zip(features), "feature string"
    ).join(drift_df, "feature", "left")
    report_df = features_df.join(
        null_counts_df.toDF("feature", "missing_old", "missing_new"), "feature", "left"
    )
    count_cols = ["n_old", "n_new", "missing_old", "missing_new"]
    return report_df.fillna(0, [*count_cols, "n_unseen"]).select(
        "feature", *count_cols, "distance", "n_unseen"
    )
