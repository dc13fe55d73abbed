"""Cumulative gains and lift tables for ranked scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column, to_columns
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import checkpoint


def lift_table(
    df: DataFrame,
    label: str,
    score: str,
    key: Sequence[str],
    by: Sequence[str] = (),
    n_bands: int = 10,
) -> DataFrame:
    """Split each group into equal-sized bands, numbered from 1, by descending score and then ascending unique ``key``.

    Each band reports its counts, score statistics, churn rate, ``lift`` over the group's rate, and cumulative share
    of the group's churn. The last two are null for a group without churn. Ranking a large group is distributed
    across multiple tasks.
    """
    group_cols = to_columns(by)
    actual = as_column(label)
    score_col = as_column(score)
    rows = df.select(
        *group_cols,
        *to_columns(key),
        actual,
        score_col,
        (0.0 - score_col).alias("_rank"),
        F.lit(1).alias("_row"),
    )
    ranked = add_running_totals(
        checkpoint(rows), ["_row"], order=["_rank", *key], by=by
    )
    band = (
        (F.expr(f"{n_bands} * (_row_running - 1) div _row_total") + 1)
        .cast("int")
        .alias("band")
    )
    bands = ranked.groupBy(*group_cols, band).agg(
        F.count("*").alias("n_rows"),
        F.count_if(actual == 1).alias("n_churned"),
        F.min(score_col).alias("min_score"),
        F.avg(score_col).alias("mean_score"),
    )
    # These windows process at most n_bands rows per group.
    window = Window.partitionBy(*group_cols)
    churn_rate = F.col("n_churned") / F.col("n_rows")
    total_churned = F.sum("n_churned").over(window)
    return bands.withColumns(
        {
            "churn_rate": churn_rate,
            "lift": F.try_divide(
                churn_rate, total_churned / F.sum("n_rows").over(window)
            ),
            "captured_share": F.try_divide(
                F.sum("n_churned").over(window.orderBy("band")), total_churned
            ),
        }
    )
