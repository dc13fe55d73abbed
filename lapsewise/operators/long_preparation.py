"""Long-format imputation, label encoding and standardisation for any number of features.

``Preprocessor`` builds one expression per feature, which suits dozens of features. Here each row stores its values in
``cells``, an array of (feature, string value) structs that is exploded to one row per cell. Features are data rather
than columns, so the query plan is the same for one feature or thousands. Missing values need no cell: the statistics
account for them by count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import to_columns
from lapsewise.functions.numbers import to_number
from lapsewise.functions.vectors import sparse_to_dense
from lapsewise.operators.columns import columns_except
from lapsewise.operators.imputation import most_frequent
from lapsewise.operators.joins import lookup_join
from lapsewise.operators.ordering import add_running_totals
from lapsewise.runtime import array_literal, checkpoint, create_local_df

CELLS, SCORES = "cells", "scores"


@dataclass(frozen=True)
class LongFormatPreprocessor:
    """Fitted ``statistics``, one row per feature, and the category ``codes`` of all categorical features.

    A value's *level* is its numeric value or its category code. ``fill_level`` is the level of the imputed value.
    """

    statistics: DataFrame
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> LongFormatPreprocessor:
        """Fit exact medians for all-numeric features, modes and codes for the rest, and scaling parameters for both.

        A feature with no values is treated as the constant 0. ``df`` is read twice.
        """
        levels = checkpoint(
            _compute_levels(
                df.select(F.inline(CELLS)).filter(F.col("value").isNotNull())
            )
        )
        fill_levels = checkpoint(_compute_fill_levels(levels))

        # Missing values have offset 0 from the fill value. Dividing by the range keeps the squares from overflowing.
        offset = F.zeroifnull(
            F.try_divide(F.col("level") - F.col("fill_level"), "span")
        )
        weight = F.col("n_rows") / max(df.count(), 1)
        moments = lookup_join(
            levels,
            fill_levels.select("feature", "fill_level", "span"),
            ["feature"],
            ["value"],
        )
        moments = moments.groupBy("feature").agg(
            F.sum(weight * offset).alias("shift"),
            F.sum(weight * offset * offset).alias("square"),
        )
        stddev = F.sqrt(
            F.greatest(F.col("square") - F.col("shift") ** 2, F.lit(0.0))
        ) * F.col("span")

        positions = create_local_df(
            df.sparkSession,
            enumerate(features, start=1),
            "feature_position int, feature string",
        )
        statistics = positions.join(
            fill_levels.join(moments, "feature"), "feature", "left"
        ).select(
            "feature_position",
            "feature",
            F.when(F.col("fill_text").isNull(), F.zeroifnull("fill_level")).alias(
                "fill_number"
            ),
            "fill_text",
            "n_categories",
            F.zeroifnull("fill_level").alias("fill_level"),
            F.zeroifnull(F.col("fill_level") + F.col("shift") * F.col("span")).alias(
                "mean"
            ),
            F.when(stddev > 0, stddev).otherwise(1.0).alias("deviation"),
        )
        categories = levels.filter(F.col("fill_text").isNotNull())
        codes = categories.select(
            F.col("feature").alias("column_name"),
            "value",
            F.col("level").cast("long").alias("code"),
        )
        return cls(checkpoint(statistics), codes)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace ``cells`` with ``scores``, an array of every feature's z-score, using two joins.

        The remaining columns must uniquely identify each row. Unseen categories get the next unused code,
        non-numeric values in a numeric feature are treated as missing, and unknown features are ignored.
        """
        row_key = F.struct(*to_columns(columns_except(df, [CELLS]))).alias("row")
        cells = lookup_join(
            df.select(row_key, F.inline_outer(CELLS)),
            self.statistics,
            ["feature"],
            ["row"],
        )
        cells = lookup_join(
            cells,
            self.codes.toDF("feature", "value", "code"),
            ["feature", "value"],
            ["row"],
        )
        level = F.when(F.col("fill_text").isNull(), to_number("value")).otherwise(
            F.coalesce("code", "n_categories")
        )
        scaled = cells.withColumn(
            "value", F.when(F.col("value").isNotNull(), _standardize(level))
        )
        entry = F.when(
            F.col("value").isNotNull(),
            F.struct((F.col("feature_position") - 1).alias("place"), "value"),
        )
        sparse_rows = scaled.groupBy("row").agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        )

        fill_scores = sorted(
            self.statistics.select(
                "feature_position", _standardize(F.col("fill_level"))
            ).collect()
        )
        defaults = array_literal((score for _, score in fill_scores), "double")
        scores = sparse_to_dense(
            F.col("entries"),
            F.lit(len(fill_scores)),
            lambda start, n: F.slice(defaults, start + 1, n),
        )
        return sparse_rows.select("row.*", scores.alias(SCORES))


def _standardize(level: Column) -> Column:
    return (level - F.col("mean")) / F.col("deviation")


def _compute_levels(cells: DataFrame) -> DataFrame:
    """Return each feature's distinct values with their ``level``, running counts and, if categorical, ``fill_text``."""
    counts = cells.groupBy("feature", "value").agg(F.count("*").alias("n_rows"))
    counts = checkpoint(counts.withColumn("number", to_number("value")))
    category_mode = F.when(F.count("number") < F.count("*"), most_frequent()).alias(
        "fill_text"
    )
    values = lookup_join(
        counts,
        checkpoint(counts.groupBy("feature").agg(category_mode)),
        ["feature"],
        ["value"],
    )
    values = values.withColumns(
        {
            "number": F.when(F.col("fill_text").isNull(), F.col("number")),
            "one": F.lit(1),
        }
    )
    ranked = add_running_totals(
        checkpoint(values), ["n_rows", "one"], order=["number", "value"], by=["feature"]
    )
    level = F.coalesce("number", F.col("one_running") - 1.0).alias("level")
    return ranked.select(
        "feature",
        "value",
        "fill_text",
        level,
        "n_rows",
        "n_rows_running",
        "n_rows_total",
    )


def _compute_fill_levels(levels: DataFrame) -> DataFrame:
    """Return each feature's imputation level (median or mode) and the range of its levels, as ``span``."""
    median_rank = (F.col("n_rows_total") - 1) / 2
    running_count = F.col("n_rows_running")
    is_median = (running_count > F.floor(median_rank)) & (
        running_count - F.col("n_rows") <= F.ceil(median_rank)
    )
    candidate = F.when(
        F.coalesce(F.col("value") == F.col("fill_text"), is_median), F.col("level")
    )
    return levels.groupBy("feature", "fill_text").agg(
        (F.min(candidate) + (F.max(candidate) - F.min(candidate)) / 2).alias(
            "fill_level"
        ),
        (F.max("level") - F.min("level")).alias("span"),
        F.when(F.col("fill_text").isNotNull(), F.count("*")).alias("n_categories"),
    )
