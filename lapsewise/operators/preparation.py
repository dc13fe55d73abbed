"""Preprocessing of feature tables into imputed, encoded and standardised model input."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from lapsewise.filesystem import escape_glob
from lapsewise.functions.names import as_column
from lapsewise.operators.columns import nullify_non_finite, numeric_columns
from lapsewise.operators.encoding import CODES_SCHEMA, CategoryStats, LabelEncoder
from lapsewise.operators.guards import (
    check_leakage,
    resolve_target,
    select_features,
    validate_target,
)
from lapsewise.operators.imputation import (
    column_medians,
    fill_numbers,
    impute_median,
    impute_mode,
)
from lapsewise.operators.scaling import ScalerParams, apply_scales, column_statistics
from lapsewise.runtime import run_concurrently, create_local_df

STATISTICS_SCHEMA = (
    "feature_position int, feature string, fill_number double, fill_text string, n_categories bigint,"
    " categories array<string>, mean double, deviation double"
)


@dataclass(frozen=True)
class Preprocessor:
    """Fitted imputation values, category codes and scaling parameters that can be applied to new data.

    ``n_missing`` counts, per feature, the fitted rows still missing a value after preprocessing. It is not saved.
    """

    features: list[str]
    medians: dict[str, float]
    codebook: LabelEncoder
    scales: dict[str, ScalerParams]
    n_missing: dict[str, int] = field(default_factory=dict, compare=False)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> Preprocessor:
        """Fit medians for numeric features and codes for the rest, then scalers on the imputed, encoded values.

        ``df`` is read several times, so checkpoint it if it is expensive to compute.
        """
        numeric = [name for name in numeric_columns(df) if name in features]
        categorical = [name for name in features if name not in numeric]
        medians, encoder = run_concurrently(
            df.sparkSession,
            [
                lambda: column_medians(df, numeric),
                lambda: LabelEncoder.fit(df, categorical),
            ],
        )
        scales, n_missing = {}, {}
        for row in column_statistics(
            encoder.encode(fill_numbers(df, medians)), features
        ).collect():
            scale = scales[row.column_name] = ScalerParams.of(row)
            n_missing[row.column_name] = row.n_missing + (
                0 if all(map(math.isfinite, scale)) else row.n_values
            )
        return cls(list(features), medians, encoder, scales, n_missing)

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute, encode and standardise the features of ``df``. Other columns pass through unchanged."""
        return apply_scales(
            self.codebook.encode(fill_numbers(df, self.medians)), self.scales
        )

    def statistics(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per feature."""
        rows = []
        for position, name in enumerate(self.features, start=1):
            category_stats = self.codebook.columns.get(name, (None, None, None))
            rows.append(
                (
                    position,
                    name,
                    self.medians.get(name),
                    *category_stats,
                    *self.scales[name],
                )
            )
        return create_local_df(spark, rows, STATISTICS_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the fitted parameters to a new folder as Parquet."""
        self.statistics(spark).coalesce(1).write.parquet(f"{folder}/statistics")
        if self.codebook.table is not None:
            self.codebook.table.write.parquet(f"{folder}/codes")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Preprocessor:
        """Load a preprocessor written by ``save``."""
        statistics = spark.read.schema(STATISTICS_SCHEMA).parquet(
            f"{escape_glob(folder)}/statistics"
        )
        rows = sorted(statistics.collect(), key=lambda row: row.feature_position)
        category_stats = {
            row.feature: CategoryStats(row.fill_text, row.n_categories, row.categories)
            for row in rows
            if row.fill_text is not None
        }
        has_codes_table = any(stats.listed is None for stats in category_stats.values())
        codes = (
            spark.read.schema(CODES_SCHEMA).parquet(f"{escape_glob(folder)}/codes")
            if has_codes_table
            else None
        )
        return cls(
            features=[row.feature for row in rows],
            medians={
                row.feature: row.fill_number
                for row in rows
                if row.feature not in category_stats
            },
            codebook=LabelEncoder(category_stats, codes),
            scales={row.feature: ScalerParams(row.mean, row.deviation) for row in rows},
        )


@dataclass(frozen=True)
class ModelTable:
    """Preprocessed rows with their target column name and fitted preprocessor.

    ``n_missing`` holds the missing-value count per column, and is set only if the preprocessor was fitted on all rows.
    """

    rows: DataFrame
    target: str
    preparation: Preprocessor
    n_missing: dict[str, int] | None = None

    @property
    def features(self) -> list[str]:
        """The feature columns, in table order."""
        return self.preparation.features

    def statistics(self) -> DataFrame:
        """Return the imputation values and scaling parameters that were applied."""
        return self.preparation.statistics(self.rows.sparkSession)

    def category_codes(self) -> DataFrame:
        """Return the category-to-code mapping."""
        return self.preparation.codebook.mapping(self.rows.sparkSession)


def prepare_for_modeling(
    df: DataFrame, key: Sequence[str] = (), fit_on: DataFrame | None = None
) -> ModelTable:
    """Validate the target of a feature table, check for leakage, and preprocess all other non-key columns.

    Statistics are fitted on all rows unless ``fit_on`` supplies the rows to use, such as the training
    set. Missing target values are imputed like any others before the target is checked for non-numeric values.
    """
    target = resolve_target(df)
    features = select_features(df, target, key)
    check_leakage(features)
    validated_df = validate_target(_impute_target(df, target), target)
    preprocessor = Preprocessor.fit(df if fit_on is None else fit_on, features)
    n_missing = {**preprocessor.n_missing, target: 0} if fit_on is None else None
    return ModelTable(
        preprocessor.transform(validated_df), target, preprocessor, n_missing
    )


def _impute_target(df: DataFrame, target: str) -> DataFrame:
    target_field = df.schema[target]
    if not target_field.nullable and isinstance(target_field.dataType, IntegralType):
        return df
    if (
        nullify_non_finite(df.select(as_column(target)))
        .filter(as_column(target).isNull())
        .isEmpty()
    ):
        return df
    return (
        impute_median(df, [target])
        if target in numeric_columns(df)
        else impute_mode(df, [target])
    )
