"""Jobs that impute, encode and scale tables for modelling, and save the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.holders import HolderSources, build_feature_table
from lapsewise.operators.columns import numeric_columns
from lapsewise.operators.encoding import label_encode
from lapsewise.operators.guards import TARGET, validate_target
from lapsewise.operators.imputation import impute_median, impute_mode
from lapsewise.operators.long_preparation import SCORES, LongFormatPreprocessor
from lapsewise.operators.ordering import POSITION
from lapsewise.operators.preparation import ModelTable, prepare_for_modeling
from lapsewise.operators.profiling import class_distribution, profile_table
from lapsewise.operators.scaling import median_split, minmax_scale, standard_scale
from lapsewise.plans.holders import load_sources_from_tables
from lapsewise.runtime import (
    array_literal,
    checkpoint,
    create_local_df,
    resolve_work_dir,
)
from lapsewise.sources.datasets import RECORD_KEY
from lapsewise.sources.decoding import report_rejected
from lapsewise.sources.extracts import combine_extracts
from lapsewise.sources.register import load_manifest
from lapsewise.sources.tables import ROW_NO, read_table
from lapsewise.sources.training_table import (
    describe_training_table,
    read_training_table,
    write_training_table,
    write_training_vectors,
)
from lapsewise.sources.versions import publish_outputs, publish

TRAINING_TABLE = "training_table"
HOLDER_CATEGORIES = ("smoker", "city", "occupation")
MEDICAL_MEASURES = ("age", "height", "weight", "premiumprice")
COMBINED_EXTRACTS_SCHEMA = (
    "file_id bigint, record_no bigint, feature string, feature_value double, churn int"
)


def model_table(sources: HolderSources) -> ModelTable:
    """Build the feature table from the three sources, then validate and preprocess it."""
    return prepare_for_modeling(
        checkpoint(build_feature_table(sources).drop(POSITION)), sources.key
    )


def save_training_table(
    sources: HolderSources, path: str, origin: str | None = None
) -> ModelTable:
    """Build, validate and preprocess the feature table, and write it to ``path`` for model training."""
    prepared = model_table(sources)
    write_training_table(
        prepared.rows,
        prepared.features,
        prepared.target,
        path,
        prepared.n_missing,
        origin,
    )
    return prepared


def prepare_model_table(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate the target and check for leakage, then impute, encode and standardise the feature table."""
    prepared = model_table(load_sources_from_tables(spark, source))
    return publish_outputs(
        output,
        "model_table",
        prepared.rows,
        feature_statistics=prepared.statistics,
        feature_codes=prepared.category_codes,
    )


def export_training_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the training CSV from the raw sources, overwriting any previous export, and read it back."""
    path = f"{resolve_work_dir(spark, output)}/{TRAINING_TABLE}"
    prepared = save_training_table(load_sources_from_tables(spark, source), path)
    saved_df = read_training_table(spark, path)
    if output is not None:
        publish(prepared.statistics(), f"{output}/feature_statistics")
        publish(profile_table(saved_df), f"{output}/training_profile")
        publish(class_distribution(saved_df, TARGET), f"{output}/target_distribution")
    return saved_df


def training_table_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export the training CSV, then report the saved data's shape, columns, missing values and class counts."""
    return publish_outputs(
        output,
        "training_report",
        describe_training_table(export_training_csv(spark, source, output)),
    )


def training_table_from_extracts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Combine the usable branch extracts, regardless of schema, into one preprocessed training CSV.

    The result has one row per record and feature. If there are no features, it is empty and no CSV is written.
    """
    combined = combine_extracts(load_manifest(spark, source))
    report_rejected(combined.left_out, output, "extracts_left_out")
    if not combined.features:
        return publish_outputs(
            output,
            "pooled_features",
            create_local_df(spark, [], COMBINED_EXTRACTS_SCHEMA),
        )
    preprocessor = LongFormatPreprocessor.fit(combined.rows, combined.features)
    labelled_df = validate_target(impute_median(combined.rows, [TARGET]), TARGET)
    prepared_df = checkpoint(preprocessor.transform(labelled_df))
    # CSV readers auto-generate a name for an empty header field, so use a placeholder.
    # It cannot collide, because strictly normalised names never contain a hyphen.
    header = [name or "no-name" for name in combined.features]
    write_training_vectors(
        prepared_df,
        SCORES,
        header,
        TARGET,
        f"{resolve_work_dir(spark, output)}/pooled_{TRAINING_TABLE}",
    )

    exploded_df = prepared_df.select(
        "*", F.posexplode(SCORES).alias("place", "feature_value")
    )
    feature_name = F.get(
        array_literal(combined.features, "string"), F.col("place")
    ).alias("feature")
    return publish_outputs(
        output,
        "pooled_features",
        exploded_df.select(*RECORD_KEY, feature_name, "feature_value", TARGET),
        pooled_statistics=lambda: preprocessor.statistics,
        pooled_codes=lambda: preprocessor.codes,
    )


def impute_median_mode(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Impute missing policyholder values as for modelling: exact median if numeric, mode if categorical."""
    holders_df = read_table(spark, source, "policyholders").drop("agent_note")
    imputed_df = impute_mode(
        impute_median(holders_df, numeric_columns(holders_df, [ROW_NO])),
        HOLDER_CATEGORIES,
    )
    return publish_outputs(output, "filled_policyholders", imputed_df)


def encode_categories(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Label-encode the categorical policyholder columns in sorted order, including high-cardinality ones like city."""
    holders_df = read_table(spark, source, "policyholders").select(
        ROW_NO, *HOLDER_CATEGORIES
    )
    encoded_df, codebook = label_encode(holders_df, HOLDER_CATEGORIES)
    renamed_df = encoded_df.withColumnsRenamed(
        {name: f"{name}_code" for name in HOLDER_CATEGORIES}
    )
    return publish_outputs(
        output,
        "coded_policyholders",
        renamed_df,
        category_codes=lambda: codebook.mapping(spark),
    )


def scale_medical_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute min-max (zero-imputed) and z-score (median-imputed) versions of the medical measures."""
    records_df = read_table(spark, source, "medical_records").select(
        ROW_NO, *MEDICAL_MEASURES
    )
    minmax_df = minmax_scale(records_df, MEDICAL_MEASURES, suffix="_minmax")
    scaled_df = standard_scale(
        impute_median(minmax_df, MEDICAL_MEASURES), MEDICAL_MEASURES, suffix="_z"
    )
    return publish_outputs(
        output, "scaled_medical_records", scaled_df.drop(*MEDICAL_MEASURES)
    )


def income_median_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flag policyholders whose income is strictly above the exact median."""
    flagged_df = median_split(
        read_table(spark, source, "policyholders"),
        "income_lpa",
        "median_income",
        "above_median",
    )
    return publish_outputs(
        output,
        "income_halves",
        flagged_df.select(ROW_NO, "median_income", "above_median"),
    )
