"""Jobs that build risk scores, a label and features per policyholder from three sources with no join key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features import holders
from lapsewise.features.holders import (
    FEATURES,
    LABEL,
    MEDICAL_PREFIX,
    PLAN_PREFIX,
    HolderSources,
)
from lapsewise.functions.insurance import city_tier
from lapsewise.operators.alignment import add_row_numbers, zip_columns
from lapsewise.operators.estimates import approx_median_split
from lapsewise.operators.guards import RISK_SIGNALS
from lapsewise.operators.ordering import POSITION
from lapsewise.operators.profiling import preview, profile_table
from lapsewise.operators.quantiles import grouped_quantile
from lapsewise.sources.datasets import (
    RECORD_DATASETS,
    RECORD_KEY,
    Delivery,
    read_deliveries,
)
from lapsewise.sources.decoding import report_rejected
from lapsewise.sources.register import load_manifest
from lapsewise.sources.tables import ROW_NO, read_table, read_tables
from lapsewise.sources.versions import publish_outputs


def load_sources_from_tables(spark: SparkSession, source: str) -> HolderSources:
    """Load the policyholder, medical and plan sources from their tables."""
    return HolderSources(
        *read_tables(spark, source, "policyholders", "medical_records", "plan_quotes"),
        key=[ROW_NO],
    )


def load_sources_from_files(
    manifest_df: DataFrame, output: str | None
) -> HolderSources:
    """Load the three sources from delivered files, in delivery order, and report any rejected files."""
    deliveries = read_deliveries(manifest_df, RECORD_DATASETS)
    report_rejected(
        reduce(DataFrame.unionByName, map(Delivery.rejected, deliveries)),
        output,
        "rejected_sources",
    )
    return HolderSources(*map(Delivery.records, deliveries), key=RECORD_KEY)


def churn_features(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the feature table: six behavioural features and a synthetic churn label per policyholder."""
    return publish_outputs(
        output,
        "features",
        holders.build_feature_table(load_sources_from_tables(spark, source)).drop(
            POSITION
        ),
    )


def churn_features_from_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build the feature table directly from delivered CSV files and workbooks."""
    sources = load_sources_from_files(load_manifest(spark, source), output)
    return publish_outputs(
        output,
        "delivered_features",
        holders.build_feature_table(sources).drop(POSITION),
    )


def feature_table_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report the feature table's shape, columns and null counts, with a preview of its first rows."""
    features_df = holders.build_feature_table(load_sources_from_tables(spark, source))
    report_df = profile_table(features_df.select(*FEATURES, LABEL)).withColumnRenamed(
        "n_missing", "n_nulls"
    )
    return publish_outputs(
        output,
        "feature_report",
        report_df,
        feature_preview=lambda: preview(features_df, [ROW_NO]),
    )


def feature_table_preview(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the first five rows of the full feature table, in source order."""
    return publish_outputs(
        output,
        "feature_preview",
        preview(
            holders.build_feature_table(load_sources_from_tables(spark, source)),
            [ROW_NO],
        ),
    )


def align_sources(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join a medical row and a plan row to each policyholder by position, cycling through those sources as needed."""
    aligned_df = holders.align(load_sources_from_tables(spark, source))
    return publish_outputs(
        output,
        "aligned_sources",
        aligned_df.select(ROW_NO, POSITION, *aligned_df.drop(ROW_NO, POSITION).columns),
    )


def zip_by_position(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Join the age and premium columns of medical records and plan quotes by row position."""
    medical_df, plans_df = read_tables(spark, source, "medical_records", "plan_quotes")
    input_dfs = [
        medical_df.select(ROW_NO, "age", "premiumprice"),
        plans_df.select(ROW_NO, "age", "monthly_premium"),
    ]
    zipped = zip_columns(
        *add_row_numbers(input_dfs, [ROW_NO]), MEDICAL_PREFIX, PLAN_PREFIX
    )
    return publish_outputs(output, "zipped_sources", zipped.rows)


def city_tiers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Normalise each policyholder's city, count the policyholders per city, and bin that count into a tier."""
    holders_df = read_table(spark, source, "policyholders")
    cities_df = holders_df.select(ROW_NO, holders.normalize_city_name(holders_df))
    return publish_outputs(
        output, "city_tiers", holders.with_city_tier(cities_df, [ROW_NO])
    )


def risk_signals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Derive each policyholder's premium-to-income ratio and four health flags."""
    attributes_df = holders.build_holder_attributes(
        load_sources_from_tables(spark, source)
    )
    return publish_outputs(
        output, "risk_signals", attributes_df.select(ROW_NO, *RISK_SIGNALS)
    )


def risk_scores(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Min-max scale the five risk signals and combine them into one weighted score per policyholder."""
    scored_df = holders.build_risk_table(load_sources_from_tables(spark, source))
    return publish_outputs(output, "risk_scores", scored_df.drop(*RISK_SIGNALS))


def synthetic_churn_label(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Label policyholders as churned if their risk score plus deterministic noise is above the median."""
    labelled_df = holders.with_churn_label(
        holders.build_risk_table(load_sources_from_tables(spark, source)), [ROW_NO]
    )
    return publish_outputs(
        output,
        "churn_labels",
        labelled_df.select(ROW_NO, "risk_score", "noise", "threshold", LABEL),
    )


def approx_risk_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Split policyholders into high-risk and low-risk halves at the approximate median risk score."""
    scores_df = holders.build_risk_table(
        load_sources_from_tables(spark, source)
    ).select(ROW_NO, "risk_score")
    return publish_outputs(
        output,
        "risk_halves",
        approx_median_split(scores_df, "risk_score", "threshold", "high_risk"),
    )


def risk_by_city(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate risk scores and premium-to-income ratios by city, to show where risk is concentrated."""
    scored_df = holders.build_risk_table(
        load_sources_from_tables(spark, source), "city_name"
    )
    city_stats_df = scored_df.groupBy("city_name").agg(
        city_tier(F.count("*")).alias("city_tier"),
        F.count("*").alias("n_holders"),
        F.avg("premium").alias("mean_premium"),
        F.avg("risk_score").alias("risk_mean"),
        F.stddev_pop("risk_score").alias("risk_std"),
    )
    p90_df = grouped_quantile(
        scored_df, "risk_score", 0.9, by=["city_name"], name="risk_p90"
    )
    return publish_outputs(
        output, "risk_by_city", city_stats_df.join(p90_df, "city_name")
    )
