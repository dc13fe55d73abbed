"""Jobs that profile and clean the source data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.features.holders import parse_plans
from lapsewise.features.policies import get_latest_claims
from lapsewise.functions.text import normalize_category
from lapsewise.operators.cleaning import CleaningResult, clean_table
from lapsewise.operators.columns import (
    cast_numeric_like_columns,
    numeric_columns,
    profile_numeric_parsing,
    text_columns,
)
from lapsewise.operators.duplicates import find_dropped_duplicates
from lapsewise.operators.estimates import (
    approx_distinct_string_counts,
    approx_medians,
    approx_quantile,
)
from lapsewise.operators.profiling import profile_table
from lapsewise.runtime import checkpoint, run_concurrently, create_local_df
from lapsewise.sources.blocks import OK
from lapsewise.sources.datasets import (
    HANDBOOK,
    MEDICAL,
    PLANS,
    POLICYHOLDERS,
    RECORD_KEY,
    filter_by_datasets,
    read_deliveries,
)
from lapsewise.sources.decoding import decode_shapes, rejected_files, report_rejected
from lapsewise.sources.loose_tables import SchemalessTables
from lapsewise.sources.register import load_manifest, load_combined_manifest
from lapsewise.sources.tables import ROW_NO, read_table, read_tables
from lapsewise.sources.versions import publish_outputs

RAW_TABLES = (
    "policyholders",
    "medical_records",
    "plan_quotes",
    "policies",
    "premium_profiles",
    "insurance_claims",
)
DELIVERY_SUMMARY_SCHEMA = (
    "dataset string, files_read bigint, files_rejected bigint, rows_before bigint, rows_after bigint,"
    " cells_filled bigint, n_sheets bigint"
)


def profile_sources(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report row counts and missing-value counts for every column of the raw tables."""
    profiles = [profile_table(df) for df in read_tables(spark, source, *RAW_TABLES)]
    return publish_outputs(
        output, "source_profile", _union_with_table_name(RAW_TABLES, profiles)
    )


def clean_policyholders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate policyholders, then impute numeric columns with the mean and string columns with the mode."""
    result = _clean_source(spark, source, "policyholders")
    return publish_outputs(
        output, "clean_policyholders", result.rows, policyholders_audit=result.audit
    )


def clean_medical_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate medical records, then impute missing values with the column mean."""
    result = _clean_source(spark, source, "medical_records")
    return publish_outputs(
        output, "clean_medical_records", result.rows, medical_records_audit=result.audit
    )


def cleaning_audit(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report each column's fill value and its row and missing counts before and after cleaning, for both sources."""
    names = ("policyholders", "medical_records")
    results = run_concurrently(
        spark, [partial(_clean_source, spark, source, name) for name in names]
    )
    return publish_outputs(
        output,
        "cleaning_audit",
        _union_with_table_name(names, [result.audit() for result in results]),
    )


def duplicate_policyholders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List the policyholder rows dropped by deduplication, each with the row number of the retained record."""
    return publish_outputs(
        output,
        "dropped_policyholders",
        find_dropped_duplicates(read_table(spark, source, "policyholders"), ROW_NO),
    )


def clean_and_validate_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean both CSV datasets across their files, check that the workbooks are readable, and summarise each dataset."""
    manifest = load_manifest(spark, source)
    deliveries = read_deliveries(manifest, [POLICYHOLDERS, MEDICAL])

    def validate_workbooks() -> DataFrame:
        return checkpoint(
            decode_shapes(
                filter_by_datasets(manifest, PLANS.name, HANDBOOK), as_csv=False
            )
        )

    cleaning_actions = [
        partial(clean_table, delivery.records(), RECORD_KEY) for delivery in deliveries
    ]
    holders_result, medical_result, workbook_blocks = run_concurrently(
        spark, [*cleaning_actions, validate_workbooks]
    )
    blocks = (
        deliveries[0]
        .blocks.unionByName(deliveries[1].blocks)
        .unionByName(workbook_blocks, allowMissingColumns=True)
    )
    report_rejected(rejected_files(blocks), output, "rejected_files")
    is_ok = F.col("status") == OK
    files_by_dataset = blocks.filter(F.col("block_no") == 0).groupBy("dataset")
    counts_df = files_by_dataset.agg(
        F.count_if(is_ok), F.count_if(~is_ok), F.sum(F.array_size("sheets"))
    )
    counts_by_dataset = {dataset: counts for dataset, *counts in counts_df.collect()}

    results = {POLICYHOLDERS.name: holders_result, MEDICAL.name: medical_result}
    summary_rows = []
    for dataset in (*results, PLANS.name, HANDBOOK):
        n_read, n_rejected, n_sheets = counts_by_dataset.get(dataset, (0, 0, 0))
        if result := results.get(dataset):
            summary_rows.append(
                (
                    dataset,
                    n_read,
                    n_rejected,
                    result.rows_before,
                    result.rows_after,
                    result.cells_filled,
                    None,
                )
            )
        else:
            summary_rows.append(
                (dataset, n_read, n_rejected, None, None, None, n_sheets or 0)
            )
    return publish_outputs(
        output,
        "delivery_summary",
        create_local_df(spark, summary_rows, DELIVERY_SUMMARY_SCHEMA),
        clean_delivered_policyholders=lambda: holders_result.rows,
        clean_delivered_medical=lambda: medical_result.rows,
        delivery_audit=lambda: _union_with_table_name(
            list(results), [result.audit() for result in results.values()]
        ),
    )


def clean_any_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate each CSV file independently, regardless of schema, then impute its missing values."""
    tables = SchemalessTables.of_csv_files(load_combined_manifest(spark, source))
    report_rejected(tables.rejected(), output, "rejected_csv_files")
    result = tables.cleaned()
    return publish_outputs(
        output, "clean_csv_cells", result.cells, csv_cleaning_audit=lambda: result.audit
    )


def numeric_column_vote(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Infer which string columns of the plan quotes are numeric from the fraction of rows that parse as numbers."""
    plans_df = read_table(spark, source, "plan_quotes")
    return publish_outputs(
        output,
        "numeric_vote",
        profile_numeric_parsing(plans_df),
        typed_plan_quotes=lambda: cast_numeric_like_columns(plans_df),
    )


def typed_plan_quotes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cast the plan quote columns that are inferred to be numeric, and leave the others as strings.

    The published ``typed_plan_quotes`` table uses the inferred types. The returned DataFrame has a ``_number`` and a
    ``_text`` column for each string column, one of them entirely null, so that its schema does not depend on the data.
    """
    plans_df = read_table(spark, source, "plan_quotes")
    typed_df = cast_numeric_like_columns(plans_df)
    value_columns = []
    for name in text_columns(plans_df):
        number_col, text_col = (
            (F.lit(None), F.col(name))
            if name in text_columns(typed_df)
            else (F.col(name), F.lit(None))
        )
        value_columns += [
            number_col.cast("double").alias(f"{name}_number"),
            text_col.cast("string").alias(f"{name}_text"),
        ]
    return publish_outputs(
        output,
        "plan_quote_values",
        typed_df.select(ROW_NO, *value_columns),
        typed_plan_quotes=lambda: typed_df,
    )


def parse_plan_quotes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the manually entered plan quote values into numbers and flags."""
    return publish_outputs(
        output,
        "parsed_plan_quotes",
        parse_plans(read_table(spark, source, "plan_quotes"), [ROW_NO]),
    )


def approx_fill_medians(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the median imputation value of each numeric policyholder and medical column using quantile sketches."""
    names = ("policyholders", "medical_records")
    tables = read_tables(spark, source, *names)
    median_actions = [
        partial(approx_medians, df, numeric_columns(df, [ROW_NO])) for df in tables
    ]
    return publish_outputs(
        output,
        "median_estimates",
        _union_with_table_name(names, run_concurrently(spark, median_actions)),
    )


def approx_category_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the cardinality of each string column to identify those suitable for encoding."""
    names = ("policyholders", "plan_quotes", "insurance_claims")
    distinct_counts = [
        approx_distinct_string_counts(df) for df in read_tables(spark, source, *names)
    ]
    return publish_outputs(
        output, "category_estimates", _union_with_table_name(names, distinct_counts)
    )


def approx_claim_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Summarise the latest claim amounts by claim type: count, mean, standard deviation and approximate p90."""
    claim_versions_df = read_table(spark, source, "insurance_claims")
    latest_claims_df = get_latest_claims(
        claim_versions_df.select("claim_id", "updated_at", "claim_type", "claim_amount")
    )
    with_amount_df = latest_claims_df.filter(F.col("claim_amount").isNotNull())
    summary_df = with_amount_df.groupBy(
        normalize_category("claim_type").alias("claim_type")
    ).agg(
        F.count("*").alias("n_claims"),
        F.avg("claim_amount").alias("amount_mean"),
        F.stddev_pop("claim_amount").alias("amount_std"),
        approx_quantile("claim_amount", 0.9).alias("p90_estimate"),
    )
    return publish_outputs(output, "claim_summary", summary_df)


def _clean_source(spark: SparkSession, source: str, name: str) -> CleaningResult:
    return clean_table(read_table(spark, source, name), [ROW_NO])


def _union_with_table_name(
    names: Sequence[str], reports: Sequence[DataFrame]
) -> DataFrame:
    tagged_reports = (
        report.select(F.lit(name).alias("table_name"), "*")
        for name, report in zip(names, reports)
    )
    return reduce(DataFrame.unionByName, tagged_reports)
