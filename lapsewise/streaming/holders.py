"""Incrementally update policyholder tables. Spark manages each aggregation's state and emits the updated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lapsewise.features.holders import normalize_city_name
from lapsewise.functions.insurance import city_tier
from lapsewise.operators.columns import numeric_columns, columns_except
from lapsewise.operators.duplicates import deduplicate_with_counts
from lapsewise.operators.encoding import value_frequencies
from lapsewise.operators.scaling import column_statistics
from lapsewise.runtime import resolve_work_dir
from lapsewise.sources.tables import ROW_NO
from lapsewise.streaming.runner import run_available_now, read_table_stream
from lapsewise.streaming.sinks import KeyedTable


def stream_distinct_policyholders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate policyholders, keeping the first row in source order even if it arrives last."""
    policyholders = read_table_stream(spark, source, "policyholders")
    dedup_key = columns_except(policyholders, [ROW_NO])
    return _upsert_aggregates(
        deduplicate_with_counts(policyholders, [ROW_NO]),
        dedup_key,
        output,
        "distinct_policyholders",
    )


def stream_city_tiers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each city's policyholder count and tier."""
    policyholders = read_table_stream(spark, source, "policyholders")
    counts = value_frequencies(
        policyholders.select(normalize_city_name(policyholders)),
        "city_name",
        "city_rows",
    )
    return _upsert_aggregates(
        counts.withColumn("city_tier", city_tier("city_rows")),
        ["city_name"],
        output,
        "current_tiers",
    )


def stream_scaler_statistics(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the statistics for mean imputation, min-max scaling and standard scaling."""
    policyholders = read_table_stream(spark, source, "policyholders")
    statistics = column_statistics(
        policyholders, numeric_columns(policyholders, [ROW_NO])
    )
    return _upsert_aggregates(statistics, ["column_name"], output, "scaler_statistics")


def _upsert_aggregates(
    aggregated: DataFrame, key: Sequence[str], output: str | None, name: str
) -> DataFrame:
    spark = aggregated.sparkSession
    job_dir = f"{resolve_work_dir(spark, output)}/{name}"
    table = KeyedTable(spark, job_dir, key)
    run_available_now(aggregated, job_dir, table.upsert)
    return table.read()
