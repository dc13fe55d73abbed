"""Combine the branches' training extracts, which have differing schemas, into one table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.numbers import to_number
from lapsewise.functions.text import strict_name
from lapsewise.operators.guards import TARGET, TARGET_NAMES
from lapsewise.operators.joins import lookup_join
from lapsewise.operators.long_preparation import CELLS
from lapsewise.runtime import checkpoint
from lapsewise.sources.csv_files import field_value
from lapsewise.sources.datasets import LABELLED, RECORD_KEY, filter_by_datasets
from lapsewise.sources.decoding import decode_tables, rejected_files, explode_records
from lapsewise.sources.inspection import validate_training_files
from lapsewise.sources.register import FILE_COLUMNS

REJECTION_REASONS = {
    "no_target": "it has no target column",
    "leakage": "risk signals are among its features",
    "bad_target": "some of its targets are no numbers",
    "huge_target": "some of its targets do not fit into 32 bits",
}


@dataclass(frozen=True)
class CombinedExtracts:
    """The records and feature names of all valid training extracts, and the rejected files.

    Each record has its key, its ``cells`` (feature name and string value pairs) and ``churn``. Nulls are not yet
    imputed, and a record has no cells for features that are absent from its file.
    """

    rows: DataFrame
    features: list[str]
    left_out: DataFrame


def decode_extracts(manifest: DataFrame) -> DataFrame:
    """Decode all labelled files into blocks."""
    return decode_tables(filter_by_datasets(manifest, LABELLED), as_csv=True)


def combine_extracts(manifest: DataFrame) -> CombinedExtracts:
    """Combine the extracts with a numeric target and no leakage, keeping the first of a file's duplicate columns."""
    blocks = decode_extracts(manifest)
    is_invalid = F.col("verdict").isin(*REJECTION_REASONS)
    validation_status = F.when(
        ~is_invalid & (F.col("huge_targets") > 0), "huge_target"
    ).otherwise(F.col("verdict"))
    validation_results = checkpoint(
        validate_training_files(blocks).select(
            "file_id", "target_column", validation_status.alias("verdict")
        )
    )
    validated_blocks = lookup_join(
        blocks, validation_results, ["file_id"], spread_by=["block_no"]
    )
    reason = F.coalesce(
        *(
            F.when(F.col("verdict") == status, message)
            for status, message in REJECTION_REASONS.items()
        )
    )
    invalid_files = validated_blocks.filter(is_invalid & (F.col("block_no") == 0))
    invalid_files = invalid_files.select(
        *FILE_COLUMNS, F.col("verdict").alias("status"), reason.alias("reason")
    )

    def build_cell(column: Column) -> Column:
        return F.struct(
            column.feature.alias("feature"),
            field_value(F.get("fields", column.place)).alias("value"),
        )

    valid_blocks = _with_layout(validated_blocks.filter(~is_invalid))
    target = to_number(F.get("fields", F.col("target_place"))).alias(TARGET)
    rows = checkpoint(
        explode_records(valid_blocks).select(
            *RECORD_KEY, F.transform("layout", build_cell).alias(CELLS), target
        )
    )
    headers = valid_blocks.filter(F.col("block_no") == 0).select(F.inline("layout"))
    min_feature_indices = (
        headers.groupBy("feature")
        .agg(F.min("place").alias("place"))
        .select("place", "feature")
    )
    return CombinedExtracts(
        rows,
        [feature for _, feature in sorted(min_feature_indices.collect())],
        rejected_files(blocks).unionByName(invalid_files),
    )


def _with_layout(blocks: DataFrame) -> DataFrame:
    """Add ``target_place`` (the target's column index) and ``layout`` (each feature with its first column index)."""

    def is_first_feature_occurrence(column: Column, i: Column) -> Column:
        return ~column.feature.eqNullSafe(
            F.get("by_name", i - 1).feature
        ) & ~column.feature.isin(*TARGET_NAMES)

    indexed_columns = F.transform(
        "names",
        lambda name, index: F.struct(name.alias("feature"), index.alias("place")),
    )
    normalized_blocks = blocks.withColumn(
        "names", F.transform("header", strict_name)
    ).withColumn("by_name", F.sort_array(indexed_columns))
    target_index = (F.array_position("names", F.col("target_column")) - 1).cast("int")
    return normalized_blocks.withColumns(
        {
            "layout": F.filter("by_name", is_first_feature_occurrence),
            "target_place": target_index,
        }
    )
