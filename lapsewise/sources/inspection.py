"""File-level reports: an inventory of source files and validation of training extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.numbers import to_number
from lapsewise.functions.text import strict_name
from lapsewise.operators.guards import RISK_SIGNALS, TARGET_NAMES, exceeds_int_range
from lapsewise.runtime import array_literal
from lapsewise.sources.blocks import OK
from lapsewise.sources.csv_files import field_value
from lapsewise.sources.decoding import decode_shapes
from lapsewise.sources.register import FILE_COLUMNS, is_csv

MAX_SHEETS_LISTED = 5


def dataset_inventory(manifest: DataFrame) -> DataFrame:
    """Return one row per file with its status, plus its shape and header (CSV) or sheet and row counts (workbook)."""
    sheet_row_counts = F.slice(F.col("sheets.n_rows"), 1, MAX_SHEETS_LISTED).cast(
        "array<string>"
    )
    return decode_shapes(manifest, as_csv=is_csv()).select(
        *FILE_COLUMNS,
        F.when(is_csv(), "csv").otherwise("workbook").alias("file_format"),
        "status",
        "n_rows",
        F.array_size("header").alias("n_columns"),
        F.array_join("header", "|").alias("column_names"),
        F.array_size("sheets").alias("n_sheets"),
        F.array_join(sheet_row_counts, "|").alias("first_sheet_rows"),
    )


def validate_training_files(blocks: DataFrame) -> DataFrame:
    """Apply the checks in ``operators.guards`` to each decoded training extract, using that file's own header.

    Instead of raising, return counts for each readable file and the first ``verdict`` that applies. Any numeric
    target is accepted; ``huge_targets`` counts those that would overflow an integer column.
    """
    names = F.col("names")
    target = F.coalesce(
        *(F.when(F.array_contains(names, name), name) for name in TARGET_NAMES)
    )
    leaked_features = F.array_sort(
        F.array_intersect(names, array_literal(RISK_SIGNALS, "string"))
    )
    annotated_blocks = (
        blocks.filter(F.col("status") == OK)
        .withColumn("names", F.transform("header", strict_name))
        .select(
            "file_id",
            "rows",
            target.alias("target_column"),
            (F.array_position(names, target) - 1).cast("int").alias("target_place"),
            (F.size(names) - target.isNotNull().cast("int")).alias("n_features"),
            F.array_join(leaked_features, ",").alias("leaked"),
        )
    )

    target_value = field_value(F.get("fields", F.col("target_place")))
    n_non_null = F.array_size(F.array_compact(F.transform("fields", field_value)))
    counts_by_file = (
        annotated_blocks.withColumn("fields", F.explode_outer("rows"))
        .groupBy("file_id", "target_column", "n_features", "leaked")
        .agg(
            F.count("fields").alias("n_rows"),
            F.coalesce(F.sum(n_non_null), F.lit(0)).alias("n_values"),
            F.count(target_value).alias("n_targets"),
            F.count(to_number(target_value)).alias("n_numeric_targets"),
            F.count_if(exceeds_int_range(to_number(target_value))).alias(
                "huge_targets"
            ),
        )
    )

    has_target = F.col("target_column").isNotNull()
    n_rows = F.col("n_rows")
    n_targets = F.col("n_targets")
    n_non_numeric_targets = n_targets - F.col("n_numeric_targets")
    n_missing_feature_values = n_rows * F.col("n_features") - (
        F.col("n_values") - n_targets
    )
    validation_status = (
        F.when(~has_target, "no_target")
        .when(F.col("leaked") != "", "leakage")
        .when(n_non_numeric_targets > 0, "bad_target")
        .when((n_targets < n_rows) | (n_missing_feature_values > 0), "incomplete")
        .otherwise("ok")
    )
    return counts_by_file.select(
        "file_id",
        "n_rows",
        "target_column",
        "n_features",
        "leaked",
        F.when(has_target, n_non_numeric_targets).alias("bad_targets"),
        F.when(has_target, n_rows - n_targets).alias("missing_targets"),
        n_missing_feature_values.alias("missing_features"),
        validation_status.alias("verdict"),
        "huge_targets",
    )
