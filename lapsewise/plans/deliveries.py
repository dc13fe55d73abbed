"""Ingestion jobs for delivered CSV files and workbooks. ``source`` is anything that ``load_manifest`` accepts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise import filesystem
from lapsewise.operators.profiling import attach_summary, numeric_summary
from lapsewise.runtime import checkpoint, create_local_df
from lapsewise.sources import datasets
from lapsewise.sources.blocks import NO_SHEETS, NO_SHEETS_REASON
from lapsewise.sources.csv_files import describe_columns, describe_headers, read_csv
from lapsewise.sources.datasets import DatasetSpec, filter_by_datasets, read_deliveries
from lapsewise.sources.decoding import decode_shapes, rejected_files, report_rejected
from lapsewise.sources.extracts import decode_extracts
from lapsewise.sources.inspection import dataset_inventory, validate_training_files
from lapsewise.sources.loose_tables import CELL_KEY, SchemalessTables
from lapsewise.sources.register import (
    REGISTER_TABLE,
    is_csv,
    load_manifest,
    load_combined_manifest,
)
from lapsewise.sources.tables import ROW_NO, read_table
from lapsewise.sources.versions import publish_outputs
from lapsewise.sources.workbooks import Workbooks, read_workbooks, count_sheet_rows


def source_inventory(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Report whether each file in the manifest exists and is readable, along with its shape."""
    return publish_outputs(
        output, "inventory", dataset_inventory(load_manifest(spark, source))
    )


def rejected_deliveries(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """List every file rejected by its dataset's reader, with the reason, so that it can be requested again."""
    shapes_df = decode_shapes(
        load_manifest(spark, source),
        as_csv=F.coalesce(datasets.expects_csv(), is_csv()),
    )
    # A handbook with no sheets just yields no values, but a plan workbook requires a first sheet.
    is_missing_sheet = (F.col("dataset") == datasets.PLANS.name) & (
        F.array_size("sheets") == 0
    )
    error_values = {"status": NO_SHEETS, "reason": NO_SHEETS_REASON}
    overrides = {
        name: F.when(is_missing_sheet, text).otherwise(F.col(name))
        for name, text in error_values.items()
    }
    return publish_outputs(
        output, "rejected_deliveries", rejected_files(shapes_df.withColumns(overrides))
    )


def read_policyholder_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read all policyholder CSV files into one typed table, regardless of header spelling and column order."""
    return _read_records(spark, source, output, datasets.POLICYHOLDERS)


def read_medical_csv(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read all medical CSV files into one numeric table, regardless of header spelling and column order."""
    return _read_records(spark, source, output, datasets.MEDICAL)


def read_plan_workbooks(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Read the first sheet of every plan workbook, nulling non-numeric text in that workbook's numeric columns."""
    return _read_records(spark, source, output, datasets.PLANS)


def read_any_csv(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    file_id: int | None = None,
    table_name: str = REGISTER_TABLE,
) -> DataFrame:
    """Read all internal and partner CSV files, regardless of schema, into one row per typed cell.

    If ``file_id`` is given, return only that file from ``table_name``, as a table with its own schema. A ``source``
    that points directly to a CSV file is also returned as such a table.
    """
    if filesystem.is_file(spark, source):
        return publish_outputs(output, "csv_table", read_csv(spark, source))
    tables = SchemalessTables.of_csv_files(
        _select_files(spark, source, file_id, table_name)
    )
    report_rejected(tables.rejected(), output, "rejected_csv_files")
    if file_id is not None:
        return publish_outputs(
            output, f"{table_name}_{file_id}", tables.table(file_id, table_name)
        )
    return publish_outputs(output, "csv_cells", tables.cells())


def read_any_workbook(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    file_id: int | None = None,
    table_name: str = REGISTER_TABLE,
) -> DataFrame:
    """Read the first sheet of all internal and partner workbooks, inferring column types per workbook.

    If ``file_id`` is given, return only that workbook from ``table_name``, as a table with its own schema.
    """
    tables = SchemalessTables.of_workbooks(
        _select_files(spark, source, file_id, table_name)
    )
    report_rejected(tables.rejected(), output, "rejected_first_sheets")
    if file_id is not None:
        return publish_outputs(
            output, f"{table_name}_{file_id}", tables.table(file_id, table_name)
        )
    is_numeric = (F.col("column_type") == "double").alias("is_numeric")
    cells_df = tables.cells().select(
        *CELL_KEY, "column_name", is_numeric, "number_value", "text_value"
    )
    return publish_outputs(output, "first_sheet_cells", cells_df)


def infer_csv_schemas(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Infer each CSV file's column types and count its missing values, to expose schema drift between files."""
    return publish_outputs(
        output, "csv_schemas", describe_columns(load_manifest(spark, source))
    )


def normalize_headers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the lightly and strictly normalised name of every CSV header field, and flag name collisions."""
    return publish_outputs(
        output, "csv_headers", describe_headers(load_manifest(spark, source))
    )


def workbook_cells(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Decode every sheet of every workbook into one long-format table of cells."""
    workbooks = read_workbooks(load_manifest(spark, source).filter(~is_csv()))
    report_rejected(workbooks.rejected(), output, "rejected_workbooks")
    return publish_outputs(output, "workbook_cells", workbooks.cells())


def workbook_sheet_rows(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the rows of every sheet of every workbook."""
    return publish_outputs(
        output, "sheet_rows", count_sheet_rows(load_manifest(spark, source))
    )


def handbook_numbers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Extract every numeric-looking cell from the market handbooks, which have no fixed layout."""
    return publish_outputs(
        output, "handbook_numbers", _read_handbook(spark, source, output).numbers()
    )


def handbook_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute summary statistics for all numeric handbook values, and separately for cells typed as numbers."""
    numbers_df = checkpoint(
        _read_handbook(spark, source, output).numbers().select("figure", "typed_number")
    )
    scopes = {
        "all": F.col("figure"),
        "typed": F.when(F.col("typed_number"), F.col("figure")),
    }
    summary_df = create_local_df(
        spark,
        (
            (scope, *statistics)
            for scope, statistics in numeric_summary(numbers_df, scopes).items()
        ),
        "cell_scope string, n_values bigint, figure_mean double, figure_std double, figure_p90 double",
    )
    return publish_outputs(output, "handbook_summary", summary_df)


def attach_handbook_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Add the handbooks' market-wide mean, standard deviation and 90th percentile to every policyholder."""
    holders_df = read_table(spark, source, "policyholders").select(
        ROW_NO, "age", "city"
    )
    numbers_df = checkpoint(
        _read_handbook(spark, source, output).numbers().select("figure")
    )
    return publish_outputs(
        output,
        "holders_with_market",
        attach_summary(holders_df, numbers_df, "figure", "handbook_numeric_"),
    )


def training_file_gate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Check each branch's training extract for a target column, risk signal leakage, non-numeric targets and nulls."""
    blocks_df = decode_extracts(load_manifest(spark, source))
    report_rejected(rejected_files(blocks_df), output, "rejected_labelled")
    return publish_outputs(
        output,
        "extract_verdicts",
        validate_training_files(blocks_df).drop("huge_targets"),
    )


def _read_records(
    spark: SparkSession, source: str, output: str | None, dataset: DatasetSpec
) -> DataFrame:
    (delivery,) = read_deliveries(load_manifest(spark, source), [dataset])
    report_rejected(delivery.rejected(), output, f"rejected_{dataset.name}")
    return publish_outputs(output, dataset.name, delivery.records())


def _read_handbook(spark: SparkSession, source: str, output: str | None) -> Workbooks:
    handbook = read_workbooks(
        filter_by_datasets(load_manifest(spark, source), datasets.HANDBOOK)
    )
    report_rejected(handbook.rejected(), output, "rejected_handbook")
    return handbook


def _select_files(
    spark: SparkSession, source: str, file_id: int | None, table_name: str
) -> DataFrame:
    files_df = load_combined_manifest(spark, source)
    return (
        files_df
        if file_id is None
        else files_df.filter(
            (files_df.table_name == table_name) & (files_df.file_id == file_id)
        )
    )
