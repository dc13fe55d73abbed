"""Parse, type and clean files whose schema is not known in advance, each file independently.

Thousands of files with different schemas only fit in one DataFrame in long format, with one row per cell.
Column statistics are aggregated first and then joined back, so a single large file cannot overload a task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.numbers import to_number
from lapsewise.functions.text import normalize_header, strict_name
from lapsewise.operators.columns import meets_numeric_threshold
from lapsewise.operators.imputation import most_frequent
from lapsewise.operators.joins import lookup_join
from lapsewise.runtime import checkpoint
from lapsewise.sources.csv_files import (
    cast_to_inferred_type,
    deduplicate_column_names,
    field_value,
    inferred_type,
)
from lapsewise.sources.decoding import decode_tables, rejected_files, explode_records
from lapsewise.sources.register import REGISTER_TABLE, is_csv

FILE_KEY = ("table_name", "file_id")
COLUMN_KEY = (*FILE_KEY, "column_position")
CELL_KEY = (*FILE_KEY, "record_no", "column_position")


@dataclass(frozen=True)
class CleanedTables:
    """Cleaned cells, plus an audit of the changes made to each column of each file."""

    cells: DataFrame
    audit: DataFrame


@dataclass(frozen=True)
class SchemalessTables:
    """Decoded files, plus one metadata row per file and column with its header, inferred type and counts."""

    blocks: DataFrame
    columns: DataFrame

    @classmethod
    def of_csv_files(cls, manifest: DataFrame) -> SchemalessTables:
        """Load all CSV files, inferring for each column the narrowest type that fits all its values in that file."""
        blocks = decode_tables(manifest.filter(is_csv()), as_csv=True)
        rows_with_nulls = F.transform(
            "rows", lambda fields: F.transform(fields, lambda field: field_value(field))
        )
        return cls._typed(blocks.withColumn("rows", rows_with_nulls), inferred_type)

    @classmethod
    def of_workbooks(cls, manifest: DataFrame) -> SchemalessTables:
        """Load the first sheet of each workbook. A column is ``double`` if it meets the numeric threshold there."""

        def infer_type(value: Column, n_records: Column) -> Column:
            return F.when(
                meets_numeric_threshold(F.count(to_number(value)), n_records), "double"
            ).otherwise("text")

        blocks = decode_tables(
            manifest.filter(~is_csv()), as_csv=False, unnamed_columns=True
        )
        return cls._typed(blocks, infer_type)

    @classmethod
    def _typed(
        cls, blocks: DataFrame, infer_type: Callable[[Column, Column], Column]
    ) -> SchemalessTables:
        records = blocks.select(
            *FILE_KEY, "header", F.explode_outer("rows").alias("fields")
        )
        cells = records.select(
            "*", F.posexplode("header").alias("place", "title")
        ).select(
            *FILE_KEY,
            (F.col("place") + 1).alias("column_position"),
            "title",
            F.col("fields").isNotNull().alias("is_record"),
            F.get("fields", F.col("place")).alias("value"),
        )
        n_records = F.count_if("is_record")
        columns = cells.groupBy(*COLUMN_KEY, "title").agg(
            infer_type(F.col("value"), n_records).alias("column_type"),
            n_records.alias("n_records"),
            F.count("value").alias("n_values"),
            F.max(F.length("value")).alias("longest"),
        )
        return cls(blocks, checkpoint(columns))

    def cells(self) -> DataFrame:
        """Return one row per record and column, with the column's ``strict_name``, type and numeric or text value."""
        cell = F.posexplode(F.arrays_zip("layout", "values")).alias("place", "cell")
        return (
            self._records()
            .select(*FILE_KEY, "record_no", cell)
            .select(*FILE_KEY, "record_no", "cell.layout.*", "cell.values.*")
        )

    def table(self, file_id: int, table_name: str = REGISTER_TABLE) -> DataFrame:
        """Return one file as ``record_no`` followed by its typed columns, with column names deduplicated.

        Raises KeyError if the file produced no columns.
        """
        file_filter = (F.col("table_name") == table_name) & (
            F.col("file_id") == file_id
        )
        columns = sorted(
            self.columns.filter(file_filter)
            .withColumn("name", strict_name("title"))
            .collect()
        )
        if not columns:
            raise KeyError(
                f"There is no readable file {file_id} with a header in {table_name}."
            )
        exprs = {"record_no": F.col("record_no")}
        for name, column in zip(
            deduplicate_column_names((column.name for column in columns), list(exprs)),
            columns,
        ):
            exprs[name] = cast_to_inferred_type(
                F.get("fields", column.column_position - 1),
                column.column_type,
                column.longest,
            )
        return explode_records(self.blocks.filter(file_filter)).select(
            *(expr.alias(name) for name, expr in exprs.items())
        )

    def cleaned(self) -> CleanedTables:
        """Deduplicate each file, keeping the first record, then impute numbers with the mean and text with the mode."""
        deduplicated = (
            self._records()
            .groupBy(*FILE_KEY, "values")
            .agg(F.min("record_no").alias("record_no"))
        )
        cells = checkpoint(deduplicated).select(
            "*", F.posexplode("values").alias("place", "cell")
        )
        cells = cells.select(
            *FILE_KEY,
            "record_no",
            (F.col("place") + 1).alias("column_position"),
            "cell.*",
        )
        audit = checkpoint(self._audit(cells))

        fill_values = audit.select(
            *COLUMN_KEY, "column_name", "fill_number", "fill_text"
        )
        imputed = lookup_join(
            cells, fill_values, COLUMN_KEY, spread_by=["record_no"]
        ).select(
            *CELL_KEY,
            "column_name",
            F.coalesce("number_value", "fill_number").alias("number_value"),
            F.coalesce("text_value", "fill_text").alias("text_value"),
            (
                ~_either_not_null("number_value", "text_value")
                & _either_not_null("fill_number", "fill_text")
            ).alias("was_filled"),
        )
        return CleanedTables(imputed, audit)

    def rejected(self) -> DataFrame:
        """Return the files that are missing, unreadable or have no sheets."""
        return rejected_files(self.blocks)

    def _records(self) -> DataFrame:
        """Return each record with its file's schema (``layout``) and its typed ``values``, both in column order."""
        column = F.struct(
            "column_position", strict_name("title").alias("column_name"), "column_type"
        )
        schemas = self.columns.groupBy(*FILE_KEY).agg(
            F.sort_array(F.collect_list(column)).alias("layout")
        )

        def cast_field(column: Column, field: Column) -> Column:
            dtype = column.column_type
            number = F.when(dtype.isin("integer", "double"), to_number(field))
            text = F.when(dtype == "text", field).when(
                dtype == "boolean", field.cast("boolean").cast("string")
            )
            return F.struct(number.alias("number_value"), text.alias("text_value"))

        blocks = lookup_join(self.blocks, schemas, FILE_KEY, spread_by=["block_no"])
        return explode_records(blocks).withColumn(
            "values", F.zip_with("layout", "fields", cast_field)
        )

    def _audit(self, cells: DataFrame) -> DataFrame:
        stats = cells.groupBy(*COLUMN_KEY).agg(
            F.count("*").alias("rows_after"),
            F.count_if(~_either_not_null("number_value", "text_value")).alias("n_gaps"),
            F.avg("number_value").alias("fill_number"),
        )
        by_value = cells.filter(F.col("text_value").isNotNull()).groupBy(
            *COLUMN_KEY, F.col("text_value").alias("value")
        )
        modes = (
            by_value.agg(F.count("*").alias("n_rows"))
            .groupBy(*COLUMN_KEY)
            .agg(most_frequent().alias("fill_text"))
        )
        columns = self.columns.join(stats, list(COLUMN_KEY), "left").join(
            modes, list(COLUMN_KEY), "left"
        )
        return columns.fillna(0, ["rows_after", "n_gaps"]).select(
            *COLUMN_KEY,
            normalize_header("title").alias("column_name"),
            F.col("n_records").alias("rows_before"),
            "rows_after",
            (F.col("n_records") - F.col("rows_after")).alias("duplicates_removed"),
            (F.col("n_records") - F.col("n_values")).alias("missing_before"),
            F.when(_either_not_null("fill_number", "fill_text"), 0)
            .otherwise(F.col("n_gaps"))
            .alias("missing_after"),
            "fill_number",
            "fill_text",
        )


def _either_not_null(number_col: str, text_col: str) -> Column:
    return F.col(number_col).isNotNull() | F.col(text_col).isNotNull()
