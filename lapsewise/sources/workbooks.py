"""Read workbooks as DataFrames of sheets, cells and numeric values."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.numbers import matches_stripped
from lapsewise.functions.text import strip
from lapsewise.sources.decoding import decode_shapes, rejected_files
from lapsewise.sources.register import is_csv
from lapsewise.sources.workbook_parts import decode_workbooks, raw_cells_view

CELL_KEY = ("file_id", "sheet", "row_index", "cell_index")

# Only plain decimals count as numeric: no plus sign, no exponent, and digits on both sides of any decimal point.
PLAIN_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"


@dataclass(frozen=True)
class Workbooks:
    """The decoded sheets of a set of workbooks."""

    blocks: DataFrame

    def cells(self) -> DataFrame:
        """Return one row per cell. ``row_index`` and ``cell_index`` are 1-based and count only stored rows and cells."""
        rows = self.blocks.select(
            "file_id",
            "sheet",
            "rows_before",
            F.posexplode("rows").alias("row_place", "cells"),
        )
        cells = rows.select("*", F.posexplode("cells").alias("cell_place", "cell"))
        return cells.select(
            "file_id",
            "sheet",
            (F.col("rows_before") + F.col("row_place") + 1)
            .cast("int")
            .alias("row_index"),
            (F.col("cell_place") + 1).alias("cell_index"),
            "cell.*",
        )

    def numbers(self) -> DataFrame:
        """Return the numeric value (``figure``) of every cell whose raw value is a plain decimal.

        Booleans and shared string indexes are also stored as plain decimals; ``typed_number`` is true
        only for actual numeric cells.
        """
        is_numeric_cell = F.coalesce(F.col("cell_type") == "n", F.lit(True))
        return (
            self.cells()
            .filter(matches_stripped("raw_value", PLAIN_DECIMAL))
            .select(
                *CELL_KEY,
                strip("raw_value").try_cast("double").alias("figure"),
                is_numeric_cell.alias("typed_number"),
            )
        )

    def rejected(self) -> DataFrame:
        """Return the files that are missing, unreadable or not workbooks."""
        return rejected_files(self.blocks)


def read_workbooks(files: DataFrame) -> Workbooks:
    """Decode the workbooks in a manifest once, so that later reads reuse the result."""
    return Workbooks(decode_workbooks(files, raw_cells_view()))


def count_sheet_rows(manifest: DataFrame) -> DataFrame:
    """Count the stored rows per sheet of each readable workbook. Sheets are ranked from 1 in lexicographic name order."""
    shapes = decode_shapes(manifest.filter(~is_csv()), as_csv=False)
    sheets = shapes.select("file_id", F.posexplode("sheets").alias("place", "found"))
    return sheets.select(
        "file_id",
        "found.sheet",
        (F.col("place") + 1).alias("sheet_rank"),
        "found.n_rows",
    )
