"""Decode workbooks into blocks of sparse rows, splitting large workbooks across tasks.

A workbook with little XML is decoded by a single task. A larger one is split into its parts. Each sheet is streamed
by its own task, and a block only lists the indexes of the shared strings it references. The shared strings are
streamed into a DataFrame and resolved with a join, so no task has to hold them all in memory.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsewise.operators.joins import broadcast_if_small, salted_lookup_join
from lapsewise.runtime import (
    checkpoint,
    ensure_min_parallelism,
    materialize_with_metrics,
)
from lapsewise.sources.blocks import (
    BLOCKS_PER_PART,
    LARGE,
    MISSING,
    MISSING_REASON,
    NO_SHEETS,
    NO_SHEETS_REASON,
    OK,
    ROWS_PER_BLOCK,
    UNREADABLE,
    WRONG_FORMAT,
    rebalance_blocks,
)
from lapsewise.sources.folders import Folder
from lapsewise.sources.formats import (
    SHARED_STRINGS,
    WorkbookArchive,
    Content,
    UnreadableFileError,
    Workbook,
)
from lapsewise.sources.register import file_columns, file_key, is_csv

MAX_XML_BYTES_PER_TASK = 4 << 20
CELLS_PER_TABLE_BLOCK = 100_000
ROWS_PER_BATCH = 10_000

Block = dict[str, Any]


@dataclass(frozen=True)
class WorkbookView:
    """Defines how a sheet is converted to blocks, and the schema of their cells. The value must be the last field."""

    sheet_blocks: Callable[[WorkbookArchive, str], Iterator[Block]]
    cell_fields: str = "place int, value string"
    first_sheet_only: bool = False
    counting: bool = False


def raw_cells_view() -> WorkbookView:
    """Return a view of all rows and cells of all sheets, as stored."""
    fields = "column_index int, cell_type string, raw_value string, cell_value string"
    return WorkbookView(
        lambda archive, sheet: _chunk_rows(archive.rows(sheet), ROWS_PER_BLOCK), fields
    )


def row_counts_view() -> WorkbookView:
    """Return a view with one empty block per sheet, whose ``rows_before`` is the sheet's row count."""
    return WorkbookView(
        lambda archive, sheet: iter(
            [{"rows_before": archive.count_rows(sheet), "rows": []}]
        ),
        counting=True,
    )


def first_table_view(unnamed_columns: bool) -> WorkbookView:
    """Return a view of the first sheet's non-empty rows. The first row is the header and is prepended to every block.

    Cells are aligned to header positions, keeping the last cell if a row repeats a column. With
    ``unnamed_columns``, gaps in the header also count as columns.
    """

    def sheet_blocks(archive: WorkbookArchive, sheet: str) -> Iterator[Block]:
        rows = (
            sorted({cell[0]: cell.cell_value for cell in row}.items())
            for row in archive.rows(sheet)
            if row
        )
        header = next(rows, [])
        if unnamed_columns and header:
            positions = range(header[-1][0] + 1)
        else:
            positions = {
                column: position for position, (column, _) in enumerate(header)
            }

        def align_row(row: list[tuple]) -> list[tuple]:
            return [
                (positions[column], value)
                for column, value in row
                if column in positions
            ]

        for block in _chunk_rows(
            map(align_row, rows),
            min(ROWS_PER_BLOCK, 1 + CELLS_PER_TABLE_BLOCK // (len(positions) + 1)),
        ):
            yield {**block, "rows": [align_row(header), *block["rows"]]}

    return WorkbookView(sheet_blocks, first_sheet_only=True)


def decode_workbooks(files: DataFrame, view: WorkbookView) -> DataFrame:
    """Decode workbooks into blocks with ``sheet``, ``rows_before`` and ``rows`` of cells. CSV files are rejected."""

    def maybe_rebalance(blocks: DataFrame) -> DataFrame:
        return blocks if view.counting else rebalance_blocks(blocks)

    fields = f"rows array<array<struct<{view.cell_fields}>>>, parts array<string>"
    first_pass = _decode(
        ensure_min_parallelism(files, "file_id"),
        partial(_decode_small_workbook, view),
        fields,
    )
    first_pass, (n_parts,) = materialize_with_metrics(
        checkpoint, maybe_rebalance(first_pass), F.sum(F.array_size("parts"))
    )
    small_blocks = first_pass.where(F.col("status") != LARGE).drop("parts")
    if not n_parts:
        return small_blocks

    large_files = first_pass.where(F.col("status") == LARGE).select(
        *file_key(files), "parts"
    )
    parts = files.join(broadcast_if_small(large_files), file_key(files))
    parts = parts.select("*", F.posexplode("parts").alias("part_no", "part")).drop(
        "parts"
    )
    parts = parts.repartitionById(
        n_parts, F.pmod(F.hash(*file_key(files)), F.lit(n_parts)) + F.col("part_no")
    )
    fields = f"rows array<array<struct<{view.cell_fields}, slot int>>>, mentioned array<bigint>, strings array<string>"
    decoded = checkpoint(
        maybe_rebalance(_decode(parts, partial(_decode_part, view), fields))
    )
    return small_blocks.unionByName(
        _merge_workbook_parts(decoded, view), allowMissingColumns=True
    )


def _merge_workbook_parts(decoded: DataFrame, view: WorkbookView) -> DataFrame:
    """Reject workbooks that have a corrupt part, and resolve shared string references in the rest."""
    key = file_key(decoded)
    value_field = StructType.fromDDL(view.cell_fields).names[-1]
    corrupt = decoded.where(F.col("status") != OK).groupBy(*file_columns(decoded))
    first_error = (
        F.min_by(name, "block_no").alias(name) for name in ("status", "reason")
    )
    corrupt = checkpoint(corrupt.agg(F.lit(0).alias("block_no"), *first_error))
    valid = decoded.join(broadcast_if_small(corrupt.select(key)), key, "left_anti")

    strings = valid.select(
        *key, "rows_before", F.posexplode("strings").alias("place", "text")
    )
    strings = strings.select(
        *key, (F.col("rows_before") + F.col("place")).alias("number"), "text"
    )
    string_refs = valid.select(
        *key, "block_no", F.posexplode("mentioned").alias("slot", "number")
    )
    block_strings = salted_lookup_join(
        string_refs, strings, [*key, "number"], ["block_no"]
    ).groupBy(*key, "block_no")
    block_strings = block_strings.agg(
        F.sort_array(F.collect_list(F.struct("slot", "text"))).text.alias("texts")
    )

    def resolve_cell(cell: Column) -> Column:
        return cell.withField(
            value_field,
            F.coalesce(cell[value_field], F.get("texts", cell.slot), F.lit("")),
        ).dropFields("slot")

    sheets = valid.where(F.col("sheet").isNotNull()).join(
        block_strings.hint("merge"), [*key, "block_no"], "left"
    )
    sheets = sheets.withColumn(
        "rows", F.transform("rows", lambda row: F.transform(row, resolve_cell))
    )
    return checkpoint(sheets.drop("mentioned", "strings", "texts")).unionByName(
        corrupt, allowMissingColumns=True
    )


def _decode(
    files: DataFrame, decoder: Callable[[Content, dict], Iterator[Block]], fields: str
) -> DataFrame:
    file_schema = files.select(*file_columns(files)).schema
    fields = f"block_no bigint, status string, reason string, sheet string, rows_before bigint, {fields}"
    schema = StructType([*file_schema, *StructType.fromDDL(fields)])
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffered_rows = 0
        get_folder = cache(Folder)
        for file in (file for batch in batches for file in batch.to_pylist()):
            data = (
                get_folder(file["folder"]).content(file["file_path"])
                if file.get("folder")
                else file["file_bytes"]
            )
            file_metadata = {name: file[name] for name in file_schema.names}
            first_block_no = file.get("part_no", 0) * BLOCKS_PER_PART
            for block_no, block in enumerate(
                _decode_file(decoder, data, file), start=first_block_no
            ):
                buffer.append(
                    {**file_metadata, "block_no": block_no, "status": OK, **block}
                )
                buffered_rows += 1 + len(block.get("rows") or block.get("strings", ()))
                if buffered_rows >= ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_rows = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    input_columns = [
        name
        for name in ("file_bytes", "folder", "part_no", "part")
        if name in files.columns
    ]
    return files.select(
        *file_schema.names, *input_columns, is_csv().alias("is_csv")
    ).mapInArrow(decode_partition, schema)


def _decode_file(
    decoder: Callable, data: Content | None, file: dict
) -> Iterator[Block]:
    if data is None:
        yield {"status": MISSING, "reason": MISSING_REASON}
    elif file["is_csv"]:
        yield {"status": WRONG_FORMAT, "reason": "a workbook was expected"}
    else:
        try:
            yield from decoder(data, file)
        except UnreadableFileError as error:
            yield {"status": UNREADABLE, "reason": str(error)}


def _decode_small_workbook(
    view: WorkbookView, data: Content, _file: dict
) -> Iterator[Block]:
    archive = WorkbookArchive(data)
    if not archive.sheets:
        for part in archive.parts:
            archive.check(part)
        yield (
            {"status": NO_SHEETS, "reason": NO_SHEETS_REASON}
            if view.first_sheet_only
            else {}
        )
    elif archive.unpacked_bytes > MAX_XML_BYTES_PER_TASK:
        yield {"status": LARGE, "parts": archive.parts}
    else:
        workbook = Workbook(data, view.counting)
        for sheet in workbook.sheets[:1] if view.first_sheet_only else workbook.sheets:
            yield from (
                {"sheet": sheet, **block}
                for block in view.sheet_blocks(workbook, sheet)
            )


def _decode_part(view: WorkbookView, data: Content, file: dict) -> Iterator[Block]:
    archive = WorkbookArchive(data)
    part = file["part"]
    if part == SHARED_STRINGS and not view.counting:
        for block in _chunk_rows(archive.strings(), ROWS_PER_BLOCK):
            yield {"rows_before": block["rows_before"], "strings": block["rows"]}
    elif part == SHARED_STRINGS or (view.first_sheet_only and file["part_no"]):
        archive.check(part)
    else:
        for block in view.sheet_blocks(archive, part):
            yield {"sheet": part, **block, **_index_shared_strings(block["rows"])}


def _index_shared_strings(rows: list[list[tuple]]) -> Block:
    """List the distinct shared strings that ``rows`` reference, and replace each reference with its index in that list."""
    local_indexes: dict[int, int] = {}

    def encode_cell(*cell: Any) -> tuple:
        *fields, value = cell
        return (
            (*cell, None)
            if isinstance(value, str)
            else (*fields, None, local_indexes.setdefault(value, len(local_indexes)))
        )

    return {
        "rows": [list(itertools.starmap(encode_cell, row)) for row in rows],
        "mentioned": list(local_indexes),
    }


def _chunk_rows(rows: Iterator, size: int) -> Iterator[Block]:
    """Yield blocks of up to ``size`` rows. Empty input still yields one empty block."""
    for rows_before in itertools.count(0, size):
        block = list(itertools.islice(rows, size))
        if rows_before and not block:
            return
        yield {"rows_before": rows_before, "rows": block}
