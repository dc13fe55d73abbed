"""Decode the CSV files and workbooks in a manifest into the blocks described in ``sources.blocks``.

``as_csv`` selects the files expected to be CSV; the rest are expected to be workbooks. A file whose path indicates
otherwise is rejected as having the wrong format. Results are materialized, so reusing them does not repeat decoding.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.vectors import sparse_to_dense
from lapsewise.operators.joins import broadcast_if_small
from lapsewise.runtime import (
    checkpoint,
    run_concurrently,
    materialize_with_metrics,
    resolve_work_dir,
)
from lapsewise.sources import csv_splits
from lapsewise.sources.blocks import (
    BLOCKS_PER_PART,
    LARGE,
    MISSING,
    MISSING_REASON,
    OK,
    ROWS_PER_BLOCK,
    UNREADABLE,
    WRONG_FORMAT,
    rebalance_blocks,
)
from lapsewise.sources.register import file_columns, file_key, is_csv
from lapsewise.sources.versions import publish
from lapsewise.sources.workbook_parts import (
    decode_workbooks,
    first_table_view,
    row_counts_view,
)

log = logging.getLogger(__name__)

REJECTED_FILES_LOGGED = 20

Decoder = Callable[[DataFrame], DataFrame]


def decode_tables(
    files: DataFrame, as_csv: Column | bool, unnamed_columns: bool = False
) -> DataFrame:
    """Decode CSV files and each workbook's first sheet into blocks of string ``rows`` with the file's ``header``.

    Missing sheet cells become empty strings. ``unnamed_columns`` keeps the columns whose header cell is missing.
    """

    def densify_row(row: Column) -> Column:
        width = F.zeroifnull(F.try_element_at(F.col("cells")[0], F.lit(-1)).place + 1)
        return sparse_to_dense(
            row, width, lambda _, length: F.array_repeat(F.lit(""), length)
        )

    def decode_first_sheets(workbooks: DataFrame) -> DataFrame:
        sparse_blocks = decode_workbooks(
            workbooks, first_table_view(unnamed_columns)
        ).withColumnRenamed("rows", "cells")
        header = F.col("cells")[0]
        records = F.slice("cells", 2, F.size("cells"))
        return sparse_blocks.withColumns(
            {"header": densify_row(header), "rows": F.transform(records, densify_row)}
        ).drop("cells")

    return _decode_by_format(files, as_csv, _csv_blocks, decode_first_sheets)


def decode_shapes(files: DataFrame, as_csv: Column | bool) -> DataFrame:
    """Return one row per file, with ``header`` and ``n_rows`` for a CSV file or ``sheets`` for a workbook."""

    def summarize_sheets(workbooks: DataFrame) -> DataFrame:
        sheet = F.when(
            F.col("sheet").isNotNull(),
            F.struct("sheet", F.col("rows_before").alias("n_rows")),
        )
        sorted_sheets = F.when(
            F.col("status") == OK, F.sort_array(F.collect_list(sheet))
        )
        grouped_by_file = decode_workbooks(workbooks, row_counts_view()).groupBy(
            *file_columns(workbooks), "status", "reason"
        )
        return grouped_by_file.agg(
            F.min("block_no").alias("block_no"), sorted_sheets.alias("sheets")
        )

    return _decode_by_format(
        files, as_csv, partial(_csv_blocks, with_rows=False), summarize_sheets
    )


def explode_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per record, with its ``fields`` and 1-based ``record_no``."""
    rows = blocks.select("*", F.posexplode("rows").alias("row_place", "fields"))
    return rows.withColumn(
        "record_no", F.col("rows_before") + F.col("row_place") + 1
    ).drop("rows", "row_place")


def rejected_files(blocks: DataFrame) -> DataFrame:
    """Return the rejected files with their path, status and reason."""
    return blocks.filter(F.col("status") != OK).select(
        *file_columns(blocks), "status", "reason"
    )


def report_rejected(rejected: DataFrame, output: str | None, name: str) -> None:
    """Publish the rejected files under ``name``, and log each one if they are within the logging limit.

    Without ``output``, the list is published to the shared work directory, and only if it exceeds that limit.
    """
    preview_rows = (
        rejected.orderBy("file_id").limit(REJECTED_FILES_LOGGED + 1).collect()
    )
    exceeds_log_limit = len(preview_rows) > REJECTED_FILES_LOGGED
    location = f"{resolve_work_dir(rejected.sparkSession, output)}/{name}"
    if exceeds_log_limit or output is not None:
        publish(rejected, location)
    if exceeds_log_limit:
        log.warning(
            "Over %d files were set aside; they are listed in %s",
            REJECTED_FILES_LOGGED,
            location,
        )
    else:
        for file in preview_rows:
            log.warning("Set aside %s: %s", file.file_path, file.reason)


def _decode_by_format(
    files: DataFrame,
    as_csv: Column | bool,
    csv_decoder: Decoder,
    workbook_decoder: Decoder,
) -> DataFrame:
    if isinstance(as_csv, bool):
        return csv_decoder(files) if as_csv else workbook_decoder(files)
    as_csv = as_csv.eqNullSafe(True)
    decode_jobs = [
        partial(csv_decoder, files.filter(as_csv)),
        partial(workbook_decoder, files.filter(~as_csv)),
    ]
    csv_df, workbook_df = run_concurrently(files.sparkSession, decode_jobs)
    return csv_df.unionByName(workbook_df, allowMissingColumns=True)


def _csv_blocks(files: DataFrame, with_rows: bool = True) -> DataFrame:
    is_missing = F.col("file_size").isNull()
    is_malformed = F.col("reason").isNotNull()
    status = (
        F.when(is_missing, MISSING)
        .when(~is_csv(), WRONG_FORMAT)
        .when(F.col("is_large"), LARGE)
    )
    reason = (
        F.when(is_missing, MISSING_REASON)
        .when(~is_csv(), "a CSV file was expected")
        .otherwise(F.col("reason"))
    )
    status_columns = {
        "status": status.when(is_malformed, UNREADABLE).otherwise(OK),
        "reason": reason,
    }

    first_pass = _splits_to_blocks(
        csv_splits.parse_small_files(files, with_rows).withColumns(status_columns),
        with_rows,
    )
    is_large = F.col("status") == LARGE
    large_file_bytes = F.sum(F.when(is_large, F.col("file_size")))
    first_pass, (n_bytes,) = materialize_with_metrics(
        checkpoint,
        rebalance_blocks(first_pass) if with_rows else first_pass,
        large_file_bytes,
    )
    blocks = first_pass.filter(~is_large)
    if n_bytes:
        large_files = first_pass.filter(is_large).select(*file_key(files), "file_size")
        splits = csv_splits.parse_large_files(
            files.join(broadcast_if_small(large_files), file_key(files)),
            n_bytes,
            with_rows,
        )
        splits = splits.filter(
            (F.col("range_no") == 0) | (~is_malformed & F.lit(with_rows))
        )
        splits = splits.withColumn(
            "status", F.when(is_malformed, UNREADABLE).otherwise(OK)
        )
        blocks = blocks.unionByName(_splits_to_blocks(splits, with_rows))
    return blocks.drop("file_size")


def _splits_to_blocks(splits: DataFrame, with_rows: bool) -> DataFrame:
    def null_unless_ok(value: Column, name: str) -> Column:
        return F.when(F.col("status") == OK, value).alias(name)

    def build_block(start: Column, i: Column) -> Column:
        return F.struct(
            (F.col("range_no") * F.lit(BLOCKS_PER_PART) + i).alias("block_no"),
            null_unless_ok(
                F.greatest(F.col("lines_before") + start - 1, F.lit(0)), "rows_before"
            ),
            null_unless_ok(F.slice("lines", start + 1, ROWS_PER_BLOCK), "rows"),
        )

    common_columns = (
        *file_columns(splits),
        "file_size",
        "status",
        "reason",
        null_unless_ok(F.col("header"), "header"),
    )
    if not with_rows:
        return splits.select(
            *common_columns,
            F.lit(0).cast("long").alias("block_no"),
            null_unless_ok(F.col("n_rows"), "n_rows"),
        )
    first_index = F.when(F.col("lines_before") == 0, 1).otherwise(0)
    last_index = F.greatest(
        F.when(F.col("status") == OK, F.size("lines") - 1), first_index
    )
    return splits.select(
        *common_columns,
        F.inline(
            F.transform(
                F.sequence(first_index, last_index, F.lit(ROWS_PER_BLOCK)), build_block
            )
        ),
    )
