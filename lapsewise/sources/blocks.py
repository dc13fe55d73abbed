"""Intermediate representation of decoded files as blocks of rows.

Every file produces a block with ``block_no`` 0, which holds its ``status`` and, if that is not ``ok``,
the ``reason``. Bad files never fail a job, and corrupt files produce no rows. Each block holds a bounded number
of rows and its starting offset, so a large file never becomes one oversized row and its records can be numbered
without a window function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

OK = "ok"
MISSING = "missing"
UNREADABLE = "unreadable"
WRONG_FORMAT = "wrong_format"
NO_SHEETS = "no_sheets"
# Status set by the first pass for a file that is too large for one task and still needs decoding.
LARGE = "large"

MISSING_REASON = "it is registered but was not delivered"
NO_SHEETS_REASON = "the workbook has no sheets"

ROWS_PER_BLOCK = 1_000
# Block numbers in each part of a large file start at a distinct multiple of this value.
BLOCKS_PER_PART = 1 << 32


def rebalance_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks evenly so that large files do not cause skew in downstream tasks."""
    return blocks.repartition("file_id", "block_no")
