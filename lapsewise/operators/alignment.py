"""Positional joins for tables that have no common join key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.columns import prefix_columns
from lapsewise.operators.joins import broadcast_if_small
from lapsewise.operators.ordering import POSITION, IndexedTable, number_rows
from lapsewise.runtime import run_concurrently


def add_row_numbers(
    dfs: Sequence[DataFrame], order_by: Sequence[str]
) -> list[IndexedTable]:
    """Add row numbers to several DataFrames, ordering each by the ``order_by`` columns."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(number_rows, df, order_by) for df in dfs]
    )


def cyclic_align(base: IndexedTable, side: IndexedTable, prefix: str) -> IndexedTable:
    """Join the base row at position i to the side row at position ``i % side.count``.

    A shorter side table wraps around and a longer one is truncated. Its columns are prefixed with ``prefix``.
    Side rows are matched evenly, so the join has no skew even if the side table is too large to broadcast.
    """
    if side.count == 0:
        raise ValueError(f"The source for the {prefix}* columns has no rows to align.")
    side_position = prefix + POSITION
    side_df = prefix_columns(side.rows.filter(F.col(POSITION) < base.count), prefix)
    joined_df = base.rows.join(
        broadcast_if_small(side_df, min(side.count, base.count)),
        F.col(POSITION) % side.count == F.col(side_position),
        "left",
    )
    return IndexedTable(joined_df.drop(side_position), base.count)


def zip_columns(
    left: IndexedTable,
    right: IndexedTable,
    left_prefix: str = "",
    right_prefix: str = "",
) -> IndexedTable:
    """Full outer join two tables on row position, padding the shorter one with nulls."""
    joined_df = prefix_columns(left.rows, left_prefix, keep=[POSITION]).join(
        prefix_columns(right.rows, right_prefix, keep=[POSITION]), POSITION, "full"
    )
    return IndexedTable(joined_df, max(left.count, right.count))
