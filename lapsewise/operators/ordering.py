"""Global row numbers and running totals without a single-partition window.

Rows are range-partitioned on the sort key into ranges of roughly equal size, one per task, and
per-range offsets combine the partial results. The range boundaries are literals in the query plan,
so a row's range depends only on its key and is the same across passes and task retries.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.names import ColumnOrName, as_column, to_columns
from lapsewise.runtime import array_literal, choose_num_tasks

POSITION = "row_position"

MIN_ROWS_PER_RANGE = 2_000
MAX_ROWS_PER_RANGE = 4_000_000
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 32

_KEY, _RANGE, _PIECE = "_key", "_range", "_piece"


@dataclass(frozen=True)
class IndexedTable:
    """A table whose ``row_position`` column is a contiguous index from 0 to ``count`` - 1."""

    rows: DataFrame
    count: int

    def select(self, *columns: ColumnOrName) -> IndexedTable:
        """Select ``columns``, keeping ``row_position``."""
        return IndexedTable(
            self.rows.select(POSITION, *to_columns(columns)), self.count
        )


def number_rows(df: DataFrame, order: Sequence[str]) -> IndexedTable:
    """Assign 0-based row numbers by the ``order`` columns, which together must be unique."""
    ranged_df, n_ranges = _assign_range_ids(df, order)
    range_sizes = dict(ranged_df.groupBy(_RANGE).count().collect())
    offsets = list(
        itertools.accumulate(
            (range_sizes.get(i, 0) for i in range(n_ranges)), initial=0
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy(_RANGE).orderBy(*to_columns(order))) - 1
    )
    position = F.get(array_literal(offsets, "bigint"), F.col(_RANGE)) + local_index
    rows = (
        ranged_df.repartitionById(n_ranges, _RANGE)
        .withColumn(POSITION, position)
        .drop(_RANGE)
    )
    return IndexedTable(rows, offsets[-1])


def add_running_totals(
    df: DataFrame, counts: Sequence[str], order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add three columns for each column ``c`` in ``counts``, computed per ``by`` group in ascending ``order``.

    ``c_running`` is the cumulative sum including the current row, ``c_total`` is the group total, and
    ``c_next`` is the value in the group's next row (null in the last). A large group is split across
    as many ranges as needed. ``by`` and ``order`` together must be unique. ``df`` is read several
    times, so checkpoint it unless it is a plain scan.
    """
    ranged_df, n_ranges = _assign_range_ids(df, [*by, *order])
    segment_cols = [F.col(_RANGE), *to_columns(by)]
    window = Window.partitionBy(*segment_cols).orderBy(*to_columns(order))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    local_exprs, global_exprs = {}, {}
    for name in counts:
        running_col = f"{name}_running"
        total_col = f"{name}_total"
        next_col = f"{name}_next"
        local_exprs[running_col] = F.sum(name).over(running_window)
        local_exprs[total_col] = F.sum(name).over(full_window)
        local_exprs[next_col] = F.lead(name).over(window)
        global_exprs[running_col] = F.col(running_col) + F.coalesce(
            F.col(f"_{name}_earlier"), F.lit(0)
        )
        global_exprs[total_col] = F.coalesce(f"_{name}_total", total_col)
        global_exprs[next_col] = F.coalesce(next_col, f"_{name}_next")

    offsets = _compute_range_offsets(ranged_df, counts, order, by)
    return (
        ranged_df.repartitionById(n_ranges, _RANGE)
        .withColumns({**local_exprs, _PIECE: F.struct(*segment_cols)})
        .join(F.broadcast(offsets), _PIECE, "left")
        .select(
            *to_columns(df.columns),
            *(expr.alias(name) for name, expr in global_exprs.items()),
        )
    )


def _compute_range_offsets(
    ranged_df: DataFrame, counts: Sequence[str], order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the preceding sum, group total and next value for each segment of a group that spans several ranges.

    A segment is the part of a group within one range. Each range boundary splits at most one group,
    so the result has fewer than ``2 * MAX_RANGES`` rows regardless of the number of groups.
    """
    group_cols = to_columns(by)
    sort_key = _sort_key(order)
    segments = ranged_df.groupBy(_RANGE, *group_cols).agg(
        *(F.sum(name).alias(f"_{name}_sum") for name in counts),
        *(F.min_by(name, sort_key).alias(f"_{name}_first") for name in counts),
    )
    window = Window.partitionBy(*group_cols).orderBy(_RANGE)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = segments.select(
        F.struct(_RANGE, *group_cols).alias(_PIECE),
        F.count("*").over(full_window).alias("_n_pieces"),
        *(
            F.sum(f"_{name}_sum").over(preceding_window).alias(f"_{name}_earlier")
            for name in counts
        ),
        *(
            F.sum(f"_{name}_sum").over(full_window).alias(f"_{name}_total")
            for name in counts
        ),
        *(
            F.lead(f"_{name}_first").over(window).alias(f"_{name}_next")
            for name in counts
        ),
    )
    return offsets.filter(F.col("_n_pieces") > 1)


def _assign_range_ids(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a range ID that is non-decreasing in the sort key, and the number of ranges."""
    n_rows = df.count()
    n_ranges = min(
        choose_num_tasks(
            df.sparkSession, n_rows, MIN_ROWS_PER_RANGE, MAX_ROWS_PER_RANGE
        ),
        MAX_RANGES,
    )
    stride = max(1, n_rows // (n_ranges * SAMPLES_PER_RANGE))

    keyed_df = df.withColumn(_KEY, _sort_key(order))
    key = F.col(_KEY)
    sampled_df = keyed_df.filter(F.pmod(F.xxhash64(key), F.lit(stride)) == 0)
    sample_keys = sampled_df.agg(F.sort_array(F.collect_set(key)).alias("keys"))
    quantile_keys = F.transform(
        F.sequence(F.lit(1), F.lit(n_ranges - 1)),
        lambda i: F.get("keys", (i / n_ranges * F.size("keys")).cast("int")),
    )
    bounds_json = sample_keys.select(F.to_json(quantile_keys)).collect()[0][0]
    bounds = F.from_json(F.lit(bounds_json), sample_keys.schema["keys"].dataType)

    # Binary search for the number of boundaries at or below the key, unrolled so that Spark can compile it.
    ranged_df = keyed_df.withColumn(_RANGE, F.lit(0))
    range_id = F.col(_RANGE)
    for bit in reversed(range((n_ranges - 1).bit_length())):
        candidate = range_id + (1 << bit)
        ranged_df = ranged_df.withColumn(
            _RANGE,
            F.when(F.try_element_at(bounds, candidate) <= key, candidate).otherwise(
                range_id
            ),
        )
    return ranged_df.drop(_KEY), n_ranges


def _sort_key(order: Sequence[str]) -> Column:
    if len(order) == 1:
        return as_column(order[0])
    return F.struct(
        *(column.alias(f"k{i}") for i, column in enumerate(to_columns(order)))
    )
