"""Source table deduplication and imputation, with a per-column audit."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column, to_columns
from lapsewise.functions.text import normalize_name
from lapsewise.operators.columns import (
    normalize_columns,
    numeric_columns,
    columns_except,
)
from lapsewise.operators.duplicates import GROUP_ROWS, deduplicate_with_counts
from lapsewise.operators.imputation import column_modes, fill_categories, fill_numbers
from lapsewise.runtime import checkpoint, create_local_df

log = logging.getLogger(__name__)

AUDIT_SCHEMA = (
    "column_name string, rows_before bigint, rows_after bigint, missing_before bigint,"
    " cells_filled bigint, missing_after bigint, fill_number double, fill_text string"
)


class ColumnAudit(NamedTuple):
    """Cleaning statistics for one column. The fill value is set only if it was used."""

    column_name: str
    rows_before: int
    rows_after: int
    missing_before: int
    cells_filled: int
    missing_after: int
    fill_number: float | None
    fill_text: str | None


@dataclass(frozen=True)
class CleaningResult:
    """A cleaned DataFrame and its audit statistics."""

    rows: DataFrame
    rows_before: int
    rows_after: int
    columns: list[ColumnAudit]

    @property
    def cells_filled(self) -> int:
        """The total number of imputed values across all columns."""
        return sum(column.cells_filled for column in self.columns)

    def audit(self) -> DataFrame:
        """Return the audit as a DataFrame with one row per column."""
        return create_local_df(self.rows.sparkSession, self.columns, AUDIT_SCHEMA)


def clean_table(df: DataFrame, key: Sequence[str] = ()) -> CleaningResult:
    """Normalize column names (non-strict), deduplicate rows, and impute missing values.

    Numeric columns are cast to double and imputed with the mean; other columns are imputed with the mode.
    Both are computed after deduplication, so resending a row does not affect them. ``key`` columns identify
    a row and are neither compared nor imputed. Among duplicates, the row with the smallest key is kept.
    """
    df = normalize_columns(df, strict=False)
    key = [normalize_name(name, strict=False) for name in key]
    value_cols = columns_except(df, key)
    numeric_cols = numeric_columns(df, key)
    deduped_df = checkpoint(deduplicate_with_counts(df, key))

    # Deduplicated rows carry their duplicate counts, so the audit needs no second pass over the source.
    null_checks = [column.isNull() for column in to_columns(value_cols)]
    stats = deduped_df.agg(
        F.count("*").alias("rows_after"),
        F.sum(GROUP_ROWS).alias("rows_before"),
        F.array(*(F.count_if(is_null) for is_null in null_checks)).alias("gaps"),
        F.array(
            *(F.sum(F.when(is_null, F.col(GROUP_ROWS))) for is_null in null_checks)
        ).alias("gaps_before"),
        F.array(
            *(F.avg(as_column(name).cast("double")) for name in numeric_cols)
        ).alias("means"),
    ).collect()[0]
    rows_before = stats.rows_before or 0
    rows_after = stats.rows_after
    means = dict(zip(numeric_cols, stats.means))
    modes = column_modes(
        deduped_df,
        [name for name, n in zip(value_cols, stats.gaps) if n and name not in means],
    )

    audits = []
    for name, n_nulls, n_nulls_before in zip(value_cols, stats.gaps, stats.gaps_before):
        n_filled = n_nulls if n_nulls < rows_after else 0
        fill_values = (means.get(name), modes.get(name)) if n_filled else (None, None)
        audits.append(
            ColumnAudit(
                name,
                rows_before,
                rows_after,
                n_nulls_before or 0,
                n_filled,
                n_nulls - n_filled,
                *fill_values,
            )
        )

    log.info(
        "Removed %d duplicates from %d rows of %d columns",
        rows_before - rows_after,
        rows_before,
        len(value_cols),
    )
    for audit in audits:
        log.info("%s", audit)
    cleaned_df = fill_categories(
        fill_numbers(deduped_df.drop(GROUP_ROWS), means), modes
    )
    return CleaningResult(cleaned_df, rows_before, rows_after, audits)
