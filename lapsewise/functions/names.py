"""Helpers for safely referencing columns whose names come from file headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a name to a Column, quoting it so that dots are not parsed as struct field access."""
    if isinstance(column, str):
        return F.col("`" + column.replace("`", "``") + "`")
    return column


def to_columns(columns: Iterable[ColumnOrName]) -> list[Column]:
    """Apply ``as_column`` to each column or name."""
    return [as_column(column) for column in columns]
