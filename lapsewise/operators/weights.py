"""Sample weights that correct for class imbalance, computed from ``profiling.class_counts``."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column


def balanced_weights(class_rows: Mapping[Any, int]) -> dict[Any, float]:
    """Return class weights that give each class the same total weight and, over all rows, sum to the row count."""
    n_rows = sum(class_rows.values())
    return {
        value: n_rows / (len(class_rows) * size) for value, size in class_rows.items()
    }


def positive_weights(class_rows: Mapping[int, int]) -> dict[int, float]:
    """Weight class 0 by 1 and class 1 by the negative-to-positive ratio (1 if there are no positives)."""
    n_positive = class_rows.get(1, 0)
    return {0: 1.0, 1: class_rows.get(0, 0) / n_positive if n_positive else 1.0}


def map_class_values(
    label: str, values: Mapping[Any, float], data_type: str = "double"
) -> Column:
    """Map each row's class to its entry in ``values``, or to null if there is none."""
    cases = [
        F.when(as_column(label) == class_label, F.lit(value))
        for class_label, value in values.items()
    ]
    return F.coalesce(*cases, F.lit(None)).cast(data_type)
