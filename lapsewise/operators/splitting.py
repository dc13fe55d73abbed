"""Stratified random splits with exact sizes.

Each row gets a pseudo-random sort key by hashing its key, and each class is split at the sort keys
that give the target sizes. Only those few boundary values are collected. Rows are then assigned by
comparing against literals, so the full table is never shuffled and the result does not depend on
its partitioning or row order.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.functions.draws import DEFAULT_SEED, RandomStream, random_bits
from lapsewise.functions.names import as_column, to_columns
from lapsewise.operators.profiling import class_counts

SUBSET = "subset"
TRAIN, TEST = "train", "test"
FOLD = "fold"
TEST_FRACTION = 0.2

MAX_BUCKET_BITS = 16


@dataclass(frozen=True)
class Split:
    """A train/test split: rows with a ``subset`` column, plus total and training row counts per class."""

    rows: DataFrame
    label: str
    class_rows: dict[Any, int]
    train_rows: dict[Any, int]

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return sum(self.train_rows.values())

    def train(self) -> DataFrame:
        """Return the training set."""
        return self.rows.filter(F.col(SUBSET) == TRAIN).drop(SUBSET)

    def test(self) -> DataFrame:
        """Return the held-out test set."""
        return self.rows.filter(F.col(SUBSET) == TEST).drop(SUBSET)

    def sizes(self) -> DataFrame:
        """Count the rows actually assigned to each subset and class, including empty combinations."""
        label = as_column(self.label)
        counts_df = self.rows.groupBy(label).agg(
            F.count("*").alias("class_rows"),
            *(
                F.count_if(F.col(SUBSET) == subset).alias(subset)
                for subset in (TRAIN, TEST)
            ),
        )
        unpivoted_df = counts_df.unpivot(
            [label, "class_rows"], [TRAIN, TEST], SUBSET, "n_rows"
        )
        return unpivoted_df.select(SUBSET, label, "n_rows", "class_rows")


def allocate_train_counts(
    class_rows: Mapping[Any, int], test_fraction: float = TEST_FRACTION
) -> dict[Any, int]:
    """Allocate training rows per class by the largest remainder method. The test size is rounded up."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share lies strictly between 0 and 1, not at {test_fraction}."
        )
    n_rows = sum(class_rows.values())
    n_train = n_rows - math.ceil(Fraction(str(test_fraction)) * n_rows)
    train_counts = {
        value: n_train * size // n_rows for value, size in class_rows.items()
    }
    by_remainder = sorted(
        class_rows, key=lambda value: (-(n_train * class_rows[value] % n_rows), value)
    )
    for value in by_remainder[: n_train - sum(train_counts.values())]:
        train_counts[value] += 1
    return train_counts


def stratified_split(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Split:
    """Split rows into training and test sets, preserving class proportions. ``key`` must be unique."""
    class_rows = class_counts(df, label)
    too_small = [value for value, size in class_rows.items() if size < 2]
    if too_small:
        raise ValueError(
            f"Every class needs at least two rows to be split; these have one: {too_small}"
        )
    train_counts = allocate_train_counts(class_rows, test_fraction)
    split_index = _assign_split_index(
        df,
        label,
        key,
        class_rows,
        {value: [n] for value, n in train_counts.items()},
        seed,
    )
    return Split(
        df.withColumn(SUBSET, F.when(split_index == 0, TRAIN).otherwise(TEST)),
        label,
        class_rows,
        train_counts,
    )


def stratified_folds(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    n_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Each class is divided evenly, with any remainder going to the first folds."""
    class_rows = class_counts(df, label)
    split_points = {
        value: [
            fold * (size // n_folds) + min(fold, size % n_folds)
            for fold in range(1, n_folds)
        ]
        for value, size in class_rows.items()
    }
    return df.withColumn(
        FOLD, _assign_split_index(df, label, key, class_rows, split_points, seed) + 1
    )


def _assign_split_index(
    df: DataFrame,
    label: str,
    key: Sequence[str],
    class_rows: Mapping[Any, int],
    split_points: Mapping[Any, list[int]],
    seed: int,
) -> Column:
    """Return each row's split index: the number of its class's split points at or before the row.

    Split points are 0-based positions within a class, in sort key order.
    """
    row_hash = random_bits(key, seed, RandomStream.SPLIT)
    # Use the key as a tiebreaker so that the sizes stay exact even if two hashes collide.
    sort_key = F.struct(
        row_hash.alias("draw"),
        *(col.alias(f"k{i}") for i, col in enumerate(to_columns(key))),
    )
    # Group rows into about sqrt(n) buckets by the leading hash bits. Only buckets with a split point are sorted.
    bucket_bits = min(
        max(sum(class_rows.values()).bit_length() // 2, 1), MAX_BUCKET_BITS
    )
    bucketed_df = df.select(
        as_column(label).alias("label"),
        F.shiftright(row_hash, 64 - bucket_bits).alias("slot"),
        sort_key.alias("ticket"),
    )

    valid_points = {
        value: [point for point in split_points[value] if point < size]
        for value, size in class_rows.items()
    }
    boundaries = _locate_split_boundaries(bucketed_df, valid_points)
    if not boundaries:
        return F.lit(0)
    bucket_offset = (
        F.row_number().over(Window.partitionBy("label", "slot").orderBy("ticket")) - 1
    )
    predicates = [
        (F.col("label") == value) & (F.col("slot") == bucket) & (F.col("seat") == n)
        for value, bucket, n in boundaries
    ]
    ranked_df = bucketed_df.filter(
        F.col("slot").isin([bucket for _, bucket, _ in boundaries])
    ).withColumn("seat", bucket_offset)
    boundary_rows = ranked_df.filter(reduce(or_, predicates)).collect()
    boundary_keys = {
        (row.label, row.slot, row.seat): row.ticket for row in boundary_rows
    }

    split_index = F.lit(0)
    fields = bucketed_df.schema["ticket"].dataType.fields
    for boundary in boundaries:
        lower_bound = F.struct(
            *(
                F.lit(part).cast(f.dataType).alias(f.name)
                for part, f in zip(boundary_keys[boundary], fields)
            )
        )
        split_index += F.when(
            (as_column(label) == boundary[0]) & (sort_key >= lower_bound), 1
        ).otherwise(0)
    return split_index


def _locate_split_boundaries(
    bucketed_df: DataFrame, split_points: Mapping[Any, list[int]]
) -> list[tuple[Any, int, int]]:
    """Return each split point as (class, bucket, 0-based offset within the bucket)."""
    bucket_counts = sorted(bucketed_df.groupBy("label", "slot").count().collect())
    boundaries = []
    for value, rows in itertools.groupby(bucket_counts, key=lambda row: row.label):
        _, buckets, sizes = zip(*rows)
        starts = list(itertools.accumulate(sizes, initial=0))
        for point in split_points[value]:
            index = bisect_right(starts, point) - 1
            boundaries.append((value, buckets[index], point - starts[index]))
    return boundaries
