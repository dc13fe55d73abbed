"""Training input and scoring interface shared by all classifiers."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column
from lapsewise.operators.metrics import predict
from lapsewise.operators.profiling import class_counts
from lapsewise.operators.shuffling import row_hash
from lapsewise.operators.weights import map_class_values
from lapsewise.runtime import checkpoint

PROBABILITY = "churn_probability"
PREDICTION = "prediction"

VECTOR = "_features"
WEIGHT = "_weight"
DRAW = "_draw"

# Training runs hundreds of short passes, so each task needs enough rows to amortise its scheduling overhead.
MIN_ROWS_PER_SHARD = 1_000
MIN_ROWS_PER_LIGHT_TASK = 16_000
MAX_ROWS_PER_SHARD = 2_000_000

SPLIT_DECIMALS = 10


@dataclass(frozen=True)
class TrainingSet:
    """Numeric features with no missing values, and a 0/1 label.

    Bootstrap samples and mini-batches depend on the sharding and on the row order within each shard. Both are derived
    from the data alone, so a given seed produces the same model regardless of input partitioning or cluster size.
    """

    unordered: DataFrame
    features: list[str]
    label: str
    class_rows: dict[int, int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        key: Sequence[str],
        class_sizes: Mapping[int, int] | None = None,
    ) -> TrainingSet:
        """Build a training set whose row order is determined by a hash of the unique ``key``.

        Raises ValueError unless the classes are exactly 0 and 1. ``df`` may be scanned several times.
        Pass precomputed ``class_sizes`` to skip counting the rows per class.
        """
        class_sizes = {
            value: size
            for value, size in (class_sizes or class_counts(df, label)).items()
            if size
        }
        if set(class_sizes) != {0, 1}:
            raise ValueError(
                f"Training needs both classes, 0 and 1, and no other; found {list(class_sizes)}."
            )
        hashed_df = df.select(
            *(as_column(name).cast("double").alias(name) for name in features),
            as_column(label),
            row_hash(key).alias(DRAW),
        )
        return cls(hashed_df, list(features), label, class_sizes)

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_rows.values())

    @property
    def n_shards(self) -> int:
        """The number of shards in ``rows``."""
        return _compute_num_shards(self.n_rows, MIN_ROWS_PER_SHARD)

    @property
    def n_light_tasks(self) -> int:
        """A lower partition count for solvers that run many passes with little work per row."""
        return _compute_num_shards(self.n_rows, MIN_ROWS_PER_LIGHT_TASK)

    @cached_property
    def rows(self) -> DataFrame:
        """The rows hash-partitioned into ``n_shards`` deterministically sorted shards, checkpointed on first access."""
        sort_keys = [DRAW, *map(as_column, [*self.features, self.label])]
        return checkpoint(
            self.unordered.repartition(self.n_shards, DRAW)
            .sortWithinPartitions(*sort_keys)
            .drop(DRAW)
        )

    @cached_property
    def fingerprint(self) -> int:
        """A checksum that changes when a row is added, removed or modified."""
        return self.unordered.agg(F.bit_xor(F.xxhash64("*"))).collect()[0][0]

    def weighted_vectors(
        self, df: DataFrame, class_weights: Mapping[int, float]
    ) -> DataFrame:
        """Add the feature vector and weight columns that MLlib expects to the training rows, in any partitioning."""
        return with_feature_vector(df, self.features).withColumn(
            WEIGHT, map_class_values(self.label, class_weights)
        )


def _compute_num_shards(n_rows: int, min_rows: int) -> int:
    """Return a shard count that scales with the square root of ``n_rows`` until shards reach their maximum size."""
    return max(
        math.ceil(math.sqrt(n_rows / min_rows)),
        math.ceil(n_rows / MAX_ROWS_PER_SHARD),
        2,
    )


class Classifier(ABC):
    """Base class for fitted models."""

    predicts_churn_at_half: ClassVar[bool] = False

    @abstractmethod
    def with_probability(self, df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` to a DataFrame that contains the model's preprocessed features."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str, features: list[str]) -> Self:
        """Load a model written by ``save``, given the features it was trained on."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``churn_probability`` and the 0/1 ``prediction``."""
        return self.with_probability(df).withColumn(
            PREDICTION, predict(PROBABILITY, self.predicts_churn_at_half)
        )


def round_for_splits(features: Sequence[str]) -> list[Column]:
    """Round standardised features so that trees never split on floating-point noise."""
    return [
        F.rint(as_column(name) * 10.0**SPLIT_DECIMALS) / 10.0**SPLIT_DECIMALS
        for name in features
    ]


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into an MLlib vector column."""
    return VectorAssembler(
        inputCols=[f"`{name}`" for name in features], outputCol=VECTOR
    ).transform(df)
