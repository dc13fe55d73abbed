"""Second-order gradient boosting with L2-penalised leaves (Chen and Guestrin, 2016).

Features are binned once. Each tree level then takes one Spark aggregation, which builds gradient and Hessian
histograms per node, feature and bin. Their size is independent of the row count. Only right children are aggregated,
and left children are derived by histogram subtraction (parent minus sibling). Sums use fixed-point integers, so they
are exact in any order and the model does not depend on how the rows are partitioned.

A fit takes over a thousand such passes, and planning a query for each would take longer than running it. As in
MLlib, they therefore run as tree aggregations over an RDD of cached row blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapsewise.filesystem import escape_glob
from lapsewise.functions.names import as_column
from lapsewise.models.base import (
    DRAW,
    PROBABILITY,
    Classifier,
    TrainingSet,
    round_for_splits,
)
from lapsewise.models.progress import Progress
from lapsewise.operators.ordering import add_running_totals
from lapsewise.operators.weights import positive_weights
from lapsewise.runtime import checkpoint, create_local_df

# Hyperparameters for model size and split criteria.
BOOSTING_ROUNDS = 200
BOOSTING_DEPTH = 6
LEARNING_RATE = 0.3
MAX_BINS = 256
L2_PENALTY = 1.0
MIN_CHILD_HESSIAN = 1.0
MIN_GAIN = 1e-6

TREES_PER_SAVE = 10
# Each task merges at most MERGE_FAN_IN histograms, until at most MAX_COLLECTED remain to collect on the driver.
MERGE_FAN_IN = 64
MAX_COLLECTED = 2

NODES_SCHEMA = (
    "tree_no int, node_path string, n_rows bigint, gradient double, hessian double,"
    " feature string, threshold double, gain double, leaf_value double"
)

# A tree's features, thresholds and leaf values in binary heap layout. The root has index 1, and node i has children
# 2i and 2i + 1. Rows that reach a leaf above the last level are routed left for the remaining levels.
TreeArrays = tuple[np.ndarray, np.ndarray, np.ndarray]
# Bin indices (features x rows), labels and log odds for a block of rows.
BinnedBlock = tuple[np.ndarray, np.ndarray, np.ndarray]
# A histogram's size, a bitmap of its non-zero cells, and the values of those cells.
SparseHistogram = tuple[int, np.ndarray, np.ndarray]


class TreeNode(NamedTuple):
    """A split or a leaf. The path has an L (feature below threshold) or an R for each level below the root."""

    tree_no: int
    node_path: str
    n_rows: int
    gradient: float
    hessian: float
    feature: str | None = None
    threshold: float | None = None
    gain: float | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class BoostedTrees(Classifier):
    """An ensemble of depth-limited trees whose leaf values sum to the log odds."""

    nodes: list[TreeNode]
    features: list[str]

    def with_probability(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PROBABILITY, 1.0 / (1.0 + F.exp(-self.log_odds())))

    def log_odds(self) -> Column:
        """Return a column that sums each row's leaf values in tree order."""
        trees = [
            self._as_heap(list(group))
            for _, group in itertools.groupby(self.nodes, lambda node: node.tree_no)
        ]

        @F.arrow_udf("double")
        def sum_leaf_values(*columns: pa.Array) -> pa.Array:
            values = np.stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            sums = np.zeros(values.shape[1])
            for tree in trees:
                sums += _predict_leaf_values(values, *tree)
            return pa.array(sums)

        return sum_leaf_values(*round_for_splits(self.features))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per node."""
        return create_local_df(spark, self.nodes, NODES_SCHEMA)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.table(spark).coalesce(1).write.parquet(folder)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, features: list[str]
    ) -> BoostedTrees:
        rows = spark.read.schema(NODES_SCHEMA).parquet(escape_glob(folder)).collect()
        return cls(sorted(map(TreeNode._make, rows)), features)

    def _as_heap(self, tree: list[TreeNode]) -> TreeArrays:
        depth = max(len(node.node_path) for node in tree)
        features, thresholds, leaves = _empty_tree_arrays(depth)
        for node in tree:
            node_idx = int("1" + node.node_path.replace("L", "0").replace("R", "1"), 2)
            if node.feature is None:
                leaves[node_idx << (depth - len(node.node_path))] = node.leaf_value
            else:
                features[node_idx], thresholds[node_idx] = (
                    self.features.index(node.feature),
                    node.threshold,
                )
        return features, thresholds, leaves


def train_boosted_trees(
    training: TrainingSet,
    rounds: int = BOOSTING_ROUNDS,
    max_depth: int = BOOSTING_DEPTH,
    learning_rate: float = LEARNING_RATE,
    max_bins: int = MAX_BINS,
    progress_folder: str | None = None,
) -> BoostedTrees:
    """Train boosted trees on log loss, weighting class 1 to match the total weight of class 0.

    Training is deterministic. The rows' log odds are checkpointed every few trees, so losing an executor only
    replays the trees since the last checkpoint. With a ``progress_folder``, an interrupted fit resumes from its
    last saved tree and produces the same model.
    """
    progress = Progress.of(
        progress_folder, training, "boosted", rounds, max_depth, learning_rate, max_bins
    )
    nodes = (
        []
        if (saved := progress.latest()) is None
        else [TreeNode(**row) for row in saved.to_pylist()]
    )
    thresholds = compute_split_thresholds(training, max_bins)
    # Fixed-point sums fit in int64: weights total twice the class 0 count, and no gradient exceeds its row's weight.
    unit = math.ldexp(1.0, (2 * training.class_rows[0]).bit_length() - 62)
    positive_weight = positive_weights(training.class_rows)[1]
    builder = _TreeBuilder(
        training.features,
        thresholds,
        max_bins,
        max_depth,
        learning_rate,
        positive_weight,
        unit,
    )

    blocks = _bin_features(
        training, thresholds, BoostedTrees(nodes, training.features).log_odds()
    )
    cached_rdds = []
    try:
        for tree_no in range(nodes[-1].tree_no + 1 if nodes else 1, rounds + 1):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
            if (tree_no - 1) % TREES_PER_SAVE == 0:
                blocks.checkpoint()
            tree, heap = builder.grow(blocks, tree_no)
            nodes, blocks = nodes + tree, blocks.map(partial(_update_log_odds, heap))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if progress_folder and (tree_no % TREES_PER_SAVE == 0 or tree_no == rounds):
                progress.save(
                    tree_no, pa.Table.from_pylist([node._asdict() for node in nodes])
                )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    return BoostedTrees(nodes, training.features)


def compute_split_thresholds(training: TrainingSet, max_bins: int) -> list[list[float]]:
    """Return each feature's candidate split thresholds, midway between adjacent distinct values.

    Features with at most ``max_bins`` distinct values use every midpoint. Others use only those at quantile boundaries.
    """
    unpivoted = training.unordered.select(
        F.posexplode(F.array(*round_for_splits(training.features))).alias(
            "feature", "value"
        )
    )
    counts = checkpoint(
        unpivoted.groupBy("feature", "value").agg(
            F.count("*").alias("n"), F.lit(1).alias("one")
        )
    )
    quantile = F.expr(f"(n_running - n) * {max_bins} div n_total")
    bin_idx = F.when(F.col("one_total") <= max_bins, F.col("one_running")).otherwise(
        quantile
    )
    ranked = add_running_totals(counts, ["n", "one"], order=["value"], by=["feature"])
    bins = ranked.groupBy("feature", bin_idx).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    by_feature = itertools.groupby(sorted(bins.collect()), lambda row: row.feature)
    return [
        [(lower.high + upper.low) / 2 for lower, upper in itertools.pairwise(group)]
        for _, group in by_feature
    ]


@dataclass(frozen=True)
class _TreeBuilder:
    features: list[str]
    thresholds: list[list[float]]
    n_bins: int
    max_depth: int
    learning_rate: float
    positive_weight: float
    unit: float

    def grow(
        self, blocks: RDD[BinnedBlock], tree_no: int
    ) -> tuple[list[TreeNode], TreeArrays]:
        """Build the next tree and return it both as nodes and as heap arrays whose thresholds are bin indices."""
        features, bin_thresholds, leaves = heap = _empty_tree_arrays(self.max_depth)
        histograms = {1: self._right_histograms(blocks, heap, 0)[0]}
        nodes = []
        frontier = {1: ("", histograms[1][:, 0].sum(axis=1))}
        for depth in range(self.max_depth + 1):
            if frontier and 0 < depth < self.max_depth:
                for parent, right in enumerate(
                    self._right_histograms(blocks, heap, depth), start=1 << (depth - 1)
                ):
                    if 2 * parent in frontier:
                        histograms |= {
                            2 * parent: histograms[parent] - right,
                            2 * parent + 1: right,
                        }
            parents, frontier = frontier, {}
            for node_idx, (path, totals) in parents.items():
                node = TreeNode(
                    tree_no, path, int(totals[0]), *(totals[1:] * self.unit).tolist()
                )
                gain, feature, split_bin = (
                    self._best_split(histograms[node_idx])
                    if depth < self.max_depth
                    else (0, 0, 0)
                )
                if gain > MIN_GAIN:
                    threshold = self.thresholds[feature][split_bin]
                    nodes.append(
                        node._replace(
                            feature=self.features[feature],
                            threshold=threshold,
                            gain=gain,
                        )
                    )
                    features[node_idx], bin_thresholds[node_idx] = (
                        feature,
                        split_bin + 1,
                    )
                    left = histograms[node_idx][:, feature, : split_bin + 1].sum(axis=1)
                    frontier |= {
                        2 * node_idx: (path + "L", left),
                        2 * node_idx + 1: (path + "R", totals - left),
                    }
                else:
                    leaf_value = (
                        -self.learning_rate
                        * node.gradient
                        / (node.hessian + L2_PENALTY)
                    )
                    nodes.append(node._replace(leaf_value=leaf_value))
                    leaves[node_idx << (self.max_depth - depth)] = leaf_value
        return sorted(nodes), heap

    def _right_histograms(
        self, blocks: RDD[BinnedBlock], heap: TreeArrays, depth: int
    ) -> np.ndarray:
        """Sum row counts, gradients and Hessians by feature and bin, for the root or each right child at ``depth``."""
        shape = 3, len(self.features), max(1, (1 << depth) // 2), self.n_bins
        scaled_weights = np.array([1.0, self.positive_weight]) / self.unit
        sums = _sum_histograms(
            blocks.mapPartitions(
                partial(_build_histogram, heap, depth, shape, scaled_weights)
            )
        )
        return sums.reshape(shape).transpose(2, 0, 1, 3)

    def _best_split(self, histogram: np.ndarray) -> tuple[float, int, int]:
        """Return the best split's gain, feature index and last left-hand bin. Ties go to the first feature and bin."""
        cumsum = histogram[1:].cumsum(axis=2)
        left = cumsum * self.unit
        right = (cumsum[:, :, -1:] - cumsum) * self.unit
        parent = cumsum[:, 0, -1] * self.unit
        is_valid = np.minimum(left[1], right[1]) >= MIN_CHILD_HESSIAN
        gains = np.where(
            is_valid,
            _structure_score(*left)
            + _structure_score(*right)
            - _structure_score(*parent),
            0.0,
        )
        return float(gains.max()), *divmod(int(gains.argmax()), self.n_bins)


def _sum_histograms(histograms: RDD[np.ndarray]) -> np.ndarray:
    """Tree-reduce one histogram per partition into a flat array. Most cells are zero, so a sparse form is shuffled."""
    parts = histograms.map(_to_sparse)
    n_partitions = histograms.getNumPartitions()
    fan_in = MERGE_FAN_IN
    while n_partitions > MAX_COLLECTED:
        n_partitions = math.ceil(n_partitions / MERGE_FAN_IN)
        keyed = parts.mapPartitionsWithIndex(
            lambda index, partition: ((index // fan_in, part) for part in partition)
        )
        parts = keyed.groupByKey(n_partitions).values().map(_total).map(_to_sparse)
    return _total(parts.collect())


def _to_sparse(sums: np.ndarray) -> SparseHistogram:
    is_nonzero = sums.ravel() != 0
    return sums.size, np.packbits(is_nonzero), sums.ravel().compress(is_nonzero)


def _total(parts: Iterable[SparseHistogram]) -> np.ndarray:
    sums = None
    for size, bitmap, values in parts:
        sums = np.zeros(size, np.int64) if sums is None else sums
        sums[np.flatnonzero(np.unpackbits(bitmap).view(bool))] += values
    return sums


def _structure_score(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient**2 / (hessian + L2_PENALTY)


def _bin_features(
    training: TrainingSet, thresholds: list[list[float]], log_odds: Column
) -> RDD[BinnedBlock]:
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))

    def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *values, labels, margins = (column.to_numpy() for column in batch.columns)
            bins = np.array(
                [
                    np.searchsorted(edges, x, "right")
                    for edges, x in zip(thresholds, values)
                ],
                bin_dtype,
            )
            yield pa.record_batch(
                {"block": [[bins.tobytes(), labels.tobytes(), margins.tobytes()]]}
            )

    def unpack_block(row: Row) -> BinnedBlock:
        bins, labels, margins = map(
            np.frombuffer, row.block, (bin_dtype, np.int8, np.float64)
        )
        return bins.reshape(len(thresholds), -1), labels, margins

    partitioned = training.unordered.repartition(training.n_light_tasks, DRAW)
    columns = [
        *round_for_splits(training.features),
        as_column(training.label).cast("tinyint"),
        log_odds,
    ]
    df = partitioned.select(
        *(column.alias(f"x{i}") for i, column in enumerate(columns))
    )
    return df.mapInArrow(pack_blocks, "block array<binary>").rdd.map(unpack_block)


def _build_histogram(
    heap: TreeArrays,
    depth: int,
    shape: tuple[int, ...],
    units_by_label: np.ndarray,
    blocks: Iterable[BinnedBlock],
) -> Iterator[np.ndarray]:
    sums = np.zeros(shape, np.int64)
    for bins, labels, log_odds in blocks:
        node_indices = _find_node_indices(bins, *heap[:2], depth)
        right_rows = np.flatnonzero(node_indices % 2)
        p, scaled_weights = (
            1 / (1 + np.exp(-log_odds[right_rows])),
            units_by_label[labels[right_rows]],
        )
        derivatives = (
            np.rint(d * scaled_weights).astype(np.int64)
            for d in (p - labels[right_rows], p * (1 - p))
        )
        cell_indices = (
            bins[:, right_rows]
            + (node_indices[right_rows] - (1 << depth)) // 2 * shape[-1]
        )
        for stat_histogram, increments in zip(sums, [1, *derivatives]):
            for feature_histogram, indices in zip(stat_histogram, cell_indices):
                np.add.at(feature_histogram.reshape(-1), indices, increments)
    yield sums


def _update_log_odds(heap: TreeArrays, block: BinnedBlock) -> BinnedBlock:
    bins, labels, log_odds = block
    return bins, labels, log_odds + _predict_leaf_values(bins, *heap)


def _empty_tree_arrays(depth: int) -> TreeArrays:
    return np.zeros(1 << depth, int), np.full(1 << depth, np.nan), np.zeros(2 << depth)


def _predict_leaf_values(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    return leaves[
        _find_node_indices(values, features, thresholds, len(features).bit_length() - 1)
    ]


def _find_node_indices(
    values: np.ndarray, features: np.ndarray, thresholds: np.ndarray, depth: int
) -> np.ndarray:
    """Return the index of the node each row reaches at ``depth``. ``values`` has shape (features, rows)."""
    rows = np.arange(values.shape[1])
    indices = np.ones(values.shape[1], int)
    offsets = features * values.shape[1]
    for _ in range(depth):
        indices = 2 * indices + (
            values.take(offsets.take(indices) + rows) >= thresholds.take(indices)
        )
    return indices
