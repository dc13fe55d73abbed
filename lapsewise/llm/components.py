"""Distributed connected components for graphs that need not fit on a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.joins import salted_lookup_join
from lapsewise.runtime import checkpoint, choose_num_tasks

MIN_EDGES_PER_TASK = 200_000
MAX_EDGES_PER_TASK = 1_000_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest id in its component.

    ``pairs`` has two id columns. Edges are directed from the larger id to the smaller. Each iteration
    contracts the edges in each partition into stars, then applies pointer jumping: every edge is redirected
    to its target's smallest target, which halves long chains. The first iteration distributes edges evenly
    and each task emits a node only once, so high-degree nodes cause no skew when later ones partition by node.
    """
    edges = checkpoint(
        pairs.select(
            F.greatest(*pairs.columns).alias("node"),
            F.least(*pairs.columns).alias("root"),
        )
    )
    n_tasks = choose_num_tasks(
        pairs.sparkSession, edges.count(), MIN_EDGES_PER_TASK, MAX_EDGES_PER_TASK
    )
    partition_cols = ["node", "root"]
    while not _is_star_forest(edges):
        stars = checkpoint(
            edges.repartition(n_tasks, *partition_cols).mapInArrow(
                _find_local_components, "node long, root long"
            )
        )
        partition_cols = ["node"]
        min_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        joined = salted_lookup_join(stars, min_roots, ["root"], ["node"])
        edges = checkpoint(
            joined.select("node", F.coalesce("onward", "root").alias("root"))
        )
    return edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    assignments = edges.unionByName(edges.select(F.col("root").alias("node"), "root"))
    return (
        assignments.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .count()
        == 0
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    ids, indices = np.unique(np.hstack(endpoints), return_inverse=True)
    left, right = indices.reshape(2, -1)
    root = np.arange(len(ids))
    while not np.array_equal(left, right):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, root[root]):
            root = root[root]
        left, right = root[left], root[right]
    is_non_root = root != np.arange(len(ids))
    yield pa.record_batch({"node": ids[is_non_root], "root": ids[root[is_non_root]]})
