"""Job runtime helpers: shared scratch directories, checkpointing, parallelism and small literal inputs."""

from __future__ import annotations

import atexit
import json
import math
import queue
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewise import filesystem

MAX_CONCURRENT_ACTIONS = 8
OBSERVATION_WAIT_SECONDS = 10

_scratch_spaces: list[list[str]] = []


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out, and then gets a temporary folder that ends with the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return sc.getCheckpointDir()


def _get_temp_dir() -> str:
    path = tempfile.mkdtemp(prefix="lapsewise-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return path


def resolve_work_dir(spark: SparkSession, output: str | None) -> str:
    """Return the directory for a job's required files: ``output`` if set, otherwise a new shared path."""
    return output or f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new shared path for an intermediate result, deleted when the enclosing ``scratch_space`` exits."""
    path = f"{get_shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    if _scratch_spaces:
        _scratch_spaces[-1].append(path)
    return path


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories that this process created while the context was active.

    DataFrames built during that time, in any thread, may become unreadable, so publish results before exiting.
    """
    _scratch_spaces.append([])
    try:
        yield
    finally:
        for path in _scratch_spaces.pop():
            filesystem.delete_directory(spark, path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet. Use instead of ``checkpoint`` for wide tables that benefit from column pruning."""
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(filesystem.escape_glob(path))


def materialize_with_metrics(
    materialize: Callable[[DataFrame], DataFrame], df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialise ``df`` with ``checkpoint`` or ``stage``, computing aggregates during the write to avoid another scan.

    Observed metrics arrive as a listener event, which a busy cluster may drop. On timeout, they are recomputed from
    the materialised table.
    """
    metric_names = [f"measure{i}" for i in range(len(aggregates))]
    metric_exprs = [
        aggregate.alias(name) for aggregate, name in zip(aggregates, metric_names)
    ]
    observation = Observation()
    metrics_queue = queue.SimpleQueue()
    materialized_df = materialize(df.observe(observation, *metric_exprs))
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        metrics = metrics_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except queue.Empty:
        metrics = materialized_df.agg(*metric_exprs).collect()[0]
    return materialized_df, [metrics[name] for name in metric_names]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_tasks(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Choose a task count for ``n_rows``: one per core, subject to the minimum and maximum rows per task.

    Always returns at least two, so that small and large tables use the same execution plan.
    """
    n_usable_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(n_usable_cores, math.ceil(n_rows / max_rows), 2)


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` if it has fewer partitions than cores. Use before expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores else df


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid a round trip to the Python workers."""
    rows, struct_type = list(rows), StructType.fromDDL(schema)
    columns = {
        name: pa.array([row[i] for row in rows])
        for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def array_literal(values: Iterable[Any], element_type: str) -> Column:
    """Build an array literal, passing the values to the JVM in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
