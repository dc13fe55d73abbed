"""Read tables as streams and run streaming queries until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.filesystem import escape_glob
from lapsewise.functions.names import to_columns
from lapsewise.sources.tables import read_table

BATCH_BYTES_CONFIG_KEY = "spark.lapsewise.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 << 30

# State grows with the number of keys, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table's Parquet files as a stream, with a size limit per micro-batch."""
    max_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY, str(DEFAULT_BATCH_BYTES))
    reader = spark.readStream.schema(read_table(spark, source, name).schema).option(
        "maxBytesPerTrigger", max_bytes
    )
    # The file source only accepts a single file as a glob pattern, so wrap the name in braces.
    return reader.parquet(f"{escape_glob(source)}/{{{name}.parquet}}")


def run_available_now(
    stream: DataFrame, job_dir: str, write_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all available data, passing each micro-batch's new or updated rows to ``write_batch``, then stop.

    Offsets and state are checkpointed under ``job_dir``. After a failure the last batch is replayed with
    the same rows and batch ID, so ``write_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/progress"
    )
    with _apply_state_store_config(stream.sparkSession):
        query = writer.foreachBatch(write_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas an aggregation combines them before
    the shuffle. A row is new if the first and last batch that contained it have the same timestamp.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*to_columns(stream.columns))
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


@contextmanager
def _apply_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``STATE_STORE_CONFIG`` entries the session has not set. A query copies them on start."""
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
