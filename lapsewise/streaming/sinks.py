"""Parquet streaming sinks with exactly-once semantics.

Each micro-batch is written to a directory identified by its batch ID. Readers use one committed directory
per ID, so retries are idempotent and partial writes are never visible.

Batches are compacted into a new snapshot once their total size reaches that of the latest snapshot. This
keeps read cost proportional to the table size and total write cost proportional to the volume of changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise import filesystem
from lapsewise.functions.names import to_columns
from lapsewise.operators.duplicates import get_latest_rows
from lapsewise.operators.joins import filter_by_keys
from lapsewise.sources.versions import Versions

MIN_BATCHES_PER_SNAPSHOT = 8
# Force compaction at this count regardless of size, to limit how many batches a read has to open.
MAX_BATCHES_PER_SNAPSHOT = 1_000

_BATCH_COLUMN = "_batch"


class AppendTable:
    """An append-only table written one micro-batch at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._log = _BatchLog(
            Versions(spark, location), Versions(spark, f"{location}/snapshots")
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of one micro-batch."""
        self._log.write(rows, batch_id, compact=lambda df: df.hint("rebalance"))

    def read(self) -> DataFrame:
        """Return all committed rows."""
        return self._log.read(self._log.folders())


class KeyedTable:
    """A merge-on-read table that upserts each micro-batch by key.

    Each batch writes only its own rows, and reads return the latest row per key. Files are sorted by key
    and snapshots are range-partitioned, so looking up a few keys reads only a few Parquet pages.
    """

    def __init__(self, spark: SparkSession, location: str, key: Sequence[str]):
        self._key = key
        self._log = _BatchLog(
            Versions(spark, f"{location}/changes"),
            Versions(spark, f"{location}/snapshots"),
        )

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch, which must contain at most one row per key."""
        key_columns = to_columns(self._key)

        def compact(df: DataFrame) -> DataFrame:
            return (
                get_latest_rows(df, self._key, [_BATCH_COLUMN])
                .repartitionByRange(*key_columns)
                .sortWithinPartitions(*key_columns)
            )

        versioned_df = rows.withColumn(_BATCH_COLUMN, F.lit(batch_id).cast("long"))
        self._log.write(
            versioned_df.sortWithinPartitions(*key_columns), batch_id, compact
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._newest(self._log.folders())

    def read_before(self, batch_id: int, keys_df: DataFrame) -> DataFrame | None:
        """Return the rows for ``keys_df`` as they were before ``batch_id``, even on retry, or None for the first batch."""
        paths = self._log.folders(before=batch_id)
        return self._newest(paths, keys_df) if paths else None

    def _newest(self, paths: list[str], keys_df: DataFrame | None = None) -> DataFrame:
        df = self._log.read(paths)
        if keys_df is not None:
            df = filter_by_keys(df, keys_df)
        return (
            get_latest_rows(df, self._key, [_BATCH_COLUMN]) if len(paths) > 1 else df
        ).drop(_BATCH_COLUMN)


@dataclass(frozen=True)
class _BatchLog:
    """A log of micro-batches and compacted snapshots. Snapshot N covers all batches up to and including N."""

    batches: Versions
    snapshots: Versions

    def write(
        self, rows: DataFrame, batch_id: int, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        with self.batches.writing(batch_id) as path:
            rows.write.parquet(path)
        snapshot_paths, batch_paths = self._parts(before=batch_id + 1)
        size_threshold_reached = len(
            batch_paths
        ) >= MIN_BATCHES_PER_SNAPSHOT and self._size(batch_paths) >= self._size(
            snapshot_paths
        )
        if size_threshold_reached or len(batch_paths) >= MAX_BATCHES_PER_SNAPSHOT:
            with self.snapshots.writing(batch_id) as path:
                compact(self.read(snapshot_paths + batch_paths)).write.parquet(path)

    def folders(self, before: float = float("inf")) -> list[str]:
        snapshot_paths, batch_paths = self._parts(before)
        return snapshot_paths + batch_paths

    def read(self, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(
                f"No batch has been written to {self.batches.location}"
            )
        return self.batches.spark.read.parquet(*map(filesystem.escape_glob, paths))

    def _parts(self, before: float) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of later batches, for IDs below ``before``."""
        snapshots = {
            batch_id: path
            for batch_id, path in self.snapshots.complete().items()
            if batch_id < before
        }
        snapshot_id = max(snapshots, default=-1)
        batch_paths = [
            path
            for batch_id, path in self.batches.complete().items()
            if snapshot_id < batch_id < before
        ]
        return [snapshots[snapshot_id]] if snapshots else [], batch_paths

    def _size(self, paths: list[str]) -> int:
        return sum(filesystem.size_in_bytes(self.batches.spark, path) for path in paths)
