"""Sharding with a fixed number of virtual slots and a versioned slot-to-shard map.

Records are hashed into slots, and only per-slot totals are collected to the driver. Rebalancing or changing the
number of shards updates the map, so data moves in whole slots, and only as many slots as necessary.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.llm.corpus import (
    estimate_num_partitions,
    total_text_bytes,
    text_or_empty,
)
from lapsewise.operators.ordering import POSITION, number_rows
from lapsewise.runtime import array_literal, checkpoint, create_local_df
from lapsewise.sources.versions import Versions, read_published

N_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16
# A shard within this fraction of the target size does not trigger rebalancing.
TOLERANCE = 0.01
FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class SlotMap:
    """Mapping from virtual slot to shard.

    A record's slot is a hash of its text, which co-locates duplicates. ``scattered`` holds the hot keys: hashes of texts
    whose duplicates alone would overfill a shard. There are fewer of these than shards. Only their rows are hashed by id.
    """

    shards: tuple[int | None, ...]
    scattered: frozenset[int] = frozenset()
    version: int = 0

    @classmethod
    def load(cls, spark: SparkSession, path: str, n_slots: int = N_SLOTS) -> SlotMap:
        """Load the latest map at ``path``, or return a map of ``n_slots`` unassigned slots if none exists."""
        if not Versions(spark, path).complete():
            return cls((None,) * n_slots)
        rows = sorted(read_published(spark, path).collect())
        hot_hashes = frozenset(text_hash for row in rows for text_hash in row.scattered)
        return cls(tuple(row.shard for row in rows), hot_hashes, rows[0].version)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the map to ``path`` alongside its earlier versions."""
        rows = [
            (slot, shard, [], self.version) for slot, shard in enumerate(self.shards)
        ]
        for text_hash in sorted(self.scattered):
            rows[text_hash % len(rows)][2].append(text_hash)
        df = create_local_df(
            spark,
            rows,
            "virtual_slot int, shard int, scattered array<long>, version int",
        )
        with Versions(spark, path).writing(self.version) as version_dir:
            df.coalesce(1).write.parquet(version_dir)

    def slot_of(self, text_hash: Column, doc_id: Column) -> Column:
        """Return a record's virtual slot."""
        text_slot, id_slot = (
            F.pmod(hash_col, F.lit(len(self.shards)))
            for hash_col in (text_hash, F.xxhash64(doc_id.cast("long")))
        )
        return (
            F.when(text_hash.isin(sorted(self.scattered)), id_slot)
            .otherwise(text_slot)
            .cast("int")
        )

    def shard_of(self, slot: Column) -> Column:
        """Return the shard that a virtual slot is assigned to."""
        return F.get(array_literal(self.shards, "int"), slot)

    def rebalanced(self, slot_sizes: Sequence[int], n_shards: int) -> SlotMap:
        """Evict slots from oversized shards, then move unassigned slots, largest first, to the least loaded shard."""
        shards = [
            shard if shard is not None and shard < n_shards else None
            for shard in self.shards
        ]
        shard_sizes = [0] * n_shards
        target_size = sum(slot_sizes) / n_shards
        for shard, slot_size in zip(shards, slot_sizes):
            if shard is not None:
                shard_sizes[shard] += slot_size

        largest_first = sorted(
            range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]
        )
        if any(
            abs(shard_size - target_size) > TOLERANCE * target_size
            for shard_size in shard_sizes
        ):
            for slot in largest_first:
                if shards[slot] is not None and 0 < slot_sizes[slot] < 2 * (
                    shard_sizes[shards[slot]] - target_size
                ):
                    shard_sizes[shards[slot]] -= slot_sizes[slot]
                    shards[slot] = None

        shard_heap = sorted(zip(shard_sizes, range(n_shards)))
        round_robin = itertools.cycle(range(n_shards))
        for slot in largest_first:
            if shards[slot] is None and slot_sizes[slot]:
                shard_size, shards[slot] = shard_heap[0]
                heapq.heapreplace(
                    shard_heap, (shard_size + slot_sizes[slot], shards[slot])
                )
            elif shards[slot] is None:
                shards[slot] = next(round_robin)
        return replace(self, shards=tuple(shards))


def assign_shards(
    docs: DataFrame, n_shards: int, path: str, n_slots: int = N_SLOTS
) -> DataFrame:
    """Rebalance the slot map at ``path`` for ``docs``, save it if it changed, and assign every row to a shard.

    Returns doc_id, size, text_crc32, virtual_slot, shard, map_version and ``position``, the zero-based row number
    within a shard, ordered by slot and id. The size of a null or empty text is just the record overhead. Records are
    never split, so the largest slot limits how evenly shards can be balanced. Duplicate rows and rows with null ids
    each get a position, other columns are ignored regardless of name, and empty input returns no rows. ``n_slots``
    applies only when creating a new map.
    """
    spark, text = docs.sparkSession, text_or_empty()
    stored_map = SlotMap.load(spark, path, n_slots)
    if not 0 < n_shards <= len(stored_map.shards):
        raise ValueError(
            f"n_shards must be between 1 and the number of slots, {len(stored_map.shards)}"
        )
    size = (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    records = checkpoint(
        docs.select(
            "doc_id",
            size,
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        )
    )

    updated_map = replace(stored_map, scattered=frozenset())
    slot_sizes, slot_counts = _compute_slot_stats(records, updated_map)
    target_size = sum(slot_sizes) / n_shards
    if oversized_slots := [
        slot for slot, slot_size in enumerate(slot_sizes) if slot_size > target_size
    ]:
        by_hash = (
            _with_slot(records, updated_map)
            .filter(F.col("virtual_slot").isin(oversized_slots))
            .groupBy("hash")
        )
        hot_keys = by_hash.agg(
            ((F.sum("size") > target_size) & (F.count("*") > 1)).alias("is_heavy")
        ).filter("is_heavy")
        updated_map = replace(
            updated_map, scattered=frozenset(row.hash for row in hot_keys.collect())
        )
        slot_sizes, slot_counts = _compute_slot_stats(records, updated_map)
    updated_map = updated_map.rebalanced(slot_sizes, n_shards)
    if updated_map != stored_map:
        updated_map = replace(updated_map, version=stored_map.version + 1)
        updated_map.save(spark, path)

    assigned = _with_slot(records, updated_map).withColumn(
        "shard", updated_map.shard_of(F.col("virtual_slot"))
    )
    shard_counts = [0] * n_shards
    for shard, count in zip(updated_map.shards, slot_counts):
        shard_counts[shard] += count
    shard_offset = F.get(
        array_literal(itertools.accumulate(shard_counts, initial=0), "long"),
        F.col("shard"),
    )
    # Number rows by range, not per slot, to avoid skew: duplicates of a short text can be a third of the rows and
    # still fit in one shard.
    numbered = number_rows(assigned, ["shard", "virtual_slot", "doc_id", "hash"]).rows
    new_columns = {
        "map_version": F.lit(updated_map.version),
        "position": F.col(POSITION) - shard_offset,
    }
    return numbered.withColumns(new_columns).drop("hash", POSITION)


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> str:
    """Write one ``shard=N`` Parquet partition per shard, and return the new version directory that contains them.

    Each row has its ``virtual_slot`` and a ``document`` struct with all columns of ``docs``, so column names cannot
    collide. A large shard is written by multiple tasks; reading its files in name order yields rows in position order.
    Every row is written unchanged, including duplicates and null, empty or long texts. Empty shards have no directory.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64(text_or_empty())
    slot = slot_map.slot_of(text_hash, F.col("doc_id")).alias("virtual_slot")
    df = docs.select(slot, text_hash.alias("hash"), F.struct("*").alias("document"))
    df = df.withColumn("shard", slot_map.shard_of(F.col("virtual_slot")))
    sort_keys = ["shard", "virtual_slot", "document.doc_id", "hash"]
    df = df.repartitionByRange(
        estimate_num_partitions(spark, total_text_bytes(docs), FILE_BYTES), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    with Versions(spark, path).writing() as version_dir:
        df.drop("hash").write.partitionBy("shard").parquet(version_dir)
    return version_dir


def _with_slot(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    return records.withColumn(
        "virtual_slot", slot_map.slot_of(F.col("hash"), F.col("doc_id"))
    )


def _compute_slot_stats(
    records: DataFrame, slot_map: SlotMap
) -> tuple[list[int], list[int]]:
    """Return the total bytes and the record count of each slot."""
    slot_sizes = [0] * len(slot_map.shards)
    slot_counts = [0] * len(slot_map.shards)
    stats = (
        _with_slot(records, slot_map)
        .groupBy("virtual_slot")
        .agg(F.sum("size"), F.count("*"))
    )
    for slot, size, count in stats.collect():
        slot_sizes[slot], slot_counts[slot] = size, count
    return slot_sizes, slot_counts
