"""Exact deduplication using an extendible hash index on shared storage.

Each text is keyed by a hash of its bytes. The directory maps a key's leading bits to a bucket, so each
bucket covers a contiguous key range. An oversized bucket is split on its next bit, and the directory doubles
when the split exceeds its global depth. Each bucket is processed by a single task, which merges identical
texts, chains hash collisions, and writes the bucket's file. The directory tracks each bucket's files,
so an insert rewrites only the affected buckets.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from dataclasses import dataclass
from posixpath import basename

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from lapsewise import filesystem
from lapsewise.llm.corpus import estimate_num_partitions, select_texts, text_or_empty
from lapsewise.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
)
from lapsewise.runtime import (
    array_literal,
    checkpoint,
    create_local_df,
    new_scratch_dir,
)
from lapsewise.sources.versions import Versions

KEY_BITS = 63
BUCKET_BYTES = 128 << 20
ENTRY_OVERHEAD_BYTES = 32

# The directory has at most 2**MAX_DEPTH slots. Beyond that, buckets grow instead of splitting.
MAX_DEPTH = 20
# Extra bits beyond what uniformly distributed keys need. A bucket still oversized at that depth contains a hot key.
SPARE_DEPTH = 3

_ENTRY_SCHEMA = "key long, text string, keep_id long, group_size long, chain_slot int, chain_length long, n_bytes long"
_DIRECTORY_SCHEMA = "bucket int, local_depth int, n_bytes long, files array<string>"


@dataclass(frozen=True)
class Directory:
    """The local depth of each bucket, in key order. A bucket of depth d covers 2**-d of the key space."""

    local_depths: tuple[int, ...] = (0,)

    @property
    def depth(self) -> int:
        """The global depth: the number of leading key bits that select a directory slot."""
        return max(self.local_depths)

    @property
    def first_keys(self) -> list[int]:
        """The inclusive lower bound of each bucket's key range."""
        return list(
            itertools.accumulate(
                (
                    1 << (KEY_BITS - local_depth)
                    for local_depth in self.local_depths[:-1]
                ),
                initial=0,
            )
        )

    def bucket_of(self, key: Column) -> Column:
        """Return the bucket id for a key. A bucket with a lower local depth spans several of the 2**depth slots."""
        n_slots = 1 << self.depth
        slots = [
            bucket
            for bucket, local_depth in enumerate(self.local_depths)
            for _ in range(n_slots >> local_depth)
        ]
        return F.get(array_literal(slots, "int"), _leading_bits(key, self.depth))

    def split(
        self, bytes_by_prefix: dict[int, int], depth: int, capacity: int
    ) -> tuple[Directory, list[int]]:
        """Split buckets until they fit in ``capacity``, given the size of each ``depth``-bit key prefix.

        Returns the new directory and the ids of buckets that are still oversized at that depth.
        """
        cumulative_bytes = list(
            itertools.accumulate(
                (bytes_by_prefix.get(prefix, 0) for prefix in range(1 << depth)),
                initial=0,
            )
        )
        stack = list(reversed(self.local_depths))
        new_depths = []
        oversized = []
        start = 0
        while stack:
            local_depth = stack.pop()
            end = start + (1 << (depth - local_depth))
            if cumulative_bytes[end] - cumulative_bytes[start] > capacity:
                if local_depth < depth:
                    stack += [local_depth + 1, local_depth + 1]
                    continue
                oversized.append(len(new_depths))
            new_depths.append(local_depth)
            start = end
        return Directory(tuple(new_depths)), oversized


@dataclass(frozen=True)
class HashIndex:
    """A persistent index of distinct texts. Each insert writes a new version; a failed insert changes nothing."""

    spark: SparkSession
    location: str
    bucket_bytes: int = BUCKET_BYTES

    def entries(self) -> DataFrame:
        """Return one row per distinct text, with its key, keep_id, group_size, chain position, size and bucket."""
        return self._entries_of(self._buckets()).withColumn(
            "bucket", self.directory().bucket_of(F.col("key"))
        )

    def directory(self) -> Directory:
        """Return the current directory."""
        return Directory(tuple(bucket.local_depth for bucket in self._buckets()))

    def insert(self, docs: DataFrame) -> DataFrame:
        """Insert documents and return doc_id, keep_id, group_size, kept and text_sha256 for each row.

        Among byte-identical texts from this and all earlier inserts, the largest id is kept. Null text is
        treated as empty, and texts are compared in full regardless of length. Duplicate rows are each counted
        and returned. Null ids sort lowest. Other columns are ignored regardless of their names, and empty
        input produces no rows.
        """
        texts = select_texts(docs).withColumn("key", _key(F.col("text")))
        digest = F.sha2("text", 256).alias("text_sha256")
        fingerprints = checkpoint(texts.select("doc_id", "key", digest, _entry_bytes()))
        entries = self._write_version(texts, fingerprints.select("key", "n_bytes"))

        # Each bucket's task has already compared all texts per key, so only hash collisions need a join on the text.
        result_cols = ["keep_id", "group_size"]
        non_colliding = entries.filter("chain_length = 1")
        colliding = entries.filter("chain_length > 1")
        matches = salted_lookup_join(
            fingerprints.drop("n_bytes"),
            non_colliding.select("key", *result_cols),
            ["key"],
            ["doc_id"],
        )
        if not colliding.isEmpty():
            text_matches = lookup_join(
                texts,
                colliding.select("key", "text", *result_cols),
                ["key", "text"],
                ["doc_id"],
            )
            matches = matches.unionByName(
                text_matches.select("doc_id", "key", digest, *result_cols)
            )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return matches.filter(F.col("group_size").isNotNull()).select(
            "doc_id", *result_cols, is_kept, "text_sha256"
        )

    def _write_version(self, texts: DataFrame, sizes: DataFrame) -> DataFrame:
        """Rewrite the buckets affected by ``texts`` and return their entries."""
        old_buckets = self._buckets()
        old_directory = Directory(tuple(bucket.local_depth for bucket in old_buckets))
        incoming_bytes = dict(
            sizes.groupBy(old_directory.bucket_of(F.col("key")))
            .agg(F.sum("n_bytes"))
            .collect()
        )
        existing_entries = self._entries_of(
            [old_buckets[bucket_id] for bucket_id in incoming_bytes]
        )
        rows = texts.select(
            "key",
            "text",
            F.col("doc_id").alias("keep_id"),
            F.lit(1).alias("group_size"),
        )
        rows, sizes = (
            df.unionByName(existing_entries.select(df.columns)) for df in (rows, sizes)
        )
        total_bytes = sum(incoming_bytes.values()) + sum(
            bucket.n_bytes for bucket in old_buckets
        )
        directory, oversized = self._grow(old_directory, sizes, total_bytes)

        rows = rows.withColumn("bucket", directory.bucket_of(F.col("key")))
        if oversized:
            # Splitting cannot separate copies of the same text, so pre-aggregate skewed buckets before repartitioning.
            is_skewed = F.col("bucket").isin(oversized)
            rows = rows.filter(~is_skewed).unionByName(
                _merge_duplicate_entries(rows.filter(is_skewed))
            )
        chain_window = Window.partitionBy("bucket", "key").orderBy("text")
        full_chain_window = chain_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        entries = _merge_duplicate_entries(
            rows.repartitionById(len(directory.local_depths), "bucket")
        ).withColumns(
            {
                "chain_slot": F.row_number().over(chain_window) - 1,
                "chain_length": F.count("*").over(full_chain_window),
            }
        )
        with Versions(self.spark, self.location).writing() as version_dir:
            written = self._write_buckets(entries, version_dir)
            old_first_keys = old_directory.first_keys
            new_buckets = []
            for bucket_id, (key, local_depth) in enumerate(
                zip(directory.first_keys, directory.local_depths)
            ):
                old_bucket = old_buckets[bisect_right(old_first_keys, key) - 1]
                metadata = (
                    written.get(bucket_id, (0, []))
                    if old_bucket.bucket in incoming_bytes
                    else (old_bucket.n_bytes, old_bucket.files)
                )
                new_buckets.append((bucket_id, local_depth, *metadata))
            create_local_df(self.spark, new_buckets, _DIRECTORY_SCHEMA).coalesce(
                1
            ).write.parquet(f"{version_dir}/directory")
        return self._read(_ENTRY_SCHEMA, f"{version_dir}/buckets")

    def _write_buckets(
        self, entries: DataFrame, version_dir: str
    ) -> dict[int, tuple[int, list[str]]]:
        """Write the entries and return each bucket's size in bytes and file paths relative to ``location``."""
        entries.select("*", _entry_bytes()).write.parquet(
            f"{version_dir}/buckets", compression="zstd"
        )
        path = F.concat(
            F.lit(f"{basename(version_dir)}/buckets/"), "_metadata.file_name"
        )
        buckets = (
            self._read("bucket int, n_bytes long", f"{version_dir}/buckets")
            .withColumn("path", path)
            .groupBy("bucket")
        )
        return {
            row.bucket: row[1:]
            for row in buckets.agg(F.sum("n_bytes"), F.collect_set("path")).collect()
        }

    def _grow(
        self, directory: Directory, sizes: DataFrame, total_bytes: int
    ) -> tuple[Directory, list[int]]:
        target_buckets = min(
            estimate_num_partitions(self.spark, total_bytes, self.bucket_bytes),
            1 << (MAX_DEPTH - SPARE_DEPTH),
        )
        depth = max(
            directory.depth,
            min((target_buckets - 1).bit_length() + SPARE_DEPTH, KEY_BITS),
        )
        bytes_by_prefix = sizes.groupBy(_leading_bits(F.col("key"), depth)).agg(
            F.sum("n_bytes")
        )
        return directory.split(
            dict(bytes_by_prefix.collect()),
            depth,
            math.ceil(total_bytes / target_buckets),
        )

    def _buckets(self) -> list[Row]:
        """Return the rows of the current directory. A new index has a single empty bucket."""
        if not (versions := Versions(self.spark, self.location)).complete():
            return [Row(bucket=0, local_depth=0, n_bytes=0, files=[])]
        return sorted(
            self._read(_DIRECTORY_SCHEMA, f"{versions.latest()}/directory").collect()
        )

    def _entries_of(self, buckets: list[Row]) -> DataFrame:
        paths = [
            f"{self.location}/{file}" for bucket in buckets for file in bucket.files
        ]
        return (
            self._read(_ENTRY_SCHEMA, *paths)
            if paths
            else create_local_df(self.spark, [], _ENTRY_SCHEMA)
        )

    def _read(self, schema: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(filesystem.escape_glob, paths)
        )


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run ``HashIndex.insert`` against a new index in the shared scratch directory."""
    return HashIndex(docs.sparkSession, new_scratch_dir(docs.sparkSession)).insert(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row with the largest id and preserving all columns.

    If several rows share that id and text, the one with the lowest row hash is kept.
    """
    dedup_results = checkpoint(
        find_exact_duplicates(docs).select(
            "kept", F.struct("doc_id", "text_sha256").alias("identity")
        )
    )
    join_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    rows = docs.select(join_key.alias("identity"), F.struct("*").alias("document"))
    rows = rows.join(
        broadcast_if_small(dedup_results.filter("NOT kept").select("identity")),
        "identity",
        "left_anti",
    )
    if (
        not dedup_results.filter("kept")
        .groupBy("identity")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        rows = rows.groupBy("identity").agg(
            F.min_by("document", F.xxhash64(F.to_json("document"))).alias("document")
        )
    return rows.select("document.*")


def _key(text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(text), 64 - KEY_BITS)


def _leading_bits(key: Column, n: int) -> Column:
    return F.shiftright(key, KEY_BITS - n).cast("int")


def _entry_bytes() -> Column:
    return (F.octet_length("text").cast("long") + ENTRY_OVERHEAD_BYTES).alias("n_bytes")


def _merge_duplicate_entries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("bucket", "key", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
