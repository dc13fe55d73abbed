"""Batch packed hashes to keep per-row shuffle overhead low as the number of buckets grows.

Each chunk of input text (a *part*) emits one row of packed hashes per bucket. The bucket count grows with the corpus,
so at terabyte scale each row would hold a single hash, multiplying the shuffle cost. Two techniques avoid this: the
map side merges the rows of several parts, and several buckets share one shuffle destination (an *address*), whose task
separates them again. Packed hashes use little memory, and the expensive work still runs one part or bucket at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lapsewise.llm import arrays

# In bytes of source text: the target per row, the maximum buffered per map task, and the maximum per address.
# Rows meet the target for corpora up to 16 TiB, and still hold about twenty hashes at 100 TB.
ROW_BYTES = 1 << 10
MAX_GATHERED_BYTES = 64 << 20
MAX_ADDRESS_BYTES = 256 << 20
# Arrow bytes per byte of source text when each row holds a single hash.
THIN_ROW_FACTOR = 4


@dataclass(frozen=True)
class Exchange:
    """Batching plan for shuffling parts to buckets. It affects only the shuffle size, never the result."""

    n_addresses: int
    buckets_per_address: int
    parts_per_row: int
    part_bytes: int

    @classmethod
    def between(cls, part_bytes: int, n_buckets: int, bucket_bytes: int) -> Exchange:
        """Plan an exchange that reaches the target row size, balancing the batching between map and reduce sides."""
        batch_factor = ROW_BYTES * n_buckets / part_bytes
        max_parts = max(1, MAX_GATHERED_BYTES // part_bytes)
        max_buckets = max(1, MAX_ADDRESS_BYTES // bucket_bytes)
        buckets_per_address = min(
            max(math.isqrt(int(batch_factor)), math.ceil(batch_factor / max_parts)),
            max_buckets,
        )
        parts_per_row = min(math.ceil(batch_factor / buckets_per_address), max_parts)
        return cls(
            math.ceil(n_buckets / buckets_per_address),
            buckets_per_address,
            parts_per_row,
            part_bytes,
        )

    def gathered(self, packed_rows: DataFrame) -> DataFrame:
        """Within each task, merge rows from ``arrays.pack_columns`` that share a destination."""
        flush_bytes = THIN_ROW_FACTOR * self.parts_per_row * self.part_bytes

        def merge_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, n_bytes = [], 0
            for batch in batches:
                buffer.append(batch)
                n_bytes += batch.nbytes
                if n_bytes >= flush_bytes:
                    yield _merge_by_destination(buffer)
                    buffer, n_bytes = [], 0
            if buffer:
                yield _merge_by_destination(buffer)

        return (
            packed_rows.mapInArrow(merge_batches, packed_rows.schema)
            if self.parts_per_row > 1
            else packed_rows
        )


def _merge_by_destination(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return one row per destination, concatenating the values of each binary and list column."""
    packed_rows = pa.concat_batches(batches).sort_by("to")
    starts, lengths = arrays.find_runs(packed_rows["to"].to_numpy())

    def concat_runs(values: pa.Array) -> pa.Array:
        if pa.types.is_list(values.type):
            return pa.ListArray.from_arrays(
                values.offsets.take(arrays.lengths_to_offsets(lengths)), values.values
            )
        return pc.binary_join(arrays.to_list_array(values, lengths), b"")

    return pa.record_batch(
        [packed_rows["to"].take(starts), *map(concat_runs, packed_rows.columns[1:])],
        packed_rows.schema.names,
    )
