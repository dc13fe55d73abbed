"""Per-document word shingle sets, compressed to the shingles shared with other documents.

Shingles are hashed to 64 bits and counted across the corpus. A shingle that occurs in only one document counts
toward that document's set size and is then dropped. The rest are grouped into *bundles*: all the shingles
that occur in exactly the same documents. Two sets share either all of a bundle or none of it, so intersection
sizes are sums of bundle weights, and a long shared passage needs only one entry.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.corpus import total_text_bytes, select_texts
from lapsewise.llm.exchange import Exchange
from lapsewise.runtime import shuffle_partitions

BUCKET_BYTES = 8 << 20
SLICES_PER_BUCKET = 4
MIN_BUCKETS = 128

# Shingles with roughly this document frequency would overload a bucket. The most frequent are partitioned by document.
HOT_HOLDERS = 250_000
MAX_HOT_SHINGLES = 1_000_000
SIGHTINGS_OF_HOT = 32


def shingle_sets(
    docs: DataFrame, width: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with its shingle set ``size`` and its ``bundles`` (holders, bundle, weight), rarest first.

    ``holders`` is the bundle's document frequency. Each task counts the shingles of ``bucket_bytes`` of text at a
    time, using about ten times that much memory. This setting does not affect the result.
    """
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    n_buckets = max(MIN_BUCKETS, math.ceil(total_text_bytes(texts) / bucket_bytes))
    exchange = Exchange.between(
        bucket_bytes // SLICES_PER_BUCKET, n_buckets, bucket_bytes
    )
    n_addresses = exchange.n_addresses
    hot_shingles = docs.sparkSession.sparkContext.broadcast(
        _find_hot_shingles(texts, width)
    )

    # Shuffle addresses span three ranges: shingles by hash, hot shingles by document, and set sizes by document.
    def route_postings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        ids = batch["doc_id"].to_numpy()
        doc_addresses = arrays.bucket_of(arrays.scramble(ids), n_addresses)
        shingles, row_indices = _distinct_shingles(batch["text"], width)
        addresses = arrays.bucket_of(shingles, n_addresses)
        if len(hot_shingles.value):
            addresses = np.where(
                arrays.find_indices(shingles, hot_shingles.value) < 0,
                addresses,
                n_addresses + doc_addresses[row_indices],
            )
        yield addresses, ids[row_indices], shingles
        yield 2 * n_addresses + doc_addresses, ids, np.bincount(
            row_indices, minlength=len(ids)
        ).astype(np.uint64)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slices in itertools.batched(
            arrays.slice_batches(batches, size=exchange.part_bytes),
            exchange.parts_per_row,
        ):
            postings = itertools.chain.from_iterable(map(route_postings, slices))
            yield arrays.pack_postings(*map(np.concatenate, zip(*postings)))

    def aggregate_postings(
        key: tuple[pa.Scalar, ...], packets: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        handler = (_bundle_shingles, _bundle_hot_shingles, _encode_set_sizes)[
            key[0].as_py() // n_addresses
        ]
        for bucket in _buckets(packets, exchange.buckets_per_address):
            columns = handler(*arrays.unpack_postings(bucket))
            yield pa.record_batch(
                list(columns), names=["doc_id", "holders", "bundle", "weight"]
            )

    partial_bundles = (
        texts.mapInArrow(emit_postings, arrays.POSTINGS_SCHEMA)
        .repartitionById(min(n_addresses, shuffle_partitions(docs.sparkSession)), "to")
        .groupBy("to")
        .applyInArrow(
            aggregate_postings, "doc_id long, holders long, bundle long, weight long"
        )
    )
    bundles = partial_bundles.groupBy("doc_id", "holders", "bundle").agg(
        F.sum("weight").alias("weight")
    )
    is_size_row = F.col("holders") == 0
    return bundles.groupBy("doc_id").agg(
        F.max(F.when(is_size_row, F.col("weight"))).alias("size"),
        F.sort_array(
            F.collect_list(
                F.when(~is_size_row, F.struct("holders", "bundle", "weight"))
            )
        ).alias("bundles"),
    )


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and the row index of each hash."""
    words = arrays.WordBatch.of(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle width still produces a single shingle.
    offsets = arrays.lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    shingles = arrays.rolling_hashes(padded, width)[
        arrays.concat_ranges(offsets[:-1], counts)
    ]
    for doc_shingles in np.split(shingles, np.cumsum(counts)):
        doc_shingles.sort()
    row_indices = np.repeat(np.arange(len(counts)), counts)
    run_starts, _ = arrays.find_runs(row_indices, shingles)
    return shingles[run_starts], row_indices[run_starts]


def _find_hot_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate the hot shingles from a sample. This only mitigates skew: any choice gives the same intersection sizes."""

    def emit_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            yield pa.record_batch(
                {"shingle": _distinct_shingles(batch["text"], width)[0].view(np.int64)}
            )

    sample = texts.sample(min(1.0, SIGHTINGS_OF_HOT / HOT_HOLDERS), seed=0)
    shingle_counts = (
        sample.mapInArrow(emit_shingles, "shingle long").groupBy("shingle").count()
    )
    hot_shingles = (
        shingle_counts.filter(F.col("count") >= SIGHTINGS_OF_HOT)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_SHINGLES)
    )
    return hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64)


def _buckets(packets: Iterator[pa.RecordBatch], n_buckets: int) -> Iterator[pa.Table]:
    """Yield one address's postings bucket by bucket. Equal values share a bucket, and buffered postings stay packed."""
    if n_buckets == 1:
        yield pa.Table.from_batches(packets)
        return
    postings = (
        arrays.unpack_postings(pa.table(batch))
        for batch in arrays.slice_batches(packets, "value")
    )
    bucketed = pa.Table.from_batches(
        arrays.pack_postings(values % n_buckets, ids, values)
        for ids, values in postings
    )
    for bucket in pc.unique(bucketed["to"]):
        yield bucketed.filter(pc.equal(bucketed["to"], bucket))


def _bundle_shingles(ids: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, ...]:
    """Group shared shingles into bundles keyed by the sum of their doc id hashes, and emit each document's bundle weights."""
    order = np.argsort(shingles)
    _, n_postings = arrays.find_runs(shingles[order])
    shared_indices = order[np.repeat(n_postings > 1, n_postings)]
    ids, shingles = _distinct_postings(ids[shared_indices], shingles[shared_indices])

    run_starts, doc_freqs = arrays.find_runs(shingles)
    bundle_ids = np.add.reduceat(arrays.scramble(ids), run_starts).view(np.int64)
    bundle_ids, first_indices, weights = np.unique(
        bundle_ids, return_index=True, return_counts=True
    )
    doc_freqs = doc_freqs[first_indices]
    member_ids = ids[arrays.concat_ranges(run_starts[first_indices], doc_freqs)]
    return member_ids, *(
        np.repeat(column, doc_freqs) for column in (doc_freqs, bundle_ids, weights)
    )


def _bundle_hot_shingles(
    ids: np.ndarray, shingles: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Emit each hot shingle as its own bundle with weight 1."""
    ids, shingles = _distinct_postings(ids, shingles)
    return ids, np.full_like(ids, HOT_HOLDERS), shingles, np.ones_like(ids)


def _encode_set_sizes(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encode each set size as the weight of a sentinel bundle with ``holders`` set to 0."""
    ids, sizes = _distinct_postings(ids, sizes)
    return ids, np.zeros_like(ids), sizes, sizes


def _distinct_postings(
    ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, values))
    first_indices = order[arrays.find_runs(values[order], ids[order])[0]]
    return ids[first_indices], values[first_indices]
