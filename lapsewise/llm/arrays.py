"""Executor-side NumPy and Arrow helpers for word splitting, hashing and packing values into shuffle rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

POSTINGS_SCHEMA = "`to` int, distance binary, value binary, least_id long"


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so that working memory scales with ``size`` or the longest row."""
    for batch in batches:
        values = batch[column]
        row_sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        starts, lengths = find_runs(
            np.cumsum(row_sizes.fill_null(0).to_numpy(), dtype=np.int64) // size
        )
        yield from map(batch.slice, starts, lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows that are equal in all columns."""
    n_rows = len(columns[0])
    is_run_start = np.zeros(n_rows, bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=n_rows)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def find_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``value_set``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def bucket_of(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes uniformly to buckets, using their upper 32 bits."""
    return (((hashes >> 32) * np.uint64(n_buckets)) >> 32).astype(np.int32)


@dataclass(frozen=True)
class WordBatch:
    """The flattened words of a batch of texts, with the word count of each text."""

    values: pa.Array
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        return cls(
            tokens.values.filter(is_word),
            np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]


def rolling_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each position, zero-padding past the end."""
    window_hashes = word_hashes.copy()
    for offset in range(1, width):
        window_hashes *= np.uint64(0xD1342543DE82EF95)
        window_hashes[:-offset] += word_hashes[offset:]
    return scramble(window_hashes)


def pack_columns(to: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column's values as raw bytes into one row per destination in ``to``, preserving their order.

    This amortises the shuffle overhead of about 20 bytes per row, which is larger than a hash itself.
    """
    order = np.argsort(to.astype(np.min_scalar_type(to.max(initial=0))), kind="stable")
    starts, lengths = find_runs(to[order])
    packed = {"to": pa.array(to[order[starts]], pa.int32())}
    for name, values in columns.items():
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
            pa.py_buffer(values[order]),
        ]
        packed[name] = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).cast(pa.binary())
    return pa.record_batch(packed)


def pack_postings(
    to: np.ndarray, ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack 64-bit values and their ids with ``pack_columns``, using frame-of-reference encoding for the ids.

    Ids are stored as deltas from the minimum id, in the fewest bytes that fit. With thousands of destinations
    an id rarely repeats within a row, so compression would not reduce their size.
    """
    min_id = ids.min() if len(ids) else np.int64(0)
    deltas = (ids - min_id).astype("<u8")
    width = max(1, -(-int(deltas.max(initial=0)).bit_length() // 8))
    packed_deltas = (
        np.ascontiguousarray(deltas.view(np.uint8).reshape(-1, 8)[:, :width])
        .view(f"V{width}")
        .ravel()
    )
    packets = pack_columns(to, distance=packed_deltas, value=values)
    return packets.append_column("least_id", pa.array(np.full(len(packets), min_id)))


def unpack_postings(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode the ids and values from rows produced by ``pack_postings``. Order is not guaranteed."""
    counts = pc.binary_length(packets["value"]).to_numpy() // 8
    widths = pc.binary_length(packets["distance"]).to_numpy() // counts
    ids, values = [], []
    for width in np.unique(widths):
        width_group = packets.filter(widths == width)
        deltas = np.pad(
            unpack_column(width_group, "distance", np.uint8).reshape(-1, width),
            ((0, 0), (0, 8 - width)),
        )
        ids.append(
            deltas.view("<i8").ravel()
            + np.repeat(width_group["least_id"].to_numpy(), counts[widths == width])
        )
        values.append(unpack_column(width_group, "value", np.int64))
    return np.concatenate(ids), np.concatenate(values)


def unpack_column(packets: pa.Table, name: str, dtype: type) -> np.ndarray:
    """Decode one column of the rows produced by ``pack_columns`` into a flat array."""
    return np.frombuffer(b"".join(packets[name].to_numpy()), dtype)


def packet_schema(*names: str) -> str:
    """Return the Spark DDL schema of the ``pack_columns`` output for the given column names."""
    return ", ".join(["`to` int", *(f"{name} binary" for name in names)])
