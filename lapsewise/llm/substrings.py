"""Exact substring deduplication using fixed-block anchors.

Each text is split into blocks of half a window, so every window contains a complete block. The blocks are
indexed, then probed with the half window starting at every word of every text. Each hit is shuffled to its anchor's
partition with its document id, position and surrounding words. There, the hits of an anchor are extended against each
other by comparing the actual words, and extensions with the same alignment are merged into a maximal repeat. Hashes
only select candidates, so a collision costs time but never changes the result.

Hits are extended together rather than pairwise, so the cost of a passage is linear in the number of documents that
share it. Documents are hash-partitioned by id into *groups* of a few megabytes. To avoid skew, each group emits every
anchor and excerpt only once, and the windows of a frequent anchor are spread across all partitions. The texts are
shuffled once and read three times: to probe, to extend hits and to remove repeats.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.corpus import estimate_num_partitions, total_text_bytes, select_texts
from lapsewise.llm.exchange import Exchange

BUCKET_BYTES = 12 << 20
GROUPS_PER_BUCKET = 4
# An anchor that occurs in more than this many groups is treated as frequent.
MAX_GROUPS_PER_OWNER = 256

_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, kept_text string, "
    "repeats array<struct<start: long, end: long, source_id: long, source_start: long>>"
)


def remove_repeats(
    docs: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also occurs earlier, ordered by id and position.

    Returns doc_id, n_words, n_removed, ``kept_text`` (the remaining words, joined by spaces) and ``repeats``. A repeat
    is a span of words, end exclusive, that equals the span at ``source_start`` in ``source_id``, where each of its
    windows first occurs. It ends only where the words differ or an earlier source matches. Windows are matched
    against the original input and may overlap their source.

    A null or empty text has no words, a text shorter than a window loses none, and long texts are not truncated.
    Duplicate rows count as one document. Different texts with the same id are ordered by text. Rows with a
    null id cannot be ordered and are dropped. Other columns are ignored regardless of name, and empty input
    returns no rows.

    Each task matches the hashes of ``bucket_bytes`` of text at a time, using about ten times that much memory.
    This setting does not affect the result.
    """
    if window < 1:
        raise ValueError("window must be positive")
    spark = docs.sparkSession
    texts = select_texts(docs).filter(F.col("doc_id").isNotNull())
    n_bytes = total_text_bytes(texts)
    group_bytes = bucket_bytes // GROUPS_PER_BUCKET
    exchange = Exchange.between(
        group_bytes, estimate_num_partitions(spark, n_bytes, bucket_bytes), bucket_bytes
    )
    n_addresses = exchange.n_addresses
    n_groups = estimate_num_partitions(spark, n_bytes, group_bytes)
    group_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_groups)).cast("int")

    def group_texts() -> GroupedData:
        # Re-alias the columns to avoid ambiguous references in a cogroup where one side derives from the other.
        return texts.select(
            group_id.alias("group"),
            *(F.col(name).alias(name) for name in texts.columns),
        ).groupBy("group")

    def build_excerpts(rows: pa.Table, packets: pa.Table) -> _Excerpts:
        return _Excerpts(
            _DocumentGroup(rows, window),
            packets.select(["anchor"]).drop_null(),
            n_addresses,
        )

    anchors = group_texts().applyInArrow(
        lambda rows: _emit_anchors(_DocumentGroup(rows, window), n_addresses),
        arrays.packet_schema("sender", "anchor"),
    )
    matches = (
        exchange.gathered(anchors)
        .groupBy("to")
        .applyInArrow(
            lambda packets: _match_anchors(packets, exchange.buckets_per_address),
            arrays.packet_schema("anchor"),
        )
    )
    hits = exchange.gathered(matches)
    excerpts = (
        group_texts()
        .cogroup(hits.groupBy("to"))
        .applyInArrow(
            lambda rows, packets: build_excerpts(rows, packets).posted(n_groups),
            arrays.packet_schema("sender", "spot", "doc_id", "place")
            + ", words array<string>",
        )
    )
    repeats = (
        exchange.gathered(excerpts)
        .groupBy("to")
        .applyInArrow(
            lambda packets: _extend_hits(packets, window),
            arrays.packet_schema("spot", "n_windows", "doc_id", "place"),
        )
    )
    hits_and_repeats = hits.unionByName(
        exchange.gathered(repeats), allowMissingColumns=True
    ).groupBy("to")
    return (
        group_texts()
        .cogroup(hits_and_repeats)
        .applyInArrow(
            lambda rows, packets: _remove_repeated_spans(
                build_excerpts(rows, packets),
                packets.drop_columns("anchor").drop_null(),
            ),
            _RESULT_SCHEMA,
        )
    )


class _DocumentGroup:
    """One group's sorted documents, with their words concatenated.

    Per-word arrays are indexed by offset within the group (``spot``). ``place`` is a word's position in its document.
    """

    def __init__(self, rows: pa.Table, window: int) -> None:
        self.number = rows["group"][0].as_py()
        self.window = window
        self.block = (window + 1) // 2
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = rows["doc_id"].to_numpy()
        texts = rows["text"].combine_chunks()
        distinct_indices, _ = arrays.find_runs(
            ids, texts.dictionary_encode().indices.to_numpy()
        )
        self.ids = ids[distinct_indices]
        self.words = arrays.WordBatch.of(texts.take(distinct_indices))

        counts = self.words.counts
        self.row = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.place = arrays.concat_ranges(np.zeros_like(counts), counts).astype(
            np.int32
        )
        n_remaining = counts[self.row] - self.place
        self.starts_probe = n_remaining >= self.block
        self.starts_window = n_remaining >= window
        self.starts_block = self.starts_probe & (self.place % self.block == 0)
        self.hashes = arrays.rolling_hashes(self.words.hashes(), self.block)

    def anchors(self, n_addresses: int) -> np.ndarray:
        """Return 64-bit anchor keys: the shuffle address in the upper 32 bits, then 31 hash bits and an unset flag bit."""
        return (
            arrays.bucket_of(self.hashes, n_addresses).astype(np.uint64) << 32
            | self.hashes & 0xFFFFFFFE
        )

    def joined(self, offsets: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the words at ``offsets`` into space-separated strings of ``counts`` words each."""
        return pc.binary_join(
            arrays.to_list_array(
                self.words.values.take(offsets).cast(pa.string()), counts
            ),
            " ",
        )


class _Excerpts:
    """A group's hits, each with the text of the windows assigned to it.

    Each window is assigned to its minimum-hash hit, so identical windows reach the same partition. A window whose
    hits are all frequent becomes its own excerpt and is partitioned by a hash of all its words.
    """

    def __init__(self, group: _DocumentGroup, hits: pa.Table, n_addresses: int) -> None:
        anchors = group.anchors(n_addresses)
        n_probes = group.window - group.block + 1
        flagged_anchors = np.sort((anchors | group.starts_block)[group.starts_probe])
        hit_anchors = np.concatenate(
            [
                arrays.unpack_column(hits, "anchor", np.uint64),
                flagged_anchors[_is_hit(flagged_anchors)] >> 1 << 1,
            ]
        )
        is_hit = group.starts_probe & (
            arrays.find_indices(anchors, hit_anchors >> 1 << 1) >= 0
        )
        is_rare = is_hit & (
            arrays.find_indices(anchors | 1, hit_anchors[hit_anchors & 1 == 1]) < 0
        )

        window_starts = np.flatnonzero(
            group.starts_window & _dilate_mask(is_hit[::-1], n_probes)[::-1]
        )
        priorities = np.where(is_rare, group.hashes >> 1, ~np.uint64(0))
        minimizers = window_starts + priorities[
            window_starts[:, None] + np.arange(n_probes)
        ].argmin(axis=1)
        excerpt_keys = np.where(is_rare[minimizers], minimizers, ~window_starts)
        run_starts, self.n_windows = arrays.find_runs(
            excerpt_keys, window_starts - np.arange(len(window_starts))
        )
        self.group = group
        self.spots = window_starts[run_starts]
        minimizers = minimizers[run_starts]

        window_hashes = (
            arrays.scramble(group.hashes[self.spots])
            + group.hashes[self.spots + n_probes - 1]
        )
        self.routes = arrays.scramble(
            np.where(is_rare[minimizers], group.hashes[minimizers], window_hashes)
        )
        n_words = self.n_windows + group.window - 1
        self.texts = group.joined(arrays.concat_ranges(self.spots, n_words), n_words)
        self.originals = self.spots[pc.index_in(self.texts, self.texts).to_numpy()]

    def posted(self, n_partitions: int) -> pa.Table:
        """Emit the first occurrence of each distinct excerpt, packed by target partition."""
        partitions = arrays.bucket_of(self.routes, n_partitions)
        distinct_indices = np.flatnonzero(self.originals == self.spots)
        distinct_indices = distinct_indices[np.argsort(partitions[distinct_indices])]
        group = self.group
        offsets = self.spots[distinct_indices]
        packets = arrays.pack_columns(
            partitions[distinct_indices],
            sender=np.full(len(distinct_indices), group.number, np.int32),
            spot=offsets.astype(np.int32),
            doc_id=group.ids[group.row[offsets]],
            place=group.place[offsets],
        )
        words = arrays.to_list_array(
            self.texts.take(distinct_indices),
            arrays.find_runs(partitions[distinct_indices])[1],
        )
        return pa.table(packets.append_column("words", words))


def _emit_anchors(group: _DocumentGroup, n_addresses: int) -> pa.Table:
    """Emit each distinct probe to its shuffle address, with the lowest bit set if it is also a block."""
    flagged_anchors = np.sort(
        (group.anchors(n_addresses) | group.starts_block)[group.starts_probe]
    )
    run_starts, run_lengths = arrays.find_runs(flagged_anchors >> 1)
    flagged_anchors = flagged_anchors[run_starts + run_lengths - 1]
    sender = np.full(len(flagged_anchors), group.number, np.int32)
    return pa.table(
        arrays.pack_columns(
            flagged_anchors >> 32,
            sender=sender,
            anchor=flagged_anchors.astype(np.uint32),
        )
    )


def _match_anchors(packets: pa.Table, n_buckets: int) -> pa.Table:
    """Emit each matched anchor to every group that contains it, with the lowest bit set if it is frequent."""
    flagged_anchors = arrays.unpack_column(packets, "anchor", np.uint32)
    buckets = (flagged_anchors >> 1) % n_buckets

    def find_hits(bucket: int) -> np.ndarray:
        indices = np.flatnonzero(buckets == bucket)
        indices = indices[np.argsort(flagged_anchors[indices])]
        return indices[_is_hit(flagged_anchors[indices])]

    hits = np.concatenate([find_hits(bucket) for bucket in range(n_buckets)])
    anchors = (
        np.uint64(packets["to"][0].as_py() << 32) | flagged_anchors[hits] >> 1 << 1
    )
    _, n_groups = arrays.find_runs(anchors)
    anchors |= np.repeat(n_groups > MAX_GROUPS_PER_OWNER, n_groups)
    return pa.table(
        arrays.pack_columns(
            arrays.unpack_column(packets, "sender", np.int32)[hits], anchor=anchors
        )
    )


def _extend_hits(packets: pa.Table, window: int) -> pa.Table:
    """Emit to each group the runs of its windows that exactly match a run in an earlier excerpt."""
    senders, offsets, positions = (
        arrays.unpack_column(packets, name, np.int32)
        for name in ("sender", "spot", "place")
    )
    ids = arrays.unpack_column(packets, "doc_id", np.int64)
    words = arrays.WordBatch.of(packets["words"].combine_chunks().flatten())
    order = np.lexsort((offsets, ids))
    n_windows = words.counts[order] - window + 1
    excerpt_indices = np.repeat(order, n_windows)
    window_offsets = arrays.concat_ranges(0 * order, n_windows).astype(np.int32)

    ngram_ids = _compute_ngram_ids(words.values, window)[
        arrays.lengths_to_offsets(words.counts)[excerpt_indices] + window_offsets
    ]
    first_indices = arrays.find_indices(ngram_ids, ngram_ids)
    duplicates = np.flatnonzero(first_indices < np.arange(len(first_indices)))
    sources = first_indices[duplicates]
    run_starts, run_lengths = arrays.find_runs(
        excerpt_indices[duplicates],
        excerpt_indices[sources],
        duplicates - sources,
        duplicates - np.arange(len(duplicates)),
    )
    duplicates = duplicates[run_starts]
    sources = sources[run_starts]
    packets = arrays.pack_columns(
        senders[excerpt_indices[duplicates]],
        spot=offsets[excerpt_indices[duplicates]] + window_offsets[duplicates],
        n_windows=run_lengths.astype(np.int32),
        doc_id=ids[excerpt_indices[sources]],
        place=positions[excerpt_indices[sources]] + window_offsets[sources],
    )
    return pa.table(packets)


def _compute_ngram_ids(words: pa.Array, n_words: int) -> np.ndarray:
    """Assign a collision-free id to the n-gram of ``n_words`` words at each position, using prefix doubling."""
    ngram_ids = words.dictionary_encode().indices.to_numpy()
    length = 1
    while step := min(length, n_words - length):
        pairs = pa.array(ngram_ids[:-step].astype(np.int64) << 32 | ngram_ids[step:])
        ngram_ids = pairs.dictionary_encode().indices.to_numpy()
        length = length + step
    return ngram_ids


def _remove_repeated_spans(excerpts: _Excerpts, repeats: pa.Table) -> pa.Table:
    """Merge adjacent confirmed runs with the same alignment into spans, and remove them from the texts."""
    group = excerpts.group
    is_duplicate = excerpts.originals != excerpts.spots
    source_ids = group.ids[group.row]
    source_positions = group.place.astype(np.int64)
    offsets, n_windows, positions = (
        arrays.unpack_column(repeats, name, np.int32)
        for name in ("spot", "n_windows", "place")
    )
    confirmed = arrays.concat_ranges(offsets, n_windows)
    source_ids[confirmed] = np.repeat(
        arrays.unpack_column(repeats, "doc_id", np.int64), n_windows
    )
    source_positions[confirmed] = arrays.concat_ranges(positions, n_windows)
    duplicates = arrays.concat_ranges(
        excerpts.spots[is_duplicate], excerpts.n_windows[is_duplicate]
    )
    originals = arrays.concat_ranges(
        excerpts.originals[is_duplicate], excerpts.n_windows[is_duplicate]
    )
    source_ids[duplicates], source_positions[duplicates] = (
        source_ids[originals],
        source_positions[originals],
    )

    window_starts = np.sort(np.concatenate([confirmed, duplicates]))
    alignment = (
        group.row[window_starts],
        source_ids[window_starts],
        source_positions[window_starts] - window_starts,
    )
    span_starts, run_lengths = arrays.find_runs(
        *alignment, window_starts - np.arange(len(window_starts))
    )
    span_starts = window_starts[span_starts]
    positions = group.place[span_starts].astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [
            positions,
            positions + run_lengths + group.window - 1,
            source_ids[span_starts],
            source_positions[span_starts],
        ],
        ["start", "end", "source_id", "source_start"],
    )
    is_removed = _dilate_mask(
        np.bincount(window_starts, minlength=len(group.row)) > 0, group.window
    )
    n_removed = np.bincount(group.row[is_removed], minlength=len(group.ids))
    return pa.table(
        {
            "doc_id": group.ids,
            "n_words": group.words.counts,
            "n_removed": n_removed,
            "kept_text": group.joined(
                np.flatnonzero(~is_removed), group.words.counts - n_removed
            ),
            "repeats": arrays.to_list_array(
                spans, np.bincount(group.row[span_starts], minlength=len(group.ids))
            ),
        }
    )


def _is_hit(flagged_anchors: np.ndarray) -> np.ndarray:
    """Return a mask of the anchors that occur more than once, and at least once as a block. The input must be sorted."""
    run_starts, run_lengths = arrays.find_runs(flagged_anchors >> 1)
    return np.repeat(
        (run_lengths > 1) & (flagged_anchors[run_starts + run_lengths - 1] & 1 == 1),
        run_lengths,
    )


def _dilate_mask(mask: np.ndarray, width: int) -> np.ndarray:
    """Extend each true value forward to cover ``width`` positions, including its own."""
    dilated = mask.copy()
    for shift in range(1, width):
        dilated[shift:] |= mask[:-shift]
    return dilated
