"""Test shard assignment through virtual slots and the slot-to-shard map."""

import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewise.llm.sharding import SlotMap, assign_shards, write_shards
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(i % 900, 5 + i % 30)) for i in range(1000)),
    *["hot " * 25] * 500,
]
ROWS = [*enumerate(TEXTS), (None, "no id"), (3, "one")]


def assert_shards_balanced(assignments, n_shards):
    shard_sizes = [
        sum(row.size for row in assignments if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(shard_sizes) == sum(row.size for row in assignments)
    assert max(shard_sizes) < 1.02 * min(shard_sizes)


def test_shards_are_balanced_with_contiguous_positions_despite_hot_key(spark, tmp_path):
    assignments = assign_shards(documents(spark, ROWS), 8, str(tmp_path)).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    assert_rows_equal(
        [row[:3] for row in assignments],
        [(doc_id, len(raw) + 16, zlib.crc32(raw)) for doc_id, raw in encoded],
    )
    assert_shards_balanced(assignments, 8)
    for shard, count in Counter(row.shard for row in assignments).items():
        assert sorted(
            row.position for row in assignments if row.shard == shard
        ) == list(range(count))
    shards_per_checksum = Counter(
        checksum for checksum, _ in {(row.text_crc32, row.shard) for row in assignments}
    )
    assert [checksum for checksum, n in shards_per_checksum.items() if n > 1] == [
        zlib.crc32(TEXTS[-1].encode())
    ]


def test_duplicates_span_shards_only_while_they_exceed_shard_size(spark, tmp_path):
    rows = list(enumerate([*(f"pair {i // 2}" for i in range(600)), *["hot"] * 300]))
    assignments_df = assign_shards(documents(spark, rows), 4, str(tmp_path), n_slots=32)
    assert_rows_equal(
        assignments_df.select("doc_id", "shard", "position"),
        brute_force.shard_places(rows, 4, n_slots=32),
    )
    assert (
        assignments_df.filter("doc_id < 600")
        .select("text_crc32", "shard")
        .distinct()
        .count()
        == 300
    )

    reassigned_df = assign_shards(documents(spark, rows[:610]), 4, str(tmp_path))
    assert reassigned_df.select("text_crc32", "shard").distinct().count() == 301
    assert not SlotMap.load(spark, str(tmp_path)).scattered


def test_rebalancing_updates_slot_map_with_minimal_data_movement(spark, tmp_path):
    docs = documents(spark, enumerate(TEXTS))
    initial, rerun, scaled_up, scaled_down = (
        sorted(assign_shards(docs, n, str(tmp_path)).collect()) for n in (8, 8, 9, 7)
    )
    assert rerun == initial
    assert [
        assignments[0].map_version for assignments in (initial, scaled_up, scaled_down)
    ] == [1, 2, 3]
    assert_shards_balanced(scaled_up, 9)
    assert_shards_balanced(scaled_down, 7)
    moved_bytes = sum(
        old.size for old, new in zip(initial, scaled_up) if old.shard != new.shard
    )
    assert moved_bytes < 1.05 / 9 * sum(row.size for row in initial)
    assert all(
        old.shard == new.shard
        for old, new in zip(scaled_up, scaled_down)
        if old.shard < 7
    )


def test_written_shards_are_sorted_by_position(spark, tmp_path):
    docs = documents(spark, enumerate([*TEXTS, "long " * 200_000]))
    map_path = str(tmp_path / "map")
    assignments = sorted(
        assign_shards(docs, 3, map_path).collect(),
        key=lambda row: (row.shard, row.position),
    )
    output_dir = write_shards(
        docs, SlotMap.load(spark, map_path), str(tmp_path / "shards")
    )
    files = sorted(Path(output_dir).glob("shard=*/*.parquet"))
    rows = (
        (file.parent.name, row)
        for file in files
        for row in pq.read_table(file)["document"].to_pylist()
    )
    written = [(shard, row["doc_id"]) for shard, row in rows]
    assert written == [(f"shard={row.shard}", row.doc_id) for row in assignments]


def test_empty_input_returns_no_rows_and_more_shards_than_slots_raises(spark, tmp_path):
    assert (
        assign_shards(documents(spark, []), 4, str(tmp_path), n_slots=16).count() == 0
    )
    with pytest.raises(ValueError, match="16"):
        assign_shards(documents(spark, []), 17, str(tmp_path))
