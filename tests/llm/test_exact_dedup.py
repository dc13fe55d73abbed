"""Test exact deduplication and its extendible hash index."""

from hashlib import sha256

import pytest

from lapsewise.llm import exact_dedup
from lapsewise.llm.exact_dedup import (
    Directory,
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.comparing import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

LONG_TEXT = "long " * 200_000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    LONG_TEXT + "a",
    LONG_TEXT + "b",
    LONG_TEXT + "a",
    *["hot"] * 40,
]
ROWS = [
    *enumerate(TEXTS, start=-3),
    (100, "twice"),
    (100, "twice"),
    (None, "hot"),
    (None, "only without id"),
]


def expected_dedup_rows(rows, existing_rows=()):
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in [*existing_rows, *rows]
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
            (text or "").encode()
        ).hexdigest()


@pytest.mark.parametrize("key_bits", [63, 3])
def test_only_byte_identical_texts_match_despite_hash_collisions(
    spark, monkeypatch, key_bits
):
    monkeypatch.setattr(exact_dedup, "KEY_BITS", key_bits)
    assert_rows_equal(
        find_exact_duplicates(documents(spark, ROWS)), expected_dedup_rows(ROWS)
    )


def test_splits_only_buckets_over_capacity():
    assert Directory().split({0: 4, 1: 4, 2: 1, 7: 5}, depth=3, capacity=5) == (
        Directory((3, 3, 2, 1)),
        [],
    )
    assert Directory((1, 1)).split({7: 99}, depth=3, capacity=5) == (
        Directory((1, 2, 3, 3)),
        [3],
    )


def test_incremental_insert_matches_existing_texts_and_doubles_directory(
    spark, tmp_path
):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=2000)
    first_batch = [(1000 + i, f"text {i}") for i in range(30)]
    second_batch = [(i, "hot" if i % 3 == 0 else f"text {i}") for i in range(300)]
    index.insert(documents(spark, first_batch))
    initial_depth = index.directory().depth
    assert_rows_equal(
        index.insert(documents(spark, second_batch)),
        expected_dedup_rows(second_batch, first_batch),
    )
    assert index.directory().depth > initial_depth

    entries = sorted(index.entries().collect(), key=lambda entry: entry.key)
    assert sorted(entry.text for entry in entries) == sorted(
        {text for _, text in first_batch + second_batch}
    )
    assert [entry.bucket for entry in entries] == sorted(
        entry.bucket for entry in entries
    )


def test_insert_rewrites_only_affected_buckets(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), bucket_bytes=2000)
    first_batch = [(i, f"text {i}") for i in range(900)]
    index.insert(documents(spark, first_batch))
    assert_rows_equal(
        index.insert(documents(spark, [(900, "text 7")])),
        expected_dedup_rows([(900, "text 7")], first_batch),
    )
    n_files = [
        len(list(version_dir.glob("buckets/*.parquet")))
        for version_dir in sorted(tmp_path.iterdir())
    ]
    # Spark's first task writes a file even if its partition is empty.
    assert n_files[0] > 16 and n_files[1] <= 2
    assert_rows_equal(
        index.entries().select("keep_id", "text"),
        [*first_batch[:7], *first_batch[8:], (900, "text 7")],
    )


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        {row for row, expected in zip(ROWS, expected_dedup_rows(ROWS)) if expected[3]},
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
