"""Test the exchange. Small buckets simulate a large corpus: in both cases, each text part has few hashes per bucket."""

from __future__ import annotations

import random

import pytest

from lapsewise.llm import shingles, substrings
from lapsewise.llm.exchange import (
    MAX_ADDRESS_BYTES,
    MAX_GATHERED_BYTES,
    ROW_BYTES,
    Exchange,
)

PART_BYTES, BUCKET_BYTES = 2 << 20, 8 << 20


@pytest.fixture(scope="module")
def docs(spark):
    """Return synthetic documents in which every fifth text starts with a passage from the previous one."""
    rng = random.Random(5)
    texts = [[f"w{rng.randrange(50_000)}" for _ in range(150)] for _ in range(600)]
    for i in range(1, len(texts), 5):
        texts[i][:60] = texts[i - 1][40:100]
    return spark.createDataFrame(
        list(enumerate(map(" ".join, texts))), "doc_id long, text string"
    )


def count_shuffle_bytes(plan) -> int:
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    node_bytes = metric.get().value() if metric.isDefined() else 0
    return node_bytes + sum(
        count_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


@pytest.mark.parametrize(
    "n_bytes", [1 << 30, 30 << 30, 1 << 40, 16 << 40, 100 * 10**12]
)
def test_shuffle_rows_stay_large_within_memory_limits(n_bytes):
    n_buckets = n_bytes // BUCKET_BYTES
    exchange = Exchange.between(PART_BYTES, n_buckets, BUCKET_BYTES)
    gathered_bytes = exchange.parts_per_row * PART_BYTES
    assert exchange.n_addresses * exchange.buckets_per_address >= n_buckets
    assert (
        gathered_bytes <= MAX_GATHERED_BYTES
        and exchange.buckets_per_address * BUCKET_BYTES <= MAX_ADDRESS_BYTES
    )
    assert gathered_bytes / exchange.n_addresses >= (
        0.99 * ROW_BYTES if n_bytes <= 16 << 40 else ROW_BYTES / 6
    )


def test_gathered_concatenates_binary_and_array_columns_per_destination(spark):
    rows = [(2, b"a", ["x"]), (1, b"bc", []), (2, b"", ["y", "z"]), (1, b"d", ["v"])]
    packets_df = spark.createDataFrame(
        rows, "`to` int, value binary, words array<string>"
    ).coalesce(1)
    exchange = Exchange(
        n_addresses=2, buckets_per_address=1, parts_per_row=4, part_bytes=1_000
    )
    assert list(map(tuple, exchange.gathered(packets_df).collect())) == [
        (1, b"bcd", ["v"]),
        (2, b"a", ["x", "y", "z"]),
    ]
    assert exchange.gathered(packets_df.filter("`to` = 0")).collect() == []


@pytest.mark.parametrize("operator", [shingles.shingle_sets, substrings.remove_repeats])
def test_many_buckets_return_same_rows_with_similar_shuffle_size(
    docs, settings, operator
):
    settings("spark.sql.adaptive.enabled", "false")
    few_buckets_df, many_buckets_df = (
        operator(docs, 20, bucket_bytes) for bucket_bytes in (BUCKET_BYTES, 4_000)
    )
    assert sorted(many_buckets_df.collect()) == sorted(few_buckets_df.collect())
    few_buckets_bytes, many_buckets_bytes = (
        count_shuffle_bytes(df._jdf.queryExecution().executedPlan())
        for df in (few_buckets_df, many_buckets_df)
    )
    assert 0 < many_buckets_bytes < 1.15 * few_buckets_bytes
