import pytest
from pyspark.sql import functions as F

from lapsewise.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    lookup_join,
    filter_by_keys,
)
from lapsewise.runtime import create_local_df
from tests.comparing import (
    assert_rows_equal,
    largest_partition_share,
    get_physical_plan,
)


def make_join_key(row_id: int) -> int | None:
    return 7 if row_id % 3 else None if row_id % 30 == 0 else row_id


@pytest.fixture
def facts(spark):
    return create_local_df(
        spark, [(i, make_join_key(i)) for i in range(3_000)], "id long, key long"
    )


@pytest.fixture
def names(spark):
    return create_local_df(
        spark,
        [(key, f"name {key}") for key in (None, *range(1_500))],
        "key long, name string",
    )


EXPECTED_ROWS = [
    (
        i,
        make_join_key(i),
        f"name {make_join_key(i)}" if (make_join_key(i) or 0) < 1_500 else None,
    )
    for i in range(3_000)
]


def test_lookup_join_broadcasts_small_table(facts, names):
    joined = lookup_join(facts, names, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(joined)
    assert_rows_equal(joined, EXPECTED_ROWS)


def test_lookup_join_reduces_skew_without_broadcast(
    facts, names, no_broadcast, settings
):
    settings("spark.sql.adaptive.enabled", "false")
    joined = lookup_join(facts, names, ["key"], spread_by=["id"])
    assert "Broadcast" not in get_physical_plan(joined)
    assert_rows_equal(joined, EXPECTED_ROWS)
    assert largest_partition_share(facts.join(names, "key", "left")) > 0.66
    assert largest_partition_share(joined) < 0.45


def test_fits_broadcast_checks_bytes_not_row_count(spark, settings):
    settings(BROADCAST_LIMIT_SETTING, "10000")
    long_text = F.repeat(F.col("id").cast("string"), 6_000)
    assert fits_broadcast(spark.range(100))
    assert not fits_broadcast(spark.range(1_000), n_rows=1_000)
    assert not fits_broadcast(spark.range(2).select(long_text.alias("text")), n_rows=2)
    assert not fits_broadcast(spark.range(2).select(F.array(long_text).alias("texts")))


def test_lookup_join_rejects_mismatched_key_types(facts, names):
    with pytest.raises(TypeError, match="key"):
        lookup_join(facts, names.withColumn("key", F.col("key").cast("int")), ["key"])


def test_filter_by_keys_ignores_duplicate_keys(spark):
    keys_df = create_local_df(spark, [(2,), (2,), (9,)], "id long")
    assert_rows_equal(filter_by_keys(spark.range(5), keys_df), [(2,)])
