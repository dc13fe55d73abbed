"""Test training multiple shards in one task, which reduces cost without changing the model."""

import numpy as np
import pytest
from lapsewise.operators.shuffling import epoch_shards, row_hash


def test_colocated_shards_are_interleaved_and_preserve_row_order(spark):
    df = spark.range(2_000).withColumn("draw", row_hash(["id"]))
    rows_by_shard = epoch_shards(df, "draw", 2, 5).rdd.glom().collect()
    for partition_id, partition in enumerate(
        epoch_shards(df, "draw", 2, 5, n_tasks=2).rdd.glom().collect()
    ):
        assert (
            {row.shard for row in partition[:40]}
            == {row.shard for row in partition}
            == set(range(partition_id, 5, 2))
        )
        for shard in range(partition_id, 5, 2):
            assert [row.id for row in partition if row.shard == shard] == [
                row.id for row in rows_by_shard[shard]
            ]
