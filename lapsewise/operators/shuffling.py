"""Deterministic per-epoch shuffling of training rows.

A row's shuffle key is a hash of its key, the epoch and the seed. The order is therefore independent of storage layout
and partitioning, is reproducible on task retry, and can be computed for any epoch without computing earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import DEFAULT_SEED, RandomStream, random_bits
from lapsewise.functions.names import to_columns
from lapsewise.operators.ordering import POSITION, number_rows

SHARD = "shard"

_SHUFFLE_KEY = "_turn"


def row_hash(key: Sequence[str]) -> Column:
    """Return the 64-bit hash of a row's key, from which every epoch's shuffle key is derived."""
    return random_bits(key, DEFAULT_SEED, RandomStream.SHUFFLE)


def epoch_shards(
    df: DataFrame,
    hash_col: str,
    epoch: int,
    n_shards: int,
    seed: int = DEFAULT_SEED,
    n_tasks: int | None = None,
) -> DataFrame:
    """Shuffle rows for one epoch into ``n_shards`` sorted partitions of roughly equal size.

    ``hash_col`` names the column holding ``row_hash``. With ``n_tasks``, shards are assigned round-robin to that many
    partitions and a ``shard`` column is appended. Each partition interleaves its shards evenly, preserving the order
    within each, so that they can be read concurrently.
    """
    scaled_key = (F.shiftright(_SHUFFLE_KEY, 32) + (1 << 31)) * n_shards
    shard = F.shiftright(scaled_key, 32).cast("int")
    within_shard = scaled_key % (1 << 32)
    keyed_df = df.withColumn(
        _SHUFFLE_KEY, _epoch_shuffle_key(F.col(hash_col), F.lit(epoch), seed)
    ).drop(hash_col)
    partitioned_df = keyed_df.repartitionById(n_tasks or n_shards, shard)
    sorted_df = partitioned_df.sortWithinPartitions(
        within_shard, *to_columns(keyed_df.columns[::-1])
    )
    return (sorted_df.withColumn(SHARD, shard) if n_tasks else sorted_df).drop(
        _SHUFFLE_KEY
    )


def epoch_batches(
    df: DataFrame,
    key: Sequence[str],
    n_epochs: int,
    batch_rows: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return every row once per ``epoch``, with its shuffled ``row_position``, 1-based ``batch_no`` and batch size.

    ``key`` must be unique. A partial final batch is kept. ``df`` is read several times.
    """
    exploded_df = df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(n_epochs)))
    )
    keyed_df = exploded_df.withColumn(
        _SHUFFLE_KEY, _epoch_shuffle_key(row_hash(key), F.col("epoch"), seed)
    )
    indexed = number_rows(keyed_df, ["epoch", _SHUFFLE_KEY, *key])
    n_rows = max(indexed.count // n_epochs, 1)
    batch_index = F.expr(f"{POSITION} div {batch_rows}")
    return indexed.rows.withColumn(POSITION, F.col(POSITION) % n_rows).select(
        "epoch",
        POSITION,
        (batch_index + 1).alias("batch_no"),
        F.least(n_rows - batch_index * batch_rows, F.lit(batch_rows))
        .cast("int")
        .alias("batch_rows"),
        *to_columns(df.columns),
    )


def _epoch_shuffle_key(key_hash: Column, epoch: Column, seed: int) -> Column:
    return random_bits([key_hash, epoch], seed, RandomStream.EPOCH)
