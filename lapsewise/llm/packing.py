"""Bin-pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are sorted by length and assigned round-robin to *pools* of bounded size. Every pool therefore has the
length distribution of the whole corpus, so partitioning the problem adds few extra sequences. Each pool is packed
by an island-model genetic algorithm, with one Spark group per island. After every era (migration interval), each
island's best packing migrates to the next island in a ring.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewise.llm import arrays
from lapsewise.llm.breeding import Island
from lapsewise.llm.corpus import select_texts
from lapsewise.llm.tokens import encode_with_end_id, broadcast_encoder
from lapsewise.operators.ordering import POSITION, number_rows
from lapsewise.runtime import (
    checkpoint,
    ensure_min_parallelism,
    materialize_with_metrics,
    choose_num_tasks,
)

MAX_ISLANDS_PER_TASK = 500

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKING_SCHEMA = (
    "pool long, island int, lengths array<int>, bins array<int>, is_elite boolean"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm parameters. The cost per piece is independent of corpus size."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 6
    eras: int = 3
    children_per_era: int = 60
    seed: int = 42


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns doc_id, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian 32-bit integers. Only
    a document's first piece may be shorter than ``capacity``. A null or empty text yields just the end id. Duplicate
    rows and rows with null ids each produce their own pieces. Other columns are ignored regardless of name, and
    empty input produces no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches):
            ids, counts = encode_with_end_id(get_encoder(), batch["text"], end_id)
            n_pieces = -(-counts // capacity)
            row_idx = np.repeat(np.arange(len(counts)), n_pieces)
            piece_idx = arrays.concat_ranges(0 * counts, n_pieces)
            ends = counts[row_idx] - (n_pieces[row_idx] - 1 - piece_idx) * capacity
            lengths = np.minimum(ends, capacity)
            buffers = [
                None,
                pa.py_buffer(4 * arrays.lengths_to_offsets(lengths)),
                pa.py_buffer(ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(row_idx), buffers
                    ).cast(pa.binary()),
                }
            )

    return ensure_min_parallelism(select_texts(docs), "doc_id").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to the output of ``tokenize_and_split``, keeping other columns.

    No pool uses more sequences than best-fit decreasing would. Length ties are broken by id, so the result for a given
    seed is independent of row order and partitioning. Duplicate rows are each packed, and empty input produces no rows.
    A piece whose length is null or outside 1 to ``capacity`` gets null in both columns and does not affect other pieces.
    """
    is_valid = F.col("length").between(1, capacity)
    free_space = F.when(is_valid, capacity - F.col("length")).otherwise(0)
    sort_keys = {"room": free_space, "doc_id": F.col("doc_id"), "piece": F.col("piece")}
    keyed = pieces.select(
        *(key.alias(name) for name, key in sort_keys.items()),
        F.struct("*").alias("row"),
    )
    # Duplicate rows are interchangeable, and the checkpoint keeps their nondeterministic tie-breaker ids stable.
    keyed = keyed.withColumn("copy", F.monotonically_increasing_id())
    keyed, (n_full,) = materialize_with_metrics(
        checkpoint, keyed, F.count(F.when(F.col("room") == 0, 1))
    )
    numbered = number_rows(keyed, [*sort_keys, "copy"])
    ranked = checkpoint(
        numbered.rows.select(F.col(POSITION).alias("rank"), "row.length", "row")
    )

    rank = F.col("rank")
    n_pools = max(1, math.ceil((numbered.count - n_full) / config.pool_pieces))
    lengths = F.sort_array(F.collect_list(F.col("length").cast("int")), asc=False)
    pools = ranked.filter(rank >= n_full).groupBy(
        ((rank - n_full) % n_pools).alias("pool")
    )
    best_packings = _evolve_packings(
        pools.agg(lengths.alias("lengths")), n_pools, capacity, config
    )

    assignments = best_packings.select(
        "pool", F.posexplode(F.arrays_zip("lengths", "bins")).alias("place", "own")
    )
    assignments = assignments.withColumn(
        "rank", n_full + F.col("pool") + F.col("place").cast("long") * n_pools
    )
    bin_window = Window.partitionBy("pool", "own.bins").orderBy("rank")
    offset = F.sum("own.lengths").over(bin_window) - F.col("own.lengths")
    assignments = assignments.select(
        "rank", F.min("rank").over(bin_window).alias("longest"), offset.alias("offset")
    )
    packed_row = F.col("row").withField(
        "sequence_id", F.when(is_valid, F.coalesce("longest", "rank"))
    )
    packed_row = packed_row.withField(
        "offset", F.when(is_valid, F.zeroifnull("offset"))
    )
    return (
        ranked.join(assignments, "rank", "left")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, concatenated ``ids``, and ``pieces`` for attention masking."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    ).alias("parts")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts)
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "parts", F.lit(b""), lambda acc, part: F.concat(acc, part.ids)
            ).alias("ids"),
            F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def _evolve_packings(
    pools: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return each pool's ``lengths`` and the ``bins`` of its best packing across islands."""

    def evolve_island(packings: pa.Table, era: int) -> pa.Table:
        pool_id, island_id, lengths = (
            packings[name][0] for name in ("pool", "island", "lengths")
        )
        rng = np.random.default_rng(
            [config.seed, pool_id.as_py(), island_id.as_py(), era]
        )
        island = Island(lengths.values.to_numpy(), capacity, rng)
        population = (
            [bins.values.to_numpy().astype(np.int64) for bins in packings["bins"]]
            if era
            else []
        )
        population = population or island.founders(config.population)
        population = island.evolve(
            population, config.population, config.children_per_era
        )
        return pa.table(
            {
                "pool": pa.repeat(pool_id, len(population)),
                "island": pa.repeat(island_id, len(population)),
                "lengths": [island.lengths] * len(population),
                "bins": [bins.astype(np.int32) for bins in population],
                "is_elite": np.arange(len(population)) == 0,
            }
        )

    def run_era(packings: DataFrame, era: int) -> DataFrame:
        islands = packings.repartition(n_tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        return islands.applyInArrow(
            lambda table: evolve_island(table, era), _PACKING_SCHEMA
        )

    n_tasks = choose_num_tasks(
        pools.sparkSession, n_pools * config.islands, 1, MAX_ISLANDS_PER_TASK
    )
    island_col = F.col("island")
    target_islands = F.array_compact(
        F.array(
            island_col, F.when(F.col("is_elite"), (island_col + 1) % config.islands)
        )
    )
    packings = run_era(
        pools.withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
        ),
        0,
    )
    for era in range(1, config.eras):
        packings = run_era(
            packings.withColumn("island", F.explode(target_islands)), era
        )
    best = F.min_by(
        F.struct("lengths", "bins"), F.struct(F.array_max("bins"), island_col)
    ).alias("best")
    return (
        packings.filter("is_elite").groupBy("pool").agg(best).select("pool", "best.*")
    )
