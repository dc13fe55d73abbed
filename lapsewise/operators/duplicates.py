"""Duplicate detection and deduplication.

Missing values compare equal and strings must match exactly. Deduplication uses aggregation, so
each task shuffles one row per distinct record, even if a single record dominates the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.names import as_column, to_columns
from lapsewise.operators.columns import nullify_non_finite, columns_except
from lapsewise.operators.joins import lookup_join
from lapsewise.runtime import checkpoint, shuffle_partitions

GROUP_ROWS = "group_rows"
COPY_NO = "copy_no"
MIN_COPIES_PER_CHUNK = 1_000


def deduplicate_with_counts(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the smallest ``key`` and adding the group size as ``group_rows``.

    Also supports streaming DataFrames, where it runs as a stateful aggregation.
    """
    grouped = nullify_non_finite(df).groupBy(*to_columns(columns_except(df, key)))
    group_size = F.count("*").alias(GROUP_ROWS)
    if len(key) > 1:
        deduped_df = grouped.agg(
            group_size, F.min(F.struct(*to_columns(key))).alias("_first")
        ).select("*", "_first.*")
    else:
        # Avoiding a struct lets Spark use hash aggregation instead of sort aggregation.
        deduped_df = grouped.agg(
            group_size, *(F.min(as_column(name)).alias(name) for name in key)
        )
    return deduped_df.select(*to_columns(df.columns), GROUP_ROWS)


def drop_duplicate_rows(df: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Deduplicate on all non-key columns, keeping the row with the smallest ``key``."""
    return deduplicate_with_counts(df, key).drop(GROUP_ROWS)


def find_dropped_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the key, the retained key and the group size for each row that ``drop_duplicate_rows`` drops."""
    kept_key = f"kept_{key}"
    duplicates_df = checkpoint(
        deduplicate_with_counts(df, [key])
        .filter(F.col(GROUP_ROWS) > 1)
        .withColumnRenamed(key, kept_key)
    )
    joined_df = lookup_join(
        nullify_non_finite(df),
        duplicates_df,
        columns_except(df, [key]),
        spread_by=[key],
    )
    return joined_df.filter(as_column(key) > as_column(kept_key)).select(
        *to_columns([key, kept_key]), GROUP_ROWS
    )


def add_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a 0-based index within each duplicate group, so a keyless table has a stable key.

    Large duplicate groups are exploded in chunks across multiple tasks.
    """
    columns = to_columns(df.columns)
    last_index = F.col(GROUP_ROWS) - 1
    chunk_start = F.col("_chunk_start")
    chunk_size = F.greatest(F.lit(MIN_COPIES_PER_CHUNK), F.ceil(F.sqrt(GROUP_ROWS)))
    chunks_df = deduplicate_with_counts(df).withColumn(
        "_chunk_start", F.explode(F.sequence(F.lit(0), last_index, chunk_size))
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + chunk_size - 1, last_index)
    )
    # Repartition explicitly: Spark would coalesce the small chunks, but they explode back to the input's size.
    spark = df.sparkSession
    n_partitions = max(
        min(df.rdd.getNumPartitions(), shuffle_partitions(spark)),
        spark.sparkContext.defaultParallelism,
    )
    repartitioned_df = chunks_df.repartition(n_partitions, *columns, chunk_start)
    return repartitioned_df.select(*columns, F.explode(copy_indices).alias(COPY_NO))


def get_latest_rows(
    df: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, with nulls sorting first. Also supports streaming."""
    value_cols = columns_except(df, [*key, *version])
    latest_struct = F.max(F.struct(*to_columns([*version, *value_cols]))).alias(
        "_newest"
    )
    latest_df = (
        df.groupBy(*to_columns(key))
        .agg(latest_struct)
        .select(*to_columns(key), "_newest.*")
    )
    return latest_df.select(*to_columns(df.columns))
