"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.runtime import shuffle_partitions

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MIN_PARTITION_BYTES = 256 << 10


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(F.octet_length(text_or_empty()))).collect()[0][0] or 0


def estimate_num_partitions(spark: SparkSession, n_bytes: int, max_bytes: int) -> int:
    """Return a partition count that keeps partitions within ``max_bytes``.

    Given enough data, the count is at least the configured number of shuffle partitions.
    """
    target_parallelism = min(
        shuffle_partitions(spark), math.ceil(n_bytes / MIN_PARTITION_BYTES)
    )
    return max(math.ceil(n_bytes / max_bytes), target_parallelism, 2)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it at every reference, and for every element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]
