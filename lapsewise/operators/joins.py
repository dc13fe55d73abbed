"""Join helpers that broadcast based on measured size and otherwise use salting to handle key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from lapsewise.functions.names import as_column, to_columns
from lapsewise.runtime import array_literal, shuffle_partitions

BROADCAST_LIMIT_SETTING = "spark.lapsewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

BUCKETS_PER_PARTITION = 8
MAX_BUCKETS = 65_536
MAX_KEYS_IN_FILTER = 256

_SALT = "_salt"


def fits_broadcast(df: DataFrame, n_rows: int | None = None) -> bool:
    """Check whether ``df`` is within the broadcast limit, using its measured size rather than Spark's estimate.

    Measuring takes one pass over ``df``, which is skipped if ``n_rows`` alone determines the result.
    """
    limit_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    fixed_bytes = 8 * (len(df.columns) + 1)
    variable_sizes = _variable_sizes(df)
    if n_rows is not None and (
        not variable_sizes or n_rows * fixed_bytes > limit_bytes
    ):
        return n_rows * fixed_bytes <= limit_bytes
    row_bytes = sum(variable_sizes, F.lit(fixed_bytes).cast("long"))
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= limit_bytes


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the broadcast limit, and a sort-merge join hint otherwise."""
    return F.broadcast(df) if fits_broadcast(df, n_rows) else df.hint("merge")


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``lookup_df`` to ``fact_df``, whose join keys may be arbitrarily skewed.

    The join is null-safe. A small lookup table is broadcast, and a large one uses
    ``salted_lookup_join``. Both inputs may be read twice.
    """
    if fits_broadcast(lookup_df):
        _require_same_types(fact_df, lookup_df, on)
        return _left_join(fact_df, F.broadcast(lookup_df), on)
    return salted_lookup_join(fact_df, lookup_df, on, spread_by)


def salted_lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Like ``lookup_join``, but never broadcasts. Use it for lookup tables that grow with the fact table.

    Rows with hot keys are salted across several tasks by a hash of ``spread_by`` (all columns by
    default), which should vary among rows with the same join key. ``fact_df`` is read twice.
    """
    _require_same_types(fact_df, lookup_df, on)
    salt_factor = _compute_salt_factor(fact_df, on)
    fact_df = fact_df.withColumn(
        _SALT, F.pmod(F.hash(*to_columns(spread_by or fact_df.columns)), salt_factor)
    )
    lookup_df = lookup_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), salt_factor - 1))
    ).hint("merge")
    return _left_join(fact_df, lookup_df, [*on, _SALT]).drop(_SALT)


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``. If the keys are small enough to broadcast, ``df`` is not shuffled.

    An IN or range predicate on the first key column is pushed down to the scan, which skips files
    and pages when the table is sorted by that column.
    """
    leading_key = as_column(keys_df.columns[0])
    key_values = [
        value
        for (value,) in keys_df.select(leading_key)
        .distinct()
        .limit(MAX_KEYS_IN_FILTER + 1)
        .collect()
    ]
    if len(key_values) <= MAX_KEYS_IN_FILTER:
        predicate = leading_key.isin(key_values)
    else:
        predicate = leading_key.between(
            *keys_df.agg(F.min(leading_key), F.max(leading_key)).collect()[0]
        )
    return df.filter(predicate).join(
        broadcast_if_small(keys_df), keys_df.columns, "left_semi"
    )


def _require_same_types(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> None:
    types = dict(fact_df.dtypes), dict(lookup_df.dtypes)
    mismatched = [name for name in on if types[0][name] != types[1][name]]
    if mismatched:
        raise TypeError(f"Join columns differ in type: {mismatched}")


def _left_join(
    fact_df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    aliases = {name: f"_key{i}" for i, name in enumerate(on)}
    conditions = [
        as_column(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    return fact_df.join(lookup_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _compute_salt_factor(fact_df: DataFrame, on: Sequence[str]) -> Column:
    """Return an expression for the number of salt values to use for each join key.

    Keys are hashed into a bounded number of buckets, and a bucket with k times the average row count gets k salt
    values. The factors sum to at most twice the bucket count, so the lookup side roughly doubles at worst.
    """
    n_buckets = min(
        BUCKETS_PER_PARTITION * shuffle_partitions(fact_df.sparkSession), MAX_BUCKETS
    )
    bucket = F.pmod(F.xxhash64(*to_columns(on)), F.lit(n_buckets)).cast("int")
    bucket_counts = dict(fact_df.groupBy(bucket).count().collect())
    avg_count = sum(bucket_counts.values()) // n_buckets + 1
    return F.get(
        array_literal(
            (max(1, bucket_counts.get(i, 0) // avg_count) for i in range(n_buckets)),
            "int",
        ),
        bucket,
    )


def _variable_sizes(df: DataFrame) -> list[Column]:
    values = []
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            values.append(as_column(field.name))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            values.append(F.to_json(as_column(field.name)))
    return [F.coalesce(F.octet_length(value), F.lit(0)) for value in values]
