"""Read the insurer's tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewise import filesystem
from lapsewise.runtime import run_concurrently

# Row order column for the three sources that have no common join key.
ROW_NO = "row_no"


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    """Return whether the table exists in the directory ``source``."""
    return filesystem.exists(spark, f"{source}/{name}.parquet")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a table from the directory ``source``. Raises FileNotFoundError if it does not exist."""
    if not has_table(spark, source, name):
        raise FileNotFoundError(f"There is no table {name} at {source}/{name}.parquet")
    return spark.read.parquet(filesystem.escape_glob(f"{source}/{name}.parquet"))


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables from one directory concurrently and return them in the order given."""
    return run_concurrently(
        spark, [partial(read_table, spark, source, name) for name in names]
    )
