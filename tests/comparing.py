"""Helpers for comparing a DataFrame with expected rows or DuckDB query results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.functions.draws import gaussian_noise
from lapsewise.runtime import checkpoint, get_shared_dir
from lapsewise.sources.tables import read_table


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and floating-point rounding error."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]} and {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the columns and rows match the result of running ``sql`` on the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        if "label_noise" in sql:
            policyholders_df = read_table(
                actual.sparkSession, str(data_dir), "policyholders"
            )
            noise_df = policyholders_df.select(
                "row_no", gaussian_noise(["row_no"], 0.2).alias("noise")
            )
            connection.register("label_noise", noise_df.toArrow())
        expected = connection.sql(sql)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())


def column(df: DataFrame, name: str, order: str = "id") -> list:
    """Collect the values of column ``name``, sorted by column ``order``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def largest_partition_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    partition_sizes = [
        n for _, n in checkpoint(df).groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            str(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return non_float_values, [
            math.inf if row[i] is None or row[i] != row[i] else round(row[i], 7)
            for i in sorted(float_indices)
        ]

    return sorted(rows, key=sort_key)


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other


def count_staged_rows(spark) -> int:
    """Count the rows in all tables that the session has staged so far."""
    files = Path(get_shared_dir(spark).removeprefix("file:")).glob("staged-*/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)
