"""CSV null handling, header normalization and type inference, plus a reader for files outside a manifest."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise import filesystem
from lapsewise.functions.names import ColumnOrName, as_column
from lapsewise.functions.numbers import matches_stripped, to_number
from lapsewise.functions.text import normalize_header, strict_name, strip
from lapsewise.operators.columns import aggregate_per_column
from lapsewise.sources.decoding import (
    decode_shapes,
    decode_tables,
    rejected_files,
    explode_records,
)
from lapsewise.sources.register import is_csv, manifest_from_csv_files

# Null markers commonly written by spreadsheets and statistics tools.
MISSING_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#NA",
        "#N/A N/A",
        "<NA>",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)


def field_value(field: ColumnOrName) -> Column:
    """Return the field unchanged, or null if it exactly matches a missing-value token."""
    text = as_column(field)
    return F.when(~text.isin(*MISSING_TOKENS), text)


def inferred_type(value: Column, n_records: Column) -> Column:
    """Build an aggregate that infers a column's narrowest type: ``integer``, ``double``, ``boolean`` or ``text``.

    Only ``double`` and ``text`` columns may contain nulls.
    """
    return (
        F.when(n_records == 0, "text")
        .when(
            F.count_if(matches_stripped(value, "[+-]?[0-9]++")) == n_records, "integer"
        )
        .when(F.count(to_number(value)) == F.count(value), "double")
        .when(F.count_if(value.rlike(r"\A(?i:true|false)\z")) == n_records, "boolean")
        .otherwise("text")
    )


def describe_headers(manifest: DataFrame) -> DataFrame:
    """Return one row per header field of each readable CSV file, with its normalized names and a collision flag."""
    headers = decode_shapes(manifest.filter(is_csv()), as_csv=True)
    fields = headers.withColumn("names", F.transform("header", strict_name)).select(
        "file_id", "names", F.posexplode("header").alias("place", "header")
    )
    name = F.get("names", F.col("place"))
    return fields.select(
        "file_id",
        (F.col("place") + 1).alias("column_position"),
        "header",
        normalize_header("header").alias("light_name"),
        name.alias("strict_name"),
        (F.size("names") - F.size(F.array_remove("names", name)) > 1).alias("collides"),
    )


def describe_columns(manifest: DataFrame) -> DataFrame:
    """Return one row per column of each readable CSV file, with its non-null count, null count and inferred type."""
    blocks = decode_tables(manifest.filter(is_csv()), as_csv=True)
    records = blocks.select(
        "file_id", "header", F.explode_outer("rows").alias("fields")
    )
    cells = records.select(
        "file_id", "fields", F.posexplode("header").alias("place", "header")
    ).select(
        "file_id",
        (F.col("place") + 1).alias("column_position"),
        "header",
        F.col("fields").isNotNull().alias("is_record"),
        field_value(F.get("fields", F.col("place"))).alias("value"),
    )
    n_records = F.count_if("is_record")
    n_values = F.count("value")
    return cells.groupBy("file_id", "column_position", "header").agg(
        n_values.alias("n_values"),
        (n_records - n_values).alias("n_missing"),
        inferred_type(F.col("value"), n_records).alias("inferred_type"),
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``.csv`` file, or a folder of CSV files with the same header, and infer the schema.

    Column names are made unique by ``deduplicate_column_names``. Large files are parsed in parallel, even if they
    contain multiline fields. Short records are padded with trailing nulls.
    Raises FileNotFoundError if there is no such file and RuntimeError for unreadable content.
    """
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no CSV file at {path}")
    blocks = decode_tables(manifest_from_csv_files(spark, path), as_csv=True)
    if rejected := rejected_files(blocks).orderBy("file_id").first():
        raise RuntimeError(
            f"The file {rejected.file_path} at {path} cannot be read: {rejected.reason}."
        )
    headers = blocks.select(F.transform("header", strict_name)).distinct().take(2)
    if not headers:
        raise FileNotFoundError(f"There is no CSV file in {path}")
    if len(headers) > 1:
        raise RuntimeError(f"The CSV files at {path} differ in their headers.")

    names = deduplicate_column_names(headers[0][0])
    raw_df = explode_records(blocks).select(
        *(field_value(F.get("fields", i)).alias(name) for i, name in enumerate(names))
    )
    column_types = aggregate_per_column(
        raw_df,
        names,
        kind=lambda value: inferred_type(value, F.count("*")),
        longest=lambda value: F.max(F.length(value)),
    ).collect()
    return raw_df.withColumns(
        {
            name: cast_to_inferred_type(as_column(name), type_name, max_length)
            for name, type_name, max_length in column_types
        }
    )


def deduplicate_column_names(
    strict_names: Iterable[str], reserved: Sequence[str] = ()
) -> list[str]:
    """Make column names unique by appending the 1-based position to any empty, duplicate or reserved name."""
    used_names = dict.fromkeys(reserved)
    for position, name in enumerate(strict_names, start=1):
        while not name or name in used_names:
            name += f"_{position}"
        used_names[name] = None
    return list(used_names)[len(reserved) :]


def cast_to_inferred_type(
    value: Column, type_name: str, max_length: int | None
) -> Column:
    """Cast a string column to the type returned by ``inferred_type``. ``max_length`` determines the integer width."""
    if type_name == "integer" and max_length <= 38:
        return strip(value).cast("long" if max_length <= 18 else "decimal(38, 0)")
    if type_name in ("integer", "double"):
        return to_number(value)
    return value.cast("boolean") if type_name == "boolean" else value
