"""Build and load manifests of delivered files.

A manifest has one row per file, with ``file_id`` (unique, in delivery order), ``dataset`` and
``file_path``. A table-backed manifest also has ``file_bytes``, which is null for a listed but missing file.
A manifest of plain files has their ``folder`` instead. Such a file is only opened by the task that decodes
it, so a job never reads files it has filtered out.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lapsewise import filesystem
from lapsewise.operators.ordering import POSITION, add_running_totals, number_rows
from lapsewise.runtime import checkpoint, create_local_df, choose_num_tasks
from lapsewise.sources.folders import MAX_PATHS_PER_TASK, Folder, list_files
from lapsewise.sources.tables import has_table, read_table

REGISTER_TABLE = "source_files"
PARTNER_TABLE = "partner_files"
MANIFEST_FILENAME = "register.csv"

FILE_COLUMNS = ("file_id", "dataset", "file_path")
ENTRY_SCHEMA = "file_id bigint, dataset string, file_path string"

# Bytes to decode per task, and the cost of opening a file, measured in bytes that could be decoded in that time.
MAX_BYTES_PER_TASK = 64 << 20
OPEN_COST_BYTES = MAX_BYTES_PER_TASK // MAX_PATHS_PER_TASK


def is_csv() -> Column:
    """Return whether the file path has a CSV extension. All other files are treated as workbooks."""
    return F.col("file_path").rlike(r"(?i)\.csv\z")


def file_columns(files: DataFrame) -> list[str]:
    """Return ``FILE_COLUMNS``, preceded by ``table_name`` if the files come from a combined manifest."""
    return [name for name in ("table_name", *FILE_COLUMNS) if name in files.columns]


def file_key(files: DataFrame) -> list[str]:
    """Return the key columns that uniquely identify a file."""
    return [name for name in ("table_name", "file_id") if name in files.columns]


def load_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Load the manifest for the directory ``source`` from the first of these that exists.

    1. The ``source_files`` table, which includes the file contents.
    2. ``register.csv``, listing ``file_id``, ``dataset`` and a relative ``file_path`` per file.
    3. Plain files in one subdirectory per dataset.
    """
    if has_table(spark, source, REGISTER_TABLE):
        return read_table(spark, source, REGISTER_TABLE)
    manifest_path = f"{source}/{MANIFEST_FILENAME}"
    if filesystem.exists(spark, manifest_path):
        reader = spark.read.options(
            header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
        return manifest_from_entries(
            reader.csv(filesystem.escape_glob(manifest_path), ENTRY_SCHEMA), source
        )
    return manifest_from_folder(spark, source)


def load_combined_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Union the manifests of the insurer's files and the partner uploads, tagging each row with ``table_name``.

    ``source_files`` and ``partner_files`` can each be a table or a subdirectory of ``source``. If neither
    exists, the insurer's files are loaded from ``source`` itself.
    """
    manifests = {}
    for name in (REGISTER_TABLE, PARTNER_TABLE):
        if has_table(spark, source, name):
            manifests[name] = read_table(spark, source, name)
        elif filesystem.exists(spark, f"{source}/{name}"):
            manifests[name] = load_manifest(spark, f"{source}/{name}")
    manifests = manifests or {REGISTER_TABLE: load_manifest(spark, source)}
    tagged = (
        manifest.withColumn("table_name", F.lit(name))
        for name, manifest in manifests.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def manifest_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of all files under ``folder/<dataset>/``, with IDs from 1 in lexicographic path order."""
    return _manifest_from_listing(spark, folder, F.col("file_path").contains("/"))


def manifest_from_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Build a manifest of a single file, or of the CSV files under a directory.

    When listing a directory, names starting with ``_`` or ``.`` are treated as hidden and skipped.
    """
    if not filesystem.is_file(spark, path):
        return _manifest_from_listing(
            spark, path, is_csv() & ~F.col("file_path").rlike(r"(\A|/)[_.]")
        )
    folder, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    return create_local_df(
        spark, [(1, name, name, f"{folder}/")], f"{ENTRY_SCHEMA}, folder string"
    )


def manifest_from_paths(
    spark: SparkSession, paths: Mapping[str, str], folder: str
) -> DataFrame:
    """Build a manifest from a mapping of dataset name to file path, relative to ``folder``."""
    entries = [
        (i, dataset, path) for i, (dataset, path) in enumerate(paths.items(), start=1)
    ]
    return manifest_from_entries(
        create_local_df(spark, entries, ENTRY_SCHEMA), folder, len(entries)
    )


def manifest_from_entries(
    entries: DataFrame, folder: str, n_files: int | None = None
) -> DataFrame:
    """Build a manifest from a DataFrame of ``FILE_COLUMNS`` whose paths are relative to ``folder``.

    Files are partitioned by size to balance the decoding work, which does not require opening them.
    """
    spark = entries.sparkSession
    files = entries.select(
        *FILE_COLUMNS, F.lit(_qualify_path(spark, folder)).alias("folder")
    )
    partitioned = files.repartition(
        choose_num_tasks(spark, n_files or entries.count(), 1, MAX_PATHS_PER_TASK),
        "file_id",
    )
    with_cost = checkpoint(
        partitioned.withColumn(
            "cost", _get_file_metadata(Folder.size, pa.int64()) + OPEN_COST_BYTES
        )
    )
    return checkpoint(_partition_by_cost(with_cost).select(files.columns))


def compute_fingerprint(manifest: DataFrame) -> str:
    """Return a short hash that changes when a file is added, removed, renumbered or modified.

    Plain files are not read: their size and modification time serve as a proxy for their content.
    """
    content = (
        _get_file_metadata(Folder.stamp, pa.string())
        if "folder" in manifest.columns
        else F.col("file_bytes")
    )
    combined_hash = manifest.agg(
        F.bit_xor(F.xxhash64(*FILE_COLUMNS, content))
    ).collect()[0][0]
    return f"{(combined_hash or 0) % 2**64:016x}"


def _manifest_from_listing(
    spark: SparkSession, folder: str, path_filter: Column
) -> DataFrame:
    numbered = number_rows(
        list_files(spark, _qualify_path(spark, folder)).where(path_filter),
        ["file_path"],
    )
    entry_columns = {
        "file_id": F.col(POSITION) + 1,
        "dataset": F.substring_index("file_path", "/", 1),
    }
    return manifest_from_entries(
        numbered.rows.withColumns(entry_columns), folder, numbered.count
    )


def _partition_by_cost(files: DataFrame) -> DataFrame:
    """Split files into partitions of similar total cost, largest first. An oversized file gets its own partition."""
    total_cost = files.agg(F.sum("cost")).collect()[0][0] or 1
    n_tasks = choose_num_tasks(files.sparkSession, total_cost, 1, MAX_BYTES_PER_TASK)
    cumulative = add_running_totals(
        files.withColumn("lightness", -F.col("cost")),
        ["cost"],
        order=["lightness", "file_id"],
    )
    partition_id = F.floor(
        (F.col("cost_running") - F.col("cost")) / total_cost * n_tasks
    ).cast("int")
    return cumulative.repartitionById(n_tasks, partition_id)


def _get_file_metadata(
    getter: Callable[[Folder, str | None], object], return_type: pa.DataType
) -> Column:
    """Return a column with the result of calling ``getter`` on each file's ``Folder`` and path."""

    @F.arrow_udf(from_arrow_type(return_type))
    def fetch_metadata(folders: pa.Array, paths: pa.Array) -> pa.Array:
        get_folder = cache(Folder)
        files = zip(folders.to_pylist(), paths.to_pylist())
        return pa.array(
            [getter(get_folder(folder), path) for folder, path in files], return_type
        )

    return fetch_metadata("folder", "file_path")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder of deliveries at {folder}")
    return filesystem.qualify_path(spark, folder)
