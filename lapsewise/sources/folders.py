"""List, open, create and move files from within Spark tasks.

Spark's file readers ignore names that start with ``_`` or ``.``, skip empty files and reject files over 2 GB.
Source files can fall into any of these cases, so executors use Arrow's file systems instead, which support mounted
paths, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import partial, reduce
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewise.runtime import checkpoint, choose_num_tasks
from lapsewise.sources.formats import Content

# Files up to this size are fetched in one request; larger files are streamed.
FETCH_BYTES = 64 << 20
MAX_PATHS_PER_TASK = 64

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A folder identified by an absolute URI, including the scheme. Methods take paths relative to it."""

    def __init__(self, location: str):
        scheme, _, rest = location.partition(":")
        self._system, root = fs.FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        )
        self._root = root.rstrip("/")

    def children(self, path: str) -> Iterator[tuple[str, bool]]:
        """Yield ``(path, is_folder)`` for each entry in a subfolder."""
        for entry in self._system.get_file_info(
            fs.FileSelector(f"{self._root}/{path}")
        ):
            yield str(
                PurePosixPath(path, entry.base_name)
            ), entry.type == fs.FileType.Directory

    def content(self, path: str | None) -> Content | None:
        """Return a file's bytes, a function that opens it if it is large, or None if it does not exist."""
        if (file_info := self._find(path)) is None:
            return None
        if file_info.size > FETCH_BYTES:
            return lambda: io.BufferedReader(
                self._system.open_input_file(file_info.path), 1 << 20
            )
        with self._system.open_input_file(file_info.path) as stream:
            return stream.read()

    def read_range(
        self, path: str | None, start: int, stop: int
    ) -> tuple[bytes, int] | None:
        """Return the bytes in ``[start, stop)`` and the total file size, or None if the file does not exist."""
        if (file_info := self._find(path)) is None:
            return None
        with self._system.open_input_file(file_info.path) as stream:
            return (
                stream.read_at(min(stop, file_info.size) - start, start),
                file_info.size,
            )

    def size(self, path: str | None) -> int:
        """Return a file's size in bytes, or 0 if it does not exist."""
        file_info = self._find(path)
        return file_info.size if file_info else 0

    def stamp(self, path: str | None) -> str | None:
        """Return a fingerprint of a file's size and modification time, or None if it does not exist."""
        file_info = self._find(path)
        return file_info and f"{file_info.size}@{file_info.mtime_ns}"

    @contextmanager
    def creating(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it on success, so readers never see a partial file."""
        self._system.create_dir(self._root)
        temp_path = f"{self._root}/_attempt-{uuid.uuid4().hex}"
        with self._system.open_output_stream(temp_path) as stream:
            yield stream
        self._system.move(temp_path, f"{self._root}/{name}")

    def move(self, path: str, new_path: str) -> None:
        """Move a file idempotently: do nothing if an earlier or concurrent attempt has already moved it."""
        with suppress(FileNotFoundError):
            if file_info := self._find(path):
                self._system.move(file_info.path, f"{self._root}/{new_path}")
        if self._find(path):
            raise OSError(f"Could not move {path} to {new_path} in {self._root}")

    def _find(self, path: str | None) -> fs.FileInfo | None:
        if not path or ".." in PurePosixPath(path).parts:
            return None
        entry = self._system.get_file_info(f"{self._root}/{path}")
        return entry if entry.is_file else None


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the relative ``file_path`` of every file in a folder, scanning each level in parallel."""
    folders = spark.range(1).select(F.lit("").alias("file_path"))
    n_folders = 1
    files_by_level = []
    while n_folders:
        partitioned_folders = folders.repartition(
            choose_num_tasks(spark, n_folders, 1, MAX_PATHS_PER_TASK), "file_path"
        )
        entries = checkpoint(
            partitioned_folders.mapInArrow(
                partial(_list_children, location), "file_path string, is_folder boolean"
            )
        )
        files_by_level.append(entries.filter("NOT is_folder"))
        folders = entries.filter("is_folder")
        n_folders = folders.count()
    return reduce(DataFrame.unionByName, files_by_level).select("file_path")


def _list_children(
    location: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    folder = Folder(location)
    for batch in batches:
        for path in batch["file_path"].to_pylist():
            if entries := list(folder.children(path)):
                yield pa.record_batch(
                    list(map(list, zip(*entries))), names=["file_path", "is_folder"]
                )
