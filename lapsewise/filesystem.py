"""File operations missing from the DataFrame API, for any Hadoop file system that Spark is configured to access."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in ``directory`` that match ``pattern``, sorted lexicographically."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def count_glob_matches(spark: SparkSession, directory: str, pattern: str) -> int:
    """Count the paths that ``glob`` would return, without fetching their names."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_directory(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents, and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file without running a Spark job. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(data)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def delete_directory(spark: SparkSession, path: str) -> None:
    """Delete a directory recursively. Use only for scratch directories created by the current run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
