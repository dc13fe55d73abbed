"""Versioned output with atomic commits, so readers never see a partial write.

Each write goes to a new version directory, which is committed once its marker file exists. Readers use
the latest committed version, so a failed job leaves the previous output in place. Nothing is deleted;
cleanup of old versions is left to the storage retention policy.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lapsewise import filesystem

log = logging.getLogger(__name__)

COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Versions:
    """A location that holds one subdirectory per version."""

    spark: SparkSession
    location: str

    def complete(self) -> dict[int, str]:
        """Return the committed paths by version, in ascending order. A version written twice is listed once."""
        markers = filesystem.glob(self.spark, self.location, f"v*-*/{COMMIT_MARKER}")
        matches = (
            re.fullmatch(rf"(.*/v(\d+)-\w+)/{COMMIT_MARKER}", marker)
            for marker in markers
        )
        return dict(sorted((int(match[2]), match[1]) for match in matches if match))

    def latest(self) -> str:
        """Return the path of the latest committed version. Raises FileNotFoundError if there is none."""
        versions = self.complete()
        if not versions:
            raise FileNotFoundError(
                f"Nothing has been completely written to {self.location}"
            )
        return versions[max(versions)]

    @contextmanager
    def writing(self, version: int | None = None) -> Iterator[str]:
        """Yield a new path for ``version`` (the next one by default) and commit it if the block succeeds."""
        if version is None:
            version = max(self.complete(), default=0) + 1
        version_dir = f"{self.location}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        yield version_dir
        filesystem.create_marker(self.spark, f"{version_dir}/{COMMIT_MARKER}")
        log.info("Wrote %s", version_dir)


def publish(df: DataFrame, location: str) -> None:
    """Write ``df`` as Parquet and commit it as the latest version at ``location``."""
    with Versions(df.sparkSession, location).writing() as version_dir:
        df.write.parquet(version_dir)


def read_published(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed version of the table at ``location``."""
    return spark.read.parquet(
        filesystem.escape_glob(Versions(spark, location).latest())
    )


def publish_outputs(
    output: str | None, name: str, result: DataFrame, **reports: Callable[[], DataFrame]
) -> DataFrame:
    """Publish a job's reports and result to named subdirectories of ``output`` and return the published result.

    If ``output`` is None, the result is returned unevaluated and the reports are not built.
    """
    if output is None:
        return result
    for report_name, build_report in reports.items():
        publish(build_report(), f"{output}/{report_name}")
    publish(result, f"{output}/{name}")
    return read_published(result.sparkSession, f"{output}/{name}")
