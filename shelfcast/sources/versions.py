"""Versioned output folders with atomic commits. Existing versions are never overwritten.

Each run writes a new ``version=N`` subfolder and adds a commit marker last. Readers use the latest
committed version, so they never see partial output, and a failed rerun leaves the previous version in
place. Cleanup of old versions is left to the storage retention policy. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import filesystem

COMMIT_MARKER = "_FINISHED.json"


@dataclass(frozen=True)
class Version:
    """The output of a single run, with its JSON metadata in ``facts``."""

    spark: SparkSession
    number: int
    path: str
    facts: dict

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table from this version."""
        return self.spark.read.parquet(f"{self.path}/{name}")


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def path_of(self, number: int) -> str:
        return f"{self.path}/version={number}"

    def finished(self, number: int) -> Version | None:
        """Return the given version, or ``None`` if it has not been committed."""
        marker_path = f"{self.path_of(number)}/{COMMIT_MARKER}"
        if not filesystem.exists(self.spark, marker_path):
            return None
        return Version(
            self.spark,
            number,
            self.path_of(number),
            json.loads(filesystem.read_text(self.spark, marker_path)),
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(
            filter(None, map(self.finished, sorted(self._numbers(), reverse=True))),
            None,
        )

    def current(self) -> Version:
        """Return the latest committed version, raising ``FileNotFoundError`` if there is none."""
        if version := self.latest():
            return version
        raise FileNotFoundError(f"no finished output in {self.path}")

    @contextmanager
    def publish(self, **metadata) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without error."""
        number = max(self._numbers(), default=0) + 1
        version = Version(self.spark, number, self.path_of(number), metadata)
        yield version
        filesystem.write_text(
            self.spark, f"{version.path}/{COMMIT_MARKER}", json.dumps(version.facts)
        )

    def record(self, **metadata) -> Version:
        """Publish a metadata-only version."""
        with self.publish(**metadata) as version:
            return version

    def _numbers(self) -> list[int]:
        names = filesystem.list_folder(self.spark, self.path)
        return [
            int(match[1])
            for name in names
            if (match := re.fullmatch(r"version=(\d+)", name))
        ]
