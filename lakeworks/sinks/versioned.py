"""Versioned Parquet tables with atomic overwrites and time travel."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeworks.sinks.tables import write_table
from lakeworks.sources.paths import list_child_names, is_complete


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that stores each write as a full snapshot in a new version directory.

    A version is visible only once Spark has marked it complete, so readers never see a partial
    write. Old versions are never deleted. For incremental updates, see
    :class:`lakeworks.sinks.merged.MergedTable`.
    """

    spark: SparkSession
    root: str

    def has(self, version: int) -> bool:
        """Return whether a version has been fully written."""
        return is_complete(self.spark, self._path(version))

    def next_version(self) -> int:
        """Return the version number of the next write, or 0 for a new table."""
        matches = (
            re.match(r"v(\d+)\.", name)
            for name in list_child_names(self.spark, self.root)
        )
        versions_desc = sorted(
            (int(match[1]) for match in matches if match), reverse=True
        )
        return next(filter(self.has, versions_desc), -1) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest)."""
        version = max(self.next_version() - 1, 0) if version is None else version
        if not self.has(version):
            raise FileNotFoundError(f"{self.root} lacks a complete version {version}")
        return self.spark.read.parquet(self._path(version))

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as the next version and return its number. ``df`` may read this table."""
        version = self.next_version()
        write_table(df, self._path(version))
        return version

    def _path(self, version: int) -> str:
        return f"{self.root}/v{version:010d}.full"
