"""Partitioned Parquet tables with incremental merges whose cost scales with the batch size."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, concat, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from lakeworks.operators.columns import create_empty_dataframe
from lakeworks.operators.joins import join_null_safe
from lakeworks.operators.sizes import fits_in_broadcast
from lakeworks.sinks.tables import write_table
from lakeworks.sources.paths import (
    list_child_names,
    folder_bytes,
    make_folder,
    read_file_head,
    write_small_file,
)
from lakeworks.workspace import unique_name

KEY_BUCKETS = 8

_COMMIT_PATTERN = re.compile(r"_commit_(\d+)_((full|changes)_[0-9a-f]+)")
_RUN_PATTERN = re.compile(r"_run=(\d+)_(\w+)")


class _Run(NamedTuple):
    """A directory holding one partition's data from versions ``first`` through ``last``."""

    last: int
    first: int
    path: str


@dataclass(frozen=True, eq=False)
class MergedTable:
    """A single-writer, merge-on-read table that commits each batch atomically as a new version.

    ``combine`` merges rows with the same ``keys`` and must give the same result however the rows
    are batched. ``partition`` is a non-null integer expression derived from the keys, such as a
    week number. It defaults to a hash bucket.

    A batch appends one directory (a run) to each affected partition, then writes a commit marker
    that makes those runs visible. Readers merge the runs of each partition. Once a partition has
    ``max_folders`` runs, the newest are compacted with the incoming batch, stopping at the first
    much larger run. Each row is therefore rewritten a logarithmic number of times, and a small
    batch never rewrites a large partition. No files are deleted, so earlier versions stay readable.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    partition: Column | None = None
    max_folders: int = 8

    def next_version(self) -> int:
        """Return the version number of the next write, or 0 for a new table."""
        return len(self._commits())

    def read(
        self, version: int | None = None, parts: Iterable[int] | None = None
    ) -> DataFrame:
        """Read a version (default: latest), pruning file listing to ``parts`` if given."""
        write_versions = self._writes_in_effect(version)
        if parts is None:
            names = list_child_names(self.spark, self.root)
            parts = [
                name.removeprefix("_part=")
                for name in names
                if name.startswith("_part=")
            ]
        partition_runs = [
            runs for part in parts if (runs := self._runs(part, write_versions))
        ]
        compacted_df = self._load(
            [runs[0] for runs in partition_runs if len(runs) == 1], write_versions
        )
        runs_to_merge = [runs for runs in partition_runs if len(runs) > 1]
        return (
            compacted_df.unionByName(self._fold(runs_to_merge, write_versions))
            if runs_to_merge
            else compacted_df
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partitions that the keys in ``rows`` map to."""
        return [part for (part,) in rows.select(self._part).distinct().collect()]

    def replace(self, rows: DataFrame) -> int:
        """Write already combined rows as a full snapshot and return the new version."""
        version = self.next_version()
        write_id = unique_name("full")
        write_small_file(
            self.spark, f"{self.root}/_columns_{write_id}", rows.schema.json()
        )
        return self._commit(rows.withColumn("_first", lit(version)), version, write_id)

    def merge(self, batch: DataFrame, version: int | None = None) -> int:
        """Merge a batch as the next version. This is a no-op if ``version`` is already committed."""
        next_version = self.next_version()
        version = next_version if version is None else version
        if version > next_version:
            raise FileNotFoundError(f"{self.root} lacks version {next_version}")
        if version < next_version:
            return version
        merged_df = self.combine(batch)
        if not version:
            return self.replace(merged_df)
        write_versions = self._writes_in_effect(version - 1)
        if mismatched_columns := set(merged_df.dtypes) ^ set(
            self._load([], write_versions).dtypes
        ):
            raise ValueError(
                f"the batch and {self.root} differ in the columns {sorted(mismatched_columns)}"
            )

        first_version = lit(version)
        if runs_to_compact := self._due_for_folding(merged_df, write_versions):
            existing_df = self._load(
                [run for runs in runs_to_compact.values() for run in runs],
                write_versions,
            )
            merged_df = self.combine(merged_df.unionByName(existing_df))
            version_cases = [
                when(self._part == part, runs[-1].first)
                for part, runs in runs_to_compact.items()
            ]
            first_version = coalesce(*version_cases, first_version)
        return self._commit(
            merged_df.withColumn("_first", first_version),
            version,
            unique_name("changes"),
        )

    @property
    def _part(self) -> Column:
        bucket = pmod(xxhash64(*self.keys), lit(KEY_BUCKETS))
        return bucket if self.partition is None else self.partition

    def _commit(self, rows: DataFrame, version: int, write_id: str) -> int:
        partition_columns = {
            "_part": self._part,
            "_run": concat("_first", lit(f"_{write_id}")),
        }
        output_df = rows.withColumns(partition_columns).drop("_first")
        write_table(output_df, self.root, list(partition_columns), mode="append")
        make_folder(self.spark, f"{self.root}/_commit_{version:010d}_{write_id}")
        return version

    def _commits(self) -> list[re.Match]:
        return list(
            filter(
                None,
                map(_COMMIT_PATTERN.fullmatch, list_child_names(self.spark, self.root)),
            )
        )

    def _writes_in_effect(self, version: int | None) -> dict[str, int]:
        """Map write IDs to versions, in order, from the last full snapshot through ``version``."""
        commits = self._commits()
        version = len(commits) - 1 if version is None else version
        if not 0 <= version < len(commits):
            raise FileNotFoundError(f"{self.root} lacks version {max(version, 0)}")
        snapshot_version = max(v for v in range(version + 1) if commits[v][3] == "full")
        return {commits[v][2]: v for v in range(snapshot_version, version + 1)}

    def _runs(self, part: int | str, write_versions: dict[str, int]) -> list[_Run]:
        """List a partition's committed runs not superseded by compaction, newest first."""
        partition_path = f"{self.root}/_part={part}"
        matches = filter(
            None,
            map(_RUN_PATTERN.fullmatch, list_child_names(self.spark, partition_path)),
        )
        runs = [
            _Run(write_versions[m[2]], int(m[1]), f"{partition_path}/{m[0]}")
            for m in matches
            if m[2] in write_versions
        ]
        active_runs = []
        for run in sorted(runs, reverse=True):
            if not active_runs or run.last < active_runs[-1].first:
                active_runs.append(run)
        return active_runs

    def _load(self, runs: Sequence[_Run], write_versions: dict[str, int]) -> DataFrame:
        schema_json = read_file_head(
            self.spark, f"{self.root}/_columns_{next(iter(write_versions))}"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        if not runs:
            return create_empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*[run.path for run in runs])

    def _fold(
        self, partition_runs: Sequence[list[_Run]], write_versions: dict[str, int]
    ) -> DataFrame:
        """Read and merge partitions that have multiple runs.

        Keeping unchanged rows out of the shuffle costs one extra scan of the base (oldest) runs
        and two of the delta runs, so it is only worthwhile when the base runs are much larger.
        """
        base_runs = [runs[-1] for runs in partition_runs]
        delta_runs = [run for runs in partition_runs for run in runs[:-1]]
        if self._bytes(base_runs) > 2 * self._bytes(delta_runs):
            changes_df = self._load(delta_runs, write_versions)
            changed_keys_df = changes_df.select(*self.keys)
            if fits_in_broadcast(changed_keys_df):
                base_df = self._load(base_runs, write_versions)
                unchanged_df, matched_df = (
                    join_null_safe(base_df, broadcast(changed_keys_df), self.keys, how)
                    for how in ("left_anti", "left_semi")
                )
                return unchanged_df.unionByName(
                    self.combine(matched_df.unionByName(changes_df))
                )
        return self.combine(self._load(base_runs + delta_runs, write_versions))

    def _bytes(self, runs: Sequence[_Run]) -> int:
        return sum(folder_bytes(self.spark, run.path) for run in runs)

    def _due_for_folding(
        self, rows: DataFrame, write_versions: dict[str, int]
    ) -> dict[int, list[_Run]]:
        if len(write_versions) < self.max_folders:
            return {}
        runs_to_compact = {}
        for part in self.parts_of(rows):
            runs = self._runs(part, write_versions)
            if len(runs) >= self.max_folders:
                sizes = [folder_bytes(self.spark, run.path) for run in runs]
                num_selected = 1
                while num_selected < len(runs) and sizes[num_selected] <= 2 * sum(
                    sizes[:num_selected]
                ):
                    num_selected += 1
                if num_selected > 1:
                    runs_to_compact[part] = runs[:num_selected]
        return runs_to_compact
