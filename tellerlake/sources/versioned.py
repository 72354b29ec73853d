"""A versioned table that supports appends, full overwrites and upserts by key."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, substring_index

from tellerlake.operators.joins import bloom_filter_by_keys
from tellerlake.sources.key_ranges import (
    RANGE_COLUMN,
    KeyRange,
    RangeLayout,
    find_matching_ranges,
    plan_write,
)
from tellerlake.sources.scratch import persisted
from tellerlake.sources.tables import Table

DELETED_COLUMN = "_deleted"
MIN_ROWS_PER_RANGE = 50_000
_VERSION, _COMMITS = "_version", "_commits"

# A DataFrame to write, or a function that builds one from the write's range layout. A function requires `keys`.
Rows = DataFrame | Callable[[RangeLayout], DataFrame]


class Commit(NamedTuple):
    """A committed write and the path of its data directory."""

    version: int
    label: str
    path: str


class VersionedTable(Table):
    """A table of Parquet partitions, with one manifest file per commit that lists the active partitions.

    A table with `keys`, which must be non-null integers, is range-partitioned by them. An upsert
    rewrites only the affected ranges, and a lookup prunes the ranges that it does not need.

    A write may have a `label`, such as a streaming batch ID. Writing an already committed label
    is a no-op, which makes batch replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        comment: str = "",
        keys: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, comment)
        self.keys = list(keys)

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        parsed = (name.split("-", 2) for name in self._folder.names(_COMMITS))
        return [
            Commit(int(version), label, f"{self._folder.url}/{version}-{run}")
            for version, run, label in parsed
        ]

    def version(self) -> int:
        """Return the current version, which is the number of commits (0 for a new table)."""
        return len(self.commits())

    def committed(self, label: str) -> Commit | None:
        return (
            next((commit for commit in self.commits() if commit.label == label), None)
            if label
            else None
        )

    def current_paths(self) -> list[str]:
        return self._paths(self._ranges())

    def obsolete_paths(self) -> list[str]:
        """Return the directories that the current version no longer references, for use by a retention policy."""
        all_paths = {
            path
            for commit in self.commits()
            for path in self._paths(self._ranges(commit.version))
        }
        return sorted(all_paths - set(self.current_paths()))

    def read(
        self, among: DataFrame | None = None, since: int = 0, version: int | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at an earlier `version`.

        `among` filters to the given keys and must contain all key columns or a prefix of them.
        `since` filters to the rows written after that version.
        """
        if among is None:
            return self._rows(self._ranges(version), since)
        among = among.select(*self.keys[: len(among.columns)])
        # Unlike a full key, a key prefix may be skewed. Rebalancing lets AQE split the skewed partition.
        lookup_keys = (
            among.distinct()
            if among.columns == self.keys
            else among.distinct().hint("rebalance")
        )
        # Use an inner join: the optimizer would push a semi join below the Bloom filter and shuffle every row.
        return (
            self.read_around(among, since, version)
            .join(lookup_keys, among.columns)
            .select(*self.schema().names)
        )

    def read_around(
        self, among: DataFrame, since: int = 0, version: int | None = None
    ) -> DataFrame:
        """Like `read`, but shuffles no table rows and may return false positives. For callers that join on the keys."""
        ranges = self._ranges(version)
        among = among.select(*self.keys[: len(among.columns)])
        if len(ranges) == 1:
            return self._rows(ranges, since)
        ranges, key_count = find_matching_ranges(ranges, among)
        return bloom_filter_by_keys(self._rows(ranges, since), among, key_count)

    def changed_keys(self, since: int) -> DataFrame:
        """Return the keys written or deleted after version `since`. The result may contain duplicates."""
        return self._scan(self._paths(self._ranges(), since), since).select(*self.keys)

    def replace(
        self, rows: Rows, label: str = "", keys: DataFrame | None = None
    ) -> Commit:
        """Overwrite the table with `rows`. Readers see the previous version until the write commits."""
        return self.committed(label) or self._write(rows, [KeyRange()], label, keys)

    def upsert(
        self, rows: Rows, label: str = "", keys: DataFrame | None = None
    ) -> Commit:
        """Insert or replace all rows for each key in `rows`. A row with `_deleted` set to true deletes its key.

        To avoid caching `rows` while finding the affected ranges, pass a cheaper superset of its keys as `keys`.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        return self.committed(label) or self._write(rows, self._ranges(), label, keys)

    def append(self, rows: DataFrame, label: str = "") -> Commit:
        """Append `rows` to a table without keys."""
        return self.committed(label) or self._write(rows, self._ranges(), label)

    def delete(self, condition: Column) -> None:
        """Delete rows matching `condition` from a table without keys, rewriting only the batches that contain them."""
        (full_range,) = self._ranges()
        partition_dir = substring_index(
            substring_index(input_file_name(), "/", -3), "/", 2
        )
        if affected := {
            name
            for (name,) in self.read()
            .filter(condition)
            .select(partition_dir)
            .distinct()
            .collect()
        }:
            remaining = self._scan(
                self._paths([KeyRange(folders=sorted(affected))])
            ).filter(~condition.eqNullSafe(True))
            unaffected = full_range._replace(
                folders=[name for name in full_range.folders if name not in affected]
            )
            self._write(remaining.drop(_VERSION), [unaffected], "")

    def _ranges(self, version: int | None = None) -> list[KeyRange]:
        for commit in self.commits()[:version][-1:]:
            manifest = self._folder.read_text(
                f"{_COMMITS}/{commit.path.rpartition('/')[2]}-{commit.label}"
            )
            return [KeyRange(*fields) for fields in json.loads(manifest)]
        return [KeyRange()]

    def _paths(self, ranges: Iterable[KeyRange], since: int = -1) -> list[str]:
        return [
            f"{self._folder.url}/{name}"
            for r in ranges
            if r.version > since
            for name in r.folders
        ]

    def _rows(self, ranges: Iterable[KeyRange], since: int) -> DataFrame:
        return (
            self._scan(self._paths(ranges, since), since)
            .filter(~col(DELETED_COLUMN))
            .select(*self.schema().names)
        )

    def _scan(self, paths: Sequence[str], since: int = 0) -> DataFrame:
        schema = self.schema().add(DELETED_COLUMN, "boolean").add(_VERSION, "long")
        if not paths:
            # Return an empty relation that the optimizer can recognize and prune.
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return (
            self.spark.read.schema(schema).parquet(*paths).filter(col(_VERSION) > since)
        )

    def _write(
        self,
        rows: Rows,
        old_ranges: list[KeyRange],
        label: str,
        keys: DataFrame | None = None,
    ) -> Commit:
        """Write to a directory unique to this attempt, then commit by publishing the manifest of ranges."""
        if self.keys and keys is None:
            with persisted(rows):
                return self._write(rows, old_ranges, label, rows)
        version = self.version() + 1
        ranges = [old_ranges[0]._replace(version=version)]
        if self.keys:
            ranges = plan_write(
                old_ranges,
                keys.select(*self.keys).dropna(),
                version,
                MIN_ROWS_PER_RANGE,
            )
        layout = RangeLayout(ranges, self.keys)
        rows = rows(layout) if callable(rows) else rows
        self.declare(rows.drop(DELETED_COLUMN, RANGE_COLUMN).schema)
        is_deleted = (
            col(DELETED_COLUMN).eqNullSafe(True)
            if DELETED_COLUMN in rows.columns
            else lit(False)
        )
        rows = rows.withColumns(
            {DELETED_COLUMN: is_deleted, _VERSION: lit(version).cast("long")}
        )
        affected_paths = sorted({*self._paths(old_ranges)} - {*self._paths(ranges)})
        rows = (
            self._rewritten(rows, layout, affected_paths)
            if self.keys
            else rows.withColumn(RANGE_COLUMN, lit(0))
        )

        name = f"{version:010d}-{uuid4().hex[:12]}"
        rows.write.partitionBy(RANGE_COLUMN).parquet(f"{self._folder.url}/{name}")
        for partition in self._folder.names(name):
            if partition.startswith(RANGE_COLUMN):
                index = int(partition.partition("=")[2])
                ranges[index] = ranges[index]._replace(
                    folders=[*ranges[index].folders, f"{name}/{partition}"]
                )
        if self.version() != version - 1:
            raise RuntimeError(f"another writer changed {self.path} during this write")
        self._folder.publish(f"{_COMMITS}/{name}-{label}", json.dumps(ranges))
        return Commit(version, label, f"{self._folder.url}/{name}")

    def _rewritten(
        self, rows: DataFrame, layout: RangeLayout, affected_paths: list[str]
    ) -> DataFrame:
        """Combine the new rows with the stored rows that they do not replace, in at most one shuffle and one sort."""
        if not affected_paths:
            return rows if RANGE_COLUMN in rows.columns else layout.place(rows)
        rows = layout.place(
            rows.drop(RANGE_COLUMN).unionByName(self._scan(affected_paths))
        )
        is_latest = col(_VERSION) == F.max(_VERSION).over(
            Window.partitionBy(RANGE_COLUMN, *self.keys)
        )
        return rows.withColumn("_newest", is_latest).filter("_newest").drop("_newest")
