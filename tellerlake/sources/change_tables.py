"""Slowly changing dimension (SCD) tables, maintained by merging a change log in batches."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tellerlake.operators import scd
from tellerlake.operators.partitioning import has_skewed_key
from tellerlake.sources.key_ranges import RANGE_COLUMN, RangeLayout
from tellerlake.sources.versioned import DELETED_COLUMN, Commit, VersionedTable


class ChangeTable(ABC):
    """Base SCD table. A merge reads and writes only the affected key ranges. Changes may arrive out of order."""

    def __init__(self, store: VersionedTable, sequence: str) -> None:
        self.store = store
        self.sequence = sequence

    @property
    def path(self) -> str:
        return self.store.path

    def declare(self, changes: DataFrame) -> None:
        """Create an empty table with a schema derived from `changes`, if it does not exist."""
        if not self.store.exists():
            self.store.declare(self._merged(changes, changes).schema)

    def merge(self, changes: DataFrame, label: str = "") -> Commit:
        """Merge a batch of changes. Idempotent: reapplying it under any label leaves the rows unchanged.

        The batch is evaluated several times, so persist it if it is expensive to compute.
        """

        def build_upserts(layout: RangeLayout) -> DataFrame:
            stored = self.store.read(among=changes.select(*layout.keys)).select(
                *changes.columns
            )
            # With a skewed key, it is cheaper to aggregate map-side before repartitioning by range.
            return self._merged(
                stored,
                changes,
                None if has_skewed_key(changes, layout.keys, layout.rows) else layout,
            )

        self.declare(changes)
        return self.store.upsert(build_upserts, label, keys=changes)

    def rebuild(self, keys: DataFrame, changes: DataFrame) -> Commit:
        """Recompute the rows for `keys` from their full history in `changes`, deleting keys that have none."""
        tombstones = keys.join(changes, keys.columns, "left_anti").withColumn(
            DELETED_COLUMN, lit(True)
        )
        rows = self._merged(changes.limit(0), changes).unionByName(
            tombstones, allowMissingColumns=True
        )
        return self.store.upsert(rows, keys=keys)

    def read(
        self, among: DataFrame | None = None, since: int = 0, version: int | None = None
    ) -> DataFrame:
        """Read the table without its internal columns. See `VersionedTable.read` for the arguments."""
        return self._published(self.store.read(among, since, version))

    def _merged(
        self, stored: DataFrame, changes: DataFrame, layout: RangeLayout | None = None
    ) -> DataFrame:
        """Compute the rows to store for the keys in `changes`, partitioned by key range if `layout` is given."""
        rows = scd.union_stored_and_changes(stored, changes)
        keys = self.store.keys
        return (
            self._resolved(layout.place(rows), [RANGE_COLUMN, *keys])
            if layout
            else self._resolved(rows, keys)
        )

    @abstractmethod
    def _resolved(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute the rows to store from the output of `scd.union_stored_and_changes`."""

    @abstractmethod
    def _published(self, stored: DataFrame) -> DataFrame:
        """Convert the stored rows to the view exposed to readers."""


class CurrentTable(ChangeTable):
    """SCD Type 1: one row per key. The sequence is stored so that a late-arriving change cannot overwrite a newer row.

    With `keep_replaced`, each stored row also holds the row it replaced, which lets a consumer
    retract the old values without a lookup.
    """

    def __init__(
        self, store: VersionedTable, sequence: str, keep_replaced: bool = False
    ) -> None:
        super().__init__(store, sequence)
        self.keep_replaced = keep_replaced

    def _resolved(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        upserts = scd.compute_upserts(candidates, keys, self.sequence)
        return upserts if self.keep_replaced else upserts.drop(scd.REPLACED_COLUMN)

    def _published(self, stored: DataFrame) -> DataFrame:
        return stored.drop(self.sequence, scd.REPLACED_COLUMN)


class HistoryTable(ChangeTable):
    """SCD Type 2: one row per version. A late-arriving change splits or merges the adjacent stored versions."""

    def __init__(
        self, store: VersionedTable, sequence: str, tracked: Sequence[str] | None = None
    ) -> None:
        super().__init__(store, sequence)
        self.tracked = tracked

    def _resolved(self, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        return scd.build_timeline(
            candidates.drop(scd.IS_STORED_COLUMN), keys, self.sequence, self.tracked
        )

    def _published(self, stored: DataFrame) -> DataFrame:
        return scd.extract_versions(stored, self.sequence)
