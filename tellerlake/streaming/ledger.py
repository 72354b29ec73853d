"""Current state of every transaction, for monitors that need to handle corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tellerlake.layers.feed import SEQUENCE_COLUMN, drop_ingestion_metadata
from tellerlake.operators.scd import REPLACED_COLUMN
from tellerlake.sources.change_tables import CurrentTable
from tellerlake.sources.scratch import persisted
from tellerlake.sources.tables import Table
from tellerlake.sources.versioned import VersionedTable


class Ledger:
    """An SCD type 1 table of transactions, stored under its parent table's directory."""

    def __init__(self, parent_table: Table) -> None:
        store = VersionedTable(
            parent_table.spark,
            f"{parent_table.path}/ledger",
            "Each transaction's latest valid row",
            ["txn_id"],
        )
        self.current = CurrentTable(store, SEQUENCE_COLUMN, keep_replaced=True)

    def post(self, valid_txns: DataFrame, batch_label: str) -> DataFrame:
        """Merge a batch of valid rows and return its deltas. Replaying a batch returns the same result.

        Rows that became current have a `weight` of 1, and the rows they replaced have a `weight` of -1.
        """
        with persisted(drop_ingestion_metadata(valid_txns)) as changes:
            commit = self.current.merge(changes, batch_label)
        upserted = self.current.store.read(since=commit.version - 1)
        additions = upserted.drop(REPLACED_COLUMN).withColumn("weight", lit(1))
        retractions = upserted.filter(col(REPLACED_COLUMN).isNotNull()).select(
            "txn_id", f"{REPLACED_COLUMN}.*"
        )
        return additions.unionByName(retractions.withColumn("weight", lit(-1)))
