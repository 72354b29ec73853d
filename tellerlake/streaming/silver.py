"""Silver layer: enriched change logs and the slowly changing dimension (SCD) tables they are merged into.

Each job maintains one table under `lake_dir` directly from the landed rows. Rerunning a job
with the same directory resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.clock import REPORTING_CLOCK, Clock
from tellerlake.layers.customers import CUSTOMERS, TRACKED_COLUMNS
from tellerlake.layers.feed import SEQUENCE_COLUMN, Feed, drop_ingestion_metadata
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.operators import scd
from tellerlake.sources.change_tables import ChangeTable, HistoryTable
from tellerlake.streaming.landed import DEFAULT_NUM_BATCHES, read_valid_stream
from tellerlake.streaming.runner import append_stream, merge_stream


def enrich_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Maintain and return every valid customer row with its age, tenure and birth date flag."""
    return _enriched(Lakehouse(spark, lake_dir), data_dir, CUSTOMERS, clock)


def enrich_transactions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Maintain and return every valid transaction row with its channel type, date parts and direction."""
    return _enriched(Lakehouse(spark, lake_dir), data_dir, TRANSACTIONS, clock)


def scd1_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    clock: Clock = REPORTING_CLOCK,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain and return the latest valid, enriched row for each customer (SCD type 1)."""
    lake = Lakehouse(spark, lake_dir)
    enriched = CUSTOMERS.enrich(
        read_valid_stream(lake, data_dir, CUSTOMERS, batches, clock), clock
    )
    return _merged(enriched, lake.customers())


def scd2_transactions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    clock: Clock = REPORTING_CLOCK,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain and return the SCD type 2 transaction history. Unchanged records do not create a new version."""
    lake = Lakehouse(spark, lake_dir)
    enriched = TRANSACTIONS.enrich(
        read_valid_stream(lake, data_dir, TRANSACTIONS, batches, clock), clock
    )
    return _merged(enriched, lake.transaction_history())


def scd2_customers(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain and return the SCD type 2 customer history of `tracked_columns`, which the type 1 table overwrites."""
    lake = Lakehouse(spark, lake_dir)
    store = lake.versioned_table(
        "silver/customers_history",
        "Versions of tracked customer columns",
        ["customer_id"],
    )
    history = _merged(
        read_valid_stream(lake, data_dir, CUSTOMERS, batches),
        HistoryTable(store, SEQUENCE_COLUMN, tracked_columns),
    )
    return history.select("customer_id", *tracked_columns, scd.START_AT_COLUMN, scd.END)


def _enriched(lake: Lakehouse, data_dir: str, feed: Feed, clock: Clock) -> DataFrame:
    table = lake.enriched(feed)
    append_stream(
        feed.enrich(read_valid_stream(lake, data_dir, feed, 1, clock), clock), table
    )
    return table.read()


def _merged(changes: DataFrame, target: ChangeTable) -> DataFrame:
    merge_stream(drop_ingestion_metadata(changes), target)
    return target.read()
