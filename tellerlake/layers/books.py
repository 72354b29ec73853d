"""Expose every layer of the bank's data as DataFrames for downstream reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tellerlake.clock import REPORTING_CLOCK, Clock
from tellerlake.layers import gold
from tellerlake.layers.customers import (
    CUSTOMERS,
    DERIVATION_INPUT_COLUMNS,
    TRACKED_COLUMNS,
)
from tellerlake.layers.feed import SEQUENCE_COLUMN, Feed, drop_ingestion_metadata
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.operators import scd
from tellerlake.operators.joins import find_skewed_keys
from tellerlake.operators.partitioning import has_skewed_key, spread
from tellerlake.sources.parquet import read_input

# The placeholder risk segment that reports show when there is no matching customer.
NO_SEGMENT = "NONE"


def open_layers(
    spark: SparkSession, data_dir: str, clock: Clock = REPORTING_CLOCK
) -> Layers:
    """Open `data_dir` as a refreshed lakehouse, falling back to a directory of the two landed input tables."""
    lake = Lakehouse(spark, data_dir)
    return (
        StoredLayers(lake, clock)
        if lake.is_refreshed()
        else Layers(spark, data_dir, clock)
    )


class Layers:
    """Layers derived on demand from the landed input tables, as a single plan that Spark optimizes end to end."""

    def __init__(self, spark: SparkSession, data_dir: str, clock: Clock) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.clock = clock

    def target(self, lake_dir: str | None) -> Lakehouse:
        """Return a job's output lakehouse: `lake_dir`, falling back to the source lakehouse, then scratch space."""
        return Lakehouse(self.spark, lake_dir)

    def landed(self, feed: Feed) -> DataFrame:
        """Return the raw rows of all accepted files."""
        return read_input(
            self.spark, self.data_dir, feed.landed_input, feed.landing_schema
        )

    def cleaned(self, feed: Feed) -> DataFrame:
        """Return all landed rows after cleaning and before validation."""
        return feed.clean(self.landed(feed), self.clock)

    def valid(self, feed: Feed) -> DataFrame:
        return feed.rules.keep(self.cleaned(feed))

    def admitted(self, feed: Feed) -> DataFrame:
        """Return the key and `exported_at` of valid rows and rows recovered by a quarantine replay."""
        return self.valid(feed).select(feed.key, SEQUENCE_COLUMN)

    def quarantined(self, feed: Feed) -> DataFrame:
        return feed.rules.quarantine(self.cleaned(feed))

    def enriched(self, feed: Feed) -> DataFrame:
        return feed.enrich(self.valid(feed), self.clock)

    def customers(self, *columns: str) -> DataFrame:
        """Return each customer's latest valid row, enriched. Pass `columns` to select only those and the id, shuffling less."""
        valid_df = self.valid(CUSTOMERS)
        fields = CUSTOMERS.fields.names
        if columns:
            # Ties are broken by comparing fields left to right, so those after the last required one can be pruned.
            last_required_index = max(
                fields.index(name)
                for name in (*columns, *DERIVATION_INPUT_COLUMNS)
                if name in fields
            )
            valid_df = valid_df.drop(*fields[last_required_index + 1 :])
        return _select_customer_columns(
            CUSTOMERS.current(valid_df, self.clock.as_of), columns
        )

    def customer_history(self) -> DataFrame:
        """Return the SCD Type 2 history of each customer's tracked columns."""
        history_df = scd.history(
            drop_ingestion_metadata(self.valid(CUSTOMERS)),
            ["customer_id"],
            SEQUENCE_COLUMN,
            TRACKED_COLUMNS,
        )
        return history_df.select(
            "customer_id", *TRACKED_COLUMNS, scd.START_AT_COLUMN, scd.END
        )

    def transactions(self) -> DataFrame:
        """Return the current version of each transaction, enriched, including those with no matching customer."""
        return TRANSACTIONS.current(self._by_transaction(), self.clock.as_of)

    def transaction_history(self) -> DataFrame:
        """Return the SCD Type 2 history of all transactions. May need one more shuffle than `transactions`."""
        history_df = scd.history(
            drop_ingestion_metadata(self._by_transaction()), ["txn_id"], SEQUENCE_COLUMN
        )
        enriched_df = TRANSACTIONS.derive(history_df, self.clock.as_of)
        return enriched_df.select(
            *enriched_df.drop(scd.START_AT_COLUMN, scd.END).columns,
            scd.START_AT_COLUMN,
            scd.END,
        )

    def join_customers(
        self, transactions: DataFrame, customers: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join transactions to any table with one row per customer, salting skewed join keys.

        Skewed keys are detected from a single raw column, which is much cheaper than evaluating `transactions`.
        """
        skewed_keys = find_skewed_keys(self.landed(TRANSACTIONS), "customer_id")
        return gold.join_customers(transactions, customers, skewed_keys, how)

    def customer_transactions(self) -> DataFrame:
        """Return the current transactions inner-joined to their customers."""
        return self.join_customers(self.transactions(), self.customers())

    def customer_summary(
        self, profile_columns: Sequence[str] = gold.PROFILE_COLUMNS
    ) -> DataFrame:
        """Return activity metrics and `profile_columns` for each customer with at least one transaction."""
        return gold.summarize_customers(
            self.transactions(), self.customers("customer_id", *profile_columns)
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition `df` by `keys` into partitions of bounded size. Assumes at most one row per landed transaction."""
        return spread(df, keys, self._landed_transactions)

    def _by_transaction(self) -> DataFrame:
        """Return valid transactions, repartitioned by id unless it is skewed, in which case map-side aggregation is better."""
        valid_df = self.valid(TRANSACTIONS)
        is_skewed = has_skewed_key(
            self.landed(TRANSACTIONS), ["txn_id"], self._landed_transactions
        )
        return valid_df if is_skewed else self.spread(valid_df, "txn_id")

    @cached_property
    def _landed_transactions(self) -> int:
        return self.landed(TRANSACTIONS).count()


class StoredLayers(Layers):
    """Layers read from the tables materialized by a refresh."""

    def __init__(self, lake: Lakehouse, clock: Clock) -> None:
        super().__init__(lake.spark, lake.root, clock)
        self.lake = lake

    def target(self, lake_dir: str | None) -> Lakehouse:
        return super().target(lake_dir or self.lake.root)

    def landed(self, feed: Feed) -> DataFrame:
        return self.lake.accepted(feed, self.lake.landing(feed).read())

    def valid(self, feed: Feed) -> DataFrame:
        return self.lake.cleaned(feed).read()

    def admitted(self, feed: Feed) -> DataFrame:
        valid_df = super().admitted(feed)
        recovered_table = self.lake.recovered_customers()
        has_recovered = feed.name == CUSTOMERS.name and recovered_table.exists()
        return (
            valid_df.union(recovered_table.read().select(*valid_df.columns))
            if has_recovered
            else valid_df
        )

    def quarantined(self, feed: Feed) -> DataFrame:
        return self.lake.quarantine(feed).read()

    def enriched(self, feed: Feed) -> DataFrame:
        return self.lake.enriched(feed).read()

    def customers(self, *columns: str) -> DataFrame:
        return _select_customer_columns(self.lake.customers().read(), columns)

    def transactions(self) -> DataFrame:
        return scd.get_current_versions(self.transaction_history()).drop(
            scd.START_AT_COLUMN, scd.END
        )

    def transaction_history(self) -> DataFrame:
        return self.lake.transaction_history().read()

    def customer_transactions(self) -> DataFrame:
        return (
            self.lake.customer_transactions().read().drop(scd.START_AT_COLUMN, scd.END)
        )

    def customer_summary(
        self, profile_columns: Sequence[str] = gold.PROFILE_COLUMNS
    ) -> DataFrame:
        return (
            self.lake.customer_summary()
            .read()
            .drop(
                *(name for name in gold.PROFILE_COLUMNS if name not in profile_columns)
            )
        )


def _select_customer_columns(customers: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        customers.select(*dict.fromkeys(["customer_id", *columns]))
        if columns
        else customers
    )
