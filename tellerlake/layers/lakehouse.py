"""Table definitions for every lakehouse layer, stored at `<root>/<layer>/<name>`."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode

from tellerlake.clock import Clock
from tellerlake.functions.dates import utc_date
from tellerlake.layers.feed import SEQUENCE_COLUMN, Feed
from tellerlake.layers.feeds import FEEDS
from tellerlake.layers.gold import HAS_CUSTOMER_COLUMN
from tellerlake.sources.change_tables import ChangeTable, CurrentTable, HistoryTable
from tellerlake.sources.folders import Folder
from tellerlake.sources.scratch import scratch_dir
from tellerlake.sources.tables import AppendTable
from tellerlake.sources.versioned import Commit, VersionedTable


@dataclass(frozen=True)
class JoinedTable:
    """The gold join table, clustered by customer. Reads exclude transactions whose customer has not arrived yet."""

    store: VersionedTable

    @property
    def path(self) -> str:
        return self.store.path

    def read(
        self, among: DataFrame | None = None, since: int = 0, version: int | None = None
    ) -> DataFrame:
        return (
            self.store.read(among, since, version)
            .filter(HAS_CUSTOMER_COLUMN)
            .drop(HAS_CUSTOMER_COLUMN)
        )

    def read_around(self, among: DataFrame) -> DataFrame:
        return (
            self.store.read_around(among)
            .filter(HAS_CUSTOMER_COLUMN)
            .drop(HAS_CUSTOMER_COLUMN)
        )


StoredTable = AppendTable | VersionedTable | ChangeTable | JoinedTable


class Lakehouse:
    """Access to the twelve pipeline tables and auxiliary tables. `root` defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or scratch_dir(spark)).rstrip("/")
        self._audit = Folder(spark, f"{self.root}/audit")

    def landing(self, feed: Feed) -> AppendTable:
        return self.append_table(
            f"landing/{feed.name}", "Every record received, typed but not cleaned"
        )

    def refusals(self, feed: Feed) -> AppendTable:
        return self.append_table(
            f"audit/{feed.name}_refusals", "One row for each violation of a fail rule"
        )

    def inherited_files(self, feed: Feed) -> VersionedTable:
        return self.versioned_table(
            f"audit/{feed.name}_inherited",
            "Files loaded by the lakehouses before this one",
        )

    def cleaned(self, feed: Feed) -> VersionedTable:
        return self.versioned_table(
            f"bronze/{feed.name}_cleaned", "Cleaned records that meet the quality rules"
        )

    def quarantine(self, feed: Feed) -> VersionedTable:
        return self.versioned_table(
            f"bronze/{feed.name}_quarantine",
            "Rejected records and the rules they broke",
        )

    def unrepaired_customers(self) -> VersionedTable:
        return self.versioned_table(
            "bronze/customers_unrepaired", "What the last replay left in quarantine"
        )

    def recovered_customers(self) -> VersionedTable:
        return self.versioned_table(
            "silver/customers_recovered",
            "Quarantined records that the last replay repaired",
        )

    def enriched(self, feed: Feed) -> VersionedTable:
        return self.versioned_table(
            f"silver/{feed.name}_enriched", "Valid records with their derived columns"
        )

    def customers(self) -> CurrentTable:
        store = self.versioned_table(
            "silver/customers_current",
            "Each customer's latest valid state",
            ["customer_id"],
        )
        return CurrentTable(store, SEQUENCE_COLUMN)

    def transaction_history(self) -> HistoryTable:
        store = self.versioned_table(
            "silver/transactions_history",
            "Every version of every transaction",
            ["txn_id"],
        )
        return HistoryTable(store, SEQUENCE_COLUMN)

    def customer_transactions(self) -> JoinedTable:
        keys = ["customer_id", "txn_id"]
        return JoinedTable(
            self.versioned_table(
                "gold/customer_transactions", "Transactions and their customers", keys
            )
        )

    def customer_summary(self) -> VersionedTable:
        return self.versioned_table(
            "gold/customer_summary",
            "Each transacting customer's activity",
            ["customer_id"],
        )

    def tables(self) -> dict[tuple[str, str], StoredTable]:
        """Return the twelve pipeline tables, keyed by (layer, name)."""
        tables = [
            get_table(feed)
            for get_table in (
                self.landing,
                self.cleaned,
                self.quarantine,
                self.enriched,
            )
            for feed in FEEDS
        ]
        tables += [
            self.customers(),
            self.transaction_history(),
            self.customer_transactions(),
            self.customer_summary(),
        ]
        return {tuple(table.path.rsplit("/", 2)[1:]): table for table in tables}

    def tables_by_job(self) -> dict[str, StoredTable]:
        """Return the twelve pipeline tables, keyed by the name of the job that defines each one."""
        jobs = [
            f"{job}_{feed.name}"
            for job in ("ingest", "validated", "quarantined", "enrich")
            for feed in FEEDS
        ]
        jobs += [
            "scd1_customers",
            "scd2_transactions",
            "customer_transactions",
            "customer_summary",
        ]
        return dict(zip(jobs, self.tables().values(), strict=True))

    def is_refreshed(self) -> bool:
        """Return whether the full pipeline has run on this lakehouse, rather than only single-table jobs."""
        return self.customer_summary().exists() and all(
            self.refusals(feed).exists() for feed in FEEDS
        )

    def read(self, layer: str, name: str) -> DataFrame:
        tables = self.tables()
        if (layer, name) not in tables:
            raise KeyError(
                f"no table {layer}.{name}; there are {['.'.join(key) for key in tables]}"
            )
        return tables[layer, name].read()

    def create_views(self) -> None:
        """Register the current snapshot of each table as the temporary view `<layer>_<name>`."""
        for (layer, name), table in self.tables().items():
            table.read().createOrReplaceTempView(f"{layer}_{name}")

    def publish_gold_in(self, schema: str) -> None:
        """Set the catalog schema that subsequent refreshes publish the gold tables to."""
        if schema != self.gold_schema():
            self._audit.publish(
                f"gold_schema/{len(self._audit.names('gold_schema')):010d}", schema
            )

    def gold_schema(self) -> str | None:
        entries = self._audit.names("gold_schema")
        return self._audit.read_text(f"gold_schema/{entries[-1]}") if entries else None

    def record_batch(
        self,
        feed: Feed,
        label: str,
        row_counts: Mapping[str, int],
        violations: Mapping[str, int],
        clock: Clock,
    ) -> None:
        """Idempotently record a batch's counts under its label. The entry is one line, so no Spark job is needed."""
        name = f"{feed.name}_batches/{label}.json"
        if not self._audit.has(name):
            entry = {
                "run_time": clock.run_time.isoformat(),
                "rows": row_counts,
                "violations": violations,
            }
            self._audit.publish(name, json.dumps(entry))

    def batch_counts(
        self, feed: Feed, commits: Iterable[Commit]
    ) -> tuple[Counter, dict[str, int]]:
        """Sum the per-batch row and violation counts for the given commits of the cleaned table."""
        row_counts = Counter()
        violations = Counter({rule.name: 0 for rule in feed.rules})
        for commit in commits:
            if commit.label:
                batch = json.loads(
                    self._audit.read_text(f"{feed.name}_batches/{commit.label}.json")
                )
                row_counts.update(batch["rows"])
                violations.update(batch["violations"])
        return row_counts, dict(violations)

    def violations(self, feed: Feed) -> DataFrame:
        """Return one row per batch and `rule`, with the batch's `run_time` and the number of `violations`."""
        schema = "run_time timestamp, violations map<string, bigint>"
        batches = self.spark.read.json(f"{self._audit.url}/{feed.name}_batches", schema)
        return batches.select(
            "run_time", explode("violations").alias("rule", "violations")
        )

    def withdraw_days(self, feed: Feed, days: Iterable[date]) -> None:
        """Mark the given export dates as withdrawn so their rows are no longer accepted."""
        for day in days:
            if not self._audit.has(name := f"{feed.name}_withdrawn/{day}"):
                self._audit.create(name)

    def withdrawn_days(self, feed: Feed) -> list[date]:
        return [
            date.fromisoformat(name)
            for name in self._audit.names(f"{feed.name}_withdrawn")
        ]

    def has_withdrawals(self) -> bool:
        return any(self._audit.has(f"{feed.name}_withdrawn") for feed in FEEDS)

    def refused_files(self, feed: Feed) -> DataFrame:
        """Return the number of `violations` for each rejected `file_id` and FAIL `rule`."""
        return (
            self.refusals(feed)
            .read()
            .groupBy("file_id", "rule")
            .agg(count("*").alias("violations"))
        )

    def accepted(self, feed: Feed, landing_df: DataFrame) -> DataFrame:
        """Filter out rows from rejected files and withdrawn dates. `landing_df` may be batch or streaming."""
        withdrawn = self.withdrawn_days(feed)
        return self.unrefused(
            feed,
            (
                landing_df.filter(~utc_date(SEQUENCE_COLUMN).isin(withdrawn))
                if withdrawn
                else landing_df
            ),
        )

    def unrefused(self, feed: Feed, landing_df: DataFrame) -> DataFrame:
        rejected_file_ids = self.refusals(feed).read().select("file_id").distinct()
        return landing_df.join(rejected_file_ids, "file_id", "left_anti").select(
            *landing_df.columns
        )

    def append_table(self, location: str, comment: str = "") -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/{location}", comment)

    def versioned_table(
        self, location: str, comment: str = "", keys: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{location}", comment, keys)
