"""Track transactions that arrive before their customer record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, lit

from tellerlake.functions.dates import utc_date
from tellerlake.layers.feeds import union_feeds
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.operators.joins import find_skewed_keys, salted_join
from tellerlake.sources.scratch import materialize
from tellerlake.sources.versioned import DELETED_COLUMN, VersionedTable
from tellerlake.streaming.landed import DEFAULT_NUM_BATCHES, read_valid_stream
from tellerlake.streaming.runner import for_each_batch

_PAIR_KEY = ["customer_id", "txn_id"]
_WAITS_SCHEMA = (
    "txn_id bigint, customer_id bigint, first_seen_at timestamp, released_at timestamp"
)
_RELEASES_SCHEMA = "customer_id bigint, released_at timestamp"


def stream_awaiting_customer(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream both feeds to maintain and return the transactions exported before their customer's first valid row.

    `released_at` is the export time of that row, or null if there is none yet. Waits never time
    out. A late-arriving customer row retracts a wait if it was exported no later than the transaction.
    """
    lake = Lakehouse(spark, lake_dir)
    waits = lake.versioned_table(
        "monitors/awaiting_customer",
        "Transactions that came before their customer",
        _PAIR_KEY,
    )
    waits.declare(_WAITS_SCHEMA)
    releases = VersionedTable(
        spark,
        f"{waits.path}/releases",
        "Each customer's first valid export",
        ["customer_id"],
    )
    releases.declare(_RELEASES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        first_exports = materialize(
            batch_df.groupBy("feed", "key", "customer_id").agg(
                F.min("exported_at").alias("at")
            )
        )
        customers = first_exports.filter("feed = 'customers'").select(
            "customer_id", col("at").alias("released_at")
        )
        commit = releases.upsert(_get_release_updates(releases, customers), batch_label)
        newly_released = releases.read(since=commit.version - 1).select("customer_id")
        batch_txns = (
            first_exports.filter("feed = 'transactions'")
            .select("customer_id", "key", "at")
            .toDF(*_PAIR_KEY, "first_seen_at")
        )
        batch_releases = releases.read(among=first_exports.select("customer_id"))
        waits.upsert(
            _get_wait_updates(waits, batch_txns, newly_released, batch_releases),
            batch_label,
        )

    export_events = union_feeds(
        lambda feed: read_valid_stream(lake, data_dir, feed, batches).select(
            col(feed.key).alias("key"), "customer_id", "exported_at"
        )
    )
    for_each_batch(export_events, waits, process_batch)
    return waits.read().withColumn(
        "wait_days", datediff(utc_date("released_at"), utc_date("first_seen_at"))
    )


def _get_release_updates(releases: VersionedTable, customers: DataFrame) -> DataFrame:
    """Return the batch's customers that are new or have an earlier export time than the stored one."""
    existing = releases.read(among=customers.select("customer_id")).withColumnRenamed(
        "released_at", "known_at"
    )
    joined = customers.join(existing, "customer_id", "left")
    return joined.filter("known_at IS NULL OR released_at < known_at").drop("known_at")


def _get_wait_updates(
    waits: VersionedTable,
    batch_txns: DataFrame,
    newly_released: DataFrame,
    releases: DataFrame,
) -> DataFrame:
    """Return upserts and deletes for a batch's transactions and the stored waits that the batch affects.

    Release times only ever decrease, so a transaction that is not waiting now never will be and
    does not need to be stored.
    """
    existing = (
        waits.read(among=batch_txns.select(*_PAIR_KEY))
        .unionByName(waits.read(among=newly_released))
        .drop("released_at")
    )
    candidates = batch_txns.withColumn("stored", lit(False)).unionByName(
        existing.withColumn("stored", lit(True))
    )
    first_seen = candidates.groupBy(*_PAIR_KEY).agg(
        F.min("first_seen_at").alias("first_seen_at"), F.max("stored").alias("stored")
    )
    skewed_keys = find_skewed_keys(candidates, "customer_id")
    joined = salted_join(
        first_seen, releases, "customer_id", skewed_keys, spread_by="txn_id", how="left"
    )
    customer_existed = expr("released_at <= first_seen_at").eqNullSafe(True)
    return (
        joined.filter(~customer_existed | col("stored"))
        .withColumn(DELETED_COLUMN, customer_existed)
        .drop("stored")
    )
