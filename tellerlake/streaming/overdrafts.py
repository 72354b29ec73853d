"""Track overdraft episodes: periods during which an account's balance is negative."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.layers.transactions import TRANSACTIONS
from tellerlake.operators.ordered import runs
from tellerlake.sources.scratch import materialize
from tellerlake.sources.versioned import DELETED_COLUMN, VersionedTable
from tellerlake.streaming.landed import DEFAULT_NUM_BATCHES, read_valid_stream
from tellerlake.streaming.ledger import Ledger
from tellerlake.streaming.runner import for_each_batch

_ORDER_COLUMNS = ("txn_date", "txn_id")
_EPISODE_KEY = ("account_id", "start_txn_id")
_BALANCE_KEY = ("account_id", "txn_id")
_POSITION_TYPE = "struct<txn_date: date, txn_id: bigint>"
_SCHEMA = f"""
    account_id bigint, start_txn_id bigint, start {_POSITION_TYPE}, end {_POSITION_TYPE}, txn_count bigint, lowest_balance double
"""


def stream_overdraft_episodes(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain and return every run of consecutive transactions that leave an account's balance negative.

    `end_date` is the date of the transaction that ends the episode, or null while it is open. A late
    row or a correction can split, merge or remove episodes. Each account in a batch is recomputed
    from its earliest change onward, and its older episodes are left unchanged.
    """
    lake = Lakehouse(spark, lake_dir)
    episodes = lake.versioned_table(
        "monitors/overdraft_episodes", "Runs of negative balances", _EPISODE_KEY
    )
    episodes.declare(_SCHEMA)
    ledger = Ledger(episodes)
    # The ledger is keyed by transaction. This projection, keyed by account, lets a batch read only affected accounts.
    balances = VersionedTable(
        spark, f"{episodes.path}/balances", "Current balances by account", _BALANCE_KEY
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        deltas = ledger.post(batch_df, batch_label)
        latest = F.max(struct("weight", "txn_date", "balance")).alias("latest")
        balance_changes = (
            deltas.groupBy(*_BALANCE_KEY).agg(latest).select(*_BALANCE_KEY, "latest.*")
        )
        balances.upsert(
            balance_changes.withColumn(DELETED_COLUMN, col("weight") < 0).drop(
                "weight"
            ),
            batch_label,
            keys=deltas,
        )
        episodes.upsert(
            _compute_episode_changes(episodes, deltas, balances), batch_label
        )

    for_each_batch(
        read_valid_stream(lake, data_dir, TRANSACTIONS, batches),
        episodes,
        process_batch,
    )
    return episodes.read().select(
        "account_id",
        "start_txn_id",
        col("start.txn_date").alias("start_date"),
        col("end.txn_date").alias("end_date"),
        "txn_count",
        "lowest_balance",
    )


def find_episodes(transactions: DataFrame) -> DataFrame:
    """Return the overdraft episodes in `transactions` with their `start` and `end` positions."""
    aggregates = {
        "txn_count": (F.sum, lit(1)),
        "lowest_balance": (F.min, col("balance")),
    }
    episodes = runs(
        transactions, ["account_id"], _ORDER_COLUMNS, col("balance") < 0, aggregates
    )
    return episodes.withColumn("start_txn_id", col("start.txn_id"))


def _compute_episode_changes(
    episodes: VersionedTable, deltas: DataFrame, balances: VersionedTable
) -> DataFrame:
    """Return deletes for the stored episodes that `deltas` may have changed, plus the recomputed episodes.

    The per-account tables are materialized before joining, because adaptive query execution (AQE)
    splits a skewed partition only if the other side does not come directly from an aggregation.
    """
    first_changes = materialize(
        deltas.groupBy("account_id").agg(
            F.min(struct(*_ORDER_COLUMNS)).alias("first_change")
        )
    )
    stored_episodes, current_balances = (
        table.read_around(first_changes.select("account_id"))
        for table in (episodes, balances)
    )
    affected_episodes = stored_episodes.join(first_changes, "account_id").filter(
        "end IS NULL OR end >= first_change"
    )
    restart_positions = first_changes.union(
        affected_episodes.select("account_id", "start")
    )
    restart_positions = materialize(
        restart_positions.groupBy("account_id").agg(
            F.min("first_change").alias("restart")
        )
    )
    txns_to_recompute = current_balances.join(restart_positions, "account_id").filter(
        struct(*_ORDER_COLUMNS) >= col("restart")
    )
    recomputed = find_episodes(
        materialize(txns_to_recompute.select("account_id", *_ORDER_COLUMNS, "balance"))
    )
    deletions = affected_episodes.select(*_EPISODE_KEY, lit(True).alias(DELETED_COLUMN))
    return recomputed.unionByName(deletions, allowMissingColumns=True)
