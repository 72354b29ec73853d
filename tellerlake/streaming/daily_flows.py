"""Incremental daily credit and debit totals that account for late-arriving rows and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.functions.money import EXACT_DECIMAL_TYPE
from tellerlake.layers import transactions
from tellerlake.layers.flows import (
    flow_rollup_aggregates,
    flow_aggregates,
    with_rounded_flows,
)
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.streaming.landed import DEFAULT_NUM_BATCHES, read_valid_stream
from tellerlake.streaming.ledger import Ledger
from tellerlake.streaming.runner import for_each_batch

_GROUP_KEYS = ("txn_date", "channel_type")
_SCHEMA = f"txn_date date, channel_type string, txn_count bigint, total_credit {EXACT_DECIMAL_TYPE}, total_debit {EXACT_DECIMAL_TYPE}"


def stream_daily_flows(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Maintain and return the count, credits and debits of current transactions per day and channel type.

    Each batch adds its new versions to the stored totals and retracts the versions they replace,
    which avoids reaggregating earlier transactions. Late rows are never dropped.
    """
    lake = Lakehouse(spark, lake_dir)
    totals = lake.versioned_table(
        "monitors/daily_flows", "Exact totals per booking day and channel type"
    )
    totals.declare(_SCHEMA)
    ledger = Ledger(totals)

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        deltas = (
            transactions.derive(ledger.post(batch_df, batch_label))
            .groupBy(*_GROUP_KEYS)
            .agg(*flow_aggregates(col("weight")))
        )
        updated = (
            totals.read()
            .unionByName(deltas)
            .groupBy(*_GROUP_KEYS)
            .agg(*flow_rollup_aggregates())
        )
        null_totals = totals.read().filter(
            "total_credit IS NULL OR total_debit IS NULL"
        )
        if not null_totals.isEmpty():
            # A null total cannot be updated incrementally, so recompute its group until it is corrected.
            txns_to_recompute = transactions.derive(ledger.current.read()).join(
                null_totals, list(_GROUP_KEYS), "left_semi"
            )
            updated = updated.join(null_totals, list(_GROUP_KEYS), "left_anti").union(
                txns_to_recompute.groupBy(*_GROUP_KEYS).agg(*flow_aggregates())
            )
        totals.replace(updated.filter("txn_count > 0"), batch_label)

    for_each_batch(
        read_valid_stream(lake, data_dir, transactions.TRANSACTIONS, batches),
        totals,
        process_batch,
    )
    return with_rounded_flows(totals.read())
