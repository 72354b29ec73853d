"""Streaming deduplication that emits each record exactly once, however often or late duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, current_timestamp

from tellerlake.layers.books import open_layers
from tellerlake.layers.lakehouse import Lakehouse
from tellerlake.layers.transactions import DEBIT, TRANSACTIONS
from tellerlake.operators.joins import find_skewed_keys, salted_join
from tellerlake.sources.scratch import materialize
from tellerlake.sources.versioned import VersionedTable
from tellerlake.streaming.landed import DEFAULT_NUM_BATCHES, read_valid_stream
from tellerlake.streaming.runner import for_each_batch


def stream_distinct_transactions(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append distinct valid transaction records to a table and return it. Corrections count as new records."""
    lake = Lakehouse(spark, lake_dir)
    records = read_valid_stream(lake, data_dir, TRANSACTIONS, batches).select(
        *TRANSACTIONS.fields.names
    )
    table = lake.versioned_table(
        "monitors/distinct_transactions", "Each valid transaction record, once"
    )
    append_deduplicated(records, records.columns, table)
    return table.read()


def stream_risky_debit_alerts(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    threshold: float = -500.0,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Append an alert for each debit of `threshold` or less by a high-risk or inactive customer; return all alerts.

    Duplicates do not raise a second alert, but a corrected amount may. Customer risk and status
    come from a snapshot taken at the start of the run.
    """
    lake = Lakehouse(spark, lake_dir)
    layers = open_layers(spark, data_dir)
    risky_customers = layers.customers().filter(
        "risk_segment = 'HIGH' OR status = 'INACTIVE'"
    )
    risky_customers = materialize(
        risky_customers.select("customer_id", "risk_segment", "status")
    )
    skewed_keys = materialize(
        find_skewed_keys(layers.landed(TRANSACTIONS), "customer_id")
    )

    dedup_keys = ["txn_id", "customer_id", "txn_amount"]
    valid_txns = read_valid_stream(lake, data_dir, TRANSACTIONS, batches)
    debits = valid_txns.filter(
        (col("txn_type") == DEBIT) & (col("txn_amount") <= threshold)
    ).select(*dedup_keys)
    table = lake.versioned_table(
        "monitors/risky_debit_alerts", "Large debits of high-risk or inactive customers"
    )
    append_deduplicated(
        salted_join(
            debits, risky_customers, "customer_id", skewed_keys, spread_by="txn_id"
        ),
        dedup_keys,
        table,
    )
    return table.read()


def append_deduplicated(
    stream: DataFrame, keys: Sequence[str], table: VersionedTable
) -> None:
    """Deduplicate `stream` on `keys` and append it to `table`. The keys must determine all other columns.

    Duplicates can arrive arbitrarily late, so there is no watermark and every key stays in the state store.
    `dropDuplicates` would shuffle all duplicates of a key to one task, whereas partial aggregation
    combines them before the shuffle. A key is new when its earliest and latest batch times are equal.
    """
    value_aggs = (any_value(name).alias(name) for name in stream.drop(*keys).columns)
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    deduplicated = (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(*value_aggs, is_new)
    )
    new_records = deduplicated.filter("_is_new").drop("_is_new")
    table.declare(new_records.schema)

    def append_batch(batch_df: DataFrame, batch_label: str) -> None:
        if table.committed(batch_label):
            # Spark commits a batch's state only when its rows are consumed, so write replays to the noop sink.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch_label)

    for_each_batch(new_records, table, append_batch, output_mode="update")
