"""Quarantine analysis and remediation: rejection causes, affected records, and replay of repaired rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    trim,
    when,
)

from tellerlake.clock import REPORTING_CLOCK, Clock
from tellerlake.functions.text import recode
from tellerlake.layers.books import Layers, open_layers
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.feed import (
    SEQUENCE_COLUMN,
    UNKNOWN,
    Feed,
    drop_ingestion_metadata,
)
from tellerlake.layers.feeds import union_feeds
from tellerlake.layers.gold_refresh import refresh_gold
from tellerlake.operators import scd
from tellerlake.operators.sampling import stratified_sample
from tellerlake.sources.scratch import materialize

# Repairs applied during a replay, in order: columns to trim, then variant spellings of allowed values to replace.
TRIM_COLUMNS = ("email", "preferred_channel", "income_range", "risk_segment")
VALUE_REPLACEMENTS = {
    "income_range": {"VERY HIGH": "VERY_HIGH"},
    "risk_segment": {"UNKNOWN": UNKNOWN},
}


def quarantine_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows by their exact set of failed rules, to show which fix would recover the most.

    `missing_key_count` counts the affected customers or transactions that have no valid row at all.
    """
    rejections = _count_rejections_per_record(
        open_layers(spark, data_dir), "failed_rules"
    )
    causes = rejections.groupBy("feed", "failed_rules").agg(
        F.sum("row_count").alias("row_count"),
        count("record_id").alias("key_count"),
        count_if(expr("record_id IS NOT NULL AND last_valid_at IS NULL")).alias(
            "missing_key_count"
        ),
    )
    return causes.withColumn(
        "share", col("row_count") / F.sum("row_count").over(Window.partitionBy("feed"))
    )


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and transactions that are missing or stale in silver because their latest rows were rejected."""
    rejections = _count_rejections_per_record(
        open_layers(spark, data_dir), "exported_at"
    )
    unresolved = rejections.filter(
        "record_id IS NOT NULL AND (last_valid_at IS NULL OR last_valid_at < exported_at)"
    )
    last_valid_at = F.max("last_valid_at")
    return unresolved.groupBy("feed", "record_id").agg(
        when(last_valid_at.isNull(), "missing").otherwise("stale").alias("state"),
        F.sum("row_count").alias("unresolved_rows"),
        F.min("exported_at").alias("first_rejected_at"),
        last_valid_at.alias("last_valid_at"),
    )


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, rows_per_rule: int = 20, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of quarantined rows, stratified by failed rule, for manual review."""
    layers = open_layers(spark, data_dir)

    def explode_failed_rules(feed: Feed) -> DataFrame:
        txn_id = (
            col("txn_id") if "txn_id" in feed.fields.names else lit(None).cast("long")
        )
        return layers.quarantined(feed).select(
            explode("failed_rules").alias("rule"),
            "file_id",
            "customer_id",
            txn_id.alias("txn_id"),
            array_join("failed_rules", ",").alias("failed_rules"),
        )

    sample = stratified_sample(
        union_feeds(explode_failed_rules), ["feed", "rule"], rows_per_rule, seed
    )
    return sample.select(
        "feed",
        "rule",
        "draw_no",
        "stratum_rows",
        "file_id",
        "customer_id",
        "txn_id",
        "failed_rules",
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    clock: Clock = REPORTING_CLOCK,
) -> DataFrame:
    """Repair quarantined customer rows and merge those that now pass into the current customer table.

    Returns each customer's latest recovered row and its `outcome`: inserted, updated, or superseded
    by a valid row that is at least as recent. The customer table under `lake_dir` is built first if it
    is missing, and the recovered and still-invalid rows are written alongside it. If `data_dir` is a
    lakehouse, it is updated in place, including its gold tables. The replay is idempotent.
    """
    layers = open_layers(spark, data_dir, clock)
    lake = layers.target(lake_dir)
    repaired = repair_customers(layers.quarantined(CUSTOMERS).drop("failed_rules"))
    recovered = scd.latest(
        drop_ingestion_metadata(CUSTOMERS.rules.keep(repaired)),
        ["customer_id"],
        SEQUENCE_COLUMN,
    )
    outcome = (
        when(col("last_valid_at").isNull(), "inserted")
        .when(col("exported_at") > col("last_valid_at"), "updated")
        .otherwise("superseded")
    )
    joined = recovered.join(
        _get_latest_export_times(layers.valid(CUSTOMERS), CUSTOMERS),
        "customer_id",
        "left",
    )
    outcomes = materialize(
        joined.select(*recovered.columns, "last_valid_at", outcome.alias("outcome"))
    )

    customer_table = lake.customers()
    changes = outcomes.filter("outcome <> 'superseded'").drop(
        "last_valid_at", "outcome"
    )
    if not customer_table.store.version():
        changes = changes.unionByName(drop_ingestion_metadata(layers.valid(CUSTOMERS)))
    customer_table.merge(CUSTOMERS.derive(changes, clock.as_of))
    lake.unrepaired_customers().replace(CUSTOMERS.rules.quarantine(repaired))
    newer = CUSTOMERS.rules.keep(repaired).join(
        outcomes.select("customer_id", "last_valid_at"), "customer_id"
    )
    newer = newer.filter("last_valid_at IS NULL OR exported_at > last_valid_at").drop(
        "last_valid_at"
    )
    lake.recovered_customers().replace(CUSTOMERS.enrich(newer, clock))
    if lake.is_refreshed():
        refresh_gold(lake)
    return outcomes.select(*CUSTOMERS.fields.names, "exported_at", "outcome")


def repair_customers(cleaned: DataFrame) -> DataFrame:
    trimmed = cleaned.withColumns({name: trim(name) for name in TRIM_COLUMNS})
    return trimmed.withColumns(
        {
            name: recode(col(name), mapping)
            for name, mapping in VALUE_REPLACEMENTS.items()
        }
    )


def _get_latest_export_times(rows: DataFrame, feed: Feed) -> DataFrame:
    return rows.groupBy(feed.key).agg(F.max("exported_at").alias("last_valid_at"))


def _count_rejections_per_record(layers: Layers, group_column: str) -> DataFrame:
    """Count quarantined rows per record and `group_column`, aggregating before the join to limit hot-key skew."""

    def count_feed_rejections(feed: Feed) -> DataFrame:
        quarantined = layers.quarantined(feed).withColumn(
            "failed_rules", array_join("failed_rules", ",")
        )
        counts = quarantined.groupBy(feed.key, group_column).agg(
            count("*").alias("row_count")
        )
        last_valid = _get_latest_export_times(layers.admitted(feed), feed)
        return counts.join(last_valid, feed.key, "left").withColumnRenamed(
            feed.key, "record_id"
        )

    return union_feeds(count_feed_rejections)
