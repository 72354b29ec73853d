"""Cleaned feeds and per-step reports of how cleaning changes the raw values.

Each report contains `column_name`, `raw_value`, `cleaned_value` and `row_count`. Unchanged values
are excluded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, length, lit, struct

from tellerlake.clock import REPORTING_CLOCK, Clock
from tellerlake.layers import customers, transactions
from tellerlake.layers.books import Layers, open_layers
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.feed import Feed
from tellerlake.layers.feeds import union_feeds
from tellerlake.layers.transactions import TRANSACTIONS


def clean_customers(
    spark: SparkSession, data_dir: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return all landed customer rows with case, gender, status and phone number normalized, before validation."""
    return open_layers(spark, data_dir, clock).cleaned(CUSTOMERS)


def clean_transactions(
    spark: SparkSession, data_dir: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Return all landed transaction rows with case, type and channel normalized, before validation."""
    return open_layers(spark, data_dir, clock).cleaned(TRANSACTIONS)


def normalize_customer_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer names, categories and emails changed by case normalization."""
    landed_df = open_layers(spark, data_dir).landed(CUSTOMERS)
    return _count_value_changes(
        landed_df, customers.normalize_case, *customers.UPPERCASE_COLUMNS, "email"
    )


def standardize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the standardized label for each raw gender value. Only an exact M or F is recognized."""
    return _count_feed_changes(open_layers(spark, data_dir), CUSTOMERS, "gender")


def default_blank_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to raw statuses, including how many default to the unknown label."""
    return _count_feed_changes(open_layers(spark, data_dir), CUSTOMERS, "status")


def clean_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report phone numbers stripped of punctuation or letters, with the cleaned length used in validation."""
    changes_df = _count_feed_changes(
        open_layers(spark, data_dir), CUSTOMERS, "phone_number"
    )
    return changes_df.withColumn("phone_number_length", length("cleaned_value"))


def normalize_transaction_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account types, transaction types and channels changed by case normalization."""
    landed_df = open_layers(spark, data_dir).landed(TRANSACTIONS)
    return _count_value_changes(
        landed_df, transactions.normalize_case, *transactions.UPPER_CASED
    )


def repair_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to raw transaction types, including corrected misspellings."""
    return _count_feed_changes(open_layers(spark, data_dir), TRANSACTIONS, "txn_type")


def default_blank_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to raw channels, including how many default to the unknown label."""
    return _count_feed_changes(
        open_layers(spark, data_dir), TRANSACTIONS, "txn_channel"
    )


def audit_timestamps(
    spark: SparkSession, data_dir: str, clock: Clock = REPORTING_CLOCK
) -> DataFrame:
    """Report when each file's valid rows were exported, cleaned and enriched."""
    layers = open_layers(spark, data_dir, clock)
    audit_columns = ("file_id", "exported_at", "inserted_at", "transformation_date")
    audit_df = union_feeds(lambda feed: layers.enriched(feed).select(*audit_columns))
    return audit_df.groupBy("feed", *audit_columns).agg(count("*").alias("row_count"))


def _count_feed_changes(layers: Layers, feed: Feed, column: str) -> DataFrame:
    return _count_value_changes(layers.landed(feed), feed.normalize, column)


def _count_value_changes(
    landed_df: DataFrame, transform: Callable[[DataFrame], DataFrame], *columns: str
) -> DataFrame:
    cleaned_df = transform(landed_df.withColumn("raw", struct(*columns)))
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            col("raw")[name].alias("raw_value"),
            col(name).alias("cleaned_value"),
        )
        for name in columns
    ]
    changed_df = cleaned_df.select(inline(array(*value_pairs))).filter(
        "raw_value IS DISTINCT FROM cleaned_value"
    )
    return changed_df.groupBy(*changed_df.columns).agg(count("*").alias("row_count"))
