"""Projections of current silver records that show each derived column alongside its source column."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.clock import REPORTING_DATE
from tellerlake.layers import customers
from tellerlake.layers.books import open_layers


def customer_age(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's age in completed years. The age is negative for a future birth date."""
    return _load_enriched_customers(spark, data_dir, as_of, "dob", "customer_age")


def tenure_days(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's tenure in days."""
    return _load_enriched_customers(spark, data_dir, as_of, "join_date", "tenure_days")


def tenure_months(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's tenure, rounded to the nearest month."""
    return _load_enriched_customers(
        spark, data_dir, as_of, "join_date", "tenure_months"
    )


def tenure_years(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's tenure, rounded to the nearest year."""
    return _load_enriched_customers(spark, data_dir, as_of, "join_date", "tenure_years")


def dob_out_of_range_flag(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Flag whether each customer's birth date is before 1900 or after `as_of`."""
    return _load_enriched_customers(
        spark, data_dir, as_of, "dob", "dof_out_of_range_date_flag"
    )


def channel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's channel type (physical or digital)."""
    return (
        open_layers(spark, data_dir)
        .transactions()
        .select("txn_id", "txn_channel", "channel_type")
    )


def transaction_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, month and day of each transaction."""
    return (
        open_layers(spark, data_dir)
        .transactions()
        .select("txn_id", "txn_date", "txn_year", "txn_month", "txn_day")
    )


def transaction_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's direction (inflow or outflow)."""
    return (
        open_layers(spark, data_dir)
        .transactions()
        .select("txn_id", "txn_type", "txn_direction")
    )


def _load_enriched_customers(
    spark: SparkSession, data_dir: str, as_of: date, *columns: str
) -> DataFrame:
    """Load customers and recompute derived columns, because stored age and tenure reflect the load date."""
    return customers.derive(open_layers(spark, data_dir).customers(), as_of).select(
        "customer_id", *columns
    )
