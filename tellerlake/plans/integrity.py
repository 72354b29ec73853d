"""Data integrity checks for issues that row-level validation cannot detect."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, rint, when

from tellerlake.clock import REPORTING_DATE, Clock
from tellerlake.functions.money import to_decimal, round_to_cents, multiply_exact
from tellerlake.layers.books import open_layers
from tellerlake.layers.customers import CUSTOMERS
from tellerlake.layers.transactions import DEBIT
from tellerlake.operators.ordered import with_previous
from tellerlake.operators.quantiles import with_median_deviation


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current transactions excluded from gold, and whether their customer was quarantined or never received."""
    layers = open_layers(spark, data_dir)
    landed_ids_df = layers.landed(CUSTOMERS).select(
        "customer_id", lit(False).alias("is_current")
    )
    current_ids_df = layers.customers("customer_id").withColumn("is_current", lit(True))
    customer_lookup_df = (
        landed_ids_df.unionByName(current_ids_df)
        .groupBy("customer_id")
        .agg(F.max("is_current").alias("is_current"))
    )
    orphans_df = layers.join_customers(
        layers.transactions(), customer_lookup_df, "left"
    ).filter("is_current IS NOT TRUE")
    reason = when(col("is_current").isNull(), "customer_unknown").otherwise(
        "customer_quarantined"
    )
    return orphans_df.select(
        "txn_id",
        "account_id",
        "customer_id",
        "txn_date",
        "txn_amount",
        reason.alias("reason"),
    )


def date_range_checks(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find customers who passed validation but have an impossible birth, join or transaction date."""
    layers = open_layers(spark, data_dir, Clock.on(as_of))
    customers_df = CUSTOMERS.derive(layers.customers(), as_of).select(
        "customer_id",
        "join_date",
        col("dof_out_of_range_date_flag").alias("dob_out_of_range"),
        (col("join_date") > as_of).alias("joined_in_future"),
        (col("join_date") < col("dob")).alias("joined_before_birth"),
    )
    daily_counts_df = layers.transactions().groupBy("customer_id", "txn_date").count()

    def count_transactions(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    checks_df = (
        customers_df.join(daily_counts_df, "customer_id", "left")
        .groupBy(*customers_df.drop("join_date").columns)
        .agg(
            count_transactions(col("txn_date") < col("join_date")).alias(
                "txns_before_join"
            ),
            count_transactions(col("txn_date") > as_of).alias("txns_in_future"),
        )
    )
    return checks_df.filter(
        "dob_out_of_range OR joined_in_future OR joined_before_birth OR txns_before_join > 0 OR txns_in_future > 0"
    )


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose balance does not reconcile with the account's previous balance plus the amount.

    A gap indicates a missing or incorrect transaction. It is measured against the expected balance rounded to cents.
    """
    transactions_df = open_layers(spark, data_dir).transactions()
    with_previous_df = with_previous(
        transactions_df, ["account_id"], ["txn_date", "txn_id"], ["balance"]
    )
    balance = col("balance")
    previous_balance = col("previous.balance")
    amount = col("txn_amount")
    # Doubles are precise enough to reconcile moderate whole-cent balances; only the rest need decimal arithmetic.
    error = F.abs(balance - previous_balance - amount) + F.abs(
        balance - rint(balance * 100) / 100
    )
    candidates_df = with_previous_df.filter(
        (error > 0.001) | (F.abs(previous_balance) + F.abs(amount) > 1e11)
    )
    expected_balance = F.round(to_decimal(previous_balance) + to_decimal(amount), 2)
    return candidates_df.select(
        "txn_id",
        "account_id",
        "txn_date",
        col("previous.txn_id").alias("previous_txn_id"),
        "balance",
        round_to_cents(expected_balance).alias("expected_balance"),
        round_to_cents(to_decimal(balance) - to_decimal(expected_balance)).alias("gap"),
    ).filter("gap <> 0")


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate debits: different transaction IDs with the same account, date, amount and channel."""
    debits_df = (
        open_layers(spark, data_dir).transactions().filter(col("txn_type") == DEBIT)
    )
    charges_df = debits_df.groupBy(
        "account_id", "txn_date", "txn_amount", "txn_channel"
    ).agg(F.min("txn_id").alias("first_txn_id"), count("*").alias("charge_count"))
    excess_amount = multiply_exact(
        to_decimal(col("txn_amount")), col("charge_count") - 1
    )
    return charges_df.filter("charge_count > 1").withColumn(
        "excess_amount", round_to_cents(excess_amount)
    )


def amount_outliers(
    spark: SparkSession, data_dir: str, min_count: int = 10, threshold: float = 15.0
) -> DataFrame:
    """Find transactions with unusually large amounts for their account and transaction type.

    The score is (absolute amount - median) / median absolute deviation, with the deviation floored at 1.0.
    """
    transactions_df = open_layers(spark, data_dir).transactions()
    amounts_df = transactions_df.select(
        "txn_id",
        "account_id",
        "txn_type",
        "txn_amount",
        F.abs("txn_amount").alias("size"),
    )
    with_stats_df = with_median_deviation(
        amounts_df, ["account_id", "txn_type"], "size", min_count
    )
    score = (col("size") - col("median")) / greatest("median_deviation", lit(1.0))
    # Rounding is slow, so prefilter to the few rows near or above the threshold.
    return with_stats_df.filter(
        (score > threshold - 1) & (F.round(score, 6) > threshold)
    ).select(
        "txn_id",
        "account_id",
        "txn_type",
        "txn_amount",
        col("median").alias("median_amount"),
        "median_deviation",
        score.alias("score"),
    )
