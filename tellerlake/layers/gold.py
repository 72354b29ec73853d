"""The gold layer: transactions joined to their customers, and one summary row per customer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from tellerlake.functions.money import to_digit_groups, from_digit_groups, rounded_mean
from tellerlake.layers.flows import FLOW_COLUMNS, with_rounded_flows
from tellerlake.layers.transactions import CREDIT, DEBIT
from tellerlake.operators.joins import salted_join
from tellerlake.sources.key_ranges import RANGE_COLUMN, RangeLayout

PROFILE_COLUMNS = (
    "name",
    "gender",
    "city",
    "status",
    "income_range",
    "risk_segment",
    "customer_age",
    "tenure_months",
    "tenure_years",
)
ACTIVITY_COLUMNS = (
    "account_count",
    *FLOW_COLUMNS,
    "avg_txn_amount",
    "first_txn_date",
    "last_txn_date",
    "channels_used",
)
HAS_CUSTOMER_COLUMN = "_known"


def join_customers(
    transactions: DataFrame,
    customers: DataFrame,
    skewed_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join transactions to customers, salting `skewed_keys` across tasks. Customer columns come first."""
    joined_df = salted_join(
        transactions, customers, "customer_id", skewed_keys, spread_by="txn_id", how=how
    )
    return joined_df.select(
        *customers.columns, *transactions.drop("customer_id").columns
    )


def left_join_customers(
    transactions: DataFrame, customers: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Run `join_customers` as a left join, with `HAS_CUSTOMER_COLUMN` set to true on matched transactions."""
    return join_customers(
        transactions,
        customers.withColumn(HAS_CUSTOMER_COLUMN, lit(True)),
        skewed_keys,
        "left",
    )


def match_by_range(
    transactions: DataFrame, customers: DataFrame, layout: RangeLayout
) -> DataFrame:
    """Return the same rows as `left_join_customers`, joining within the write tasks to avoid shuffling wide rows.

    A skewed customer key spans many ranges, so it is distributed across many tasks.
    """
    flagged_customers = customers.withColumn(HAS_CUSTOMER_COLUMN, lit(True))
    joined_df = layout.place(transactions).join(
        layout.copy(flagged_customers).hint("merge"),
        [RANGE_COLUMN, "customer_id"],
        "left",
    )
    return joined_df.select(
        *flagged_customers.columns,
        *transactions.drop("customer_id").columns,
        RANGE_COLUMN,
    )


def get_range_join_keys(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the keys for computing `match_by_range` boundaries. Includes customers so inactive ones cannot skew a range."""
    return transactions.select("customer_id", "txn_id").union(
        customers.select("customer_id", lit(0))
    )


def summarize_customers(
    transactions: DataFrame,
    customers: DataFrame,
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Return the profile and activity of each customer with a transaction. `keys` must be unique in `customers`.

    Transactions are aggregated before the join, so each side has one row per customer and profile columns
    are never shuffled with transactions. They are pre-aggregated by account and channel, so only those
    partial aggregates are expanded for the two distinct counts.
    """
    digit_groups = {
        f"digits_{index}": group
        for index, group in enumerate(to_digit_groups(col("txn_amount")))
    }
    partial_agg_df = transactions.groupBy(
        *keys, "account_id", "txn_channel", "txn_type"
    ).agg(
        count("*").alias("rows"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        *(F.sum(group).alias(name) for name, group in digit_groups.items()),
    )

    def sum_amounts(txn_type: str) -> Column:
        return from_digit_groups(
            [
                F.sum(when(col("txn_type") == txn_type, col(name)))
                for name in digit_groups
            ]
        )

    activity_df = partial_agg_df.groupBy(*keys).agg(
        F.sum("rows").alias("txn_count"),
        sum_amounts(CREDIT).alias("total_credit"),
        sum_amounts(DEBIT).alias("total_debit"),
        count_distinct("account_id").alias("account_count"),
        count_distinct("txn_channel").alias("channels_used"),
        F.min("first_date").alias("first_txn_date"),
        F.max("last_date").alias("last_txn_date"),
    )
    avg_amount = rounded_mean(
        col("total_credit") + col("total_debit"), col("txn_count")
    )
    activity_df = with_rounded_flows(
        activity_df.withColumn("avg_txn_amount", avg_amount)
    )
    profile_columns = [name for name in PROFILE_COLUMNS if name in customers.columns]
    return customers.join(activity_df, list(keys)).select(
        *keys, *profile_columns, *ACTIVITY_COLUMNS
    )
