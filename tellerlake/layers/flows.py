"""Measures shared by most reports: transaction count, total credit and total debit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tellerlake.functions.money import added, exact_sum, round_to_cents
from tellerlake.layers.transactions import CREDIT, DEBIT

MONEY_FLOW_COLUMNS = ("total_credit", "total_debit")
FLOW_COLUMNS = ("txn_count", *MONEY_FLOW_COLUMNS)


def flow_aggregates(weight: Column | None = None) -> list[Column]:
    """Build the transaction count, credit and debit aggregates. Sums are exact decimals, and debits are negative.

    A row with a `weight` of -1 retracts a transaction.
    """
    weight = lit(1) if weight is None else weight

    def sum_amounts(txn_type: str) -> Column:
        return exact_sum(
            when(col("txn_type") == txn_type, col("txn_amount") * weight).otherwise(0.0)
        )

    return [
        F.sum(weight).alias("txn_count"),
        sum_amounts(CREDIT).alias("total_credit"),
        sum_amounts(DEBIT).alias("total_debit"),
    ]


def flow_rollup_aggregates() -> list[Column]:
    """Build the aggregates that roll up the results of `flow_aggregates`."""
    return [
        F.sum("txn_count").alias("txn_count"),
        *(added(name).alias(name) for name in MONEY_FLOW_COLUMNS),
    ]


def with_rounded_flows(df: DataFrame) -> DataFrame:
    """Convert the credit and debit totals to their published format: doubles rounded to cents."""
    return df.withColumns({name: round_to_cents(name) for name in MONEY_FLOW_COLUMNS})
