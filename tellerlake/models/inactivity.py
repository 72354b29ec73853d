"""Predict which customers will stop transacting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    greatest,
    lit,
    log1p,
    when,
)

from tellerlake.layers.books import open_layers
from tellerlake.models.training import split, with_probabilities

CUTOFF = date(2025, 8, 31)

# Lookback windows for the transaction count features, in days before the cutoff.
_LOOKBACK_DAYS = (30, 90, 180, 365, 730)


def inactivity_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    active_months: int = 12,
    horizon_months: int = 6,
) -> DataFrame:
    """Predict each customer's probability of having no transactions in the `horizon_months` after `cutoff`.

    Only customers active in the `active_months` up to the cutoff are scored. `went_inactive` is the observed label.
    Features use only join dates and transactions up to the cutoff, and the model is fitted on the train split only.
    """
    layers = open_layers(spark, data_dir)
    txn_date = col("txn_date")
    horizon_start = date_add(lit(cutoff), 1)
    days_ago = when(txn_date <= cutoff, datediff(lit(cutoff), txn_date))

    def has_txn_between(start: Column, end: Column) -> Column:
        return bool_or((txn_date >= start) & (txn_date < end))

    activity = (
        layers.transactions()
        .groupBy("customer_id")
        .agg(
            has_txn_between(
                add_months(horizon_start, -active_months), horizon_start
            ).alias("was_active"),
            (
                ~has_txn_between(
                    horizon_start, add_months(horizon_start, horizon_months)
                )
            ).alias("went_inactive"),
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            count(days_ago).alias("txns"),
            *(
                count_if(days_ago < days).alias(f"txns_{days}")
                for days in _LOOKBACK_DAYS
            ),
        )
    )
    examples = (
        activity.filter("was_active")
        .join(layers.customers(), "customer_id")
        .withColumn("split", split())
    )

    # Expected number of transactions during the idle period, at the customer's historical rate.
    expected_txns = (
        col("idle_days")
        * col("txns")
        / (col("known_days") - col("idle_days") + _LOOKBACK_DAYS[0])
    )
    tenure = greatest(datediff(lit(cutoff), "join_date"), lit(0))
    counts = (
        "idle_days",
        "known_days",
        "txns",
        *(f"txns_{days}" for days in _LOOKBACK_DAYS),
        expected_txns,
        tenure,
    )
    features = [col("idle_days"), *map(log1p, counts)]

    passthrough_cols = ("customer_id", "split", "went_inactive")
    scored = with_probabilities(
        examples, passthrough_cols, features, col("went_inactive"), classes=2
    )
    return scored.select(*passthrough_cols, col("probabilities")[1].alias("p_inactive"))
