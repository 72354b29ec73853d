"""Predict the bank's risk segments from customer attributes and transaction features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    element_at,
    lit,
    log,
    stddev_pop,
    when,
)

from tellerlake.layers.books import open_layers
from tellerlake.layers.customers import INCOME_RANGES
from tellerlake.layers.transactions import DEBIT, PHYSICAL
from tellerlake.models.training import share, split, with_probabilities

SEGMENTS = ["LOW", "MEDIUM", "HIGH"]


def risk_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict risk segment probabilities for every customer with transactions, including unlabelled customers.

    The model is fitted on the train split only, so the test split can be used for evaluation.
    """
    layers = open_layers(spark, data_dir)
    log_amount = log(F.abs("txn_amount"))
    txn_features = (
        layers.transactions()
        .groupBy("customer_id")
        .agg(
            log(count("*")).alias("log_count"),
            avg(log_amount).alias("typical_size"),
            stddev_pop(log_amount).alias("size_spread"),
            share(col("txn_type") == DEBIT).alias("debit_share"),
            share(col("channel_type") == PHYSICAL).alias("physical_share"),
            share(col("txn_channel") == "ATM").alias("cash_share"),
            share(col("balance") < 0).alias("overdrawn_share"),
        )
    )
    is_age_out_of_range = col("dof_out_of_range_date_flag")
    features = [
        *(col(name) for name in txn_features.drop("customer_id").columns),
        *(col("income_range") == income for income in INCOME_RANGES),
        when(is_age_out_of_range, 0).otherwise(col("customer_age")),
        is_age_out_of_range,
        col("tenure_months"),
    ]
    label = array_position(lit(SEGMENTS), col("risk_segment")) - 1
    customers = layers.customers().join(txn_features, "customer_id")
    examples = customers.withColumn(
        "split", when(label < 0, "unlabelled").otherwise(split())
    )

    passthrough_cols = ("customer_id", "risk_segment", "split")
    probabilities = col("probabilities")
    predicted_index = array_position(probabilities, array_max(probabilities)).cast(
        "int"
    )
    return with_probabilities(
        examples, passthrough_cols, features, label, len(SEGMENTS)
    ).select(
        *passthrough_cols,
        element_at(lit(SEGMENTS), predicted_index).alias("predicted_segment"),
        *(
            probabilities[i].alias(f"p_{segment.lower()}")
            for i, segment in enumerate(SEGMENTS)
        ),
    )
