"""Segment customers by transaction behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    stddev_pop,
    struct,
)

from tellerlake.functions.money import exact_sum
from tellerlake.layers.books import open_layers
from tellerlake.layers.transactions import DEBIT, PHYSICAL
from tellerlake.models.training import share
from tellerlake.sources.scratch import materialize

FEATURES = ("log_txn_count", "log_mean_amount", "debit_share", "physical_share")


def behaviour_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return `FEATURES` and a segment for each customer with transactions, using k-means on standardized features."""
    layers = open_layers(spark, data_dir)
    abs_amount = F.abs("txn_amount")
    # Fall back to the maximum amount when all amounts are below the precision of `exact_sum`.
    turnover = greatest(exact_sum(abs_amount).cast("double"), F.max(abs_amount))
    txn_features = (
        layers.transactions()
        .groupBy("customer_id")
        .agg(
            log(count("*")).alias("log_txn_count"),
            log(turnover / count("*")).alias("log_mean_amount"),
            share(col("txn_type") == DEBIT).alias("debit_share"),
            share(col("channel_type") == PHYSICAL).alias("physical_share"),
        )
    )
    customers = materialize(
        txn_features.join(layers.customers("customer_id"), "customer_id", "left_semi")
    )
    standardized = _standardize_features(customers)
    if n_segments < 2 or not standardized:
        return customers.withColumn("segment", lit(0))

    scaled = customers.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(
        k=n_segments, seed=seed, maxIter=100, tol=0.02, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).select("customer_id", *FEATURES, "segment")


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant features."""
    moments = customers.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    return [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, moments)
        if stddev
    ]
