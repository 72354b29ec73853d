"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tellerlake.functions.dates import periods
from tellerlake.layers.books import open_layers
from tellerlake.layers.transactions import TRANSACTIONS

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5000
# Pre-merge frequency sketches into this many groups to limit how many the final task must merge.
_MERGE_GROUPS = 256


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and accounts in valid transaction rows by day, month and year.

    Monthly and yearly estimates are computed by merging the daily sketches.
    """
    valid_df = open_layers(spark, data_dir).valid(TRANSACTIONS)
    daily_sketches_df = valid_df.groupBy("txn_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("customer_id", _REGISTER_BITS).alias("customers"),
        hll_sketch_agg("account_id", _REGISTER_BITS).alias("accounts"),
    )

    def estimate_distinct_count(sketch_column: str) -> Column:
        # An unmerged sketch's estimate depends on row order; the self-union makes it order-independent.
        merged_sketch = hll_union_agg(sketch_column)
        return hll_sketch_estimate(hll_union(merged_sketch, merged_sketch))

    return (
        daily_sketches_df.select("*", periods("txn_date", "day", "month", "year"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_distinct_count("customers").alias("approx_customers"),
            estimate_distinct_count("accounts").alias("approx_accounts"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate absolute amount quantiles by account type, transaction type and channel type, to tune range rules."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        F.abs("txn_amount"), list(quantiles.values()), _QUANTILE_ACCURACY
    )
    grouped = (
        open_layers(spark, data_dir)
        .transactions()
        .groupBy("account_type", "txn_type", "channel_type")
    )
    return grouped.agg(
        count("*").alias("txn_count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def approx_heavy_customers(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: customers with at least `min_share` of all valid transaction rows.

    There are no false negatives. Counts are overestimated by at most half of that share, so a few
    customers just below the threshold may also be returned.
    """
    if not 1e-5 <= min_share <= 1:
        raise ValueError(f"share must be between 0.00001 and 1, not {min_share}")
    # The sketch's count error is at most 3.5 / `max_items_tracked` of the total row count.
    max_items_tracked = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    valid_df = open_layers(spark, data_dir).valid(TRANSACTIONS)
    partial_df = valid_df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(customer_id, {max_items_tracked})").alias(
            "sketch"
        ),
        count("*").alias("row_count"),
    )
    # Group by a constant so that empty input yields no rows; Spark cannot combine zero sketches.
    merged_df = partial_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("row_count").alias("total_rows"),
    )
    top_customers = inline(expr(f"approx_top_k_estimate(sketch, {top_k})")).alias(
        "customer_id", "approx_rows"
    )
    candidates_df = merged_df.select(top_customers, "total_rows")
    return candidates_df.filter(col("approx_rows") / col("total_rows") >= min_share)
